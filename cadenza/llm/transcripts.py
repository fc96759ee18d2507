"""Recover the roles in plain-text transcripts with a hidden Markov model.

A transcript is one text; its lines belong to turns of the system, the user
or the assistant.  Each line shows a speaker marker (of many styles, often
none) and a few features.  The model's states are the roles, split into first
and further lines of a turn.  Its tables are counts over labelled transcripts,
summed by Spark; Viterbi finds the likeliest states of all lines at once, and
the turns are then rendered in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import text_or_empty

ROLES = ("system", "user", "assistant")
# Names that open a turn, by role, in lower case.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "response"),
}
_ROLE_OF = {name: i + 1 for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(r"\s*(?:[#>*\[(<|-]+\s*)?([A-Za-z]{1,12})\s*(?:[\])>|*]*\s*:\s*[*]*|[\])>|*]+)\s*")
SYMBOLS = 4 * 2 * 2 * 2 * 3
STATES = 2 * len(ROLES)


def split_marker(line: str) -> tuple[int, str]:
    """The role a speaker marker names (1 to 3, 0: none) and the line after it."""
    found = _MARKER.match(line)
    role = _ROLE_OF.get(found[1].lower(), 0) if found else 0
    return (role, line[found.end() :]) if role else (0, line)


def line_symbols(lines: list[str]) -> np.ndarray:
    """What each line shows: marker, gap before it, blankness, question, length."""
    out, gap = np.zeros(len(lines), np.int64), 1
    for i, line in enumerate(lines):
        role, rest = split_marker(line)
        rest = rest.strip()
        length = 0 if len(rest) < 60 else 1 if len(rest) < 240 else 2
        out[i] = (((role * 2 + gap) * 2 + (not rest)) * 2 + rest.endswith("?")) * 3 + length
        gap = int(not line.strip())
    return out


class RoleModel(NamedTuple):
    """Log probabilities of the first state, of moves and of symbols."""

    start: np.ndarray
    move: np.ndarray
    show: np.ndarray


def viterbi(model: RoleModel, symbols: np.ndarray) -> np.ndarray:
    """The likeliest states; ties go to the lower state."""
    best = model.start + model.show[:, symbols[0]]
    back = np.zeros((len(symbols), STATES), np.int64)
    for t in range(1, len(symbols)):
        ways = best[:, None] + model.move
        back[t] = ways.argmax(axis=0)
        best = ways.max(axis=0) + model.show[:, symbols[t]]
    out = np.zeros(len(symbols), np.int64)
    out[-1] = best.argmax()
    for t in range(len(symbols) - 1, 0, -1):
        out[t - 1] = back[t, out[t]]
    return out


def fit_roles(labelled: DataFrame, lines_col: str = "lines") -> RoleModel:
    """Count the model's tables over labelled transcripts.

    ``lines_col`` is an array of ``(text, role, first)``: a line, its role and
    whether it opens a turn.  Lines with a null or unknown role count for
    nothing, nor do moves from or to them.  All counts start at a small value,
    so an empty table gives an uninformed model that still works.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for lines in batch.column(0).to_pylist():
                before = -1
                for line, symbol in zip(lines or [], line_symbols([x["text"] or "" for x in lines or []]).tolist(), strict=True):
                    state = 2 * ROLES.index(line["role"]) + (not line["first"]) if line["role"] in ROLES else None
                    if state is not None:
                        counts["show", state, symbol] += 1
                        if before is not None:
                            counts["move" if before >= 0 else "start", max(0, before), state] += 1
                    before = state
            kinds, a, b = zip(*counts, strict=True) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(list(counts.values()), pa.int64())], ["kind", "a", "b", "n"])

    tables = {"start": np.full((1, STATES), 0.1), "move": np.full((STATES, STATES), 0.1), "show": np.full((STATES, SYMBOLS), 0.1)}
    # Further lines follow a line of their own role only.
    for state in range(1, STATES, 2):
        tables["start"][0, state] = 1e-9
        tables["move"][[s for s in range(STATES) if s // 2 != state // 2], state] = 1e-9
    # At most one row for each cell of the tables.
    for r in labelled.select(lines_col).mapInArrow(run, "kind string, a int, b int, n long").groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect():
        tables[r["kind"]][r["a"], r["b"]] += r["n"]
    logs = {k: np.log(t / t.sum(axis=1, keepdims=True)) for k, t in tables.items()}
    return RoleModel(logs["start"][0], logs["move"], logs["show"])


def read_turns(model: RoleModel, text: str) -> list[dict]:
    """The turns of one transcript: role, text without marker, first line number."""
    lines = text.split("\n")
    turns: list[dict] = []
    for n, (line, state) in enumerate(zip(lines, viterbi(model, line_symbols(lines)).tolist(), strict=True)):
        role = ROLES[state // 2]
        if state % 2 == 0 or not turns:
            turns.append({"role": role, "text": split_marker(line)[1], "line": n})
        else:
            turns[-1]["text"] += "\n" + line
    for turn in turns:
        turn["text"] = turn["text"].strip()
    return turns


def render_turns(turns: list[dict]) -> str:
    """Turns in the canonical chat form."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def parse_transcripts(spark: SparkSession, transcripts: DataFrame, model: RoleModel, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """``(id, turns, chat)`` for every transcript.

    ``turns`` is an array of ``(role, text, line)``, ``chat`` their canonical
    rendering.  A null or blank transcript has no turns and an empty chat.
    Rows that repeat an id are parsed each for itself.
    """
    sent = spark.sparkContext.broadcast(model)
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("line", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [read_turns(sent.value, text) if text.strip() else [] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, turn), pa.array([render_turns(t) for t in turns], pa.string())], [id_col, "turns", "chat"])

    kind = transcripts.schema[id_col].dataType.simpleString()
    return transcripts.select(id_col, text_or_empty(text_col)).mapInArrow(run, f"`{id_col}` {kind}, turns array<struct<role:string,text:string,line:int>>, chat string")
