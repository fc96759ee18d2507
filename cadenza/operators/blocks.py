"""Every row of one table against every row of another, block against block.

Rows are packed into blocks: one row of a stored table holds the values of a few
thousand rows as matrices.  A cross join of two such tables sends each pair of
blocks to one task, which reads its blocks straight from storage.  Nothing is
copied or shuffled for a pair, and a task never holds more than a few blocks.
What a task finds for a block of *anchors* is folded over all blocks it meets, so
only one result for each anchor and task leaves it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import work_dir

# The functions below are shipped to executors by value, so the tasks need NumPy
# and pandas there but not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2048
# Small files, so that readers can deal the blocks to many tasks.
BLOCKS_PER_FILE = 4
# An anchor gets at most so many partial results.
MAX_PARTS = 32

Block = dict[str, np.ndarray]


def packed(rows: pd.DataFrame, whole: set[str]) -> dict[str, Any]:
    """A block's row: the number of rows, and each column as bytes (``whole`` ones as integers)."""
    block: dict[str, Any] = {"rows": len(rows)}
    for name in rows.columns:
        values = rows[name].to_numpy()
        kind = np.int64 if name in whole else np.float64
        block[name] = (np.vstack(values) if values.dtype == object else values).astype(kind).tobytes()
    return block


def unpacked(row: dict[str, Any], side: str, shapes: dict[str, tuple[bool, type]]) -> Block:
    """The arrays in a block's row; ``side`` goes before their column names."""
    n = row[f"{side}rows"]
    flat = {name: np.frombuffer(row[f"{side}{name}"], kind) for name, (_, kind) in shapes.items()}
    return {name: v.reshape(n, -1) if shapes[name][0] else v for name, v in flat.items()}


class Blocks:
    """A table of numbers and arrays of numbers, stored in blocks of ``block_rows`` rows.

    Rows of a partition stay in their order.  ``extra`` may add columns to a
    block's row: it takes the block and returns one value for each name in
    ``extra_schema``.
    """

    def __init__(self, rows: DataFrame, block_rows: int = BLOCK_ROWS, extra: Callable[[Block], dict] | None = None, extra_schema: str = "") -> None:
        types = dict(rows.dtypes)
        whole = {c for c, t in types.items() if t.removeprefix("array<").rstrip(">") in ("int", "bigint")}
        self.shapes = shapes = {c: (t.startswith("array"), np.int64 if c in whole else np.float64) for c, t in types.items()}

        def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def one(rows: pd.DataFrame) -> pd.DataFrame:
                block = packed(rows, whole)
                more = extra(unpacked(block, "", shapes)) if extra else {}
                return pd.DataFrame([block | more])

            held: list[pd.DataFrame] = []
            for part in parts:
                held.append(part)
                if sum(map(len, held)) >= block_rows:
                    together = pd.concat(held, ignore_index=True)
                    full = len(together) // block_rows * block_rows
                    for start in range(0, full, block_rows):
                        yield one(together[start : start + block_rows])
                    held = [together[full:]]
            if sum(map(len, held)):
                yield one(pd.concat(held, ignore_index=True))

        schema = ", ".join(["rows int", *(f"`{c}` binary" for c in types), *([extra_schema] if extra_schema else [])])
        path = work_dir(rows.sparkSession, "blocks")
        table = rows.mapInPandas(pack, schema).withColumn("block", F.monotonically_increasing_id())
        table.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(path)
        self.table = rows.sparkSession.read.parquet(path)


def meet(
    anchors: Blocks,
    others: Blocks,
    fold: Callable[[Any, Block, Block], Any],
    finish: Callable[[Any], pd.DataFrame],
    schema: str,
    condition: Callable[[Callable[[str], Column], Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """What ``finish`` makes of each block of ``anchors`` after it met blocks of ``others``.

    ``fold(state, anchor block, other block)`` returns the new state, which is
    None at first.  The blocks of ``others`` are dealt to several tasks, so an
    anchor may have up to ``MAX_PARTS`` results, which the caller combines.
    Only pairs for which ``condition`` holds meet; it gets two functions that
    return the columns of the anchors' and the other blocks.
    """
    own, met = anchors.shapes, others.shapes
    # The left side streams past the right one, so it may have few large partitions.
    left = others.table.select(*(F.col(c).alias(f"o_{c}") for c in others.table.columns)).coalesce(MAX_PARTS)
    right = anchors.table.select(*(F.col(c).alias(f"a_{c}") for c in anchors.table.columns))
    pairs = left.crossJoin(right)
    if condition is not None:
        pairs = pairs.where(condition(lambda c: F.col(f"a_{c}"), lambda c: F.col(f"o_{c}")))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[int, Any] = {}
        for part in parts:
            for row in part.to_dict("records"):
                key = row["a_block"]
                states[key] = fold(states.get(key), unpacked(row, "a_", own), unpacked(row, "o_", met))
        for state in states.values():
            yield finish(state)

    needed = [f"a_{c}" for c in ("block", "rows", *own)] + [f"o_{c}" for c in ("rows", *met)]
    return pairs.select(*needed).mapInPandas(run, schema)
