"""Quality classifier by co-training on two views of a document.

The *text view* sees how characters follow each other, how words repeat, and
how long the text and its lines are; the *page view* sees metadata: language,
source and declared length.  Both start from the labelled documents.  In each
round, Spark scores all unlabelled documents by both views; each view hands
documents that it is sure of to the other one as training rows.  At the end
each view is calibrated on labelled rows kept apart, and a small logistic model
on both calibrated views gives the score.

Pseudo-labels may come from any document.  Only the rows that a view is fitted
on are bounded: ``labelled_limit`` with a given label and ``handed_limit`` more
in each round, all chosen by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.bpe import text_blocks
from cadenza.llm.common import free_name, text_or_empty
from cadenza.llm.shingles import BLOCK_CHARS, word_hashes
from cadenza.session import stored

LABELLED_LIMIT = 6000
HANDED_LIMIT = 600
ROUNDS = 3
# A view hands over documents whose label it gives at least this probability.
SURE = 0.95
ROWS_AT_ONCE = 1000

# Character classes: 0 lower case, 1 upper case, 2 digits, 3 space, 4 line
# ends, 5 sentence marks, 6 quotes and brackets, 7 other symbols, 8 non-ASCII,
# 9 control characters.
_CLASS = np.full(256, 9, np.uint8)
_CLASS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_CLASS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS[[ord(c) for c in "0123456789"]] = 2
_CLASS[[ord(c) for c in " \t"]] = 3
_CLASS[[ord(c) for c in "\n\r"]] = 4
_CLASS[[ord(c) for c in ".,;:?-"]] = 5
_CLASS[[ord(c) for c in "\"'()[]{}"]] = 6
_CLASS[[ord(c) for c in "!#$%&*+/<=>@\\^_`|~"]] = 7
_CLASS[128:] = 8
CLASSES = 10
SLOTS = 32


def text_view(texts: list[str]) -> np.ndarray:
    """Features of the text view."""
    parts = [t.encode("utf-8", "surrogatepass") + b"\n\n\n" for t in texts]
    kinds = _CLASS[np.frombuffer(b"".join(parts), np.uint8)].astype(np.int64)
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    runs = kinds[:-2] * CLASSES**2 + kinds[1:-1] * CLASSES + kinds[2:]
    counts = np.bincount(rows[:-2] * CLASSES**3 + runs, minlength=len(parts) * CLASSES**3).reshape(len(parts), -1)
    shares = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    words, sizes = word_hashes(texts)
    again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    extra, at = np.zeros((len(parts), 5)), 0
    for i, (text, n) in enumerate(zip(texts, sizes.tolist(), strict=True)):
        if n:
            extra[i, :2] = again[at : at + n].mean(), len(np.unique(words[at : at + n])) / n
        lines = text.count("\n") + 1
        extra[i, 2:] = np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 10
        at += n
    classes = np.bincount(rows * CLASSES + kinds, minlength=len(parts) * CLASSES).reshape(len(parts), -1)
    return np.hstack([shares, extra, classes / classes.sum(axis=1, keepdims=True)]).astype(np.float32)


def _slot(value: str | None) -> int:
    return xxhash.xxh3_64_intdigest("\0" if value is None else value) % SLOTS


def page_view(langs: list, sources: list, lengths: list) -> np.ndarray:
    """Features of the page view; null metadata is a value of its own."""
    out = np.zeros((len(langs), 2 * SLOTS + 2), np.float32)
    for i, (lang, source, n) in enumerate(zip(langs, sources, lengths, strict=True)):
        out[i, _slot(lang)] = out[i, SLOTS + _slot(source)] = 1
        out[i, 2 * SLOTS :] = n is None, np.log1p(max(0, n or 0)) / 10
    return out


class Linear(NamedTuple):
    """A logistic model on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.scale
        return np.clip(z @ self.weights[1:] + self.weights[0], -30, 30)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> Linear:
    """Ridge-penalised logistic regression by Newton steps, classes balanced."""
    # One table in double precision, changed in place: it is the largest thing held here.
    z = np.ones((len(x), x.shape[1] + 1))
    z[:, 1:] = x
    mean = x.mean(axis=0, dtype=np.float64)
    z[:, 1:] -= mean
    # Features that hardly vary must not be blown up.
    scale = np.maximum(np.sqrt(np.einsum("ij,ij->j", z[:, 1:], z[:, 1:]) / len(x)), 1e-3)
    z[:, 1:] /= scale
    share = min(max(y.mean(), 1e-6), 1 - 1e-6)
    importance = np.where(y > 0.5, 0.5 / share, 0.5 / (1 - share))
    w = np.zeros(z.shape[1])
    penalty = np.full(z.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = _sigmoid(z @ w)
        grad = z.T @ (importance * (p - y)) + penalty * w
        hess = np.diag(penalty)
        bend = importance * p * (1 - p)
        for i in range(0, len(z), ROWS_AT_ONCE):
            some = z[i : i + ROWS_AT_ONCE]
            hess += (some * bend[i : i + ROWS_AT_ONCE, None]).T @ some
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return Linear(mean, scale, w)


class QualityModel(NamedTuple):
    """Both views, their calibration, and how they are combined."""

    text: Linear | None
    page: Linear | None
    text_scale: Linear | None
    page_scale: Linear | None
    both: Linear | None
    prior: float

    def score(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good quality: by text, by page, by both."""
        if self.text is None:
            same = np.full(len(text), self.prior)
            return same, same, same
        a = self.text_scale.logit(self.text.logit(text)[:, None])
        b = self.page_scale.logit(self.page.logit(page)[:, None])
        return _sigmoid(a), _sigmoid(b), _sigmoid(self.both.logit(np.column_stack([a, b])))


def _fit_views(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, handed: list[list[tuple[np.ndarray, np.ndarray]]]) -> list[Linear]:
    """A model for each view from labelled rows and those the other view handed over."""
    return [fit_linear(np.vstack([labelled[v], *(x for x, _ in handed[v])]), np.concatenate([y, *(z for _, z in handed[v])])) for v in (0, 1)]


def _combine(text: Linear, page: Linear, labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, prior: float) -> QualityModel:
    """Calibrate both views on labelled rows that neither was fitted on, and join them."""
    a, b = text.logit(labelled[0])[:, None], page.logit(labelled[1])[:, None]
    text_scale, page_scale = fit_linear(a, y), fit_linear(b, y)
    return QualityModel(text, page, text_scale, page_scale, fit_linear(np.column_stack([text_scale.logit(a), page_scale.logit(b)]), y), prior)


def _views(batch: pa.RecordBatch, first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both views of a batch in blocks; columns: text, lang, source, n_chars."""
    texts, langs, sources, lengths = (batch.column(first + i).to_pylist() for i in range(4))
    at = 0
    for block in text_blocks(texts, BLOCK_CHARS):
        to = at + len(block)
        yield text_view(block), page_view(langs[at:to], sources[at:to], lengths[at:to])
        at = to


def _inputs(docs: DataFrame, text_col: str) -> list:
    """Text and metadata columns; a metadata column that is missing is null."""
    have = {c.lower() for c in docs.columns}
    meta = [(F.col(c) if c in have else F.lit(None)).cast(kind) for c, kind in (("lang", "string"), ("source", "string"), ("n_chars", "long"))]
    return [c.alias(f"in_{i}") for i, c in enumerate([text_or_empty(text_col), *meta])]


def _feature_rows(inputs: DataFrame, chosen: DataFrame) -> pd.DataFrame:
    """``key``, ``y`` and both views' features of the chosen documents.

    ``chosen`` is bounded by the limits of :func:`fit_quality`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for text, page in _views(batch, 2):
                rows = [batch.column(i).slice(at, len(text)) for i in (0, 1)]
                views = [pa.array([r.tobytes() for r in v.astype("<f4")], pa.binary()) for v in (text, page)]
                yield pa.RecordBatch.from_arrays([*rows, *views], ["key", "y", "text", "page"])
                at += len(text)

    sample = inputs.join(F.broadcast(chosen), "key").select("key", "y", "in_0", "in_1", "in_2", "in_3")
    rows = sample.mapInArrow(run, f"key {inputs.schema['key'].dataType.simpleString()}, y double, text binary, page binary").toPandas()
    return rows.sort_values(["key", "text", "page"], ignore_index=True)


def _matrix(rows: pd.DataFrame, view: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[view]), "<f4").reshape(len(rows), -1)


def sure_labels(spark: SparkSession, inputs: DataFrame, views: list[Linear]) -> DataFrame:
    """``(key, view, y)`` for every document whose label a view is sure of."""
    sent = spark.sparkContext.broadcast(views)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for features in _views(batch, 1):
                keys = batch.column(0).slice(at, len(features[0]))
                at += len(keys)
                for v, (model, x) in enumerate(zip(sent.value, features, strict=True)):
                    p = _sigmoid(model.logit(x))
                    sure = np.flatnonzero(np.maximum(p, 1 - p) >= SURE)
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(sure)), pa.array(np.full(len(sure), v, np.int32)), pa.array((p[sure] > 0.5).astype(float))], ["key", "view", "y"])

    return inputs.select("key", "in_0", "in_1", "in_2", "in_3").mapInArrow(run, f"key {inputs.schema['key'].dataType.simpleString()}, view int, y double")


def fit_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    labelled_limit: int = LABELLED_LIMIT,
    handed_limit: int = HANDED_LIMIT,
    rounds: int = ROUNDS,
) -> QualityModel:
    """Fit the classifier from labels 0 and 1 for some of the documents.

    Null labels and labels of absent documents are ignored; repeated labels of
    a document count by majority, ties not at all.  With labels of one class
    only there is nothing to learn: every score is then the labels' mean, or 1
    without any label.  Texts of any length are read whole, in blocks.
    """
    known = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("double").alias("y")).where("key is not null and y is not null")
    known = known.groupBy("key").agg(F.avg("y").alias("y")).where("y <> 0.5").select("key", F.round("y").alias("y"))
    inputs = docs.select(F.col(id_col).alias("key"), *_inputs(docs, text_col)).where("key is not null")
    chosen = known.join(inputs.select("key"), "key", "left_semi").orderBy(F.xxhash64("key", F.lit(5)), "key").limit(labelled_limit)
    rows = _feature_rows(inputs, chosen)
    y = rows["y"].to_numpy(float)
    if len(y) < 10 or min(y.sum(), len(y) - y.sum()) < 2:
        return QualityModel(None, None, None, None, None, float(y.mean()) if len(y) else 1.0)
    labelled = _matrix(rows, "text"), _matrix(rows, "page")
    # Every fifth labelled row is kept for calibration.
    apart = np.zeros(len(y), bool)
    for value in (0, 1):
        apart[np.flatnonzero(y == value)[::5]] = True
    fitted = labelled[0][~apart], labelled[1][~apart]
    handed: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    views = _fit_views(fitted, y[~apart], handed)
    for step in range(rounds):
        sure = stored(spark, sure_labels(spark, inputs, views).join(known.select("key"), "key", "left_anti"), "sure-labels")
        for v, view in enumerate(("text", "page")):
            # The other view learns from what this one is sure of.
            some = sure.where(F.col("view") == 1 - v).orderBy(F.xxhash64("key", F.lit(step)), "key").limit(handed_limit).select("key", "y").dropDuplicates(["key"])
            new = _feature_rows(inputs, some)
            if len(new):
                handed[v].append((_matrix(new, view), new["y"].to_numpy(float)))
        views = _fit_views(fitted, y[~apart], handed)
    return _combine(*views, (labelled[0][apart], labelled[1][apart]), y[apart], float(y.mean()))


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score``, ``score`` and ``keep`` added.

    Scores are probabilities of good quality; ``keep`` is whether ``score``
    reaches ``threshold``.  A null text is scored as an empty one.  Names that
    ``docs`` already uses get an underscore in front.
    """
    sent = spark.sparkContext.broadcast(model)
    columns = docs.columns
    added = [free_name(docs, n) for n in ("text_score", "page_score", "score", "keep")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scores = np.hstack([np.vstack(sent.value.score(text, page)) for text, page in _views(batch, len(columns))])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], *map(pa.array, scores), pa.array(scores[2] >= threshold)], [*columns, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"`{n}` {kind}" for n, kind in zip(added, ("double", "double", "double", "boolean"), strict=True)]
    return docs.select(*[F.col(f"`{c}`") for c in columns], *_inputs(docs, text_col)).mapInArrow(run, ", ".join(fields))
