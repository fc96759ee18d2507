"""Remove lines that many documents share, shuffling only suspected repeats.

Three passes over the text:

1. Every task sets two Bloom filters over the line keys of its documents:
   *once* for keys seen, *twice* for keys seen again.  Filters of different
   tasks merge with ``twice |= twice' | (once & once')``, so a key in two
   documents is always in the merged *twice* filter.
2. Keys found in *twice* are suspects.  Only they are counted exactly (128-bit
   digests, summed per batch before the shuffle), with their first occurrence.
3. Each document drops its condemned lines.

Unique lines, the bulk of any corpus, never leave their task.  The filters
have ten to twenty bits for every line of the corpus, up to
``MAX_FILTER_BITS``; a filter too small for the corpus only raises the number of
suspects, never changes the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.bpe import text_blocks
from cadenza.llm.common import SPACE_CHARS, free_name, text_or_empty
from cadenza.session import stored

BITS_PER_LINE = 10
MIN_FILTER_BITS = 1 << 20
# Tasks hold two such filters of 128 megabytes at most.
MAX_FILTER_BITS = 1 << 30
SLICE_BITS = 1 << 22
PROBES = 4
# Characters whose lines are looked up at once.
BLOCK_CHARS = 2_000_000
MERGE_FAN_IN = 64


def line_digest(line: str, min_chars: int) -> bytes | None:
    """Digest of a line's key: no outer ASCII white space, A-Z in lower case.

    None for a key of fewer than ``min_chars`` characters.
    """
    key = line.strip(SPACE_CHARS)
    # Lower case of bytes touches A-Z only.
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= min_chars else None


def _document_keys(text: str, min_chars: int) -> dict[bytes, int]:
    """Digest of every distinct key of a document, with its first line number."""
    first: dict[bytes, int] = {}
    for n, line in enumerate(text.split("\n")):
        digest = line_digest(line, min_chars)
        if digest is not None:
            first.setdefault(digest, n)
    return first


def _probes(digests: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each 16-byte digest, one row per probe."""
    halves = np.frombuffer(digests.tobytes(), dtype="<u8").reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))) % np.uint64(bits)).astype(np.int64)


def _has(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which digests have all their bits set in the packed ``table``."""
    return ((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)


def _set(table: np.ndarray, at: np.ndarray) -> None:
    """Set bits of the packed ``table``."""
    at = at.ravel()
    for bit in range(8):
        some = at[(at & 7) == bit] >> 3
        table[some] |= np.uint8(1 << bit)


def _merge_filters(parts) -> tuple[bytes, bytes]:
    once = twice = None
    for a, b in parts:
        o, t = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
        if once is None:
            once, twice = o.copy(), t.copy()
        else:
            twice |= t | (once & o)
            once |= o
    return zlib.compress(once.tobytes(), 1), zlib.compress(twice.tobytes(), 1)


def bits_for_lines(docs: DataFrame, text_col: str) -> int:
    """Bits of a filter for all lines of ``docs``: a power of two within the limits."""
    text = text_or_empty(text_col)
    lines = docs.agg(F.sum(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)).first()[0] or 0
    wanted = 1 << int(lines * BITS_PER_LINE).bit_length()
    return min(max(wanted, MIN_FILTER_BITS), MAX_FILTER_BITS)


def repeat_filter(docs: DataFrame, text_col: str, min_chars: int, bits: int) -> np.ndarray:
    """The merged *twice* filter, packed: set for every key found in two documents."""
    slice_bits = min(bits, SLICE_BITS)
    slices = bits // slice_bits

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for block in text_blocks(batch.column(0).to_pylist(), BLOCK_CHARS):
                digests = [digest for text in block for digest in _document_keys(text, min_chars)]
                if not digests:
                    continue
                keys, times = np.unique(np.array(digests, "V16"), return_counts=True)
                at = _probes(keys, bits)
                _set(twice, at[:, (times > 1) | _has(once, at)])
                _set(once, at)
        part = TaskContext.get().partitionId()
        for i in range(slices):
            a, b = (zlib.compress(table[i * slice_bits // 8 : (i + 1) * slice_bits // 8].tobytes(), 1) for table in (once, twice))
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part], pa.int32()), pa.array([a]), pa.array([b])], ["slice", "part", "once", "twice"])

    def merge(group):
        a, b = _merge_filters(zip(group["once"], group["twice"], strict=True))
        out = group[["slice", "part"]].head(1).copy()
        out["once"], out["twice"] = [a], [b]
        return out

    schema = "slice int, part int, once binary, twice binary"
    parts = docs.select(text_or_empty(text_col)).mapInArrow(scan, schema)
    spread = docs.sparkSession.sparkContext.defaultParallelism
    # Tasks merge filters in groups of bounded size until one per slice is left.
    left = max(spread, docs.rdd.getNumPartitions())
    while True:
        parts = parts.withColumn("part", F.floor(F.col("part") / MERGE_FAN_IN).cast("int"))
        parts = parts.groupBy("slice", "part").applyInPandas(merge, schema)
        left = -(-left // MERGE_FAN_IN)
        if left <= 1:
            break
    out = np.zeros(bits // 8, np.uint8)
    for r in parts.select("slice", "twice").collect():
        out[r["slice"] * slice_bits // 8 : (r["slice"] + 1) * slice_bits // 8] = np.frombuffer(zlib.decompress(bytes(r["twice"])), np.uint8)
    return out


def suspected_repeats(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, min_chars: int, bits: int) -> DataFrame:
    """``(id, line, digest)`` for every document's keys that may occur elsewhere."""
    packed = spark.sparkContext.broadcast(repeat_filter(docs, text_col, min_chars, bits))
    kind = docs.schema[id_col].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = packed.value
        for batch in batches:
            rows, lines, digests = [], [], []
            for n, text in enumerate(batch.column(1).to_pylist()):
                keys = _document_keys(text, min_chars)
                rows += [n] * len(keys)
                lines += keys.values()
                digests += keys
            hit = np.flatnonzero(_has(table, _probes(np.array(digests, "V16"), bits))) if digests else np.empty(0, np.int64)
            rows, lines = np.array(rows, np.int64)[hit], np.array(lines, np.int32)[hit]
            found = [digests[i] for i in hit.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(lines), pa.array(found, pa.binary())], ["id", "line", "digest"])

    return docs.select(F.col(id_col).alias("id"), text_or_empty(text_col)).mapInArrow(scan, f"id {kind.simpleString()}, line int, digest binary")


def drop_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    filter_bits: int | None = None,
) -> DataFrame:
    """``docs`` with the lines that ``min_docs`` or more documents share removed.

    Lines are compared by :func:`line_digest`; keys shorter than ``min_chars``
    characters always stay.  With ``keep_first`` the document with the
    smallest id keeps the line at its first occurrence there.  The columns of
    ``docs`` stay, with the text replaced, and ``n_lines`` (before dropping)
    and ``n_dropped`` are added (under a name with an underscore in front if
    ``docs`` uses the name).

    A null or empty text is one empty line and comes back as the empty text.
    Every row counts as a document, also rows that repeat an id; these drop
    the same lines.
    """
    suspects = stored(spark, suspected_repeats(spark, docs, id_col, text_col, min_chars, filter_bits or bits_for_lines(docs, text_col)), "line-suspects")
    condemned = suspects.groupBy("digest").agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct("id", "line")).alias("first")).where(F.col("docs") >= min_docs)
    hits = suspects.join(condemned, "digest")
    first = F.when(F.col("id").eqNullSafe(F.col("first.id")), F.col("first.line")) if keep_first else F.lit(None).cast("int")
    per_doc = hits.groupBy("id").agg(F.collect_set(F.struct("digest", first.alias("keep"))).alias("drops"))

    key, drops = free_name(docs, "line_doc_id"), free_name(docs, "line_drops")
    joined = docs.join(per_doc.select(F.col("id").alias(key), F.col("drops").alias(drops)), docs[id_col].eqNullSafe(F.col(key)), "left")
    counts = [free_name(docs, "n_lines"), free_name(docs, "n_dropped")]
    columns = docs.columns
    place = columns.index(text_col)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    fields[place] = f"`{text_col}` string"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, gone in zip(batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist(), strict=True):
                lines = (text or "").split("\n")
                kept = lines
                if gone:
                    bad = {g["digest"]: g["keep"] for g in gone}
                    kept = []
                    for n, line in enumerate(lines):
                        d = line_digest(line, min_chars)
                        if d not in bad or bad[d] == n:
                            kept.append(line)
                texts.append("\n".join(kept))
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            arrays = [pa.array(texts, pa.string()) if i == place else batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], [*columns, *counts])

    return joined.select(*[F.col(f"`{c}`") for c in columns], drops).mapInArrow(apply, ", ".join([*fields, f"`{counts[0]}` long", f"`{counts[1]}` long"]))
