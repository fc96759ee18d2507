"""Exact deduplication with an extendible-hash index on shared files.

1. *Entries.*  Every task hashes its normalised texts and compares equal
   hashes byte by byte, so a text that a batch holds many times becomes one
   entry with a count.  Entries and their members go to the shared folder.
2. *Directory.*  Hashes are dealt to buckets by their leading bits.  A bucket
   with too many bytes is split by its next bit; when no directory slot is
   left for that, the directory doubles.
3. *Owners.*  One task owns a bucket, that is a range of hashes.  It chains
   the entries of equal hash and compares their bytes; each chain link is one
   distinct text.
4. Members look up their entry's link.

A group of copies, however large, reaches its owner as one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import SPACE_CLASS, text_or_empty
from cadenza.session import stored

BUCKET_BYTES = 16 << 20
DIRECTORY_BITS = 20


def normalised(text_col: str = "text") -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text_or_empty(text_col), SPACE_CLASS + "+", " ")


def write_entries(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, entry, hash, sha256, first_id, copies, text)``, one row a document.

    Equal texts of a batch share ``entry``; its first row alone has the text,
    the smallest id and the number of copies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, hashes, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist()
            chains: dict[int, list[list]] = {}
            names, heads = [], []
            for n, (id_, h, text) in enumerate(zip(ids, hashes, texts, strict=True)):
                chain = chains.setdefault(h, [])
                link = next((x for x in chain if texts[x[1]] == text), None)
                if link is None:
                    link = [entry, n, id_, 0]
                    chain.append(link)
                    heads.append(link)
                    entry += 1
                link[3] += 1
                if id_ is not None and (link[2] is None or id_ < link[2]):
                    link[2] = id_
                names.append(link[0])
            first, copies, kept = [None] * len(ids), [None] * len(ids), [None] * len(ids)
            for _, n, id_, count in heads:
                first[n], copies[n], kept[n] = id_, count, texts[n]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.int64()), batch.column(1), batch.column(2), pa.array(first, batch.column(0).type), pa.array(copies, pa.int64()), pa.array(kept, pa.string())],
                ["id", "entry", "hash", "sha256", "first_id", "copies", "text"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("text"))
    hashed = plain.select("id", F.xxhash64("text").alias("hash"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256"), "text")
    return stored(spark, hashed.mapInArrow(run, f"id {kind}, entry long, hash long, sha256 string, first_id {kind}, copies long, text string"), "text-index")


def grow_directory(loads: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """Buckets of an extendible-hash directory as ``(depth, leading bits)``.

    ``loads`` gives the bytes per range of the ``bits`` leading hash bits.
    Starting from one bucket, an overfull bucket is split by its next bit;
    a bucket deeper than the directory doubles it, up to ``bits``.
    """
    done, open_ = [], [(0, 0, loads)]
    while open_:
        depth, prefix, held = open_.pop()
        if depth == bits or sum(held.values()) <= capacity:
            done.append((depth, prefix))
            continue
        cut = bits - depth - 1
        for side in (0, 1):
            part = {k: v for k, v in held.items() if k >> cut & 1 == side}
            open_.append((depth + 1, prefix << 1 | side, part))
    return sorted(done, key=lambda b: b[1] << (bits - b[0]))


def deal_buckets(spark: SparkSession, entries: DataFrame, capacity: int) -> DataFrame:
    """``entries`` with the ``bucket`` that the directory gives their hash."""
    total = entries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    # A few directory slots per bucket are enough to even out hashed texts.
    bits = min(DIRECTORY_BITS, max(1, (int(total) // capacity).bit_length() + 3))
    slot = F.shiftrightunsigned("hash", 64 - bits)
    loads = {r[0]: r[1] for r in entries.groupBy(slot.alias("slot")).agg(F.sum(F.length("text"))).collect()}
    buckets = grow_directory(loads, bits, capacity)
    slots = [(s, n) for n, (depth, prefix) in enumerate(buckets) for s in range(prefix << (bits - depth), (prefix + 1) << (bits - depth))]
    # At most 2 ** DIRECTORY_BITS small rows.
    directory = spark.createDataFrame(pd.DataFrame(slots, columns=["slot", "bucket"]))
    return entries.withColumn("slot", slot).join(F.broadcast(directory), "slot").drop("slot")


def resolve_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The smallest id and the number of copies for each entry of a bucket."""
    chains: dict[int, list[dict]] = {}
    links = []
    for h, text, first, copies in zip(rows["hash"], rows["text"], rows["first_id"], rows["copies"], strict=True):
        chain = chains.setdefault(h, [])
        link = next((x for x in chain if x["text"] == text), None)
        if link is None:
            link = {"text": text, "keep_id": first, "group_size": 0}
            chain.append(link)
        link["group_size"] += copies
        if not pd.isna(first) and (pd.isna(link["keep_id"]) or first < link["keep_id"]):
            link["keep_id"] = first
        links.append(link)
    return pd.DataFrame({"entry": rows["entry"], "keep_id": [x["keep_id"] for x in links], "group_size": [x["group_size"] for x in links]})


def mark_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they are identical after every run of ASCII white
    space became one space; a null text is the empty text.  Of equal texts the
    row with the smallest id stays (``kept``); ``keep_id`` names it and
    ``group_size`` counts the rows.  Rows that repeat the smallest id are all
    kept.  Rows with a null id are kept only where all equal texts have one.
    """
    index = write_entries(spark, docs, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    entries = index.where("copies is not null").select("entry", "hash", "first_id", "copies", "text")
    owned = deal_buckets(spark, entries, bucket_bytes).groupBy("bucket").applyInPandas(resolve_bucket, f"entry long, keep_id {kind}, group_size long")
    out = index.select("id", "entry", "sha256").join(owned, "entry")
    return out.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))
