"""Records of comma-separated text whose quoted fields may hold line breaks.

A line break ends a record only outside quotes, that is after an even number of
quotes.  Large files are read in blocks by many tasks, and no task knows how many
quotes stand before its block.  So the quotes are counted first, one number for
each block; their running sum tells which blocks start inside a quoted field.
Every task then cuts its own block into records.  Only pieces of records that
reach over a block's end are exchanged and put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# A piece that starts a record, and one that continues it.
_STARTS, _CONTINUES = 0, 1
_SCHEMA = "file string, block long, line long, piece int, record string"

# Quoted empty fields are read as this marker and turned back into empty
# strings, because the reader would otherwise equate them with the null value.
_EMPTY_MARK = "\u0001"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def _quoted_blocks(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks that start inside a quoted field: at most one for each task."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return {(r["file"], r["block"]) for r in counts.withColumn("before", before).where("before % 2 = 1").collect()}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block, line, record)`` for every record of a file or folder.

    ``file``, ``block`` and ``line`` order the records.  Empty lines between
    records are skipped; a carriage return before a record's end goes.
    """
    lines = _lines(spark, path)
    quoted = spark.sparkContext.broadcast(_quoted_blocks(lines))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, inside, base, piece, first = None, 0, 0, [], None
        rows: list[tuple] = []

        def flush(kind: int | None) -> None:
            nonlocal first
            if piece:
                # A piece without a first line goes on from the block before.
                rows.append((*key, first or 0, _CONTINUES if first is None else kind, "\n".join(piece)))
            piece.clear()
            first = None

        for batch in batches:
            files, blocks = batch.column(1), batch.column(2)
            places = list(zip(files.to_pylist(), blocks.to_pylist(), strict=True))
            edges = [i for i in range(len(places)) if not i or places[i] != places[i - 1]] + [len(places)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if places[a] != key:
                    flush(_STARTS)
                    key, base = places[a], 0
                    inside = int(key in quoted.value)
                text = batch.column(0).slice(a, b - a)
                after = (inside + np.cumsum(pc.count_substring(text, '"').to_numpy(zero_copy_only=False))) % 2
                before = np.concatenate([[inside], after[:-1]])
                whole = (before == 0) & (after == 0)
                for i in np.flatnonzero(~whole).tolist():
                    if not before[i]:
                        first = base + i
                    piece.append(text[i].as_py())
                    if not after[i]:
                        flush(None)
                n = int(whole.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key[0]] * n, pa.string()), pa.array([key[1]] * n, pa.int64()), pa.array(base + np.flatnonzero(whole)), pa.nulls(n, pa.int32()), text.filter(pa.array(whole))],
                    ["file", "block", "line", "piece", "record"],
                )
                inside, base = int(after[-1]), base + b - a
        flush(_STARTS)
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["file", "block", "line", "piece", "record"])

    cuts = lines.mapInArrow(cut, _SCHEMA)
    order = Window.partitionBy("file").orderBy("block", "line")
    pieces = cuts.where("piece is not null").withColumn("record_no", F.sum(F.when(F.col("piece") == _STARTS, 1).otherwise(0)).over(order))
    joined = pieces.groupBy("file", "record_no").agg(F.array_sort(F.collect_list(F.struct("block", "line", "record"))).alias("p"))
    joined = joined.select("file", F.col("p")[0]["block"].alias("block"), F.col("p")[0]["line"].alias("line"), F.array_join(F.col("p.record"), "\n").alias("record"))
    records = cuts.where("piece is null").select("file", "block", "line", "record").union(joined)
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The fields of each record, typed by ``schema``.

    A null is an empty unquoted field and an empty string is ``""``.  Quoted
    commas, doubled quotes, white space and line breaks stay.  A record that
    does not fit the schema is an error.
    """
    options = {"quote": '"', "escape": '"', "emptyValue": _EMPTY_MARK, "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    fields = records.select(F.from_csv("record", kinds, options).alias("fields"))
    columns = []
    for f in schema.fields:
        value = F.col("fields")[f.name]
        columns.append((F.when(value == _EMPTY_MARK, F.lit("")).otherwise(value) if isinstance(f.dataType, T.StringType) else value).alias(f.name))
    return fields.select(*columns)
