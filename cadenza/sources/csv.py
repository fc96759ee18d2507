"""Comma-separated text inputs.

``read_csv_table`` reads a file with one header row into a fixed schema,
keeping quoted commas, doubled quotes, white space and Unicode.  A null is an
empty unquoted field and an empty string is ``""``.

``read_multiheader_csv`` reads a wide file whose column names span several
header rows (for example ``feature / statistics / number`` plus a row naming
the id column).  Header rows are taken from the start of the file; every
other row whose first field parses as an integer id is data, so header rows
never become data.  Names are the header levels joined with ``_``.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.records import parse_records, read_records

def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a one-header-row CSV file or folder, typed by ``schema``.

    One file may be read by many tasks.  In a folder, every file may have the
    header row or only the first one.
    """
    records = read_records(spark, path)
    tops = records.where("block = 0").groupBy("file").agg(F.min(F.struct("line", "record"))["record"].alias("top")).orderBy("file")
    header = tops.select("top").first()
    return parse_records(records.where(F.col("record") != header["top"]) if header else records, schema)


def read_keyed_csv(spark: SparkSession, path: str, columns: list[str], schema: T.StructType) -> DataFrame:
    """Rows of a CSV file whose first field is a whole number; all others are header rows.

    ``columns`` names the fields of the file; those in ``schema`` come back,
    cast to its types.  The first one must be among them.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = parse_records(read_records(spark, path), text).where(F.col(columns[0]).try_cast("bigint").isNotNull())
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write rows as CSV that :func:`read_csv_table` reads back unchanged."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _raw(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def header_names(spark: SparkSession, path: str, levels: int) -> list[str]:
    """Column names from the first ``levels`` rows, joined with ``_`` (empty parts skipped).

    In a folder, the header rows stand in the first file that has any rows.
    """
    raw, head = _raw(spark, path), []
    for file in sorted(raw.inputFiles()):
        # Both names are encoded, but may write the scheme with one or three slashes.
        head = raw.where(F.endswith(F.col("_metadata.file_path"), F.lit(urlsplit(file).path))).limit(levels).collect()
        if head:
            break
    width = len(head[0]) if head else 0
    names = []
    for i in range(width):
        parts = [r[i] for r in head if r[i] is not None and r[i] != ""]
        names.append("_".join(parts))
    return names


def read_numbers(spark: SparkSession, path: str, id_name: str) -> DataFrame:
    """A file of numbers under any header rows: the id, then columns ``c1``, ``c2`` ... as doubles.

    Rows whose first field is not a whole number are header rows.
    """
    raw = _raw(spark, path)
    key, *values = raw.columns
    rows = raw.where(F.col(key).try_cast("bigint").isNotNull())
    return rows.select(F.col(key).try_cast("bigint").alias(id_name), *(F.col(c).try_cast("double").alias(f"c{i}") for i, c in enumerate(values, 1)))


def read_multiheader_wide(
    spark: SparkSession, path: str, levels: int = 3, id_name: str = "track_id"
) -> DataFrame:
    """Wide table: the id as bigint and one double column per value column, named from the header."""
    names = header_names(spark, path, levels)
    raw = _raw(spark, path)
    cols = raw.columns
    data = raw.where(F.col(cols[0]).try_cast("bigint").isNotNull())
    return data.select(
        F.col(cols[0]).try_cast("bigint").alias(id_name),
        *[F.col(c).try_cast("double").alias(n) for c, n in zip(cols[1:], names[1:])],
    )


def read_multiheader_csv(spark: SparkSession, path: str, levels: int = 3, id_name: str = "track_id") -> DataFrame:
    """Long form of a wide multi-header file: (id, feature_name, value) per data line and column."""
    wide = read_multiheader_wide(spark, path, levels, id_name)
    values = [c for c in wide.columns if c != id_name]
    return wide.unpivot([id_name], values, "feature_name", "value")
