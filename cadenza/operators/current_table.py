"""A table of current ratings kept up to date by repeated merges.

Each merge reads the latest version, combines it with the new rows, keeps
the highest-ranked row per (user, movie) and writes the next version folder;
a small ``_versions`` table records which versions are complete.  Because
the combine is a max over a fixed ranking, the result does not depend on how
rows are split into merges or in which order merges come, and re-applying a
merge changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.ratings import currency_rank
from cadenza.operators.ratings import current_ratings
from cadenza.session import read_if_written
from cadenza.sources.tables import RATINGS_SCHEMA

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "received_at"]


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    written = read_if_written(spark, f"{table_dir}/_versions")
    return [] if written is None else sorted(int(r.version) for r in written.select("version").collect())


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the latest complete version, or None for an empty table."""
    versions = _versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-ratings table as of its latest complete version."""
    v = latest_version(spark, table_dir)
    if v is None:
        return spark.createDataFrame([], RATINGS_SCHEMA)
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{table_dir}/v={v}")


def merge_current(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Highest-ranked row per (user, movie) over existing current rows and new raw rows."""
    fresh = current_ratings(rows, keep_times=True)
    both = existing.select(*CURRENT_COLUMNS).unionByName(fresh.select(*CURRENT_COLUMNS))
    return (
        both.groupBy("user_id", "movie_id")
        .agg(F.max(currency_rank()).alias("_best"))
        .select(
            "user_id",
            "movie_id",
            F.col("_best.rating").alias("rating"),
            F.col("_best.rated_at").alias("rated_at"),
            F.col("_best.received_at").alias("received_at"),
        )
    )


def upsert_current(spark: SparkSession, table_dir: str, rows: DataFrame, partitions: int | None = None) -> int:
    """Merge raw rating rows into the table; returns the new version number."""
    v = latest_version(spark, table_dir)
    merged = merge_current(read_current(spark, table_dir), rows)
    if partitions:
        merged = merged.repartition(partitions, "user_id")
    new_v = 0 if v is None else v + 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={new_v}")
    spark.createDataFrame([(new_v,)], T.StructType([T.StructField("version", T.LongType())])).write.mode(
        "append"
    ).parquet(f"{table_dir}/_versions")
    return new_v
