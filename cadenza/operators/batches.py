"""Ordered batches of rows by id rank, computed without a global window.

The distinct ids are range-partitioned and sorted once; each partition's
row count (one number per partition) gives its starting rank, so the rank of
every id is its partition offset plus its position inside the partition.
The sorted ids are written out first, so the partition numbers that the
offsets refer to are fixed even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_ranks(spark: SparkSession, ids: DataFrame, id_col: str, scratch: str) -> DataFrame:
    """(id, rank) with rank 1, 2, ... in ascending id order over distinct ids."""
    sorted_ids = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(id_col).select(
        id_col, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    sorted_ids.write.mode("overwrite").parquet(scratch)
    stored = spark.read.parquet(scratch)
    counts = sorted(
        (int(r._pid), int(r.n)) for r in stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = {}, 0
    for pid, n in counts:
        offsets[pid] = total
        total += n
    offset = F.lit(0).cast("bigint")
    if offsets:
        offset = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]), F.col("_pid"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return stored.select(id_col, (offset + local + 1).cast("bigint").alias("rank"))


def assign_batches(spark: SparkSession, rows: DataFrame, scratch: str, batch_rows: int = 1000, id_col: str = "track_id") -> DataFrame:
    """(id, batch_id) with ``batch_id = floor((rank - 1) / batch_rows)``."""
    ranks = id_ranks(spark, rows, id_col, scratch)
    return ranks.select(id_col, F.floor((F.col("rank") - 1) / F.lit(batch_rows)).cast("bigint").alias("batch_id"))


def store_by_batch(rows: DataFrame, batches: DataFrame, path: str, id_col: str = "track_id") -> None:
    """Write ``rows`` partitioned by their batch so each batch is read by partition pruning."""
    rows.join(batches, id_col).repartition("batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(path)
