"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.session import read_if_written


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (all of them when ``before`` is None)."""
    df = read_if_written(spark, path)
    if df is None:
        return spark.createDataFrame([], schema + ", batch_id bigint")
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(int(before)))
    return df


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``available_now`` it stops once the input is consumed.

    The streams hold no state of Spark's own, so the jobs of a micro-batch may size
    their shuffles by its rows, which Spark turns off for streams.
    """

    def adaptive(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        handle(batch, batch_id)

    writer = stream.writeStream.foreachBatch(adaptive).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
