"""Micro-batches size their shuffles by their rows."""

from cadenza.streaming.common import run_stream


def test_jobs_of_a_micro_batch_are_adaptive(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/in")
    plans = []

    def handle(batch, batch_id):
        counts = batch.groupBy("id").count()
        assert counts.count() == 10
        plans.append(counts._jdf.queryExecution().executedPlan().toString())

    run_stream(spark.readStream.schema("id long").parquet(f"{tmp_path}/in"), handle, f"{tmp_path}/checkpoint").awaitTermination()
    assert plans and all("AdaptiveSparkPlan" in p for p in plans)
