"""Jobs over several clusterings read the wide table once, and centroids travel to the points."""

import pytest

from cadenza.operators import features, quality
from cadenza.plans import clustering


@pytest.mark.parametrize("job", [clustering.clustering_comparison, clustering.summary_cluster_quality])
def test_clean_vectors_are_made_once(spark, data_root, monkeypatch, job):
    made = []
    clean = features.clean_vectors
    monkeypatch.setattr(features, "clean_vectors", lambda *args: made.append(args) or clean(*args))
    assert job(spark, f"{data_root}/sf0.001").count() > 0
    assert len(made) == 1


def test_vectors_are_not_dealt_by_cluster(spark):
    points = spark.createDataFrame([(0, [0.0, 0.0]), (0, [2.0, 0.0]), (1, [5.0, 5.0])], "cluster int, features array<double>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.radius(points, "cluster", 2)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert {(r["cluster"], r["n"], r["radius"]) for r in found.collect()} == {(0, 2, 1.0), (1, 1, 0.0)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
