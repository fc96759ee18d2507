"""The points with the smallest ids."""

import contextlib
import io

from cadenza.operators import centroids


def test_only_ids_are_sorted(spark):
    rows = [(i, [float(i), 1.0]) for i in range(40)]
    points = spark.createDataFrame(rows, "track_id long, features array<double>").repartition(5)
    first = centroids.first_batch(points, 7)
    assert sorted(r["track_id"] for r in first.collect()) == list(range(7))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        first.explain()
    ordered = [line for line in text.getvalue().splitlines() if "TakeOrderedAndProject" in line]
    assert ordered and all("features" not in line for line in ordered)
