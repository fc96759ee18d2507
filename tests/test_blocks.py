"""All pairs of rows, compared block against block."""

import contextlib
import io

import numpy as np

from cadenza.operators import quality


def shuffles(df) -> int:
    """How often the plan of ``df`` deals rows out by a key."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().count("Exchange hashpartitioning")


def points(spark, n: int, seed: int = 3):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=4).tolist(), [int(i % 3)], int(i % 3)) for i in range(n)]
    return spark.createDataFrame(rows, "track_id long, features array<double>, labels array<int>, g int")


def test_scores_and_diameters_copy_no_points(spark):
    pts = points(spark, 90)
    # Only what was found for a cluster is dealt out, however many blocks meet.
    assert shuffles(quality.diameter(pts, "g", block_rows=7)) == 1
    one = {(r["track_id"], r["labeling"]): r["score"] for r in quality.silhouette_samples(pts, pts, block_rows=7).collect()}
    other = {(r["track_id"], r["labeling"]): r["score"] for r in quality.silhouette_samples(pts, pts).collect()}
    assert len(one) == 90
    assert all(np.isclose(one[k], other[k]) for k in other)
