"""Report lines match a direct Python rendering of the scored rows."""

import os
from decimal import ROUND_HALF_UP, Decimal

from cadenza.operators import evaluation
from cadenza.plans import recommender


def _fixed(x: float, places: int) -> str:
    return str(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_report_lines(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scored = evaluation.with_pct_error(recommender.score_holdout(spark, tables)).toPandas()
    expected = sorted(
        f"Predicted rating for user {r.user_id} and movie {r.movie_id}: {_fixed(r.prediction, 2)}"
        f" | real rating = {_fixed(r.rating, 1)} | percentage error = {_fixed(r.pct_error, 2)}"
        for r in scored.itertuples()
    )
    got = sorted(r.line for r in recommender.prediction_report(spark, tables).collect())
    assert got == expected
