"""Linear discriminant classifier for labelled vectors.

Each label has a mean; all share one covariance, drawn towards a multiple of the
identity so that it can be inverted with fewer rows than positions.  Spark sums
the means and the covariance; the driver holds one matrix and a mean per label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.vectors import stack_vectors

SHRINKAGE = 0.3
# Standardized values beyond this many deviations count as that many.
CLIP = 5.0


@dataclass(frozen=True)
class Discriminant:
    labels: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, features: str) -> Column:
        """The likeliest label of each vector; ties to the first label."""
        labels, weights, offsets = np.array(self.labels, object), self.weights, self.offsets

        @F.pandas_udf("string")
        def label(vectors: pd.Series) -> pd.Series:
            x = np.clip(stack_vectors(vectors, weights.shape[0]), -CLIP, CLIP)
            return pd.Series(labels[(x @ weights + offsets).argmax(axis=1)] if len(x) else [], dtype=object)

        return label(F.col(features))


def fit_discriminant(rows: DataFrame, label: str, features: str, dim: int) -> Discriminant | None:
    """Fit on standardized vectors; None without rows."""
    clipped = rows.select(F.col(label).alias("label"), F.transform(features, lambda v: F.greatest(F.lit(-CLIP), F.least(F.lit(CLIP), v))).alias("x"))
    means = clipped.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *(F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(dim))).orderBy("label").collect()
    if not means:
        return None
    labels = [r["label"] for r in means]
    counts, centres = np.array([r["n"] for r in means], float), np.array([r[2:] for r in means], float)
    place = {name: i for i, name in enumerate(labels)}

    def scatter(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dim, dim))
        for part in parts:
            if len(part):
                gaps = stack_vectors(part["x"]) - centres[part["label"].map(place).to_numpy()]
                total += gaps.T @ gaps
        yield pd.DataFrame({"line": np.arange(dim, dtype=np.int32), "values": list(total)})

    lines = clipped.mapInPandas(scatter, "line int, values array<double>").select("line", F.posexplode("values").alias("at", "value"))
    sums = lines.groupBy("line", "at").agg(F.sum("value").alias("value")).toPandas()
    shared = np.zeros((dim, dim))
    shared[sums["line"], sums["at"]] = sums["value"] / counts.sum()
    level = np.trace(shared) / dim or 1.0
    weights = np.linalg.solve((1 - SHRINKAGE) * shared + SHRINKAGE * level * np.eye(dim), centres.T)
    offsets = np.log(counts / counts.sum()) - (centres.T * weights).sum(axis=0) / 2
    return Discriminant(labels, weights, offsets)
