"""Parquet tables and their fixed schemas.

Jobs read their inputs with an explicit schema so that a bad file fails at
the scan instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

TRACKS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("set_subset", T.StringType()),
        T.StructField("set_split", T.StringType()),
        T.StructField("genre_top", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_title", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("language_code", T.StringType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("listens", T.LongType()),
        T.StructField("date_created", T.TimestampType()),
        T.StructField("information", T.StringType()),
    ]
)

# Audio descriptor families of the feature table, with their widths, in column order.
FEATURE_FAMILIES = [
    ("chroma_cens", 12),
    ("chroma_cqt", 12),
    ("chroma_stft", 12),
    ("mfcc", 20),
    ("rmse", 1),
    ("spectral_bandwidth", 1),
    ("spectral_centroid", 1),
    ("spectral_contrast", 7),
    ("spectral_rolloff", 1),
    ("tonnetz", 6),
    ("zcr", 1),
]

# Statistics recorded for every descriptor, in column order.
FEATURE_STATISTICS = ["kurtosis", "max", "mean", "median", "min", "skew", "std"]


def feature_names() -> list[str]:
    """The 518 value column names ``<feature>_<statistic>_<nn>`` in table order."""
    return [
        f"{family}_{stat}_{i:02d}"
        for family, width in FEATURE_FAMILIES
        for stat in FEATURE_STATISTICS
        for i in range(1, width + 1)
    ]


FEATURE_DIM = len(feature_names())

TRACK_FEATURES_SCHEMA = T.StructType(
    [T.StructField("track_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in feature_names()]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "tracks": TRACKS_SCHEMA,
    "track_features": TRACK_FEATURES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table, with its fixed schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
