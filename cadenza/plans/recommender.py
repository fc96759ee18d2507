"""Rating jobs over a folder holding ``ratings`` and ``movies`` tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame,
except the whole-job runner :func:`run_recommender`, which also writes its
outputs.  All of them start from the *current* ratings: valid rows reduced
to one per (user, movie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators import catalog, evaluation, factors, holdout, prediction, ratings, similarity
from cadenza.operators.current_table import read_current, upsert_current
from cadenza.session import stored, work_dir
from cadenza.sources import csv
from cadenza.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.current_ratings(read_table(spark, tables_dir, "ratings"))


def _stored_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings computed once and stored, for jobs that read them several times."""
    return stored(spark, _current(spark, tables_dir), "current_ratings")


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


# ---------------------------------------------------------------- loading


def load_ratings(spark: SparkSession, ratings_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Validate raw ratings and write ``clean``, ``quarantine`` and ``counts`` tables.

    Clean rows keep all five columns, exact repeats once; invalid rows go to
    the quarantine with a reason code.  Returns the three tables read back.
    """
    raw = spark.read.schema(RATINGS_SCHEMA).parquet(ratings_path)
    ratings.validated_ratings(raw).write.mode("overwrite").parquet(f"{output_dir}/clean")
    ratings.invalid_ratings(raw).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    ratings.validation_counts(raw).write.mode("overwrite").parquet(f"{output_dir}/counts")
    return {name: spark.read.parquet(f"{output_dir}/{name}") for name in ("clean", "quarantine", "counts")}


def ratings_validate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating rows once each, written as a clean table beside a quarantine."""
    out = work_dir(spark, "ratings_validate_load")
    return load_ratings(spark, f"{tables_dir}/ratings.parquet", out)["clean"]


def ratings_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rating per (user, movie) after merging the ratings year by year of arrival."""
    raw = read_table(spark, tables_dir, "ratings")
    table_dir = work_dir(spark, "ratings_current")
    pieces = raw.withColumn("_year", F.year("received_at"))
    for (year,) in pieces.select("_year").distinct().orderBy("_year").collect():
        upsert_current(spark, table_dir, pieces.where(F.col("_year") == year).drop("_year"))
    return read_current(spark, table_dir)


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per movie and genre, written as the catalogue table."""
    out = work_dir(spark, "catalog")
    movies = spark.read.schema(MOVIES_SCHEMA).parquet(f"{tables_dir}/movies.parquet")
    catalog.catalog_rows(movies).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (movie_id, genre) rows."""
    return catalog.movie_genres(_movies(spark, tables_dir))


def ratings_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and largest lag per arrival-lag bucket."""
    return ratings.lateness_profile(read_table(spark, tables_dir, "ratings"))


def uncatalogued_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalogue."""
    return ratings.uncatalogued_ratings(read_table(spark, tables_dir, "ratings"), _movies(spark, tables_dir))


# ---------------------------------------------------------------- split


def holdout_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out 10% of current ratings."""
    return holdout.holdout(_current(spark, tables_dir)).select("user_id", "movie_id", "rating")


def training_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ratings that are not held out."""
    return holdout.training(_current(spark, tables_dir)).select("user_id", "movie_id", "rating")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both sides of the split."""
    return holdout.split_counts(_current(spark, tables_dir))


# ---------------------------------------------------------------- catalogue joins


def join_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings with each genre of their movie."""
    return catalog.join_catalog(_stored_current(spark, tables_dir), _movies(spark, tables_dir))


def item_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean current rating per catalogued movie."""
    return catalog.item_means(_current(spark, tables_dir), _movies(spark, tables_dir))


def center_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings of catalogued movies minus the movie mean."""
    return catalog.center_ratings(_stored_current(spark, tables_dir), _movies(spark, tables_dir))


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, movies, users and mean rating per genre."""
    return catalog.genre_rating_summary(_stored_current(spark, tables_dir), _movies(spark, tables_dir))


# ---------------------------------------------------------------- similarity


def co_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of movies rated by the same user, with both ratings."""
    return similarity.co_rating_pairs(_stored_current(spark, tables_dir))


def item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson similarity of every movie pair over all current ratings."""
    return similarity.item_similarity(_stored_current(spark, tables_dir))


def item_similarity_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson similarity with each user capped at 200 hash-chosen ratings."""
    capped = stored(spark, similarity.cap_ratings_per_user(_current(spark, tables_dir), 200), "capped_ratings")
    return similarity.item_similarity(capped)


def similarity_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten pairs of the similarity table in (movie_a, movie_b) order."""
    return similarity.similarity_preview(similarity.item_similarity(_stored_current(spark, tables_dir)))


def similar_items_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's ten most similar movies."""
    return similarity.similar_items_top_k(similarity.item_similarity(_stored_current(spark, tables_dir)), 10)


# ---------------------------------------------------------------- prediction


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    current = _stored_current(spark, tables_dir)
    return holdout.holdout(current), holdout.training(current)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings of the user of every held-out rating."""
    held, train = _split(spark, tables_dir)
    return prediction.user_history(held, train)


def item_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History movies positively similar (over training ratings) to each held-out movie."""
    held, train = _split(spark, tables_dir)
    sims = similarity.item_similarity(train)
    return prediction.item_neighbors(prediction.user_history(held, train), sims)


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for held-out ratings from training data only, with the actual rating."""
    held, train = _split(spark, tables_dir)
    sims = similarity.item_similarity(train)
    return prediction.predict(held.select("user_id", "movie_id", "rating"), train, sims)


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for held-out pairs with similarities fitted on all current ratings."""
    current = _stored_current(spark, tables_dir)
    sims = similarity.item_similarity(current)
    targets = holdout.holdout(current).select("user_id", "movie_id")
    return prediction.predict(targets, current, sims)


def percentage_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute percentage error of each held-out prediction."""
    return evaluation.with_pct_error(score_holdout(spark, tables_dir)).select("user_id", "movie_id", "pct_error")


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE over the holdout, overall and where neighbours existed."""
    return evaluation.holdout_rmse(score_holdout(spark, tables_dir))


def holdout_error_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error per genre of the target movie."""
    return evaluation.error_by_genre(score_holdout(spark, tables_dir), _movies(spark, tables_dir))


def _similar_history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Held-out and training ratings, similarities, and the history rows that have one."""
    held, train = _split(spark, tables_dir)
    sims = stored(spark, similarity.item_similarity(train), "similarity")
    return held, train, sims, prediction.similar_history(prediction.user_history(held, train), sims)


def holdout_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of held-out ratings with a positive neighbour, by user activity."""
    held, train, _, similar = _similar_history(spark, tables_dir)
    return evaluation.holdout_coverage(held, train, similar)


def holdout_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout errors of the similarity model next to those of plain means."""
    held, train = _split(spark, tables_dir)
    scored = prediction.predict(held.select("user_id", "movie_id", "rating"), train, similarity.item_similarity(train))
    return evaluation.holdout_baselines(scored, train)


def compare_min_support(spark: SparkSession, tables_dir: str, output_dir: str, minimums: tuple[int, ...] = (2, 5, 10, 20)) -> DataFrame:
    """Holdout error for several minimums of common raters.

    Writes the similarity table that each minimum leaves under
    ``output_dir/min_support=<m>``.
    """
    held, _, sims, similar = _similar_history(spark, tables_dir)
    for m in minimums:
        sims.where(F.col("support") >= m).write.mode("overwrite").parquet(f"{output_dir}/min_support={m}")
    return evaluation.support_effect(held, similar, sims, minimums)


def item_similarity_min_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs, covered targets and holdout error at 2, 5, 10 and 20 common raters."""
    return compare_min_support(spark, tables_dir, work_dir(spark, "item_similarity_min_support"))


def prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines for every held-out rating, appended as text under a fresh folder."""
    out = work_dir(spark, "prediction_report")
    evaluation.write_report(evaluation.report_lines(score_holdout(spark, tables_dir)), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def recommend_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best unrated movies per user.

    The similarity table is written once to the shared work folder and read
    back, so the large candidate join reads a stored table instead of
    recomputing the pair aggregation for each of its consumers.
    """
    out = work_dir(spark, "recommend_top_n")
    current = _current(spark, tables_dir)
    similarity.item_similarity(current).write.mode("overwrite").parquet(f"{out}/similarity")
    current.write.mode("overwrite").parquet(f"{out}/current")
    return prediction.recommend_top_n(
        spark.read.parquet(f"{out}/current"), spark.read.parquet(f"{out}/similarity"), 10
    )


# ---------------------------------------------------------------- whole job


def run_recommender(
    spark: SparkSession, movies_path: str, ratings_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Whole rating job over two Parquet tables; see :func:`fit_and_score`."""
    movies = spark.read.schema(MOVIES_SCHEMA).parquet(movies_path)
    return fit_and_score(spark, movies, spark.read.schema(RATINGS_SCHEMA).parquet(ratings_path), output_dir)


def run_text_recommender(spark: SparkSession, movies_path: str, ratings_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Whole rating job over two comma-separated files; see :func:`fit_and_score`.

    Movies have the fields movieId, title and genres; ratings userId, movieId,
    rating and timestamp in seconds since 1970 (UTC).  Titles may hold commas,
    quotes and line breaks.  Rows of one user and movie are ranked by their
    timestamp, then by the higher rating.
    """
    movies = csv.read_keyed_csv(spark, movies_path, ["movie_id", "title", "genres"], MOVIES_SCHEMA)
    fields = T.StructType([*RATINGS_SCHEMA.fields[:3], T.StructField("seconds", T.LongType())])
    rows = csv.read_keyed_csv(spark, ratings_path, fields.fieldNames(), fields)
    timed = rows.select("user_id", "movie_id", "rating", F.timestamp_seconds("seconds").alias("rated_at"), F.lit(None).cast("timestamp").alias("received_at"))
    timed, movies = stored(spark, timed, "text_ratings"), stored(spark, movies, "text_movies")
    return fit_and_score(spark, movies, timed, output_dir)


def fit_and_score(spark: SparkSession, movies: DataFrame, raw: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Hold out ratings, fit item similarities on the rest and predict the held-out ones.

    Quarantines invalid rating rows, holds out 10% of current ratings, fits
    similarities on the training ratings of catalogued movies, predicts every
    held-out rating and writes: ``predictions`` (table), ``report`` (text
    lines), ``split_counts`` and ``metrics`` (RMSE).  Returns those tables read
    back.
    """
    ratings.invalid_ratings(raw).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    current = ratings.current_ratings(raw)
    current.write.mode("overwrite").parquet(f"{output_dir}/current")
    current = spark.read.parquet(f"{output_dir}/current")
    holdout.split_counts(current).write.mode("overwrite").parquet(f"{output_dir}/split_counts")
    held, train = holdout.holdout(current), holdout.training(current)
    fit_rows = train.join(catalog.catalogued_movies(movies), "movie_id", "left_semi")
    sims = similarity.item_similarity(fit_rows)
    scored = evaluation.with_pct_error(prediction.predict(held.select("user_id", "movie_id", "rating"), train, sims))
    scored.write.mode("overwrite").parquet(f"{output_dir}/predictions")
    predictions = spark.read.parquet(f"{output_dir}/predictions")
    evaluation.write_report(evaluation.report_lines(predictions), f"{output_dir}/report")
    evaluation.holdout_rmse(predictions).write.mode("overwrite").parquet(f"{output_dir}/metrics")
    return {
        "predictions": predictions,
        "split_counts": spark.read.parquet(f"{output_dir}/split_counts"),
        "metrics": spark.read.parquet(f"{output_dir}/metrics"),
        "report": spark.read.text(f"{output_dir}/report"),
    }


def run_factor_recommender(spark: SparkSession, current: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Learn user and movie vectors from the training ratings and predict the held-out ones.

    Writes ``user_vectors``, ``movie_vectors``, ``predictions`` and ``metrics``
    (number of held-out ratings and root mean squared error) and returns them
    read back.
    """
    train = stored(spark, holdout.training(current).select("user_id", "movie_id", "rating"), "training")
    mean, users, movies = factors.fit_factors(spark, train)
    held = holdout.holdout(current).select("user_id", "movie_id", "rating")
    tables = {"user_vectors": users, "movie_vectors": movies, "predictions": factors.predict_from_factors(held, mean, users, movies)}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    miss = F.col("rating") - F.col("prediction")
    scored = spark.read.parquet(f"{output_dir}/predictions")
    scored.agg(F.count(F.lit(1)).alias("n_holdout"), F.sqrt(F.avg(miss * miss)).alias("rmse")).write.mode("overwrite").parquet(f"{output_dir}/metrics")
    return {name: spark.read.parquet(f"{output_dir}/{name}") for name in [*tables, "metrics"]}


def factor_recommender_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ratings predicted from learned user and movie vectors."""
    out = work_dir(spark, "factor_recommender_run")
    return run_factor_recommender(spark, _stored_current(spark, tables_dir), out)["predictions"]


def recommender_holdout_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rating job over a folder of tables; returns the prediction rows."""
    out = work_dir(spark, "recommender_holdout_run")
    result = run_recommender(spark, f"{tables_dir}/movies.parquet", f"{tables_dir}/ratings.parquet", out)
    return result["predictions"].select(
        "user_id", "movie_id", "rating", "prediction", "n_neighbors", "pct_error"
    )
