"""Data-quality reports on what the serving layer silently drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.plans.ingest import TRAINING_RATINGS_CTE, training_ratings
from recflow.sources.tables import read_table, user_factors


def unknown_movies(clean: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Rated movie ids with no catalog row, with rating and distinct-user counts."""
    rated = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                          F.countDistinct("user_id").alias("n_users"))
    return rated.join(catalog_ids, "movie_id", "left_anti")


def unknown_movie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = read_table(spark, data_dir, "movie_catalog") \
        .select(F.col("movie_id").try_cast("int").alias("movie_id")).filter(F.col("movie_id").isNotNull())
    return unknown_movies(training_ratings(spark, data_dir), ids)


def users_without_vectors(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Users with clean ratings but no factor vector, who get no recommendation at all."""
    active = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                          F.countDistinct("movie_id").alias("n_movies"),
                                          F.max("timestamp").alias("last_timestamp"))
    return active.join(users.select("user_id"), "user_id", "left_anti")


def users_without_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_without_vectors(training_ratings(spark, data_dir), user_factors(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

UNKNOWN_MOVIE_REPORT_SQL = f"""
WITH {TRAINING_RATINGS_CTE},
ids AS (SELECT DISTINCT TRY_CAST(movie_id AS INTEGER) AS movie_id FROM movie_catalog)
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM clean WHERE movie_id NOT IN (SELECT movie_id FROM ids WHERE movie_id IS NOT NULL)
GROUP BY movie_id"""

USERS_WITHOUT_RECOMMENDATIONS_SQL = f"""
WITH {TRAINING_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, max("timestamp") AS last_timestamp
FROM clean WHERE user_id NOT IN (
  SELECT TRY_CAST(user_id AS INTEGER) FROM user_factors WHERE TRY_CAST(user_id AS INTEGER) IS NOT NULL)
GROUP BY user_id"""
