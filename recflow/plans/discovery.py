"""Recommendations beside the batch view: for users without a vector, and movies like a given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.config import TRAINING
from recflow.operators.foldin import fold_in
from recflow.operators.neighbours import approximate_top_k_similar
from recflow.operators.topk import top_k_similar
from recflow.plans.ingest import training_ratings
from recflow.plans.training import FACTORS_CTE, recommend
from recflow.sources.staging import materialize
from recflow.sources.tables import movie_factors, user_factors


def fold_in_recommendations(spark: SparkSession, data_dir: str, k: int = TRAINING.top_k,
                            reg_param: float = TRAINING.reg_param) -> DataFrame:
    """The k best movies for each user whom the stored model doesn't know, without training it again.

    Users who rated none of the model's movies get no rows.
    """
    movies = movie_factors(spark, data_dir)
    new = training_ratings(spark, data_dir).join(user_factors(spark, data_dir).select("user_id"), "user_id", "left_anti")
    return recommend(materialize(fold_in(new, movies, reg_param), "folded_in"), movies, k)


def similar_movies(spark: SparkSession, data_dir: str, k: int = TRAINING.top_k) -> DataFrame:
    """For each movie of the stored model the k others whose vectors point most nearly the same way."""
    return top_k_similar(movie_factors(spark, data_dir), k, "movie_id", "similar_movie_id") \
        .withColumnRenamed("score", "similarity")


def similar_movies_by_index(spark: SparkSession, data_dir: str, k: int = TRAINING.top_k) -> DataFrame:
    """The same list from an index, for catalogs too large to compare all movies; it may miss a few of them."""
    return approximate_top_k_similar(movie_factors(spark, data_dir), k, "movie_id", "similar_movie_id") \
        .withColumnRenamed("score", "similarity")


SIMILAR_MOVIES_SQL = f"""
WITH {FACTORS_CTE},
lengths AS (SELECT movie_id, features, list_sum([CAST(x AS DOUBLE) * x FOR x IN features]) AS size FROM mf),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, a.size * b.size AS sizes,
         list_sum([CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE) FOR x IN list_zip(a.features, b.features)]) AS dot
  FROM lengths a JOIN lengths b ON a.movie_id <> b.movie_id
),
rounded AS (
  SELECT movie_id, similar_movie_id,
         CASE WHEN sizes = 0 THEN 0e0 ELSE floor(dot / sqrt(sizes) * 1e6 + 5e-1) / 1e6 END AS similarity
  FROM pairs
),
ranked AS (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS INTEGER) AS rank,
         similar_movie_id, similarity
  FROM rounded
)
SELECT * FROM ranked WHERE rank <= 5"""
