"""Batch-layer jobs: sample, split, fit, evaluate, recommend, scale and publish."""

from __future__ import annotations

import logging
import math
import uuid

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.config import TRAINING
from recflow.functions.scores import min_max_scale, round_half_up
from recflow.operators.sampling import bernoulli_sample, number_copies, order_key
from recflow.operators.selection import PART_ROWS, flag_first_k
from recflow.operators.topk import top_k_by_dot
from recflow.plans.ingest import TRAINING_RATINGS_CTE, training_ratings
from recflow.plans.layout import Layout, fresh_layout
from recflow.schemas import EVENT_COLUMNS
from recflow.session import ensure_checkpoint_dir
from recflow.sources import snapshots
from recflow.sources.staging import materialize, materialize_result, temporary_tables
from recflow.sources.tables import movie_factors, user_factors

log = logging.getLogger("recflow.training")

# A task of the model fit reads all ratings of its block.
BLOCK_RATINGS = 16_000_000
# A task of the holdout split sorts about so many ratings, in some 200 MB.
SORTED_RATINGS = 1_000_000
# Users with more ratings than this are spread over several tasks.
BUSY_USER_RATINGS = 1 << 17
RMSE_SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("rmse", T.DoubleType())])


class NothingScored(RuntimeError):
    """Raised when an evaluation has no row to score; nothing is published."""


# ---------------------------------------------------------------- sampling and split

def sample_ratings(clean: DataFrame, fraction: float = TRAINING.sample_fraction,
                   seed: int = TRAINING.sample_seed) -> DataFrame:
    """Keep each rating independently with probability ``fraction``, reproducibly for the seed."""
    return bernoulli_sample(clean.select(*EVENT_COLUMNS), fraction, seed)


def ratings_sample(spark: SparkSession, data_dir: str, fraction: float = TRAINING.sample_fraction,
                   seed: int = TRAINING.sample_seed) -> DataFrame:
    """The training sample of the clean history."""
    return sample_ratings(training_ratings(spark, data_dir), fraction, seed)


def train_quota(clean: DataFrame, ratio: float = TRAINING.split_ratio) -> DataFrame:
    """``user_id, total, train_limit``: one training row for a single rating, else floor(total * ratio)."""
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return counts.withColumn("train_limit", train_limit(F.col("total"), ratio))


def train_limit(total: Column, ratio: float) -> Column:
    return F.when(total == 1, F.lit(1).cast("long")).otherwise(F.floor(total * F.lit(float(ratio))).cast("long"))


def user_train_quota(spark: SparkSession, data_dir: str, ratio: float = TRAINING.split_ratio) -> DataFrame:
    return train_quota(training_ratings(spark, data_dir), ratio)


def split_holdout(clean: DataFrame, ratio: float = TRAINING.split_ratio,
                  seed: int = TRAINING.split_seed, part_rows: int = BUSY_USER_RATINGS,
                  task_rows: int = SORTED_RATINGS) -> DataFrame:
    """Tag each rating 'train' or 'test'; per user exactly ``train_limit`` rows train.

    Which rows train is a uniformly random choice fixed by the seed and
    the row contents (copies numbered apart), so it does not depend on
    row order or partitioning.  A user's ratings are shuffled once, to one
    task, which numbers and ranks them.  Users with over ``part_rows`` ratings are
    spread over several tasks.  More ratings make more tasks, of about
    ``task_rows`` each, so that they are sorted in memory.
    """
    cols = list(EVENT_COLUMNS)
    rows = clean.select(*cols)
    counts = materialize(rows.groupBy("user_id").count(), "user_counts")
    tasks = max(clean.sparkSession.sparkContext.defaultParallelism,
                math.ceil((counts.agg(F.sum("count")).first()[0] or 0) / task_rows))
    busy = counts.filter(F.col("count") > part_rows).select("user_id")
    if busy.isEmpty():
        return _split_users(rows, ratio, seed, tasks)
    # At most one user for each ``part_rows`` of all ratings.
    busy = F.broadcast(busy)
    return _split_users(rows.join(busy, "user_id", "left_anti"), ratio, seed, tasks) \
        .unionByName(_split_busy_users(rows.join(busy, "user_id", "left_semi").select(*cols), ratio, seed, min(part_rows, PART_ROWS)))


def _tagged(rows: DataFrame, trains: Column) -> DataFrame:
    return rows.select(*EVENT_COLUMNS, F.when(trains, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def _split_users(rows: DataFrame, ratio: float, seed: int, tasks: int) -> DataFrame:
    cols = list(EVENT_COLUMNS)
    mine = Window.partitionBy("user_id")
    numbered = rows.repartition(tasks, "user_id") \
        .withColumn("copy", F.row_number().over(Window.partitionBy(*cols).orderBy("timestamp")).cast("long") - 1)
    rank = F.row_number().over(mine.orderBy(order_key(seed, cols), "movie_id", "rating", "timestamp", "copy"))
    ranked = numbered.select(*cols, rank.alias("rank")).withColumn("total", F.count(F.lit(1)).over(mine))
    return _tagged(ranked, F.col("user_id").isNotNull() & (F.col("rank") <= train_limit(F.col("total"), ratio)))


def _split_busy_users(rows: DataFrame, ratio: float, seed: int, part_rows: int) -> DataFrame:
    cols = list(EVENT_COLUMNS)
    # The numbered rows feed several branches (bucket counts, quotas, the
    # marked rows); writing them once means the source is read and decoded
    # once, whatever the branches' pushed-down filters.
    numbered = materialize(number_copies(rows, cols), "numbered")
    flagged = flag_first_k(numbered, "user_id", order_key(seed, cols), ["movie_id", "rating", "timestamp", "copy"],
                           train_quota(numbered.select(*cols), ratio), "train_limit", "_train", part_rows)
    return _tagged(flagged, F.col("_train"))


def holdout_split(spark: SparkSession, data_dir: str, ratio: float = TRAINING.split_ratio,
                  seed: int = TRAINING.split_seed) -> DataFrame:
    return split_holdout(training_ratings(spark, data_dir), ratio, seed)


def stored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`holdout_split` as a staged table.  The ratings are staged first, as the split reads them more than once."""
    return materialize_result(lambda: split_holdout(materialize(training_ratings(spark, data_dir), "clean")), "split")


# ---------------------------------------------------------------- model

def als_blocks(train: DataFrame, block_ratings: int = BLOCK_RATINGS) -> int:
    """As many blocks as the cluster runs tasks at once, at least ten, and more if they held over ``block_ratings`` each."""
    return max(10, train.sparkSession.sparkContext.defaultParallelism, math.ceil(train.count() / block_ratings))


def fit_als(train: DataFrame, rank: int = TRAINING.rank, max_iter: int = TRAINING.max_iter,
            reg_param: float = TRAINING.reg_param, nonnegative: bool = TRAINING.nonnegative,
            seed: int = TRAINING.als_seed, blocks: int | None = None) -> ALSModel:
    """Explicit-feedback ALS on ``user_id, movie_id, rating``.

    ``blocks`` is how many tasks share the users and the movies; by default see
    :func:`als_blocks`.
    """
    ensure_checkpoint_dir(train.sparkSession)
    blocks = blocks or als_blocks(train)
    als = ALS(userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=rank,
              maxIter=max_iter, regParam=reg_param, nonnegative=nonnegative,
              implicitPrefs=False, coldStartStrategy="drop", seed=seed,
              numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(train.select("user_id", "movie_id", "rating"))


def save_model(model: ALSModel, layout: Layout) -> ALSModel:
    """Save a model in a new folder and load it back, so that it no longer depends on the rows that it was fitted on."""
    path = f"{layout.models}/als-{uuid.uuid4().hex}"
    model.write().save(path)
    return ALSModel.load(path)


def model_factors(model: ALSModel) -> DataFrame:
    """``kind, id, features`` for every user and movie of a fitted model."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("int").alias("id"),
                                     F.col("features").cast("array<float>").alias("features"))
    movies = model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("int").alias("id"),
                                      F.col("features").cast("array<float>").alias("features"))
    return users.unionByName(movies)


def train_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train").drop("split")


def test_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test").drop("split")


def als_fit(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Fit ALS on the training rows of the holdout split; the model is saved for the caller."""
    layout = layout or fresh_layout(spark, "model")
    with temporary_tables():
        split = stored_split(spark, data_dir)
        return model_factors(save_model(fit_als(train_rows(split)), layout))


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Model scores for rows whose user and movie the model knows; others are dropped."""
    scored = model.transform(rows.select("user_id", "movie_id", "rating"))
    return scored.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction")) \
        .select("user_id", "movie_id", "rating", F.col("prediction").cast("float").alias("prediction"))


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the held-out rows by the model fitted on the matching training rows."""
    def fit_and_predict() -> DataFrame:
        split = stored_split(spark, data_dir)
        return predict(fit_als(train_rows(split)), test_rows(split))

    return materialize_result(fit_and_predict, "predictions")


def evaluate_rmse(predictions: DataFrame, what: str = "holdout") -> DataFrame:
    """One row ``n, rmse``; raises :class:`NothingScored` when there is no row."""
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    row = predictions.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")).first()
    if row is None or row.n == 0:
        raise NothingScored(f"{what}: no row could be scored; nothing is published")
    log.info("%s: rmse %.6f over %d rows", what, row.rmse, row.n)
    return predictions.sparkSession.createDataFrame([(int(row.n), float(row.rmse))], RMSE_SCHEMA)


def coverage(clean: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row ``n_ratings, n_covered, coverage``: ratings whose user and movie both have a vector."""
    known = clean.join(users.select("user_id").distinct().withColumn("u", F.lit(1)), "user_id", "left") \
        .join(movies.select("movie_id").distinct().withColumn("m", F.lit(1)), "movie_id", "left")
    return known.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_if(F.col("u").isNotNull() & F.col("m").isNotNull()).alias("n_covered")) \
        .withColumn("coverage", F.when(F.col("n_ratings") > 0, F.col("n_covered") / F.col("n_ratings")))


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the fitted model; fails when no test row can be scored."""
    with temporary_tables():
        return evaluate_rmse(als_holdout_predictions(spark, data_dir), "holdout")


# ---------------------------------------------------------------- stored factor model

def dot(u, m):
    """Exact dot product of two float vectors, summed in double."""
    products = F.zip_with(u, m, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def score_with_factors(clean: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with the dot product of its user's and movie's vectors; cold rows drop out."""
    u = users.select("user_id", F.col("features").alias("uf"))
    m = movies.select("movie_id", F.col("features").alias("mf"))
    joined = clean.select("user_id", "movie_id", "rating").join(u, "user_id").join(m, "movie_id")
    return joined.select("user_id", "movie_id", "rating", dot(F.col("uf"), F.col("mf")).alias("prediction"))


def factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_factors(training_ratings(spark, data_dir), user_factors(spark, data_dir),
                              movie_factors(spark, data_dir))


def factor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit of the stored factor model to the clean history; fails when nothing is scored."""
    return evaluate_rmse(factor_predictions(spark, data_dir), "stored factors")


def recommend(users: DataFrame, movies: DataFrame, k: int = TRAINING.top_k) -> DataFrame:
    """``user_id, rank, movie_id, score``: the k best movies of every user, ties by movie id."""
    return top_k_by_dot(users, movies, k, "user_id", "movie_id")


def recommend_from_factors(spark: SparkSession, data_dir: str, k: int = TRAINING.top_k) -> DataFrame:
    return recommend(user_factors(spark, data_dir), movie_factors(spark, data_dir), k)


def scale_recommendations(recs: DataFrame) -> DataFrame:
    """Scale scores to 0-10 over all users and round to 3 places: the long-form batch view.

    The two bounds are one aggregate row brought to the driver and used as
    literals; the recommendations are checkpointed first so they are
    computed once.
    """
    recs = materialize(recs, "recommendations")
    bounds = recs.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    lo = F.lit(bounds.lo if bounds.lo is not None else 0.0).cast("double")
    hi = F.lit(bounds.hi if bounds.hi is not None else 0.0).cast("double")
    return recs.select(
        "user_id", "rank", "movie_id",
        round_half_up(min_max_scale(F.col("score"), lo, hi), 3).alias("rating"),
        round_half_up(F.col("score"), 3).alias("ori_rating"))


def scaled_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scale_recommendations(recommend_from_factors(spark, data_dir))


def nest_batch_view(long_view: DataFrame) -> DataFrame:
    """One record per user with the ranked list of (movie_id, rating, ori_rating)."""
    entry = F.struct("rank", "movie_id", "rating", "ori_rating")
    nested = long_view.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("recs"))
    return nested.select("user_id", F.transform("recs", lambda r: F.struct(
        r["movie_id"].alias("movie_id"), r["rating"].alias("rating"),
        r["ori_rating"].alias("ori_rating"))).alias("recommendations"))


def flatten_batch_view(nested: DataFrame) -> DataFrame:
    """The long form back from the published records; rank is the list position."""
    return nested.select("user_id", F.posexplode("recommendations").alias("pos", "rec")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.movie_id").alias("movie_id"),
        F.col("rec.rating").alias("rating"), F.col("rec.ori_rating").alias("ori_rating"))


def publish_batch_view(long_view: DataFrame, root: str) -> str:
    return snapshots.publish(nest_batch_view(long_view), root)


def batch_view_publish(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Publish the batch view twice (a refresh) and read the newest complete snapshot."""
    layout = layout or fresh_layout(spark, "batch")
    with temporary_tables():
        view = materialize_result(lambda: scaled_recommendations(spark, data_dir), "batch_view")
        publish_batch_view(view, layout.batch_view)
        publish_batch_view(view, layout.batch_view)
    return snapshots.read_latest(spark, layout.batch_view)


def build_batch_view(clean: DataFrame, layout: Layout, fraction: float = TRAINING.sample_fraction,
                     sample_seed: int = TRAINING.sample_seed, split_seed: int = TRAINING.split_seed,
                     k: int = TRAINING.top_k) -> tuple[DataFrame, ALSModel]:
    """The whole batch layer; returns the published long-form view and the model.

    Raises :class:`NothingScored` before publishing when no test row can be
    scored, so the previous view stays the current one.
    """
    with temporary_tables():
        sample = materialize(sample_ratings(clean, fraction, sample_seed), "sample")
        split = materialize_result(lambda: split_holdout(sample, seed=split_seed), "split")
        counts = split.groupBy("split").count().collect()
        sizes = {r["split"]: r["count"] for r in counts}
        log.info("sample: %d rows, test: %d rows", sum(sizes.values()), sizes.get("test", 0))
        model = save_model(fit_als(train_rows(split)), layout)
        error = evaluate_rmse(predict(model, test_rows(split)), "holdout").first()
        users = model.userFactors.select(F.col("id").alias("user_id"), "features")
        movies = model.itemFactors.select(F.col("id").alias("movie_id"), "features")
        coverage(clean, users, movies) \
            .select(F.current_timestamp().alias("trained_at"), F.lit(error.n).alias("n"), F.lit(error.rmse).alias("rmse"), "*") \
            .write.mode("append").parquet(layout.training_runs)
        view = scale_recommendations(recommend(users, movies, k))
        publish_batch_view(view, layout.batch_view)
    return flatten_batch_view(snapshots.read_latest(clean.sparkSession, layout.batch_view)), model


def als_batch_view(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Sample, split, fit, evaluate, recommend five per user, scale and publish."""
    layout = layout or fresh_layout(spark, "batch")
    view, _ = build_batch_view(training_ratings(spark, data_dir), layout)
    return view


# ---------------------------------------------------------------- reference SQL
# DuckDB statements for the jobs with an exact answer.  Factor values are
# multiples of 1/64, so dot products are exact in any summation order.

USER_TRAIN_QUOTA_SQL = f"""
WITH {TRAINING_RATINGS_CTE}
SELECT user_id, count(*) AS total,
       CASE WHEN count(*) = 1 THEN 1 ELSE CAST(floor(count(*) * 8e-1) AS BIGINT) END AS train_limit
FROM clean GROUP BY user_id"""

FACTORS_CTE = """
uf AS (SELECT TRY_CAST(user_id AS INTEGER) AS user_id, features FROM user_factors),
mf AS (SELECT TRY_CAST(movie_id AS INTEGER) AS movie_id, features FROM movie_factors)"""

FACTOR_PREDICTIONS_CTE = f"""
{TRAINING_RATINGS_CTE},
{FACTORS_CTE},
predictions AS (
  SELECT c.user_id, c.movie_id, c.rating,
         list_sum([CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE) FOR x IN list_zip(uf.features, mf.features)])
           AS prediction
  FROM clean c JOIN uf ON c.user_id = uf.user_id JOIN mf ON c.movie_id = mf.movie_id
)"""

FACTOR_PREDICTIONS_SQL = f"WITH {FACTOR_PREDICTIONS_CTE} SELECT * FROM predictions"

FACTOR_RMSE_SQL = f"""
WITH {FACTOR_PREDICTIONS_CTE}
SELECT count(*) AS n,
       sqrt(avg((prediction - CAST(rating AS DOUBLE)) * (prediction - CAST(rating AS DOUBLE)))) AS rmse
FROM predictions"""

RECOMMENDATIONS_CTE = f"""
{FACTORS_CTE},
scored AS (
  SELECT uf.user_id, mf.movie_id,
         list_sum([CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE) FOR x IN list_zip(uf.features, mf.features)])
           AS score
  FROM uf, mf
),
ranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER)
           AS rank, movie_id, score
  FROM scored
),
recs AS (SELECT * FROM ranked WHERE rank <= 5),
bounds AS (SELECT min(score) AS lo, max(score) AS hi FROM recs),
batch AS (
  SELECT user_id, rank, movie_id,
         floor(CASE WHEN hi = lo THEN 1e1 ELSE (score - lo) / (hi - lo) * 1e1 END * 1e3 + 5e-1) / 1e3 AS rating,
         floor(score * 1e3 + 5e-1) / 1e3 AS ori_rating
  FROM recs, bounds
)"""

RECOMMEND_FROM_FACTORS_SQL = f"WITH {RECOMMENDATIONS_CTE} SELECT * FROM recs"
SCALED_RECOMMENDATIONS_SQL = f"WITH {RECOMMENDATIONS_CTE} SELECT * FROM batch"
BATCH_VIEW_PUBLISH_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT user_id, list({{'movie_id': movie_id, 'rating': rating, 'ori_rating': ori_rating}} ORDER BY rank)
         AS recommendations
FROM batch GROUP BY user_id"""
