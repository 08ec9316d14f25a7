"""Reports on how ratings and recommendations change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.config import DEFAULT_AS_OF_MS, SCORING
from recflow.functions.scores import round_half_up
from recflow.functions.time import to_epoch_ms, utc_date
from recflow.operators.ranking import rank_within
from recflow.plans.ingest import CATALOG_CTE, TRAINING_RATINGS_CTE, catalog_frame, training_ratings
from recflow.plans.layout import fresh_layout
from recflow.plans.training import flatten_batch_view
from recflow.sources import snapshots
from recflow.sources.history import cast_events, clean_ratings
from recflow.sources.messages import archive_rows
from recflow.sources.tables import read_table
from recflow.streaming.upserts import UpsertStore

WEEK = 7
MIN_WEEKLY_RATINGS = 10
PERIODS = (1, 7, 30)
# Sketch sizes.  Standard error of the number of users: 0.8 %; rank error of ratings: below 0.4 %.
USER_SKETCH_BITS, RATING_SKETCH_SIZE = 14, 1000
SUMMARY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("users", T.BinaryType()),
    T.StructField("ratings", T.BinaryType()),
])


# ---------------------------------------------------------------- batch views

def compare_views(previous: DataFrame, current: DataFrame) -> DataFrame:
    """``user_id, movie_id, change, previous_rank, current_rank`` where two batch views differ.

    Both have ``user_id, movie_id, rank``.  ``change`` is added, dropped or moved; equal ranks give no row.
    """
    old, new = (view.select("user_id", "movie_id", F.col("rank").alias(name))
                for view, name in ((previous, "previous_rank"), (current, "current_rank")))
    change = F.when(F.col("previous_rank").isNull(), "added").when(F.col("current_rank").isNull(), "dropped").otherwise("moved")
    return old.join(new, ["user_id", "movie_id"], "full").filter(~F.col("previous_rank").eqNullSafe(F.col("current_rank"))) \
        .select("user_id", "movie_id", change.alias("change"), "previous_rank", "current_rank")


def published_view_changes(spark: SparkSession, view_dir: str) -> DataFrame:
    """What the newest batch view published under ``view_dir`` changed against the one before."""
    return compare_views(*(flatten_batch_view(view) for view in snapshots.read_last_two(spark, view_dir)))


# ---------------------------------------------------------------- rising movies

def rising(ratings: DataFrame, catalog: DataFrame, before_ms: int, top_n: int = SCORING.top_n,
           min_ratings: int = MIN_WEEKLY_RATINGS) -> DataFrame:
    """Each day's ``top_n`` movies by the gain of their mean rating over 7 days against the 7 days before.

    Weeks are calendar days, so days without ratings aren't skipped, and a movie can
    be listed on a day without one.  Every movie and day is summed once and then counts
    for the 14 days whose weeks hold it.
    """
    days = ratings.filter(F.col("timestamp") < before_ms).withColumn("day", utc_date(F.col("timestamp"))) \
        .filter(F.col("day").isNotNull()).groupBy("movie_id", "day") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    spread = days.select("movie_id", "day", "n", "total", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("ahead"))
    current = F.col("ahead") < WEEK
    weeks = spread.withColumn("day", F.date_add("day", F.col("ahead"))).filter(F.col("day") < F.to_date(F.timestamp_millis(F.lit(before_ms)))) \
        .groupBy("movie_id", "day").agg(*[F.sum(F.when(when, F.col(name))).alias(f"{name}_{week}") for name in ("n", "total")
                                          for week, when in (("now", current), ("before", ~current))])
    gains = weeks.filter((F.col("n_now") >= min_ratings) & (F.col("n_before") >= min_ratings)) \
        .withColumn("mean_rating", F.col("total_now") / F.col("n_now")).withColumn("previous_mean", F.col("total_before") / F.col("n_before")) \
        .withColumn("rise", round_half_up(F.col("mean_rating") - F.col("previous_mean"), 6)).filter(F.col("rise") > 0) \
        .join(catalog.select("movie_id", "title"), "movie_id")
    return rank_within(gains, ["day"], [F.col("rise").desc(), F.col("movie_id")]).filter(F.col("rank") <= top_n) \
        .select("day", "rank", "movie_id", "title", "mean_rating", "previous_mean", "rise")


def rising_movies(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF_MS) -> DataFrame:
    """The movies whose ratings rose fastest, for each day before ``as_of`` (a midnight)."""
    return rising(training_ratings(spark, data_dir), catalog_frame(spark, data_dir), to_epoch_ms(as_of))


# ---------------------------------------------------------------- genres and months

def count_by_genre_and_month(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``genre, month, n_ratings, mean_rating``, with a null genre or month for totals over all of them.

    A rating counts once for each genre of its movie, but only once in totals over
    genres.  Ratings without a genre or a time count in the totals only.
    """
    monthly = ratings.groupBy("movie_id", F.trunc(utc_date(F.col("timestamp")), "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    labels = F.transform("genres", lambda genre: F.regexp_replace(genre, r"(?U)^\s+|\s+$", ""))
    genres = catalog.select("movie_id", F.array_distinct(F.filter(labels, lambda genre: genre != "")).alias("genres"))
    # The null label stands for all genres.
    every = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("genres", F.array().cast("array<string>")))
    rows = monthly.join(genres, "movie_id", "left").select(F.explode(every).alias("genre"), "month", "n", "total")
    counts = rows.groupingSets([["genre", "month"], ["genre"]], "genre", "month").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"), F.grouping("month").alias("all_months"))
    return counts.filter((F.col("all_months") == 1) | F.col("month").isNotNull()).drop("all_months")


def ratings_by_genre_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of ratings by genre, by month, by both and over everything, for the monthly review."""
    return count_by_genre_and_month(training_ratings(spark, data_dir), catalog_frame(spark, data_dir))


# ---------------------------------------------------------------- daily summaries

def summary_store(root: str) -> UpsertStore:
    """The store of daily summaries, one row per UTC day."""
    return UpsertStore(root, ["day"], SUMMARY_SCHEMA)


def summarize_days(ratings: DataFrame) -> DataFrame:
    """One small row per UTC day: the number of ratings, and sketches of who rated and of the ratings."""
    return ratings.withColumn("day", utc_date(F.col("timestamp"))).filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.hll_sketch_agg("user_id", F.lit(USER_SKETCH_BITS)).alias("users"),
        F.kll_sketch_agg_float("rating", RATING_SKETCH_SIZE).alias("ratings"))


def merge_summaries(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(F.sum("n_ratings").alias("n_ratings"), F.hll_union_agg("users").alias("users"),
                                      F.kll_merge_agg_float("ratings").alias("ratings"))


def add_ratings(store: UpsertStore, ratings: DataFrame, batch_id: int) -> None:
    """Add new ratings to the stored summaries; only the rows of their days are written.

    As with stream output, writing a ``batch_id`` again replaces what it wrote, if it was the last one.
    """
    new = summarize_days(ratings)
    known = store.current(ratings.sparkSession, before=batch_id).join(new.select("day"), "day", "left_semi")
    store.write_batch(merge_summaries(new.unionByName(known), "day"), batch_id)


def period_stats(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Ratings, distinct users, median and 90th percentile over the ``days`` that end with each stored day."""
    lengths = F.explode(F.array(*[F.lit(days) for days in periods])).alias("days")
    spread = summaries.select("*", lengths).select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("ahead")) \
        .withColumn("end_date", F.date_add("day", F.col("ahead")))
    within = spread.join(summaries.select(F.col("day").alias("end_date")), "end_date", "left_semi")
    return merge_summaries(within, "end_date", "days").select(
        "end_date", "days", "n_ratings", F.hll_sketch_estimate("users").alias("n_users"),
        F.kll_sketch_get_quantile_float("ratings", F.lit(0.5)).alias("median_rating"),
        F.kll_sketch_get_quantile_float("ratings", F.lit(0.9)).alias("p90_rating"))


def rating_stats_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored history by day, add the archived messages, and answer all periods from the summaries."""
    store = summary_store(f"{fresh_layout(spark, 'daily_summaries').root}/days")
    add_ratings(store, clean_ratings(cast_events(read_table(spark, data_dir, "rating_history"))), 0)
    add_ratings(store, clean_ratings(archive_rows(read_table(spark, data_dir, "rating_messages"))), 1)
    return period_stats(store.current(spark))


# ---------------------------------------------------------------- reference SQL

RISING_MOVIES_SQL = f"""
WITH {TRAINING_RATINGS_CTE}, {CATALOG_CTE},
dated AS (
  SELECT movie_id, rating, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS rated_on FROM clean
  WHERE "timestamp" < {DEFAULT_AS_OF_MS}
),
days AS (
  SELECT CAST(unnest(generate_series(min(rated_on), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM dated
),
weeks AS (
  SELECT day, movie_id,
         avg(CAST(rating AS DOUBLE)) FILTER (rated_on > day - 7) AS mean_rating, count(*) FILTER (rated_on > day - 7) AS n,
         avg(CAST(rating AS DOUBLE)) FILTER (rated_on <= day - 7) AS previous_mean, count(*) FILTER (rated_on <= day - 7) AS previous_n
  FROM days JOIN dated ON rated_on BETWEEN day - 13 AND day GROUP BY day, movie_id
),
gains AS (
  SELECT day, movie_id, title, mean_rating, previous_mean, floor((mean_rating - previous_mean) * 1e6 + 5e-1) / 1e6 AS rise
  FROM weeks JOIN catalog USING (movie_id) WHERE n >= 10 AND previous_n >= 10
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, movie_id) AS INTEGER) AS rank FROM gains WHERE rise > 0
)
SELECT day, rank, movie_id, title, mean_rating, previous_mean, rise FROM ranked WHERE rank <= 10"""

RATINGS_BY_GENRE_AND_MONTH_SQL = f"""
WITH {TRAINING_RATINGS_CTE}, {CATALOG_CTE},
dated AS (
  SELECT movie_id, CAST(rating AS DOUBLE) AS rating,
         CAST(date_trunc('month', make_timestamp("timestamp" * 1000)) AS DATE) AS month FROM clean
),
labelled AS (
  SELECT DISTINCT movie_id, regexp_replace(label, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS genre
  FROM (SELECT movie_id, unnest(genres) AS label FROM catalog)
),
by_genre AS (SELECT genre, month, rating FROM dated JOIN labelled USING (movie_id) WHERE genre <> '')
SELECT genre, month, count(*) AS n_ratings, avg(rating) AS mean_rating FROM by_genre WHERE month IS NOT NULL GROUP BY genre, month
UNION ALL SELECT genre, NULL, count(*), avg(rating) FROM by_genre GROUP BY genre
UNION ALL SELECT NULL, month, count(*), avg(rating) FROM dated WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT NULL, NULL, count(*), avg(rating) FROM dated HAVING count(*) > 0"""
