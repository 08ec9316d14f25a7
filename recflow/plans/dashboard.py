"""The dashboard's requests, answered from published views, and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.config import DASHBOARD_TOP_N, DEFAULT_AS_OF_MS, LEADERBOARD_HOURS, SCORING
from recflow.functions.time import to_epoch_ms
from recflow.operators.windows import recent_windows
from recflow.plans.activity import latest_scores, speed_view_backfill
from recflow.plans.ingest import catalog_frame, catalog_load, training_ratings
from recflow.plans.layout import Layout, fresh_layout
from recflow.plans.serving import hybrid, infer_preferences, leaderboard, resolve_profiles, store_profiles, trending
from recflow.plans.training import batch_view_publish, coverage, flatten_batch_view
from recflow.sources import snapshots
from recflow.sources.messages import decode_messages, invalid_fields
from recflow.sources.tables import movie_factors, read_table, stored_profiles, user_factors


def publish_views(spark: SparkSession, data_dir: str, layout: Layout) -> None:
    """Publish the batch view, the speed view and the catalog, and store the known profiles."""
    batch_view_publish(spark, data_dir, layout)
    speed_view_backfill(spark, data_dir, layout=layout)
    catalog_load(spark, data_dir, layout)
    stored_profiles(spark, data_dir).write.mode("append").parquet(layout.profiles)


class PublishedViews:
    """Answers requests from the newest published views of ``layout``; only one user's rows are read for one user."""

    def __init__(self, spark: SparkSession, layout: Layout, as_of=DEFAULT_AS_OF_MS):
        self.spark, self.layout, self.as_of_ms = spark, layout, to_epoch_ms(as_of)
        self.batch = snapshots.read_latest(spark, layout.batch_view)
        self.catalog = snapshots.read_latest(spark, layout.catalog)
        self.speed = snapshots.read_latest(spark, layout.speed_snapshots)

    def live_scores(self, lookback_hours: float) -> DataFrame:
        return latest_scores(recent_windows(self.speed, self.as_of_ms, lookback_hours))

    def recommendations(self, user_id: int, top_n: int = DASHBOARD_TOP_N,
                        lookback_hours: float = SCORING.lookback_hours) -> DataFrame:
        """One user's hybrid recommendations; their first request stores a profile, even an empty one."""
        mine = flatten_batch_view(self.batch.filter(F.col("user_id") == user_id))
        stored = self.spark.read.parquet(self.layout.profiles).filter(F.col("user_id") == user_id)
        if stored.isEmpty():
            inferred = infer_preferences(mine, self.catalog).select("preferred_genres").first()
            profile = self.spark.createDataFrame([(user_id, inferred[0] if inferred else [], "inferred")],
                                                 "user_id int, preferred_genres array<string>, source string")
            store_profiles(profile, self.layout)
        else:
            profile = resolve_profiles(stored, mine, self.catalog)
        return hybrid(mine, self.catalog, self.live_scores(lookback_hours), profile, top_n)

    def trending(self, top_n: int = DASHBOARD_TOP_N, lookback_hours: float = SCORING.lookback_hours) -> DataFrame:
        return trending(flatten_batch_view(self.batch), self.catalog, self.live_scores(lookback_hours), top_n)

    def leaderboard(self, window_hours: int, top_n: int = SCORING.top_n) -> DataFrame:
        return leaderboard(recent_windows(self.speed, self.as_of_ms, window_hours), self.catalog, window_hours, top_n)


def serve_from_published_views(spark: SparkSession, data_dir: str, user_id: int = 13,
                               layout: Layout | None = None) -> DataFrame:
    """Publish all views, then answer one user's request, trending movies and the live leaderboards from them.

    One row per ``request, window_hours, rank`` with the movie and its score.
    """
    layout = layout or fresh_layout(spark, "dashboard")
    publish_views(spark, data_dir, layout)
    views = PublishedViews(spark, layout)
    answers = [("recommendations", SCORING.lookback_hours, views.recommendations(user_id), "final_score"),
               ("trending", SCORING.lookback_hours, views.trending(), "merge_score")]
    answers += [("leaderboard", hours, views.leaderboard(hours), "average_rating") for hours in LEADERBOARD_HOURS]
    out = None
    for request, hours, rows, score in answers:
        rows = rows.select(F.lit(request).alias("request"), F.lit(int(hours)).alias("window_hours"),
                           F.col("rank").cast("int").alias("rank"), "movie_id", "title", "genres", F.col(score).alias("score"))
        out = rows if out is None else out.unionByName(rows)
    return out


def summarise_ratings(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, mean and population standard deviation of the ratings of each catalog movie that has any."""
    rating = F.col("rating").cast("double")
    rated = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(rating).alias("mean_rating"),
                                          F.stddev_pop(rating).alias("stddev_rating"))
    return rated.join(catalog.select("movie_id", "title"), "movie_id") \
        .select("movie_id", "title", "n_ratings", "mean_rating", "stddev_rating")


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_ratings(training_ratings(spark, data_dir), catalog_frame(spark, data_dir))


def hourly_activity(messages: DataFrame) -> DataFrame:
    """Messages and valid rating events per UTC hour of arrival; hours without any have zeros."""
    decoded = decode_messages(messages, keep=("broker_time",))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("broker_time") / 3_600_000_000) * 3600)
    counts = decoded.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(invalid_fields(decoded) == "").alias("n_events"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).filter(F.col("first").isNotNull())
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_messages", "n_events")))


def rating_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_activity(read_table(spark, data_dir, "rating_messages"))


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean ratings the stored factor model can predict."""
    return coverage(training_ratings(spark, data_dir), user_factors(spark, data_dir), movie_factors(spark, data_dir))

