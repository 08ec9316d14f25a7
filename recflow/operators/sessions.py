"""Rating sessions of users, from pieces that a stream can keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_GAP = "30 minutes"
PIECE_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("piece", T.TimestampType()),
    T.StructField("first_time", T.TimestampType()),
    T.StructField("last_time", T.TimestampType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("total", T.DoubleType()),
])


def session_pieces(ratings: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Ratings summed per user and stretch of time, each as long as the gap that ends a session.

    Ratings of one piece always share a session, so a user has only a few
    pieces a day, however often they rate.  Works on tables and on streams.
    """
    return ratings.groupBy("user_id", F.window("event_time", gap).alias("window")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("double")).alias("total")) \
        .select("user_id", F.col("window.start").alias("piece"), "first_time", "last_time", "n_ratings", "total")


def join_pieces(pieces: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """``user_id, session_start, session_end, n_ratings, mean_rating``: pieces less than ``gap`` apart are one session."""
    in_order = Window.partitionBy("user_id").orderBy("piece")
    starts = F.coalesce(F.col("first_time") >= F.lag("last_time").over(in_order) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = pieces.withColumn("starts", starts.cast("int")) \
        .withColumn("session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_time").alias("session_start"), F.max("last_time").alias("session_end"),
        F.sum("n_ratings").alias("n_ratings"), (F.sum("total") / F.sum("n_ratings")).alias("mean_rating")).drop("session")
