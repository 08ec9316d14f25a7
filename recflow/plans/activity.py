"""Speed-layer jobs run in batch: window statistics, latest scores, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.config import DEFAULT_AS_OF_MS, SPEED
from recflow.functions.time import to_epoch_ms
from recflow.operators.asof import join_live_scores
from recflow.operators.windows import (events_as_of, pane_tasks, pane_totals, pane_window_statistics, recent_windows,
                                       windows_of_panes)
from recflow.plans.ingest import DECODED_MESSAGES_CTE, decoded_messages
from recflow.plans.layout import Layout, fresh_layout
from recflow.sources import snapshots
from recflow.sources.messages import valid_ratings
from recflow.sources.staging import materialize, temporary_tables
from recflow.sources.tables import read_table


def speed_view_as_of(events: DataFrame, as_of_ms: int, lookback_hours: float | None) -> DataFrame:
    """The speed view known at ``as_of``, limited to windows ending within the lookback."""
    known = events_as_of(events, as_of_ms, lookback_hours, SPEED.size_ms)
    stats = pane_window_statistics(known, SPEED.size_ms, SPEED.slide_ms)
    return stats if lookback_hours is None else recent_windows(stats, as_of_ms, lookback_hours)


def window_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF_MS,
                 lookback_hours: float = 24) -> DataFrame:
    """Speed view in batch: count and mean rating per 30-minute window (30 s slide) and movie."""
    return speed_view_as_of(decoded_messages(spark, data_dir), to_epoch_ms(as_of), lookback_hours)


def latest_scores(speed: DataFrame) -> DataFrame:
    """One live score per movie: the mean of its most recent window.

    Movie id 0 and null ids count as missing; windows without a mean are
    ignored.  ``max_by`` runs as a partial hash aggregation.
    """
    usable = speed.filter(F.col("movie_id").isNotNull() & (F.col("movie_id") != 0)
                          & F.col("average_rating").isNotNull())
    return usable.groupBy("movie_id").agg(
        F.max("window_end").alias("window_end"),
        F.max_by("average_rating", "window_end").alias("average_rating"))


def latest_speed_score(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF_MS,
                       lookback_hours: float = 1) -> DataFrame:
    """``movie_id, window_end, average_rating`` of each movie's latest window in the lookback."""
    return latest_scores(window_stats(spark, data_dir, as_of, lookback_hours))


def ratings_with_live_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live rating with the score that its movie showed at that moment, to see whether scores sway people."""
    ratings = valid_ratings(read_table(spark, data_dir, "rating_messages")) \
        .select("msg_offset", "user_id", "movie_id", "rating", "event_time")
    return join_live_scores(ratings, decoded_messages(spark, data_dir))


def speed_view_backfill(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF_MS,
                        layout: Layout | None = None) -> DataFrame:
    """Rebuild the whole speed view from the archived messages and publish it as a snapshot."""
    layout = layout or fresh_layout(spark, "speed")
    with temporary_tables():
        panes = materialize(pane_totals(events_as_of(decoded_messages(spark, data_dir), to_epoch_ms(as_of), None)), "panes")
        snapshots.publish(windows_of_panes(panes, tasks=pane_tasks(panes)), layout.speed_snapshots)
    return snapshots.read_latest(spark, layout.speed_snapshots)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements for the default parameters: as_of 2025-07-01 00:00 UTC
# (epoch ms 1751328000000), 30-minute windows sliding every 30 seconds.

def window_stats_cte(lookback_hours: float | None, as_of_ms: int | None = DEFAULT_AS_OF_MS) -> str:
    """CTEs ending in ``stats``: the speed view as of ``as_of_ms`` (None: every event)."""
    known = "" if as_of_ms is None else f'AND "timestamp" <= {int(as_of_ms)}'
    recent = "" if lookback_hours is None else \
        f"WHERE window_end >= make_timestamp(({int(as_of_ms)} - {int(round(lookback_hours * 3_600_000))}) * 1000)"
    return f"""
{DECODED_MESSAGES_CTE},
events AS (
  SELECT movie_id, rating, "timestamp" AS ts FROM decoded WHERE "timestamp" IS NOT NULL {known}
),
slices AS (
  SELECT (CAST(floor(ts / 30000) AS BIGINT) - k) * 30000 AS start_ms, movie_id, rating
  FROM events, range(0, 60) AS r(k)
),
all_windows AS (
  SELECT make_timestamp(start_ms * 1000) AS window_start,
         make_timestamp((start_ms + 1800000) * 1000) AS window_end,
         movie_id, count(*) AS event_count, avg(CAST(rating AS DOUBLE)) AS average_rating
  FROM slices GROUP BY start_ms, movie_id
),
stats AS (SELECT * FROM all_windows {recent})"""


def latest_scores_cte(lookback_hours: float) -> str:
    """CTEs ending in ``latest``: each movie's mean in its newest window of the lookback."""
    return f"""
{window_stats_cte(lookback_hours)},
latest AS (
  SELECT movie_id, max(window_end) AS window_end, arg_max(average_rating, window_end) AS average_rating
  FROM stats WHERE movie_id IS NOT NULL AND movie_id <> 0 AND average_rating IS NOT NULL
  GROUP BY movie_id
)"""


WINDOW_STATS_SQL = f"WITH {window_stats_cte(24)} SELECT * FROM stats"
LATEST_SPEED_SCORE_SQL = f"WITH {latest_scores_cte(1)} SELECT * FROM latest"
SPEED_VIEW_BACKFILL_SQL = f"WITH {window_stats_cte(None)} SELECT * FROM stats"
# The streamed view after every message: no as-of cut, future events included.
STREAMED_SPEED_VIEW_SQL = f"WITH {window_stats_cte(None, None)} SELECT * FROM stats"

RATINGS_WITH_LIVE_SCORE_SQL = f"""
WITH {window_stats_cte(None, None)},
valid AS (
  SELECT msg_offset, user_id, movie_id, rating, make_timestamp("timestamp" * 1000) AS event_time FROM decoded
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND "timestamp" IS NOT NULL
),
scores AS (SELECT * FROM stats WHERE movie_id <> 0 AND average_rating IS NOT NULL)
SELECT v.*, CASE WHEN s.window_end >= v.event_time - INTERVAL 1 HOUR THEN s.window_end END AS score_time,
       CASE WHEN s.window_end >= v.event_time - INTERVAL 1 HOUR THEN s.average_rating END AS live_score
FROM valid v ASOF LEFT JOIN scores s ON v.movie_id = s.movie_id AND v.event_time >= s.window_end"""
