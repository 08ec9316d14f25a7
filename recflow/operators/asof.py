"""The score that a movie showed at any moment: an as-of join against its sliding-window means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.config import SPEED

LOOKBACK_MS = 3_600_000
# Hot movies are cut into blocks of this many panes, which different tasks work on.
BLOCK_PANES = 720


def pane_number(time: Column, slide_ms: int = SPEED.slide_ms) -> Column:
    """Which slide-long stretch of time since 1970 an event lies in."""
    micros = F.unix_micros(time)
    return ((micros - F.pmod(micros, F.lit(slide_ms * 1000))) / F.lit(slide_ms * 1000)).cast("long")


def join_live_scores(ratings: DataFrame, events: DataFrame, size_ms: int = SPEED.size_ms, slide_ms: int = SPEED.slide_ms,
                     lookback_ms: int = LOOKBACK_MS, block_panes: int = BLOCK_PANES) -> DataFrame:
    """``ratings`` with ``score_time`` and ``live_score``: their movie's newest window mean at ``event_time``.

    Windows are ``size_ms`` long and slide by ``slide_ms``; the newest is the last
    one with a rating among ``events`` that ended by then, and at most
    ``lookback_ms`` before.  Without one, or for movie id 0, both are null.

    Windows aren't built for this.  A movie's events are summed per pane, and each
    pane looks back over the ones before it.  A block of panes takes along
    the end of the block before, so that it needs no other task.
    """
    width, reach = size_ms // slide_ms, (lookback_ms + size_ms) // slide_ms
    panes = (events.filter((F.col("movie_id") != 0) & F.col("rating").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("movie_id", pane_number(F.col("event_time"), slide_ms).alias("pane"))
             .agg(F.sum(F.col("rating").cast("double")).alias("total"), F.count(F.lit(1)).alias("rated")))
    block = F.floor(F.col("pane") / block_panes)
    next_block = F.floor((F.col("pane") + reach) / block_panes)
    spread = panes.withColumn("own", block).withColumn("block", F.explode(F.sequence(block, next_block)))
    earlier = Window.partitionBy("movie_id", "block").orderBy("pane")
    recent = earlier.rangeBetween(-width, -1)
    # Beyond the newest windows, the last pane before is alone in the last window that it lies in.
    last = F.max(F.struct("pane", "total", "rated")).over(earlier.rangeBetween(-reach, -1))
    scored = (spread.withColumn("last", last).withColumn("rated_lately", F.sum("rated").over(recent))
              .withColumn("total_lately", F.sum("total").over(recent))
              .filter(F.col("block") == F.col("own")))
    lately = F.col("rated_lately") > 0
    scores = scored.select(
        "movie_id", "pane",
        F.when(lately, F.col("pane")).otherwise(F.col("last.pane") + width).alias("score_pane"),
        F.when(lately, F.col("total_lately") / F.col("rated_lately")).otherwise(F.col("last.total") / F.col("last.rated")).alias("score"))
    score_time = F.timestamp_micros(F.col("score_pane") * F.lit(slide_ms * 1000))
    shown = score_time >= F.col("event_time") - F.expr(f"INTERVAL {lookback_ms // 1000} SECONDS")
    return (ratings.withColumn("pane", pane_number(F.col("event_time"), slide_ms)).join(scores, ["movie_id", "pane"], "left")
            .select(*ratings.columns, F.when(shown, score_time).alias("score_time"), F.when(shown, F.col("score")).alias("live_score")))
