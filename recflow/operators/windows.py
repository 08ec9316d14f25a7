"""Sliding event-time window statistics for batch jobs and streams."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.config import SPEED
from recflow.functions.time import ms_literal
from recflow.operators.asof import BLOCK_PANES, pane_number

# So many panes make up to sixty times as many windows, in one task with some 100 MB.
TASK_PANES = 200_000


def window_statistics(events: DataFrame, size: str = SPEED.size, slide: str = SPEED.slide,
                      time_col: str = "event_time") -> DataFrame:
    """Event count and mean rating per (window, movie).

    Every event with a time lies in size/slide epoch-aligned windows
    ``[start, end)``; a null time lies in none.  ``event_count`` counts
    events (null ratings included), ``average_rating`` averages the
    non-null ratings.  Null movie ids form their own group.  The window
    expansion and the partial aggregation run map-side, so a hot movie
    never concentrates raw events in one task.
    """
    grouped = events.groupBy(F.window(time_col, size, slide).alias("window"), F.col("movie_id"))
    stats = grouped.agg(F.count(F.lit(1)).alias("event_count"),
                        F.avg(F.col("rating").cast("double")).alias("average_rating"))
    return stats.select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"),
                        "movie_id", "event_count", "average_rating")


def pane_window_statistics(events: DataFrame, size_ms: int = SPEED.size_ms,
                           slide_ms: int = SPEED.slide_ms, time_col: str = "event_time") -> DataFrame:
    """The same statistics as ``window_statistics``, computed from panes.

    Batch form for large histories.  Events are first summed per (slide-long
    pane, movie), and windows are built from these sums by
    :func:`windows_of_panes`.
    """
    return windows_of_panes(pane_totals(events, slide_ms, time_col), size_ms, slide_ms)


def pane_totals(events: DataFrame, slide_ms: int = SPEED.slide_ms, time_col: str = "event_time") -> DataFrame:
    """The sums of :func:`pane_sums` for each movie and pane."""
    return events.filter(F.col(time_col).isNotNull()) \
        .groupBy("movie_id", pane_number(F.col(time_col), slide_ms).alias("pane")).agg(*pane_sums())


def pane_sums() -> list[Column]:
    """What :func:`windows_of_panes` needs to know about a pane's events."""
    rating = F.col("rating").cast("double")
    return [F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"), F.count(rating).alias("rated")]


def pane_tasks(panes: DataFrame, task_panes: int = TASK_PANES) -> int:
    """As many tasks as the cluster runs at once, and more if they had over ``task_panes`` each.  Counts the panes."""
    return max(panes.sparkSession.sparkContext.defaultParallelism, math.ceil(panes.count() / task_panes))


def windows_of_panes(panes: DataFrame, size_ms: int = SPEED.size_ms, slide_ms: int = SPEED.slide_ms,
                     having: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Window statistics from ``movie_id, pane, n, total, rated``, one row per movie and pane.

    With ``having``, only windows with a pane for which it holds.  ``tasks``
    is how many tasks make the windows; by default it follows the size of the
    panes, which says little about the windows' (see :func:`pane_tasks`).
    """
    width, slide_us = size_ms // slide_ms, F.lit(slide_ms * 1000)
    runs = window_runs(panes, size_ms, slide_ms, having, tasks)
    return runs.withColumn("start", F.explode(F.sequence("at", F.col("until") - 1))).select(
        F.timestamp_micros(F.col("start") * slide_us).alias("window_start"),
        F.timestamp_micros((F.col("start") + width) * slide_us).alias("window_end"),
        "movie_id", "event_count", "average_rating")


def window_runs(panes: DataFrame, size_ms: int = SPEED.size_ms, slide_ms: int = SPEED.slide_ms,
                having: Column | None = None, tasks: int | None = None) -> DataFrame:
    """:func:`windows_of_panes` with one row for successive windows with the same statistics.

    These are the windows that start with a pane from ``at`` to before ``until``.

    A movie's statistics only change from one window to the next where a pane
    enters or leaves.  They are computed there and hold for the windows up
    to the next change, so that panes are shuffled, not windows.  A hot movie is
    cut into blocks of windows, which different tasks work on.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    width = size_ms // slide_ms
    block_panes = max(BLOCK_PANES, width)
    pane, block_end = F.col("pane"), (F.col("block") + 1) * block_panes
    enters = pane - (width - 1)
    spread = panes.withColumn("block", F.explode(F.sequence(F.floor(enters / block_panes), F.floor(pane / block_panes)))) \
        .withColumn("wanted", F.lit(1) if having is None else having.cast("int")) \
        .select("movie_id", "block", "pane", "n", "total", "rated", "wanted") \
        .repartition(*([tasks] if tasks else []), "movie_id", "block")     # before the steps are made, which are three per pane
    if having is not None:
        spread = spread.withColumn("any_wanted", F.max("wanted").over(Window.partitionBy("movie_id", "block"))) \
            .filter(F.col("any_wanted") > 0)     # most blocks have none when few panes changed
    sums = ["n", "total", "rated", "wanted"]
    nothing = [F.lit(None).cast(spread.schema[name].dataType).alias(name) for name in sums]
    steps = spread.select("movie_id", "block", F.inline(F.array(
        F.struct(pane.alias("at"), *sums),
        F.struct(F.greatest(enters, F.col("block") * block_panes).alias("at"), *nothing),
        F.struct((pane + 1).alias("at"), *nothing))))
    onwards = Window.partitionBy("movie_id", "block").orderBy("at")
    inside = onwards.rangeBetween(0, width - 1)
    return steps.select("movie_id", "at", F.least(F.lead("at").over(onwards), block_end).alias("until"),
                        *(F.sum(name).over(inside).alias(name) for name in sums)) \
        .filter((F.col("at") < F.col("until")) & (F.col("wanted") > 0)) \
        .select("movie_id", "at", "until", F.col("n").alias("event_count"),
                F.when(F.col("rated") > 0, F.col("total") / F.col("rated")).alias("average_rating"))


def events_as_of(events: DataFrame, as_of_ms: int, lookback_hours: float | None,
                 size_ms: int = SPEED.size_ms, time_col: str = "event_time") -> DataFrame:
    """Events known at ``as_of`` that can reach a window ending within the lookback.

    An event at t only lies in windows ending at most ``size`` after t, so
    events older than ``cutoff - size`` are dropped before the expansion.
    """
    keep = F.col(time_col).isNotNull() & (F.col(time_col) <= ms_literal(as_of_ms))
    if lookback_hours is not None:
        cutoff = as_of_ms - int(round(lookback_hours * 3_600_000))
        keep = keep & (F.col(time_col) >= ms_literal(cutoff - size_ms))
    return events.filter(keep)


def recent_windows(speed: DataFrame, as_of_ms: int, lookback_hours: float) -> DataFrame:
    """Windows that began by ``as_of`` and end at or after ``as_of - lookback``.

    Open windows are included.  Those of events dated in the future aren't:
    they would stay a movie's newest windows for good.
    """
    cutoff = as_of_ms - int(round(lookback_hours * 3_600_000))
    return speed.filter((F.col("window_end") >= ms_literal(cutoff)) & (F.col("window_start") <= ms_literal(as_of_ms)))


def recent_run_windows(as_of_ms: int, lookback_hours: float, size_ms: int = SPEED.size_ms, slide_ms: int = SPEED.slide_ms) -> Column:
    """How many windows of a run (see :func:`window_runs`) :func:`recent_windows` keeps."""
    cutoff = as_of_ms - int(round(lookback_hours * 3_600_000))
    first, last = -((size_ms - cutoff) // slide_ms), as_of_ms // slide_ms
    return F.greatest(F.least(F.col("until"), F.lit(last + 1)) - F.greatest(F.col("at"), F.lit(first)), F.lit(0))
