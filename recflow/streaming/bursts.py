"""Alerts on bursts of ratings by a single user, raised as the ratings arrive."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recflow.streaming.distinct import STATE_BUCKETS, TOPIC_DELAY

BURST_RATINGS, BURST_MINUTES = 5, 5
ALERT_SCHEMA = "msg_offset long, user_id int, first_time timestamp, alert_time timestamp"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mark_bursts(rows: pd.DataFrame, count: int, span: int) -> pd.DataFrame:
    """Add ``first_us``, ``hot`` (the ``count``-th rating within ``span``) and ``starts`` (the first hot one in a row).

    ``rows`` are sorted by user and time.  Those seen before come with their old value of ``hot``.
    """
    users = rows.groupby("user_id", sort=False)
    first = users["broker_us"].shift(count - 1, fill_value=-1)
    hot = np.where(rows["hot"].isna(), (first >= 0) & (rows["broker_us"] - first <= span), rows["hot"] == 1)
    rows = rows.assign(first_us=first, hot=hot.astype(float))
    before = rows.groupby("user_id", sort=False)["hot"].shift(fill_value=0)
    return rows.assign(starts=(rows["hot"] == 1) & (before == 0) & (rows["msg_offset"] >= 0))


def burst_alerts(ratings: DataFrame, count: int = BURST_RATINGS, minutes: int = BURST_MINUTES, delay: str = TOPIC_DELAY,
                 buckets: int = STATE_BUCKETS) -> DataFrame:
    """One row per burst in a stream of ratings: ``msg_offset, user_id, first_time, alert_time``.

    A burst begins with the rating that is the ``count``-th of its user within
    ``minutes`` of broker time, and lasts while every further one is too.  The
    state holds the last ratings of each user, in ``buckets`` of users, and
    forgets users who have been idle for that long.
    """
    span = minutes * 60_000_000
    rows = ratings.withWatermark("broker_time", delay).select(
        F.pmod(F.hash("user_id"), F.lit(buckets)).alias("bucket"), "broker_time", F.unix_micros("broker_time").alias("broker_us"),
        "msg_offset", "user_id")
    columns = ["user_id", "broker_us", "msg_offset", "hot"]

    def alerts(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat([chunk.assign(hot=np.nan)[columns] for chunk in chunks])
        if state.exists:
            earlier = pd.DataFrame(dict(zip(["user_id", "broker_us", "hot"], map(list, state.get)))).assign(msg_offset=-1)
            rows = pd.concat([earlier[columns].astype(rows.dtypes), rows])
        # Stored ratings keep their order, as they come first among equal times.
        rows = mark_bursts(rows.sort_values(["user_id", "broker_us", "msg_offset"], kind="stable", ignore_index=True), count, span)
        passed = state.getCurrentWatermarkMs()
        last = rows.groupby("user_id", sort=False).tail(count - 1)
        last = last[last["broker_us"] + span >= passed * 1000]
        if len(last):
            state.update(tuple(last[name].tolist() for name in ("user_id", "broker_us", "hot")))
            state.setTimeoutTimestamp(max(int(last["broker_us"].max() + span) // 1000, passed) + 1)
        elif state.exists:
            state.remove()
        yield rows.loc[rows["starts"], ["msg_offset", "user_id", "first_us", "broker_us"]]

    found = rows.groupBy("bucket").applyInPandasWithState(
        alerts, "msg_offset long, user_id int, first_us long, broker_us long",
        "user_id array<int>, broker_us array<long>, hot array<double>", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("msg_offset", "user_id", F.timestamp_micros("first_us").alias("first_time"),
                        F.timestamp_micros("broker_us").alias("alert_time"))


def start_burst_alerts(ratings: DataFrame, folder: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Append alerts to ``folder`` as they are raised."""
    writer = burst_alerts(ratings).writeStream.format("parquet").outputMode("append") \
        .option("path", folder).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
