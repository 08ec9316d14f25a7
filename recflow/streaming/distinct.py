"""Ratings without redeliveries: the topic may deliver a message again, but it counts once."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recflow.functions.time import millis_to_timestamp
from recflow.schemas import EVENT_COLUMNS
from recflow.session import prepare
from recflow.sources.messages import valid_ratings

# A message with the same rating counts as delivered again for this long.
REDELIVERY_MINUTES = 10
# How far apart partitions of the topic may be in broker time; later messages are lost.
TOPIC_DELAY = "10 minutes"
# Parts of the state: at least as many as tasks that run at once.  They stay the same for the life of a checkpoint.
STATE_BUCKETS = 64
DISTINCT_SCHEMA = "msg_offset long, broker_time timestamp, user_id int, movie_id int, rating float, event_time timestamp"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_deliveries(rows: pd.DataFrame, span: int) -> np.ndarray:
    """Marks each row unless one with the same rating was marked at most ``span`` microseconds earlier.

    ``rows`` are sorted by rating and then time, and numbered from 0.
    """
    times = rows["broker_us"].to_numpy()
    new = (rows[EVENT_COLUMNS] != rows[EVENT_COLUMNS].shift()).any(axis=1).to_numpy()
    kept = new.copy()
    starts = np.flatnonzero(new)
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        if end - start > 1:
            at = start
            while at < end:
                kept[at] = True
                at += int(np.searchsorted(times[at:end], times[at] + span, side="right"))
    return kept


def distinct_ratings(messages: DataFrame, minutes: int = REDELIVERY_MINUTES, delay: str = TOPIC_DELAY,
                     buckets: int = STATE_BUCKETS) -> DataFrame:
    """The valid messages of a stream, less those with the rating of one kept at most ``minutes`` earlier.

    Equal means the same user, movie, rating and event time, whatever else the
    bodies hold; time is the broker's.  The state holds the ratings kept lately, in
    ``buckets`` that are worked on side by side.  A rating is forgotten once the
    stream has moved on so far that no redelivery can come.
    """
    span = minutes * 60_000_000
    rows = valid_ratings(messages).withWatermark("broker_time", delay).select(
        F.pmod(F.hash(*EVENT_COLUMNS), F.lit(buckets)).alias("bucket"), "broker_time",
        F.unix_micros("broker_time").alias("broker_us"), "msg_offset", *EVENT_COLUMNS)
    columns = ["broker_us", "msg_offset", *EVENT_COLUMNS]

    def keep(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat([chunk[columns] for chunk in chunks])
        if state.exists:
            # Kept ratings come back as rows with offset -1, so that they are kept again.
            earlier = pd.DataFrame(dict(zip(["broker_us", *EVENT_COLUMNS], map(list, state.get)))).assign(msg_offset=-1)
            rows = pd.concat([earlier[columns].astype(rows.dtypes), rows])
        rows = rows.sort_values([*EVENT_COLUMNS, "broker_us", "msg_offset"], ignore_index=True)
        rows = rows[first_deliveries(rows, span)]
        passed = state.getCurrentWatermarkMs()
        recent = rows[rows["broker_us"] + span >= passed * 1000]
        if len(recent):
            state.update(tuple(recent[name].tolist() for name in ["broker_us", *EVENT_COLUMNS]))
            state.setTimeoutTimestamp(max(int(recent["broker_us"].max() + span) // 1000, passed) + 1)
        elif state.exists:
            state.remove()
        yield rows[rows["msg_offset"] >= 0]

    kept = rows.groupBy("bucket").applyInPandasWithState(
        keep, "broker_us long, msg_offset long, user_id int, movie_id int, rating float, timestamp long",
        "broker_us array<long>, user_id array<int>, movie_id array<int>, rating array<float>, timestamp array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)
    return kept.select("msg_offset", F.timestamp_micros("broker_us").alias("broker_time"), "user_id", "movie_id", "rating",
                       millis_to_timestamp(F.col("timestamp")).alias("event_time"))


def start_distinct_ratings(messages: DataFrame, folder: str, checkpoint_dir: str, trigger: str | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Append the distinct ratings to ``folder``, where other streams and jobs read them with :func:`read_distinct_ratings`."""
    writer = distinct_ratings(messages).writeStream.format("parquet").outputMode("append") \
        .option("path", folder).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_distinct_ratings(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The distinct ratings written so far, or a stream of them in the order of the topic."""
    prepare(spark)
    return (spark.readStream if stream else spark.read).schema(DISTINCT_SCHEMA).parquet(folder)
