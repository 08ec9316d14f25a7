"""The speed view stream: count and mean rating per movie per sliding window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recflow.config import SPEED
from recflow.operators.asof import pane_number
from recflow.operators.windows import pane_sums, window_runs
from recflow.sources.messages import decode_messages
from recflow.streaming.leaderboards import LeaderboardWriter
from recflow.streaming.upserts import UpsertStore
from recflow.streaming.windowstore import WindowStore, pack_runs


# How far an event's clock may run ahead of the topic's.
CLOCK_TOLERANCE = "1 minute"
# After so many micro-batches the sums per pane are gathered in one folder.
COMPACT_EVERY = 100
PANE_SCHEMA = T.StructType([
    T.StructField("pane", T.LongType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("rated", T.LongType()),
    T.StructField("last_event", T.LongType()),
    T.StructField("changed_in", T.LongType()),
])


def speed_store(root: str) -> WindowStore:
    """The upsert store holding the speed view, keyed by window and movie."""
    return WindowStore(root)


def dated_ahead(tolerance: str = CLOCK_TOLERANCE) -> Column:
    """Whether an event claims to be later than its arrival, beyond what clocks differ."""
    return F.coalesce(F.col("event_time") > F.col("broker_time") + F.expr(f"INTERVAL {tolerance}"), F.lit(False))


def start_early_events(messages: DataFrame, folder: str, checkpoint_dir: str, trigger: str | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Append the events that a watermarked speed view leaves out to ``folder``, to look into their clocks."""
    early = decode_messages(messages, keep=("msg_offset", "broker_time")).filter(dated_ahead())
    writer = early.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def pane_statistics(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Sums of a message stream per movie and pane, the stretch of time by which windows slide.

    Without a watermark every late event still revises its pane and state is
    kept forever.  With one, the state of a pane is evicted once the last of
    its windows is older than the watermark, and events that arrive later are
    ignored.  The watermark follows the greatest event time, so events dated
    after their arrival are left out: one of them would make all later ones
    too late.  :func:`start_early_events` keeps those.
    """
    events = decode_messages(messages, keep=("broker_time",)).filter(F.col("event_time").isNotNull())
    if watermark:
        events = events.filter(~dated_ahead()) \
            .withWatermark("event_time", f"{watermark} {(SPEED.size_ms - SPEED.slide_ms) // 1000} seconds")
    sums = events.groupBy(F.window("event_time", SPEED.slide).alias("time"), "movie_id") \
        .agg(*pane_sums(), F.max("event_time").alias("last_event"))
    return sums.select(pane_number(F.col("time.start")).alias("pane"), "movie_id", "n", "total", "rated",
                       F.unix_micros("last_event").alias("last_event"))


@dataclass
class SpeedWriter:
    """Turns the panes that a micro-batch changed into the windows that it changed, and upserts these into ``store``.

    ``panes`` keeps the newest sums of every pane, as a window also needs
    those that didn't change.  A batch that runs twice writes the same.
    In place of a store, ``store`` may be a writer such as the leaderboards',
    which also gets the sums of all panes around the changed ones.
    """
    panes: UpsertStore
    store: WindowStore | LeaderboardWriter
    watermark: str | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = self.panes.write_batch(batch.withColumn("changed_in", F.lit(batch_id)), batch_id)
        span = spark.read.schema(PANE_SCHEMA).parquet(path).agg(F.min("pane").alias("first"), F.max("pane").alias("last")).first()
        if span["first"] is None:
            return
        reach = SPEED.size_ms // SPEED.slide_ms - 1
        near = self.panes.current(spark).filter(F.col("pane").between(span["first"] - reach, span["last"] + reach))
        runs = window_runs(near, having=F.col("changed_in") == batch_id)
        if self.watermark:
            # Late events are those behind the watermark that the batch before started with.
            # A pane's last event never gets earlier, so rows that were replaced don't matter.
            seen = self.panes.committed_rows(spark, before=batch_id - 1).agg(F.max("last_event")).first()[0]
            if seen is not None:
                closed = F.timestamp_micros(F.lit(seen)) - F.expr(f"INTERVAL {self.watermark}")
                runs = runs.withColumn("at", F.greatest("at", pane_number(closed) - reach)).filter(F.col("at") < F.col("until"))
        windows = pack_runs(runs)
        if isinstance(self.store, WindowStore):
            self.store.write_batch(windows, batch_id)
        else:
            self.store.write_batch(windows, batch_id, near)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.panes.compact(spark)


def start_speed_view(messages: DataFrame, store: WindowStore | LeaderboardWriter, checkpoint_dir: str,
                     trigger: str | None = None, available_now: bool = False,
                     watermark: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Run the speed view: each micro-batch upserts only the windows it changed.

    With a watermark, windows older than it are final.  The aggregation state
    and the sums per pane live in the checkpoint; the state's shuffle partition
    count is fixed by the first start, so choose
    ``spark.sql.shuffle.partitions`` for the expected key volume before it.
    """
    panes = UpsertStore(f"{checkpoint_dir}/panes", ["pane", "movie_id"], PANE_SCHEMA)
    writer = (pane_statistics(messages, watermark).writeStream.outputMode("update")
              .foreachBatch(SpeedWriter(panes, store, watermark).write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
