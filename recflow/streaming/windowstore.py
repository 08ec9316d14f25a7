"""The speed view's store, which packs windows with the same statistics into one row.

A single rating makes 60 windows that are all alike.  A stored row has a movie,
a block of successive windows, one bit for each window of the block, and the
statistics that hold for the windows whose bits are set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.config import SPEED
from recflow.operators.asof import pane_number
from recflow.schemas import SPEED_VIEW_SCHEMA
from recflow.streaming.upserts import UpsertStore

# Windows per block; their bits have to fit a long.
ROW_WINDOWS = 60
PACKED_SCHEMA = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("block", T.LongType()),
    T.StructField("windows", T.LongType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("average_rating", T.DoubleType()),
])


def window_times(at: Column) -> list[Column]:
    """``window_start, window_end`` of the window that starts with pane ``at``."""
    start = at * (SPEED.slide_ms * 1000)
    return [F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + SPEED.size_ms * 1000).alias("window_end")]


def pack_runs(runs: DataFrame) -> DataFrame:
    """Packed rows from the runs of :func:`recflow.operators.windows.window_runs`."""
    first, last = F.floor(F.col("at") / ROW_WINDOWS), F.floor((F.col("until") - 1) / ROW_WINDOWS)
    return runs.withColumn("block", F.explode(F.sequence(first, last))) \
        .withColumn("low", F.greatest(F.col("at") - F.col("block") * ROW_WINDOWS, F.lit(0)).cast("int")) \
        .withColumn("high", F.least(F.col("until") - F.col("block") * ROW_WINDOWS, F.lit(ROW_WINDOWS)).cast("int")) \
        .withColumn("windows", F.expr("shiftleft(1L, high) - shiftleft(1L, low)")) \
        .select(*PACKED_SCHEMA.names)


def unpack_windows(rows: DataFrame) -> DataFrame:
    """One row per window and movie from packed rows."""
    each = rows.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(ROW_WINDOWS - 1)))) \
        .filter(F.getbit("windows", F.col("bit")) == 1)
    return each.select(*window_times(F.col("block") * ROW_WINDOWS + F.col("bit")), "movie_id", "event_count", "average_rating")


class WindowStore(UpsertStore):
    """An upsert store of windows and movies.  Readers see one row for each; they are packed on disk only."""

    def __init__(self, root: str):
        super().__init__(root, ["movie_id", "block"], PACKED_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> str:
        """Store changed windows, packed or as rows of the speed view."""
        if set(SPEED_VIEW_SCHEMA.names) <= set(batch.columns):
            at = pane_number(F.col("window_start"))
            batch = pack_runs(batch.withColumn("at", at).withColumn("until", at + 1))
        return super().write_batch(batch, batch_id)

    def newest(self, rows: DataFrame) -> DataFrame:
        """Clear the bits of windows that a later batch has, too."""
        later = Window.partitionBy(*self.key).orderBy(F.col("batch_id").desc()).rangeBetween(Window.unboundedPreceding, -1)
        replaced = F.coalesce(F.bit_or("windows").over(later), F.lit(0))
        return rows.withColumn("windows", F.col("windows").bitwiseAND(F.bitwise_not(replaced))) \
            .filter(F.col("windows") != 0).select(*self.schema.names)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return unpack_windows(super().current(spark, before))

    def read_snapshot(self, spark: SparkSession) -> DataFrame:
        return unpack_windows(super().read_snapshot(spark))
