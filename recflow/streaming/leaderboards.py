"""A leaderboard for every window of the rating stream, so that any past moment can be looked up."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.config import DEFAULT_AS_OF_MS, SCORING, SPEED
from recflow.functions.scores import round_half_up
from recflow.functions.time import ms_literal
from recflow.operators.ranking import rank_within
from recflow.operators.windows import window_runs
from recflow.streaming.upserts import UpsertStore
from recflow.streaming.windowstore import ROW_WINDOWS, WindowStore, pack_runs, window_times

WINDOW = ["window_start", "window_end"]
BOARD_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("movies", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]))),
])


def leaderboard_store(root: str) -> UpsertStore:
    """The store of leaderboards, one row per window."""
    return UpsertStore(root, WINDOW, BOARD_SCHEMA)


def rank_windows(speed: DataFrame, catalog: DataFrame, until_ms: int, top_n: int = SCORING.top_n) -> DataFrame:
    """The ``top_n`` catalog movies of each window that ended by ``until_ms``, by twice their mean rating."""
    rated = speed.join(catalog, "movie_id", "left_semi").filter((F.col("window_end") <= ms_literal(until_ms)) & F.col("average_rating").isNotNull()) \
        .select(*WINDOW, "movie_id", round_half_up(F.col("average_rating") * 2, 6).alias("score"))
    best = rank_within(rated, WINDOW, [F.col("score").desc(), F.col("movie_id")]).filter(F.col("rank") <= top_n)
    return best.join(catalog.select("movie_id", "title"), "movie_id").select(*WINDOW, "rank", "movie_id", "title", "score")


def _take_first(top_n: int, row_windows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Gives each window the first ``top_n`` movies that have a bit for it, with their ranks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, room, taken = None, 0, []
        for batch in batches:
            found = []
            for block, windows, movie_id, score in zip(*(batch[name].tolist() for name in ("block", "windows", "movie_id", "score"))):
                if block != here:
                    here, room, taken = block, (1 << row_windows) - 1, [0] * row_windows
                wanted = windows & room
                while wanted:
                    bit = (wanted & -wanted).bit_length() - 1
                    wanted &= wanted - 1
                    taken[bit] += 1
                    found.append((block * row_windows + bit, taken[bit], movie_id, score))
                    if taken[bit] == top_n:
                        room &= ~(1 << bit)
            yield pd.DataFrame(found, columns=["at", "rank", "movie_id", "score"])
    return run


def rank_packed_windows(windows: DataFrame, top_n: int = SCORING.top_n) -> DataFrame:
    """The ranks of :func:`rank_windows`, without titles, for the movies of packed windows.

    Movies are sorted once for the windows of a block, not for each window.
    """
    score = round_half_up(F.col("average_rating") * 2, 6).alias("score")
    rated = windows.filter(F.col("average_rating").isNotNull()).select("block", "windows", "movie_id", score)
    best = rated.repartition("block").sortWithinPartitions("block", F.col("score").desc(), "movie_id") \
        .mapInPandas(_take_first(top_n, ROW_WINDOWS), "at long, rank int, movie_id int, score double")
    return best.select(*window_times(F.col("at")), "rank", "movie_id", "score")


@dataclass
class LeaderboardWriter:
    """Takes the place of the speed view's store in a stream, and also keeps the leaderboards up to date.

    Each batch ranks the windows that it changed again, from all their movies.
    A batch that runs twice writes the same.
    """
    speed: WindowStore
    boards: UpsertStore
    catalog: DataFrame
    until_ms: int = DEFAULT_AS_OF_MS
    top_n: int = SCORING.top_n

    def write_batch(self, batch: DataFrame, batch_id: int, panes: DataFrame) -> None:
        """Store the changed (packed) windows and rank them again; ``panes`` has the sums of all movies around them."""
        spark = batch.sparkSession
        path = self.speed.write_batch(batch, batch_id)
        changed = spark.read.schema(self.speed.schema).parquet(path).groupBy("block").agg(F.bit_or("windows").alias("changed"))
        runs = window_runs(panes.join(self.catalog, "movie_id", "left_semi"))
        ended = F.lit((self.until_ms - SPEED.size_ms) // SPEED.slide_ms + 1)
        runs = runs.withColumn("until", F.least("until", ended)).filter(F.col("at") < F.col("until"))
        rows = pack_runs(runs).join(F.broadcast(changed), "block") \
            .withColumn("windows", F.col("windows").bitwiseAND(F.col("changed"))).filter(F.col("windows") != 0)
        entry = F.struct("rank", "movie_id", "title", "score")
        ranked = rank_packed_windows(rows, self.top_n).join(self.catalog.select("movie_id", "title"), "movie_id") \
            .groupBy(*WINDOW).agg(F.array_sort(F.collect_list(entry)).alias("movies"))
        self.boards.write_batch(ranked, batch_id)


def current_leaderboards(spark: SparkSession, boards: UpsertStore) -> DataFrame:
    """``window_start, window_end, rank, movie_id, title, score`` as of the last finished batch."""
    return boards.current(spark).select(*WINDOW, F.inline("movies"))
