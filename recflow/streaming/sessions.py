"""Rating sessions kept by a stream; late ratings may extend sessions or join two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recflow.config import DEFAULT_AS_OF_MS
from recflow.functions.time import ms_literal
from recflow.operators.sessions import PIECE_SCHEMA, join_pieces, session_pieces
from recflow.streaming.upserts import UpsertStore


def session_store(root: str) -> UpsertStore:
    """The store of session pieces, keyed by user and piece."""
    return UpsertStore(root, ["user_id", "piece"], PIECE_SCHEMA)


def start_sessions(ratings: DataFrame, store: UpsertStore, checkpoint_dir: str, until_ms: int = DEFAULT_AS_OF_MS,
                   available_now: bool = False) -> StreamingQuery:
    """Keep the pieces of all sessions up to date; ratings dated after ``until_ms`` are left out.

    There is no watermark, so ratings count however late they are.  The state
    is one row per user and half hour in which they rated.
    """
    pieces = session_pieces(ratings.filter(F.col("event_time") <= ms_literal(until_ms)))
    writer = pieces.writeStream.outputMode("update").foreachBatch(store.write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_sessions(spark: SparkSession, store: UpsertStore) -> DataFrame:
    """The sessions as of the last finished batch."""
    return join_pieces(store.current(spark))
