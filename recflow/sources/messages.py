"""Rating messages: decoding, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.functions.json import decode_event
from recflow.functions.time import millis_to_timestamp
from recflow.schemas import EVENT_COLUMNS


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One event row per message; malformed content becomes nulls, never an error.

    Adds ``event_time`` (the epoch-ms ``timestamp`` as a timestamp).  Works on
    tables and on streams alike.
    """
    # The body is parsed once per message.  Spreading the struct with inline
    # over a one-element array puts a Generate between the parse and later
    # filters on the decoded fields, so the optimizer cannot copy the parse
    # into a scan-side filter, where every copy would parse the body again.
    event = decode_event(F.col("value"))
    return (messages.select(*keep, F.inline(F.array(event)))
            .select(*keep, *EVENT_COLUMNS)
            .withColumn("event_time", millis_to_timestamp(F.col("timestamp"))))


def archive_rows(messages: DataFrame) -> DataFrame:
    """The archive content: the four event fields of every message, nothing filtered."""
    return decode_messages(messages, keep=()).select(*EVENT_COLUMNS)


def invalid_fields(decoded: DataFrame) -> F.Column:
    """Comma-separated names of the null (or NaN rating) fields, '' when the event is valid."""
    checks = [
        F.when(F.col("user_id").isNull(), F.lit("user_id")),
        F.when(F.col("movie_id").isNull(), F.lit("movie_id")),
        F.when(F.col("rating").isNull() | F.isnan("rating"), F.lit("rating")),
        F.when(F.col("timestamp").isNull(), F.lit("timestamp")),
    ]
    return F.concat_ws(",", *checks)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot count as a rating event, with the fields that failed.

    ``value`` is the body as text with invalid UTF-8 replaced by U+FFFD.
    """
    decoded = decode_messages(messages, keep=("msg_offset", "broker_time", "value"))
    return (decoded.withColumn("null_fields", invalid_fields(decoded))
            .filter(F.col("null_fields") != F.lit(""))
            .select("msg_offset", "broker_time",
                    F.make_valid_utf8("value").cast("string").alias("value"),
                    "null_fields"))


def valid_ratings(messages: DataFrame) -> DataFrame:
    """The messages that quarantine leaves out: ``msg_offset, broker_time`` and the event with all its fields."""
    decoded = decode_messages(messages, keep=("msg_offset", "broker_time"))
    return decoded.filter(invalid_fields(decoded) == F.lit(""))
