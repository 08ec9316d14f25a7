"""Ingest jobs: seed history, CSV ratings, the catalog, message decoding and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.config import DEFAULT_AS_OF_MS
from recflow.functions.json import encode_event
from recflow.functions.time import to_epoch_ms, utc_date
from recflow.plans.layout import Layout, fresh_layout
from recflow.schemas import EVENT_COLUMNS
from recflow.sources import snapshots
from recflow.sources.catalog import build_catalog
from recflow.sources.csv import parse_csv_ratings
from recflow.sources.history import cast_events, clean_ratings, read_seed, union_history, write_seed
from recflow.sources.messages import archive_rows, decode_messages, quarantine
from recflow.sources.tables import read_table


def history_bootstrap(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Make the stored history the seed, cast to the event schema.

    Nothing is filtered or deduplicated; running it again replaces the seed
    rather than adding to it, and the stream archive's folder is untouched.
    Returns a read of the written seed.
    """
    layout = layout or fresh_layout(spark, "history")
    write_seed(read_table(spark, data_dir, "rating_history"), layout.seed)
    return read_seed(spark, layout.seed)


def ratings_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from CSV text lines: ``line_no, user_id, movie_id, rating``."""
    text = read_table(spark, data_dir, "csv_ratings")
    return parse_csv_ratings(text).select("line_no", "user_id", "movie_id", "rating")


def catalog_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as used by serving: one row per movie with its genre list."""
    return build_catalog(read_table(spark, data_dir, "movie_catalog"))


def catalog_load(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Build the catalog and publish it as a new snapshot; returns the newest snapshot."""
    layout = layout or fresh_layout(spark, "catalog")
    snapshots.publish(catalog_frame(spark, data_dir), layout.catalog)
    return snapshots.read_latest(spark, layout.catalog)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, "rating_messages"))


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event row per message: ``msg_offset`` and the decoded fields plus ``event_time``."""
    return decoded_messages(spark, data_dir).select("msg_offset", *EVENT_COLUMNS, "event_time")


def message_quarantine(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Publish the messages that are not valid rating events as the newest quarantine snapshot.

    The archive keeps every message; quarantine is a copy for inspection.
    """
    layout = layout or fresh_layout(spark, "quarantine")
    bad = quarantine(read_table(spark, data_dir, "rating_messages"))
    snapshots.publish(bad, layout.quarantine)
    return snapshots.read_latest(spark, layout.quarantine)


def export_messages(ratings: DataFrame, sent_at_ms: int) -> DataFrame:
    """One JSON message per rating row, stamped with the send time."""
    return ratings.select(encode_event(F.col("user_id"), F.col("movie_id"), F.col("rating"),
                                       F.lit(sent_at_ms).cast("long")).alias("value"))


def publish_messages(messages: DataFrame, target: str, fmt: str = "text", **options: str) -> None:
    """Send messages to a topic (``fmt='kafka'`` with ``topic`` and broker options) or a text folder."""
    writer = messages.write.format(fmt).options(**options)
    if fmt == "text":
        writer.mode("append").save(target)
    else:
        writer.save()


def event_export(spark: SparkSession, data_dir: str, sent_at=DEFAULT_AS_OF_MS,
                 layout: Layout | None = None) -> DataFrame:
    """Export the imported CSV ratings as rating messages into a text outbox; returns what was written."""
    layout = layout or fresh_layout(spark, "export")
    messages = export_messages(ratings_csv_import(spark, data_dir), to_epoch_ms(sent_at))
    publish_messages(messages, layout.outbox)
    return spark.read.text(layout.outbox)


def history_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole history: stored rows plus every archived message, as a multiset union."""
    seed = cast_events(read_table(spark, data_dir, "rating_history"))
    archive = archive_rows(read_table(spark, data_dir, "rating_messages"))
    return union_history(seed, archive)


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows usable for training: ids and a non-NaN rating present."""
    return clean_ratings(history_with_archive(spark, data_dir))


def with_event_date(history: DataFrame) -> DataFrame:
    return history.withColumn("event_date", utc_date(F.col("timestamp")))


def history_by_event_date(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Rewrite the history partitioned by UTC event date so time-bounded reads prune files.

    Rows are dealt out by date before the write, and adaptive execution splits
    a busy date, or the rows without one, over several tasks.
    """
    layout = layout or fresh_layout(spark, "history")
    dated = with_event_date(history_with_archive(spark, data_dir))
    path = snapshots.publish(dated.hint("rebalance", "event_date"), layout.history_by_date, partition_by=["event_date"])
    return read_history_by_date(spark, path)


def read_history_by_date(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.schema(
        "user_id int, movie_id int, rating float, timestamp bigint, event_date date").parquet(path)
    return back.select(*EVENT_COLUMNS, "event_date")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.

HISTORY_CAST_SQL = """
SELECT TRY_CAST(user_id AS INTEGER) AS user_id, TRY_CAST(movie_id AS INTEGER) AS movie_id,
       CAST(rating AS FLOAT) AS rating, CAST("timestamp" AS BIGINT) AS "timestamp"
FROM rating_history"""

# Strict JSON objects only; integers must fit their field, numbers where an
# integer is expected and strings where a number is expected become null.
DECODED_MESSAGES_CTE = """
body AS (
  SELECT msg_offset, broker_time, value, try(decode(value)) AS txt FROM rating_messages
),
parsed AS (
  SELECT msg_offset, broker_time, value,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN
           CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j
  FROM body
),
decoded AS (
  SELECT msg_offset, broker_time, value,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.movie_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.movie_id') AS INTEGER) END AS movie_id,
    CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(j, '$.rating') AS FLOAT) END AS rating,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp"
  FROM parsed
)"""

EVENT_DECODE_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT msg_offset, user_id, movie_id, rating, "timestamp",
       try(make_timestamp("timestamp" * 1000)) AS event_time
FROM decoded"""

ARCHIVE_ROWS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT user_id, movie_id, rating, "timestamp" FROM decoded"""

HISTORY_BOOTSTRAP_SQL = HISTORY_CAST_SQL

HISTORY_WITH_ARCHIVE_CTE = f"""
{DECODED_MESSAGES_CTE},
history AS (
  {HISTORY_CAST_SQL}
  UNION ALL
  SELECT user_id, movie_id, rating, "timestamp" FROM decoded
)"""

HISTORY_WITH_ARCHIVE_SQL = f"WITH {HISTORY_WITH_ARCHIVE_CTE} SELECT * FROM history"

TRAINING_RATINGS_CTE = f"""
{HISTORY_WITH_ARCHIVE_CTE},
clean AS (
  SELECT * FROM history
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)"""

TRAINING_RATINGS_SQL = f"WITH {TRAINING_RATINGS_CTE} SELECT * FROM clean"

HISTORY_BY_EVENT_DATE_SQL = f"""
WITH {HISTORY_WITH_ARCHIVE_CTE}
SELECT *, CAST(try(make_timestamp("timestamp" * 1000)) AS DATE) AS event_date FROM history"""

RATINGS_CSV_IMPORT_SQL = r"""
WITH t AS (
  SELECT line_no,
         regexp_replace(user_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS u,
         regexp_replace(movie_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS m,
         regexp_replace(rating, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS r
  FROM csv_ratings
)
SELECT line_no,
       CASE WHEN regexp_full_match(u, '-?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS user_id,
       CASE WHEN regexp_full_match(m, '-?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS movie_id,
       CASE WHEN regexp_full_match(r, '[0-9]*\.?[0-9]*') AND regexp_matches(r, '[0-9]')
            THEN TRY_CAST(r AS FLOAT) END AS rating
FROM t"""

CATALOG_CTE = """
listing AS (
  SELECT TRY_CAST(movie_id AS INTEGER) AS movie_id, title, genres,
         row_number() OVER (PARTITION BY TRY_CAST(movie_id AS INTEGER)
                            ORDER BY title ASC NULLS FIRST, coalesce(genres, '') ASC) AS pick
  FROM movie_catalog
),
catalog AS (
  SELECT movie_id, title,
         CASE WHEN genres IS NULL OR genres = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(genres, '|') END AS genres
  FROM listing WHERE pick = 1 AND movie_id IS NOT NULL
)"""

CATALOG_LOAD_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"
