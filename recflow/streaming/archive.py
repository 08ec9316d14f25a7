"""The event archive: every decoded message appended to the history as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recflow.sources.messages import archive_rows

ARCHIVE_TRIGGER = "30 seconds"


def start_archive(messages: DataFrame, archive_dir: str, checkpoint_dir: str,
                  trigger: str = ARCHIVE_TRIGGER, available_now: bool = False,
                  query_name: str | None = None) -> StreamingQuery:
    """Append the four event fields of every message to ``archive_dir``.

    Nothing is filtered, deduplicated or windowed: bad messages become null
    rows and redelivered bodies stay separate rows.  The file sink and its
    checkpoint give exactly-once output, so a restart on the same
    checkpoint neither loses nor repeats a message.  ``available_now`` runs
    through what has arrived and stops, for backfills and tests.
    """
    rows = archive_rows(messages)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", archive_dir).option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
