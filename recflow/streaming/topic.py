"""Reading the rating topic as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.schemas import MESSAGE_SCHEMA
from recflow.session import prepare


def read_topic(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
               **options: str) -> DataFrame:
    """The rating topic as a streaming DataFrame of ``msg_offset, broker_time, value``.

    With ``fmt='kafka'`` pass the usual ``kafka.bootstrap.servers`` and
    ``subscribe`` options (``startingOffsets`` defaults to latest, as a live
    subscriber would).  Any file format works too, given a folder of files
    that already hold the three message columns; new files are picked up as
    they arrive, and ``maxFilesPerTrigger`` bounds each micro-batch.
    """
    prepare(spark)
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("broker_time"), "value")
    if path is None:
        raise ValueError("a file-based topic needs a path")
    return reader.schema(MESSAGE_SCHEMA).load(path)
