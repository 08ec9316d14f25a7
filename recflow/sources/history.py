"""Rating history: typed reads, the seed folder, the stream archive and their union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.schemas import EVENT_COLUMNS
from recflow.session import prepare
from recflow.sources import snapshots


def cast_events(df: DataFrame) -> DataFrame:
    """Cast any rating rows to the event schema; out-of-range ids become null, NaN stays."""
    return df.select(
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("movie_id").try_cast("int").alias("movie_id"),
        F.col("rating").try_cast("float").alias("rating"),
        F.col("timestamp").try_cast("long").alias("timestamp"),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history dataset (such as the archive folder) in the event schema."""
    prepare(spark)
    return cast_events(spark.read.parquet(path))


def write_seed(df: DataFrame, seed_dir: str) -> None:
    """Make these rows the seed, in place of an earlier one.  The archive lives elsewhere."""
    snapshots.publish(cast_events(df), seed_dir)


def read_seed(spark: SparkSession, seed_dir: str) -> DataFrame:
    """The newest seed."""
    prepare(spark)
    return cast_events(snapshots.read_latest(spark, seed_dir))


def union_history(seed: DataFrame, archive: DataFrame) -> DataFrame:
    """Seed rows together with every archived event; a multiset union."""
    return cast_events(seed).unionByName(cast_events(archive))


def clean_ratings(history: DataFrame) -> DataFrame:
    """Rows usable for training: both ids and a non-NaN rating present."""
    return history.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                          & F.col("rating").isNotNull() & ~F.isnan("rating")) \
        .select(*EVENT_COLUMNS)
