"""Access to the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Every reader casts to the types the
jobs use, so that jobs never depend on how a table was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def as_int(col: str):
    """Cast an id to int; a value outside the 32-bit range becomes null."""
    return F.col(col).try_cast("int").alias(col)


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user vectors: ``user_id int, features array<float>``."""
    df = read_table(spark, data_dir, "user_factors")
    return df.select(as_int("user_id"), F.col("features").cast("array<float>").alias("features"))


def movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored movie vectors: ``movie_id int, features array<float>``."""
    df = read_table(spark, data_dir, "movie_factors")
    return df.select(as_int("movie_id"), F.col("features").cast("array<float>").alias("features"))


def stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored genre profiles, one row per insert: ``user_id, preferred_genres, stored_at``."""
    df = read_table(spark, data_dir, "user_profiles")
    return df.select(as_int("user_id"),
                     F.col("preferred_genres").cast("array<string>").alias("preferred_genres"),
                     F.col("stored_at").cast("timestamp").alias("stored_at"))
