"""An idempotent upsert store for stream output on plain files.

Each micro-batch is written to a folder of its own, tagged with its batch
id, and only then recorded in a small commit log.  A replayed batch id
writes a new attempt folder and a new commit; readers take the latest
committed attempt of each batch id and, per key, the row of the greatest
batch id.  Folders without a commit (a batch that failed half-way) are
never read.  Compaction folds everything committed so far into one
snapshot, so readers only merge the snapshot with the batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path)
    except Exception as exc:  # no commit has been written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _append_commit(spark: SparkSession, log_path: str, batch_id: int, path: str) -> None:
    entry = spark.createDataFrame([(int(batch_id), path, None)], COMMIT_SCHEMA) \
        .withColumn("committed_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(log_path)


class UpsertStore:
    """Current rows by key, from per-batch folders and compacted snapshots."""

    def __init__(self, root: str, key: list[str], schema: T.StructType):
        self.root = root.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.values = [f.name for f in schema.fields if f.name not in self.key]
        self.stored_schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    @property
    def _compactions(self) -> str:
        return f"{self.root}/_compactions"

    def write_batch(self, batch: DataFrame, batch_id: int) -> str:
        """The ``foreachBatch`` writer: store this batch's changed rows under its id; returns their folder."""
        path = f"{self.root}/batches/batch_id={int(batch_id):012d}/attempt={uuid.uuid4().hex}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        batch.select(*cols, F.lit(int(batch_id)).cast("long").alias("batch_id")) \
            .write.mode("errorifexists").parquet(path)
        _append_commit(batch.sparkSession, self._commits, batch_id, path)
        return path

    def _latest_snapshot(self, spark: SparkSession):
        log = _read_log(spark, self._compactions)
        if log is None:
            return None
        return log.orderBy(F.col("batch_id").desc(), F.col("committed_at").desc()).limit(1).first()

    def _committed_batches(self, spark: SparkSession, after: int) -> list:
        """Latest committed attempt of every batch id after ``after``; a few rows of metadata."""
        log = _read_log(spark, self._commits)
        if log is None:
            return []
        latest = log.filter(F.col("batch_id") > F.lit(after)).groupBy("batch_id") \
            .agg(F.max_by("path", "committed_at").alias("path"))
        return latest.orderBy("batch_id").collect()

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """One row per key: its value from the greatest committed batch id, below ``before`` if given."""
        return self.stored_rows(spark, before)

    def stored_rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """What :meth:`current` returns, in the form in which it is stored."""
        snap = self._latest_snapshot(spark)
        if snap is not None and not self._paths(spark, snap.batch_id, before):
            return spark.read.schema(self.schema).parquet(snap.path)
        return self.newest(self.committed_rows(spark, before))

    def _paths(self, spark: SparkSession, after: int, before: int | None) -> list[str]:
        return [r.path for r in self._committed_batches(spark, after) if before is None or r.batch_id < before]

    def committed_rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows with their ``batch_id``, also those that a later batch replaces.  Reading them needs no shuffle."""
        snap = self._latest_snapshot(spark)
        upto = snap.batch_id if snap is not None else -1
        rows = spark.createDataFrame([], self.stored_schema)
        if snap is not None:
            rows = spark.read.schema(self.schema).parquet(snap.path).withColumn("batch_id", F.lit(int(upto)).cast("long"))
        paths = self._paths(spark, upto, before)
        if paths:
            batches = spark.read.schema(self.stored_schema).parquet(*paths)
            rows = batches if snap is None else rows.unionByName(batches)
        return rows

    def newest(self, rows: DataFrame) -> DataFrame:
        """Of rows with a ``batch_id``, those that no later batch replaces."""
        # Column by column, as Spark has to sort all rows to keep structs.
        return rows.groupBy(*self.key).agg(*[F.max_by(c, "batch_id").alias(c) for c in self.values])

    def last_batch_id(self, spark: SparkSession) -> int:
        log = _read_log(spark, self._commits)
        if log is None:
            return -1
        top = log.agg(F.max("batch_id").alias("m")).first().m
        return -1 if top is None else int(top)

    def compact(self, spark: SparkSession) -> str:
        """Write the current rows as a new snapshot folder, then commit it.

        Batch folders stay in place and readable until the snapshot commit
        exists; compacting again without new batches gives the same rows.
        """
        upto = self.last_batch_id(spark)
        snap = self._latest_snapshot(spark)
        if snap is not None and upto <= snap.batch_id:
            upto = snap.batch_id
        path = f"{self.root}/compacted/upto={int(upto):012d}/attempt={uuid.uuid4().hex}"
        self.stored_rows(spark).write.mode("errorifexists").parquet(path)
        _append_commit(spark, self._compactions, upto, path)
        return path

    def read_snapshot(self, spark: SparkSession) -> DataFrame:
        snap = self._latest_snapshot(spark)
        if snap is None:
            raise FileNotFoundError(f"no compacted snapshot under {self.root}")
        return spark.read.schema(self.schema).parquet(snap.path)
