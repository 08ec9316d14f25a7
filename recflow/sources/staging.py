"""Intermediate results as Parquet tables in the shared folder."""

from __future__ import annotations

import atexit
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame

from recflow.session import new_work_dir

log = logging.getLogger("recflow.staging")

# The tables that :func:`materialize` wrote and that still exist: those of the
# innermost :func:`temporary_tables`, and those that last until Python ends.
_temporary: ContextVar[list | None] = ContextVar("temporary tables", default=None)
_lasting: list = []


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage: write ``df`` once as a Parquet table and read it back.

    The table goes to a new folder under the shared checkpoint root, so it
    survives lost executors; later branches read only the columns they
    need, and the planner sees the table's real size when it decides
    whether a side is small enough to broadcast.  It is removed at the end of
    the :func:`temporary_tables` around it, or else when Python ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"staged/{name}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    tables = _temporary.get()
    (_lasting if tables is None else tables).append((folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(tables: list) -> None:
    while tables:
        files, folder = tables.pop()
        try:
            files.delete(folder, True)
        except (Py4JError, OSError) as error:     # Spark is gone, or the folder can't be reached
            log.warning("a staged table was not removed: %s", error)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables staged inside when the block ends.  Nothing that still reads them may leave it."""
    tables: list = []
    outer = _temporary.set(tables)
    try:
        yield
    finally:
        _temporary.reset(outer)
        _remove(tables)


def materialize_result(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`materialize` what ``build`` returns, and remove the tables that it staged on the way."""
    around = _temporary.get()
    with temporary_tables():
        result = build()
        inner = _temporary.set(around)
        try:
            return materialize(result, name)
        finally:
            _temporary.reset(inner)


atexit.register(_remove, _lasting)
