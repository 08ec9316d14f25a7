"""Documents told apart by id and text, since an id may be missing or come with several texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key() -> Column:
    """A hash of column ``text``."""
    return F.xxhash64("text").alias("text_key")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text aren't in ``dropped`` (``doc_id, text_key``, no repeats)."""
    gone = dropped.select(F.col("doc_id").alias("dropped id"), F.col("text_key").alias("dropped text"))
    same = F.col("doc_id").eqNullSafe(F.col("dropped id")) & (F.xxhash64("text") == F.col("dropped text"))
    return docs.join(gone, same, "left_anti")
