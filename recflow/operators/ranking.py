"""Ranking helpers for bounded groups and global top-n lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_top_n(top_n: int) -> int:
    if top_n is None or int(top_n) < 0:
        raise ValueError(f"top_n must be a non-negative integer, got {top_n!r}")
    return int(top_n)


def top_n_global(df: DataFrame, top_n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``top_n`` rows by ``order`` with a 1-based rank.

    Spark plans this as a per-partition top-n followed by one small merge
    (``TakeOrderedAndProject``), so only top_n rows per task move.
    """
    top_n = check_top_n(top_n)
    best = df.orderBy(*order).limit(top_n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Row number per group.  Only for groups with a known small bound (e.g. k per user)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
