"""Factor vectors for users whom a model doesn't know, fitted to its item vectors.

A user's ratings enter only through sums over them (the normal equations), so
Spark adds these up per user, in parts before the shuffle, and a user with
very many ratings is no heavier than others afterwards.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-12

# The solver runs in Python workers, which need numpy but no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_non_negative(squares: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each row the ``x >= 0`` that minimises ``x.A.x / 2 - b.x``; every ``A`` is positive definite.

    One entry after another is set to its best value given the others, in
    all rows at once.  Rows that no longer change are set aside.
    """
    x, left = np.zeros_like(targets), np.arange(len(targets))
    while len(left):
        a, b, now = squares[left], targets[left], x[left]
        moved = np.zeros(len(left))
        for k in range(b.shape[1]):
            best = np.maximum(now[:, k] + (b[:, k] - np.einsum("nk,nk->n", a[:, k], now)) / a[:, k, k], 0)
            moved = np.maximum(moved, np.abs(best - now[:, k]))
            now[:, k] = best
        x[left] = now
        left = left[moved > TOLERANCE * (1 + now.max(1))]
    return x


def fold_in(ratings: DataFrame, items: DataFrame, reg_param: float, user_col: str = "user_id",
            item_col: str = "movie_id") -> DataFrame:
    """``user_col, features`` for each user of ``ratings`` (user, item, ``rating``) who rated an item of ``items``.

    The vector has no negative entry and minimises the squared errors of the
    user's n ratings plus ``reg_param * n`` times its squared length.
    """
    items = items.filter(F.col("features").isNotNull())
    rank = items.agg(F.max(F.size("features"))).first()[0] or 0
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    rated = ratings.select(user_col, item_col, F.col("rating").cast("double").alias("rating")) \
        .join(items.select(item_col, F.col("features").cast("array<double>").alias("f")), item_col)
    sums = rated.groupBy(user_col).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(F.col("f")[i] * F.col("f")[j]).alias(f"s{i}_{j}") for i, j in pairs),
        *(F.sum(F.col("rating") * F.col("f")[i]).alias(f"t{i}") for i in range(rank)))
    equations = sums.select(user_col, "n", F.array(*(f"s{i}_{j}" for i, j in pairs)).cast("array<double>").alias("squares"),
                            F.array(*(f"t{i}" for i in range(rank))).cast("array<double>").alias("targets"))

    @F.pandas_udf("array<double>")
    def solve(n: pd.Series, squares: pd.Series, targets: pd.Series) -> pd.Series:
        if not len(n) or not rank:
            return pd.Series([[]] * len(n), dtype=object)
        count = n.to_numpy(float)[:, None]
        upper = np.stack(squares.to_numpy()) / count
        full = np.zeros((len(n), rank, rank))
        for column, (i, j) in enumerate(pairs):
            full[:, i, j] = full[:, j, i] = upper[:, column]
        return pd.Series(list(solve_non_negative(full + reg_param * np.eye(rank), np.stack(targets.to_numpy()) / count)))

    return equations.select(user_col, solve("n", "squares", "targets").alias("features"))
