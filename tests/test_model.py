"""ALS fitting, prediction and evaluation on a planted low-rank matrix."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from recflow.plans.training import NothingScored, dot, evaluate_rmse, fit_als, model_factors, predict


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up ratings drawn from planted non-negative rank-3 factors plus noise."""
    rng = np.random.default_rng(4)
    users, movies = rng.uniform(0, 1.2, (80, 3)), rng.uniform(0, 1.2, (60, 3))
    rows = []
    pick = random.Random(2)
    for u in range(80):
        for m in pick.sample(range(60), 25):
            rows.append((u, m, float(np.clip(users[u] @ movies[m] + rng.normal(0, 0.1), 0.5, 5.0)), 0))
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating float, timestamp long")


def test_factors_are_non_negative_and_beat_the_mean(spark, planted):
    model = fit_als(planted, max_iter=5)
    factors = model_factors(model).collect()
    assert {r.kind for r in factors} == {"user", "movie"}
    assert all(len(r.features) == 10 and min(r.features) >= 0 for r in factors)
    scored = predict(model, planted)
    rmse = evaluate_rmse(scored).first().rmse
    mean = planted.agg(F.avg("rating")).first()[0]
    base = planted.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < base


def test_predictions_are_factor_dot_products(spark, planted):
    model = fit_als(planted)
    scored = predict(model, planted)
    u = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    m = model.itemFactors.select(F.col("id").alias("movie_id"), F.col("features").alias("mf"))
    check = scored.join(u, "user_id").join(m, "movie_id") \
        .select((F.abs(F.col("prediction") - dot(F.col("uf"), F.col("mf")))).alias("d"))
    assert check.agg(F.max("d")).first()[0] < 1e-4


def test_cold_rows_are_dropped_and_empty_evaluation_fails(spark, planted):
    model = fit_als(planted)
    cold = spark.createDataFrame([(1000, 1, 3.0), (1, 1000, 3.0)], "user_id int, movie_id int, rating float")
    assert predict(model, cold).count() == 0
    with pytest.raises(NothingScored):
        evaluate_rmse(predict(model, cold))
