"""Sampling, the holdout split, exact per-group selection and factor top-k."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F
from recflow.operators.topk import _item_blocks, _longest_first, _top_k_of_blocks, _top_k_rows, top_k_by_dot
from recflow.plans.training import als_blocks, split_holdout, train_quota
from recflow.sources.staging import materialize


def made_up_ratings(spark, n_users=40, hot_share=0.33, n=6000, seed=3):
    """Made-up ratings: one hot user with a third of the rows, and exact repeats."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = 13 if rng.random() < hot_share else rng.randrange(n_users)
        rows.append((user, rng.randrange(50), rng.choice([0.5, 1.0, 3.5, 5.0]), 1_700_000_000_000 + i))
    rows += rows[:60]
    rows += [(99, 1, 4.0, 5)] * 3
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating float, timestamp long")


def test_holdout_split_meets_quota_and_keeps_rows(spark):
    df = made_up_ratings(spark)
    split = split_holdout(df, 0.8, seed=5).cache()
    assert split.drop("split").exceptAll(df).count() == 0 and df.exceptAll(split.drop("split")).count() == 0
    trains = split.filter("split = 'train'").groupBy("user_id").count()
    quota = train_quota(df, 0.8)
    wrong = quota.join(trains, "user_id", "left").filter(F.coalesce("count", F.lit(0)) != F.col("train_limit"))
    assert wrong.count() == 0
    again = split_holdout(df.repartition(5), 0.8, seed=5)
    assert split.exceptAll(again).count() == 0


def test_holdout_split_shuffles_ratings_once(spark):
    plan = split_holdout(made_up_ratings(spark), 0.8, seed=5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "FileScan" not in plan


def test_more_ratings_are_split_in_more_tasks(spark):
    df = made_up_ratings(spark, n=500)
    usual, spread = split_holdout(df, 0.8, seed=5), split_holdout(df, 0.8, seed=5, task_rows=20)
    assert spread.rdd.getNumPartitions() == math.ceil(df.count() / 20)
    assert usual.count() == spread.count() and usual.exceptAll(spread).count() == 0


def test_holdout_split_is_the_same_for_busy_users(spark):
    df = made_up_ratings(spark)
    usual, spread = split_holdout(df, 0.8, seed=5), split_holdout(df, 0.8, seed=5, part_rows=300)
    assert usual.count() == spread.count()
    assert usual.exceptAll(spread).count() == 0




def test_quota_values(spark):
    rows = [(u, 1, 1.0, 0) for u, total in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (10, 10)] for _ in range(total)]
    df = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, timestamp long")
    got = {r.user_id: r.train_limit for r in train_quota(df, 0.8).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 10: 8}


def test_top_k_of_many_columns_breaks_ties_by_column():
    pick = np.random.default_rng(3)
    for top in (3, 40, 10_000):     # many, some and few equal scores
        scores = pick.integers(0, top, (20, 1000)).astype(float)
        want = np.argsort(-scores, axis=1, kind="stable")[:, :5]
        assert (_top_k_rows(np.arange(1000), scores, 5) == want).all()


def test_top_k_of_blocks_equals_scoring_all_items():
    pick = np.random.default_rng(5)
    ids = np.sort(pick.choice(100_000, 7000, replace=False))
    matrix, users = pick.integers(-2, 9, (7000, 4)) / 64, pick.integers(-2, 9, (300, 4)) / 64   # many equal scores
    users[0] = 0
    found, scores = _top_k_of_blocks(users, _item_blocks(*_longest_first(ids, matrix)), 5)
    want = np.argsort(-(users @ matrix.T), axis=1, kind="stable")[:, :5]
    assert (found == ids[want]).all() and (scores == np.take_along_axis(users @ matrix.T, want, axis=1)).all()


def test_items_too_short_to_be_among_the_best_are_not_scored():
    long = (np.array([4, 7]), np.array([[3.0, 0.0], [2.0, 2.0]]), 3.0)
    short = (np.array([1, 2]), None, 0.5)     # scoring it would fail
    found, _ = _top_k_of_blocks(np.array([[1.0, 0.0], [1.0, 1.0]]), [long, short], 2)
    assert found.tolist() == [[4, 7], [7, 4]]


def test_users_are_scored_on_all_cores(spark):
    factors = spark.createDataFrame([(k, [float(k)]) for k in range(50)], "user_id int, features array<float>").coalesce(1)
    found = top_k_by_dot(factors, factors.withColumnRenamed("user_id", "movie_id"), 5)
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_more_ratings_are_fitted_in_more_blocks(spark):
    ratings = made_up_ratings(spark, n=500)
    assert als_blocks(ratings) == max(10, spark.sparkContext.defaultParallelism)
    assert als_blocks(ratings, block_ratings=10) == math.ceil(ratings.count() / 10)


def brute_top_k(users, movies, k):
    out = {}
    for u, uf in users:
        scores = sorted(((-float(np.dot(np.asarray(uf, float), np.asarray(mf, float))), m) for m, mf in movies))
        out[u] = [(m, -s) for s, m in scores[:k]]
    return out


def test_top_k_matches_brute_force_and_chunking(spark):
    rng = random.Random(9)
    users = [(u, [rng.randrange(4) / 64 for _ in range(10)]) for u in range(30)]
    movies = [(m, [rng.randrange(4) / 64 for _ in range(10)]) for m in range(0, 200, 3)]
    u = spark.createDataFrame(users, "user_id int, features array<float>")
    m = spark.createDataFrame(movies, "movie_id int, features array<float>")
    want = brute_top_k(users, movies, 5)
    for limit in (100_000, 2_200):  # bytes: all movies at once, or about 25
        got = {}
        for r in top_k_by_dot(u, m, 5, max_broadcast_bytes=limit).orderBy("user_id", "rank").collect():
            got.setdefault(r.user_id, []).append((r.movie_id, r.score))
        assert got == want


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    rows = made_up_ratings(spark, n=500)
    derived = rows.withColumn("doubled", F.col("rating") * 2).filter(F.col("user_id").isNotNull())
    staged = materialize(derived, "test")
    assert staged.exceptAll(derived).count() == 0 and derived.exceptAll(staged).count() == 0
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "doubled" in plan and "Filter" not in plan
