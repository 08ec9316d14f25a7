"""Fitted vectors of new users, similar movies, choice of settings and ranking quality, on made-up rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from recflow.operators.foldin import fold_in, solve_non_negative
from recflow.operators.topk import top_k_similar
from recflow.plans.discovery import fold_in_recommendations
from recflow.plans.ingest import training_ratings
from recflow.plans.training import holdout_split
from recflow.sources.tables import movie_factors, user_factors


def best_of_all_supports(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The minimum by trying every set of entries that may differ from zero."""
    best, found = 0.0, np.zeros(len(b))
    for size in range(1, len(b) + 1):
        for some in map(list, combinations(range(len(b)), size)):
            x = np.zeros(len(b))
            x[some] = np.linalg.solve(a[np.ix_(some, some)], b[some])
            value = x @ a @ x / 2 - b @ x
            if x.min() >= 0 and value < best:
                best, found = value, x
    return found


def test_solver_finds_the_constrained_minimum():
    random = np.random.default_rng(3)
    rows = random.normal(0, 1, (40, 6, 5))
    a, b = np.einsum("nri,nrj->nij", rows, rows) + 0.05 * np.eye(5), random.normal(0, 2, (40, 5))
    assert np.allclose(solve_non_negative(a, b), [best_of_all_supports(*x) for x in zip(a, b)], atol=1e-9)


def test_new_users_get_the_vector_that_fits_their_ratings(spark):
    movies = {1: [1.0, 0.5], 2: [0.25, 2.0], 3: [0.0, 0.0]}
    ratings = [(7, 1, 4.0), (7, 2, 1.0), (7, 2, 1.0), (7, 99, 5.0), (8, 3, 2.0), (9, 99, 5.0)]
    got = {r.user_id: r.features for r in fold_in(
        spark.createDataFrame(ratings, "user_id int, movie_id int, rating float"),
        spark.createDataFrame(list(movies.items()), "movie_id int, features array<float>"), 0.1).collect()}
    m = np.array([movies[1], movies[2], movies[2]])
    want = best_of_all_supports(m.T @ m + 0.3 * np.eye(2), m.T @ np.array([4.0, 1.0, 1.0]))
    assert set(got) == {7, 8} and np.allclose(got[7], want, atol=1e-9) and got[8] == [0.0, 0.0]


def test_only_users_without_a_vector_are_folded_in(spark, small_dir):
    got = fold_in_recommendations(spark, small_dir).collect()
    known = {r.user_id for r in user_factors(spark, small_dir).collect()}
    movies = movie_factors(spark, small_dir).select("movie_id")
    rated = {r.user_id for r in training_ratings(spark, small_dir).join(movies, "movie_id").select("user_id").distinct().collect()}
    assert {r.user_id for r in got} == rated - known
    assert len(got) == 5 * len(rated - known) and all(r["rank"] in range(1, 6) for r in got)


def test_similar_items_leave_out_the_item_itself(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [1.0, 1.0]), (4, [0.0, 0.0])], "movie_id int, features array<float>")
    want = {(1, 1, 2, 1.0), (1, 2, 3, 0.707107), (1, 3, 4, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.707107), (2, 3, 4, 0.0),
            (3, 1, 1, 0.707107), (3, 2, 2, 0.707107), (3, 3, 4, 0.0), (4, 1, 1, 0.0), (4, 2, 2, 0.0), (4, 3, 3, 0.0)}
    for size in (1 << 20, 40):   # all items at once, and in chunks
        assert {tuple(r) for r in top_k_similar(items, 5, "movie_id", "similar", size).collect()} == want
