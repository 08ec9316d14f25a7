"""The index of similar items against comparing all of them."""

from __future__ import annotations

import random

from recflow.operators.neighbours import approximate_top_k_similar
from recflow.operators.topk import top_k_similar
from recflow.plans import discovery


def listed(rows) -> dict:
    found = {}
    for item, _, other, score in sorted(map(tuple, rows)):
        found.setdefault(item, []).append((other, score))
    return found


def test_recall_on_stored_movies(spark, mid_dir):
    exact = listed(discovery.similar_movies(spark, mid_dir).collect())
    found = listed(discovery.similar_movies_by_index(spark, mid_dir).collect())
    assert found.keys() == exact.keys() and all(len(found[movie]) == 5 for movie in exact)
    assert sum(len(set(found[movie]) & set(exact[movie])) for movie in exact) >= 0.9 * 5 * len(exact)


def test_all_cells_give_the_exact_answer(spark):
    pick = random.Random(6)
    rows = [(k, [float(pick.randrange(4)) for _ in range(3)]) for k in range(150)] + [(200, [0.0, 0.0, 0.0])]
    items = spark.createDataFrame(rows, "id int, features array<float>")
    exact = listed(top_k_similar(items, 4, "id", "other").collect())
    assert listed(approximate_top_k_similar(items, 4, "id", "other", cells=6, probes=6, group_items=10).collect()) == exact
    assert approximate_top_k_similar(items.limit(0), 4, "id", "other").count() == 0
    assert approximate_top_k_similar(items.filter("id = 200"), 4, "id", "other").count() == 0
