"""An index for the most similar items of very large catalogs.

:func:`recflow.operators.topk.top_k_similar` compares every item with every other
one.  Here, k-means cells cut the items up by direction, and an item is compared
only with those in the cells nearest to it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.operators.ranking import rank_within
from recflow.operators.topk import _rounded_cosine, _top_k_rows
from recflow.sources.staging import materialize

# Share of the cells that an item looks into, but at least so many.
PROBED_SHARE, MIN_PROBES = 0.02, 8
# A cell with more items is split, so that one task never holds more.
GROUP_ITEMS = 20_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_cells(vectors: np.ndarray, centers: np.ndarray, count: int) -> np.ndarray:
    """For each vector the ``count`` cells whose centers have the greatest cosine, best first."""
    cosines = vectors @ (centers / np.maximum(np.linalg.norm(centers, axis=1), 1e-300)[:, None]).T
    return np.argsort(-cosines, axis=1, kind="stable")[:, :count]


def approximate_top_k_similar(items: DataFrame, k: int, item_col: str, similar_col: str, cells: int | None = None,
                              probes: int | None = None, group_items: int = GROUP_ITEMS, seed: int = 42) -> DataFrame:
    """``item_col, rank, similar_col, score`` as of ``top_k_similar``, but only from the ``probes`` cells nearest to an item.

    There are as many ``cells`` as the square root of the number of items, unless
    given.  With as many probes as cells, the answer is exact.  Every item is
    indexed and gets ``k`` others, if its cells hold so many.  Items whose
    vector is all zeros are like none: they get the lowest ids with score 0 and are listed for no other.
    """
    items = materialize(items.filter(F.col(item_col).isNotNull() & F.col("features").isNotNull())
                        .select(F.col(item_col).cast("int").alias("id"), F.col("features").cast("array<double>").alias("features")), "items")
    zero = F.forall("features", lambda x: x == 0)
    pointing = items.filter(~zero)
    count = pointing.count()
    cells = max(1, min(count, cells or math.isqrt(count)))
    probes = min(cells, probes or max(MIN_PROBES, math.ceil(cells * PROBED_SHARE)))
    # One row per item and cell that it looks into; its own cell is the first.
    if cells > 1:
        model = KMeans(k=cells, seed=seed, distanceMeasure="cosine", maxIter=10).fit(
            pointing.select(array_to_vector("features").alias("features")))
        centers = np.array(model.clusterCenters())
    else:
        centers = np.ones((1, 1))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = nearest_cells(np.array(batch["features"].tolist()), centers, probes) if cells > 1 else np.zeros((len(batch), 1), int)
            yield batch.assign(cells=near.tolist())

    placed = materialize(pointing.mapInPandas(place, "id int, features array<double>, cells array<int>"), "placed_items")
    own = F.col("cells")[0]
    sizes = placed.groupBy(own.alias("cell")).count().select("cell", F.ceil(F.col("count") / group_items).cast("int").alias("parts"))
    asking = placed.select("id", "features", F.explode("cells").alias("cell"))
    # A busy cell is cut into parts, and so are those who ask it; each part of one meets each of the other.
    asked = asking.groupBy("cell").count().select("cell", F.ceil(F.col("count") / group_items).cast("int").alias("turns"))
    sizes = sizes.join(asked, "cell")
    members = placed.withColumn("cell", own).join(sizes, "cell").select(
        F.col("id").alias("other"), F.col("features").alias("direction"), "cell", F.pmod(F.hash("id"), F.col("parts")).alias("part"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
    queries = asking.join(sizes, "cell").select(
        "id", "features", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.hash("id"), F.col("turns")).alias("turn"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "other": [], "score": []})]
        if len(left) and len(right):
            right = right.sort_values("other")
            others, matrix = right["other"].to_numpy(), np.array(right["direction"].tolist())
            for low in range(0, len(left), 500):
                ids, vectors = left["id"].to_numpy()[low:low + 500], np.array(left["features"].tolist()[low:low + 500])
                scores = _rounded_cosine(vectors @ matrix.T, ids, vectors, others, matrix)
                best = _top_k_rows(others, scores, k)
                found.append(pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "other": others[best].ravel(),
                                           "score": np.take_along_axis(scores, best, axis=1).ravel()}))
        found = pd.concat(found)
        return found[found["score"] > -np.inf].astype({"id": "int32", "other": "int32"})

    where = ["cell", "part", "turn"]
    found = queries.groupBy(*where).cogroup(members.groupBy(*where)).applyInPandas(compare, "id int, other int, score double")
    lowest = items.select(F.col("id").alias("other")).orderBy("other").limit(k + 1)
    without = items.filter(zero).select("id").join(F.broadcast(lowest), F.col("id") != F.col("other")).withColumn("score", F.lit(0.0))
    return rank_within(found.unionByName(without), ["id"], [F.col("score").desc(), F.col("other")]).filter(F.col("rank") <= k) \
        .select(F.col("id").alias(item_col), "rank", F.col("other").alias(similar_col), "score")
