"""Top-k items per user by the dot product of factor vectors.

Users stay where they are: each task scores its users against the item
matrix and keeps k items per user, so the output is k rows per user and
no user-item pair is ever materialised as a row.  The item matrix is
broadcast only after its size has been checked against
``max_broadcast_bytes``; a larger item set is cut into hash chunks, of which
one at a time is broadcast and scored, and the per-chunk candidates (k per
user and chunk) are reduced to the final k.

A dot product is at most the product of the vectors' lengths.  So items are
scored from the longest vector down, until no further item can be among a
user's k best.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.sources.staging import materialize

DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
_SCORE_CELLS = 4_000_000
_GROUP_COLUMNS = 64
# Scores of so many users and items at once stay in a processor's cache.
_BLOCK_USERS, _BLOCK_ITEMS = 512, 2048

# The scoring kernel below runs in Python workers.  Shipping this module by
# value means executors need numpy and pandas, not an installed copy of the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _top_k_rows(ids: np.ndarray, scores: np.ndarray, k: int):
    """Row-wise top k of a score matrix; ties go to the lower column (item order).

    Columns are first compared in groups.  The k-th greatest of the groups'
    maxima is at most the k-th greatest score, and few scores reach it.
    """
    n, m = scores.shape
    k = min(k, m)
    if k == 0:
        return np.empty((n, 0), dtype=np.int64)
    n_groups = m // _GROUP_COLUMNS
    if n_groups < k:
        return _top_k_of_ties(scores, k)
    maxima = scores[:, :n_groups * _GROUP_COLUMNS].reshape(n, _GROUP_COLUMNS, n_groups).max(axis=1)
    near = scores >= np.partition(maxima, n_groups - k, axis=1)[:, n_groups - k][:, None]
    if np.count_nonzero(near) > scores.size // 8:
        return _top_k_of_ties(scores, k)
    rows, cols = np.nonzero(near)
    order = np.lexsort((cols, -scores[rows, cols], rows))
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return cols[order][place < k].reshape(n, k)


def _top_k_of_ties(scores: np.ndarray, k: int):
    """:func:`_top_k_rows` for few columns, or many equal scores: its memory doesn't grow with the ties."""
    n, m = scores.shape
    kth = np.partition(scores, m - k, axis=1)[:, m - k][:, None]
    greater = scores > kth
    equal = scores == kth
    room = k - greater.sum(axis=1, keepdims=True)
    chosen = greater | (equal & (np.cumsum(equal, axis=1) <= room))
    cols = np.nonzero(chosen)[1].reshape(n, k)
    picked = np.take_along_axis(scores, cols, axis=1)
    order = np.lexsort((cols, -picked), axis=1)
    return np.take_along_axis(cols, order, axis=1)


def _longest_first(ids: np.ndarray, matrix: np.ndarray):
    """Items dealt into blocks by falling length, and by id within a block."""
    order = np.argsort(-(matrix ** 2).sum(1), kind="stable")
    order = order[np.lexsort((ids[order], np.arange(len(ids)) // _BLOCK_ITEMS))]
    return ids[order], matrix[order]


def _item_blocks(ids: np.ndarray, matrix: np.ndarray) -> list:
    """``ids, vectors, greatest length`` of each block of :func:`_longest_first`."""
    lengths = np.sqrt((matrix ** 2).sum(1))
    return [(ids[lo:lo + _BLOCK_ITEMS], matrix[lo:lo + _BLOCK_ITEMS], lengths[lo:lo + _BLOCK_ITEMS].max())
            for lo in range(0, len(ids), _BLOCK_ITEMS)]


def _top_k_of_blocks(vectors: np.ndarray, blocks: list, k: int):
    """Ids and scores of each user's k best items; ties go to the lower id.  ``blocks`` come by falling length."""
    k = min(k, sum(len(ids) for ids, _, _ in blocks))
    best = np.full((len(vectors), k), -np.inf)
    best_ids = np.full((len(vectors), k), np.iinfo(np.int64).max)
    # A little more than the length, as scores are rounded.
    reach = np.sqrt((vectors ** 2).sum(1)) * (1 + 1e-9)
    open_users = np.arange(len(vectors) if k else 0)
    for ids, matrix, longest in blocks:
        open_users = open_users[~(reach[open_users] * longest < best[open_users, -1])]
        if len(open_users) == 0:
            break
        scores = vectors[open_users] @ matrix.T
        cols = _top_k_rows(ids, scores, k)
        found = np.hstack([best[open_users], np.take_along_axis(scores, cols, axis=1)])
        found_ids = np.hstack([best_ids[open_users], ids[cols]])
        order = np.lexsort((found_ids, -found), axis=1)[:, :k]
        best[open_users] = np.take_along_axis(found, order, axis=1)
        best_ids[open_users] = np.take_along_axis(found_ids, order, axis=1)
    return best_ids, best


def _rounded_cosine(dots: np.ndarray, ids: np.ndarray, vectors: np.ndarray, item_ids: np.ndarray,
                    matrix: np.ndarray) -> np.ndarray:
    """Cosines rounded half up to six places, 0 for a zero vector and minus infinity for an item with itself."""
    lengths = np.sqrt(np.outer((vectors ** 2).sum(1), (matrix ** 2).sum(1)))
    cosines = np.divide(dots, lengths, out=np.zeros_like(dots), where=lengths > 0)
    return np.where(ids[:, None] == item_ids, -np.inf, np.floor(cosines * 1e6 + 0.5) / 1e6)


def _score_partition(item_ids_b, item_matrix_b, k: int, user_col: str, rescore=None):
    def run(batches):
        item_ids = item_ids_b.value
        matrix = item_matrix_b.value
        step = max(1, _SCORE_CELLS // max(1, len(item_ids))) if rescore else _BLOCK_USERS
        blocks = None if rescore else _item_blocks(item_ids, matrix)
        for pdf in batches:
            pdf = pdf[pdf["features"].notna()]
            if pdf.empty:
                continue
            users = pdf[user_col].to_numpy()
            vectors = np.array([np.asarray(v, dtype=np.float64) for v in pdf["features"]])
            for lo in range(0, len(users), step):
                block = vectors[lo:lo + step]
                if rescore:
                    scores = rescore(block @ matrix.T, users[lo:lo + step], block, item_ids, matrix)
                    cols = _top_k_rows(item_ids, scores, k)
                    best_ids, best = item_ids[cols], np.take_along_axis(scores, cols, axis=1)
                else:
                    best_ids, best = _top_k_of_blocks(block, blocks, k)
                kk = best.shape[1]
                if kk == 0:
                    continue
                yield pd.DataFrame({
                    user_col: np.repeat(users[lo:lo + step], kk).astype(np.int32),
                    "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), len(block)),
                    "item": best_ids.reshape(-1).astype(np.int32),
                    "score": best.reshape(-1),
                })
    return run


def _collect_items(items: DataFrame, item_col: str):
    pdf = items.select(item_col, "features").orderBy(item_col).toPandas()
    ids = pdf[item_col].to_numpy().astype(np.int64)
    if len(ids) == 0:
        return ids, np.zeros((0, 0))
    matrix = np.array([np.asarray(v, dtype=np.float64) for v in pdf["features"]])
    return ids, matrix


def top_k_by_dot(users: DataFrame, items: DataFrame, k: int, user_col: str = "user_id",
                 item_col: str = "movie_id",
                 max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, rescore=None) -> DataFrame:
    """``user_col, rank, item_col, score`` for the k best items of every user.

    Ranking is by score descending, then item id ascending; scores are the
    dot products in double precision, or what ``rescore`` makes of a block of
    them (given the users' ids and vectors and the items').  Users and items with null features
    are skipped; items are deduplicated by id upstream.
    """
    spark = users.sparkSession
    items = items.filter(F.col(item_col).isNotNull() & F.col("features").isNotNull())
    # Scoring takes long for little data, so users are dealt out to all cores, whatever their files are.
    users = users.filter(F.col(user_col).isNotNull()).select(user_col, "features") \
        .repartition(2 * spark.sparkContext.defaultParallelism)
    # An id and one double per feature; chunks are made by a hash, so they differ a little in size.
    n_bytes = items.agg(F.sum(8 * (1 + F.size("features")))).first()[0] or 0
    n_chunks = max(1, math.ceil(n_bytes / (0.8 * max_broadcast_bytes)))
    schema = T.StructType([
        T.StructField(user_col, T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ])
    parts = []
    for chunk in range(n_chunks):
        part = items if n_chunks == 1 else items.filter(
            F.pmod(F.xxhash64(F.col(item_col)), F.lit(n_chunks)) == chunk)
        ids, matrix = _collect_items(part, item_col)
        if len(ids) == 0:
            continue
        if not rescore:
            ids, matrix = _longest_first(ids, matrix)
        ids_b = spark.sparkContext.broadcast(ids)
        matrix_b = spark.sparkContext.broadcast(matrix)
        scored = users.mapInPandas(_score_partition(ids_b, matrix_b, k, user_col, rescore), schema)
        if n_chunks > 1:  # finish this chunk before the next one is collected
            scored = materialize(scored, "item_chunk")
            ids_b.destroy()
            matrix_b.destroy()
        parts.append(scored)
    if not parts:
        return spark.createDataFrame([], schema).withColumnRenamed("item", item_col)
    result = parts[0]
    if len(parts) > 1:
        for p in parts[1:]:
            result = result.unionByName(p)
        best = Window.partitionBy(user_col).orderBy(F.col("score").desc(), F.col("item"))
        result = (result.withColumn("rank", F.row_number().over(best))
                  .filter(F.col("rank") <= k))
    return result.select(user_col, F.col("rank").cast("int").alias("rank"),
                         F.col("item").alias(item_col), "score")


def top_k_similar(items: DataFrame, k: int, item_col: str, similar_col: str,
                  max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``item_col, rank, similar_col, score``: for every item the k others with the greatest cosine.

    Cosines are rounded to six places before they are ranked; ties go to the lower id.
    """
    others = items.select(F.col(item_col).alias(similar_col), "features")
    return top_k_by_dot(items, others, k, item_col, similar_col, max_broadcast_bytes, _rounded_cosine) \
        .filter(F.col("score") > float("-inf"))
