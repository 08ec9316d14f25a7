"""Anomalous documents by an isolation forest on the statistics of their texts."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.text_statistics import COUNTS, text_statistics
from recflow.sources.staging import materialize

log = logging.getLogger("recflow.llm")

TREES = 200
SAMPLE_ROWS = 256       # documents that one tree is grown from
SCORE_STEPS = 1000      # scores are counted in so many steps to find the threshold
# Share of the documents labelled good that the threshold must keep.
GOOD_KEPT = 0.995
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
FEATURES = ["word_length", "symbols", "capitals", "variety"]
EULER = 0.5772156649


def features() -> list[Column]:
    """Rates that depend little on a text's length, so that short and long ones aren't anomalies in themselves."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    values = [F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_capitals") / chars,
              # the number of different words grows more slowly than the text
              F.log1p("n_distinct_words") / F.greatest(F.log1p("n_words"), F.lit(0.1))]
    return [value.cast("double").alias(name) for value, name in zip(values, FEATURES)]


def mean_path(rows: np.ndarray | float) -> np.ndarray:
    """The mean depth at which ``rows`` random rows are told apart."""
    rows = np.maximum(rows, 1).astype(float)
    return np.where(rows > 2, 2 * (np.log(np.maximum(rows - 1, 1)) + EULER) - 2 * (rows - 1) / rows, rows - 1)


class Forest:
    """Random trees; a node is its feature (-1: leaf), threshold, children and, for a leaf, path length."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample_rows: int = SAMPLE_ROWS, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.roots = []
        size = min(sample_rows, len(rows))
        self.usual = float(mean_path(np.array(size)))
        for _ in range(trees if size else 0):
            chosen = rows[self.random.choice(len(rows), size, replace=False)]
            self.roots.append(self._grow(chosen, 0, int(np.ceil(np.log2(max(size, 2))))))
        self.table = [np.array(column) for column in zip(*self.nodes)]

    def _grow(self, rows: np.ndarray, depth: int, most: int) -> int:
        at = len(self.nodes)
        low, high = rows.min(0), rows.max(0)
        useful = np.flatnonzero(high > low)
        if depth == most or not len(useful):
            self.nodes.append((-1, 0.0, at, at, depth + float(mean_path(np.array(len(rows))))))
            return at
        feature = int(self.random.choice(useful))
        threshold = float(self.random.uniform(low[feature], high[feature]))
        self.nodes.append((feature, threshold, 0, 0, 0.0))
        below = rows[:, feature] <= threshold
        children = [self._grow(rows[side], depth + 1, most) for side in (below, ~below)]
        self.nodes[at] = (feature, threshold, *children, 0.0)
        return at

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; rows that few splits isolate are near 1, usual ones below 0.5."""
        if not self.roots:
            return np.zeros(len(rows))
        feature, threshold, left, right, length = self.table
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := feature[at] >= 0).any():
                below = rows[every, np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(below, left[at], right[at]), at)
            total += length[at]
        return 2 ** (-total / len(self.roots) / max(self.usual, 1e-9))


def find_threshold(scored: DataFrame, labels: DataFrame, good_kept: float = GOOD_KEPT) -> float:
    """The score above which a document is rejected.

    Of the thresholds that keep a share ``good_kept`` of the documents with
    ``quality`` 1, the lowest.  All labelled rows count; without any,
    nothing is rejected.
    """
    step = F.floor(F.col("anomaly") * SCORE_STEPS).cast("int")
    counts = scored.join(labels.filter(F.col("quality") == 1).select("doc_id").distinct(), "doc_id") \
        .groupBy(step.alias("step")).count().orderBy("step").collect()
    seen, total = 0, sum(r["count"] for r in counts)
    for r in counts:
        seen += r["count"]
        if seen >= good_kept * total:
            return (r["step"] + 1) / SCORE_STEPS
    return 1.0


def judge_quality(docs: DataFrame, labels: DataFrame, trees: int = TREES, sample_rows: int = SAMPLE_ROWS,
                  good_kept: float = GOOD_KEPT) -> DataFrame:
    """Statistics and verdict for each row of ``doc_id, text``.

    Returns ``doc_id``, the counts of :func:`text_statistics`,
    ``base_failed`` (under 50 words, or over half of them in repeated
    windows), ``anomaly`` from 0 to 1 and ``kept``.  The forest is grown from
    about ``trees * sample_rows`` documents, chosen by a hash of their row; the
    threshold comes from all rows of ``labels`` (``doc_id``, ``quality``).
    """
    counted = materialize(text_statistics(docs), "text_statistics").withColumn("values", F.array(*features()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    total = counted.count()
    share = min(1.0, trees * sample_rows / max(total, 1))
    chosen = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = np.array([r["values"] for r in counted.filter(chosen).select("values").collect()]).reshape(-1, len(FEATURES))
    forest = docs.sparkSession.sparkContext.broadcast(Forest(sample, trees, sample_rows))

    @F.pandas_udf("double")
    def anomaly(values: pd.Series) -> pd.Series:
        return pd.Series(forest.value.scores(np.stack(values.to_numpy())) if len(values) else [], dtype=float)

    scored = materialize(counted.select("doc_id", *COUNTS, failed.alias("base_failed"), anomaly("values").alias("anomaly")), "anomalies")
    threshold = find_threshold(scored.filter(~F.col("base_failed")), labels, good_kept)
    log.info("documents with an anomaly of %.3f or more are rejected", threshold)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))
