"""Quality of texts by a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRIDE = 8                      # a filter sees two strides of bytes and moves by one
BLOCK = 256                     # two neighbouring blocks make a chunk, so chunks overlap by half
PLACES = BLOCK // STRIDE
EMBEDDING, FILTERS, HIDDEN = 8, 48, 16
DOCUMENTS_PER_LABEL = 1600      # the network is fitted on about this many documents of each label, whole ones
EPOCHS, BATCH, RATE, DECAY = 20, 32, 0.01, 1e-4
EXCERPTS = 0.3                  # share of the texts of which an epoch sees only a short part
PORTION_BYTES = 1 << 18         # of texts that are worked on at once
# The examples of a label have at most SAMPLE_BYTES together, and none has more than EXAMPLE_BYTES.
SAMPLE_BYTES, EXAMPLE_BYTES = 64 << 20, 1 << 20


def blocks_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, each text filled up with zeros to whole blocks, and the number of blocks of each."""
    counts = np.array([(len(t) + STRIDE) // BLOCK + 1 for t in texts])
    return np.frombuffer(b"".join(t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, counts.tolist())), np.uint8), counts


class Network:
    """Embedding, filters, pooling and two dense layers; ``parts`` has all that is learned."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        width = STRIDE * EMBEDDING
        shapes = {"bytes": (256, EMBEDDING), "first": (width, FILTERS), "second": (width, FILTERS), "filter_bias": (FILTERS,),
                  "hidden": (2 * FILTERS, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        scale = {"bytes": 0.5, "first": width ** -0.5, "second": width ** -0.5, "hidden": 0.15, "out": 0.3}
        self.parts = {k: (random.normal(0, scale.get(k, 0), s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, texts: list[bytes]) -> tuple[np.ndarray, dict]:
        """The logit of each text, and what :meth:`gradients` needs."""
        data, counts = blocks_of(texts)
        seen, found = self.filtered(data, np.cumsum(counts))
        state = self.combined(found.max(1), counts)
        return state["logits"], state | {"data": data, "seen": seen, "found": found, "counts": counts}

    def filtered(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The embedded bytes of each stride, and the answer of each filter at each place of a block; ``ends`` count blocks."""
        p = self.parts
        seen = p["bytes"][data].reshape(-1, STRIDE * EMBEDDING)
        found = seen @ p["first"]
        found[:-1] += seen[1:] @ p["second"]
        found[ends * PLACES - 1] = -np.inf   # padding, and the start of the next text
        return seen, found.reshape(-1, PLACES, FILTERS)

    def combined(self, found: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """The logit of each text and the steps to it, from the strongest answer of each filter in each block."""
        p = self.parts
        pooled = np.maximum(found + p["filter_bias"], 0)
        starts = np.append(0, np.cumsum(counts)[:-1])
        last = np.repeat(starts + counts - 1, counts)
        after = np.minimum(np.arange(len(pooled)) + 1, last)
        chunks = np.maximum(pooled, pooled[after])
        merged = np.hstack([np.add.reduceat(chunks, starts) / counts[:, None], np.maximum.reduceat(chunks, starts)])
        hidden = np.maximum(merged @ p["hidden"] + p["hidden_bias"], 0)
        return {"pooled": pooled, "after": after, "chunks": chunks, "merged": merged, "hidden": hidden,
                "logits": hidden @ p["out"] + p["out_bias"]}

    def long_text(self, text: bytes) -> np.ndarray:
        """The logit of one text of any length, whose filters are applied piece by piece."""
        (data, counts), found = blocks_of([text]), []
        for low in range(0, len(data), PORTION_BYTES):
            part = data[low:low + PORTION_BYTES + BLOCK]     # with the next block, which the last place reaches into
            blocks = len(part) // BLOCK
            answers = self.filtered(part, np.array([blocks]))[1].max(1)
            found.append(answers[:PORTION_BYTES // BLOCK])
        return self.combined(np.concatenate(found), counts)["logits"]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        found = [np.zeros(0)]
        for part in portions(texts):
            short = texts[part] if len(texts[part.stop - 1]) <= PORTION_BYTES else texts[part][:-1]
            found += [self.forward(short)[0]] if short else []
            found += map(self.long_text, texts[part][len(short):])
        return 1 / (1 + np.exp(-np.concatenate(found).astype(float).clip(-500, 500)))

    def gradients(self, s: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """From the error of each logit; only the strongest place of a filter in a block learns."""
        p = self.parts
        out = {"out": s["hidden"].T @ error, "out_bias": error.sum(keepdims=True)}
        hidden = error[:, None] * p["out"] * (s["hidden"] > 0)
        out |= {"hidden": s["merged"].T @ hidden, "hidden_bias": hidden.sum(0)}
        merged = hidden @ p["hidden"].T
        owner = np.repeat(np.arange(len(error)), s["counts"])
        mean, most = merged[:, :FILTERS] / s["counts"][:, None], merged[:, FILTERS:]
        chunks = mean[owner] + most[owner] * (s["chunks"] == s["merged"][owner, FILTERS:])
        here = s["pooled"] >= s["pooled"][s["after"]]
        pooled = chunks * here
        pooled[1:] += (chunks * ~here)[:-1]   # never set in a text's last block, which is its own neighbour
        pooled *= s["pooled"] > 0
        out["filter_bias"] = pooled.sum(0)
        place = s["found"].argmax(1) + np.arange(len(pooled))[:, None] * PLACES
        out["bytes"] = np.zeros_like(p["bytes"])
        columns = np.arange(EMBEDDING)
        for part, shift in (("first", 0), ("second", 1)):
            at = np.minimum(place + shift, len(s["seen"]) - 1)
            out[part] = np.einsum("bf,bfw->wf", pooled, s["seen"][at], optimize=True)
            spread = (pooled[:, :, None] * p[part].T).reshape(-1, EMBEDDING)
            cells = s["data"].reshape(-1, STRIDE)[at].reshape(-1, 1) * np.intp(EMBEDDING) + columns
            out["bytes"] += np.bincount(cells.ravel(), spread.ravel(), p["bytes"].size).reshape(p["bytes"].shape)
        return out

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS) -> None:
        """Adam steps on small batches; both labels weigh the same in sum."""
        random, step = np.random.default_rng(11), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2))
        share = np.clip(labels.mean(), 0.01, 0.99)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        for epoch in range(epochs):
            order, rate = random.permutation(len(texts)), RATE * (1 - epoch / epochs)
            for start in range(0, len(order), BATCH):
                some = order[start:start + BATCH]
                seen, total = [excerpt(texts[k], random) for k in some], dict.fromkeys(self.parts, 0)
                for part in portions(seen):
                    logits, state = self.forward(seen[part])
                    wrong = 1 / (1 + np.exp(-logits.clip(-50, 50))) - labels[some[part]]
                    error = (wrong * weight[some[part]] / len(some)).astype(np.float32)
                    total = {k: total[k] + g for k, g in self.gradients(state, error).items()}
                step += 1
                for k, g in total.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.parts[k] -= rate * (mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8) + DECAY * self.parts[k])


def excerpt(text: bytes, random: np.random.Generator) -> bytes:
    """Mostly the text itself, else a short part of it: labelled texts are seldom short, but others are."""
    if random.random() > EXCERPTS:
        return text
    start, size = random.integers(0, len(text) + 1), random.integers(15, BLOCK)
    return text[start:start + size] or text


def portions(texts: list[bytes]) -> Iterator[slice]:
    """Consecutive texts that are worked on at once; a long text ends its portion."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text) + BLOCK
        if size > PORTION_BYTES or k == len(texts) - 1:
            yield slice(start, k + 1)
            start, size = k + 1, 0


def fit_quality_network(docs: DataFrame, labels: DataFrame,
                        documents_per_label: int = DOCUMENTS_PER_LABEL) -> Network:
    """Learn from ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, quality``: 0 or 1); other rows are ignored.

    The sample has about ``documents_per_label`` documents of each label,
    chosen by a hash of their id, and at most :data:`SAMPLE_BYTES` of texts up
    to :data:`EXAMPLE_BYTES`, so that it fits the driver.  The labels are joined to ids alone, and
    only the chosen ids, a bounded number, go to the texts.  Without both
    labels the network stays undecided.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")) \
        .join(docs.filter(F.col("text").isNotNull()).select("doc_id").distinct(), "doc_id")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    network = Network()
    if len(sizes) < 2:
        network.parts["out"][:] = 0
        return network

    share = F.when(F.col("quality") == 1, documents_per_label / sizes[1]).otherwise(documents_per_label / sizes[0])
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < share)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.length("text") <= EXAMPLE_BYTES)
    by_chance = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), F.xxhash64("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").withColumn("bytes", F.sum(F.length("text")).over(by_chance)) \
        .filter(F.col("bytes") <= SAMPLE_BYTES).select("quality", "text").toPandas()
    rows = sorted(zip(sample["text"].map(bytes), sample["quality"]))
    network.fit([text for text, _ in rows], np.array([label for _, label in rows], float))
    return network


def quality_score(text: Column, network: Network, spark) -> Column:
    """The probability of label 1 for a string column; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores([bytes(t) for t in texts]), dtype=float)

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))
