"""Language of texts by logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15        # n-grams are hashed to so many features; number 0 stands for none
SIZES = (1, 2, 3)        # characters in an n-gram
# The model is fitted on this many different texts of each language, whole ones, and never on fewer than the minimum if there are more.
DOCUMENTS_PER_LANGUAGE, MIN_DOCUMENTS = 600, 20
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.3, 1.0, 0.002, 0.05
BLOCK_BYTES, BLOCK_TEXTS = 1 << 19, 256
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code of each letter, 0 for all other characters."""
    return np.array([ord(c.lower()[0]) if (c := chr(k)).isalpha() else 0 for k in range(0x110000)], np.uint32)


def text_blocks(texts: list[bytes | None]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For blocks of texts: the number of the first, the feature of each n-gram size at each letter, and the texts' ends.

    A text longer than a block comes in several ones of its own.
    """
    start = size = 0
    for k, text in enumerate([*texts, None]):
        long = text is not None and len(text) > BLOCK_BYTES
        if k == len(texts) or k - start == BLOCK_TEXTS or size > BLOCK_BYTES or long:
            if k > start:
                yield start, *_features([(t or b"").decode("utf-8", "replace") for t in texts[start:k]])
            start, size = k, 0
        if long:
            for features in _long_text(text):
                yield k, features, np.array([len(features[0])])
            start = k + 1
        else:
            size += len(text or b"")


def _long_text(text: bytes) -> Iterator[list[np.ndarray]]:
    """Features of one text, piece by piece; each piece is read with the characters next to it."""
    def boundary(at: int) -> int:
        """The start of the character at a byte; it has four bytes at most."""
        at = min(max(at, 0), len(text))
        return next((k for k in range(at, max(at - 4, 0), -1) if k == len(text) or text[k] & 0xC0 != 0x80), max(at - 3, 0))

    low = 0
    while low < len(text):
        high = boundary(low + BLOCK_BYTES)
        before, after = boundary(low - 1), high + 1
        while after < min(high + 4, len(text)) and text[after] & 0xC0 == 0x80:
            after += 1
        features, _ = _features([text[before:after].decode("utf-8", "replace")])
        first, last = int(low > 0), len(features[0]) - 2 - int(high < len(text))
        yield [f[first:last] for f in features]
        low = high


def _features(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    codes = _letters()[np.frombuffer("".join(f"{t}  " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    ends, here = np.cumsum([len(t) + 2 for t in texts]), codes > 0
    before, after = np.append(np.uint32(0), codes[:-1]), np.append(codes[1:], np.uint32(0))
    one = codes * np.uint32(0x9E3779B1)
    two = (one ^ before) * np.uint32(0x85EBCA77) + np.uint32(1)
    three = (two ^ after) * np.uint32(0xC2B2AE3D) + np.uint32(2)
    return [np.where(here, 1 + (((h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(8)) % np.uint32(BUCKETS - 1), 0)
            .astype(np.intp) for h in (one, two, three)], ends


@dataclass
class LanguageModel:
    """``weights`` has a row for each feature and a column for each language; it includes the inverse frequencies."""
    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        """A row for each text, with the calibrated probability of each language."""
        found, letters = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1), np.int64)
        for first, features, ends in text_blocks(texts):
            some, starts = slice(first, first + len(ends)), np.append(0, ends[:-1])
            found[some] += np.add.reduceat(sum(self.weights[f] for f in features), starts, axis=0)
            letters[some, 0] += np.add.reduceat(features[0] > 0, starts, dtype=np.int64)
        return softmax(found / np.maximum(letters, 1) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each feature occurs, counted over all rows of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            number, last = -1, np.zeros(BUCKETS, bool)      # what the text that came last has
            for first, features, ends in text_blocks(batch.column("text").to_pylist()):
                owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                seen = np.zeros((len(ends), BUCKETS), bool)
                for feature in features:
                    seen.reshape(-1)[owner * BUCKETS + feature] = True
                total += seen.sum(0)
                if first == number:     # another piece of it
                    total -= seen[0] & last
                    seen[0] |= last
                number, last = first + len(ends) - 1, seen[-1]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(some, pa.int32()), "n": pa.array(total[some], pa.int64())})

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "feature int, n long") \
        .groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[counts["feature"].to_numpy(int)] = counts["n"]
    return total


def fit_language_model(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``; rows without one of them are ignored.

    The features are the shares of a text's n-grams, weighted by their inverse
    document frequency over all rows.  Weights are fitted on a sample of
    ``documents_per_language`` different texts of each language, at least
    :data:`MIN_DOCUMENTS`, or all if there are fewer.  They are chosen by a hash
    of the text; one fifth of them only serves to set the temperature.
    """
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    key = F.xxhash64("text")
    sizes = {r["lang"]: (r["n"], r["texts"]) for r in known.groupBy("lang", key.alias("key")).count()
             .groupBy("lang").agg(F.sum("count").alias("n"), F.count("*").alias("texts")).collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32))
    languages = sorted(sizes)
    frequencies = document_frequencies(known)
    idf = np.where(frequencies > 0, np.log((1 + sum(n for n, _ in sizes.values())) / (1 + frequencies)) + 1, 0)
    idf[0] = 0

    # Some more are drawn than wanted, so that chance doesn't leave too few; those with the lowest numbers are taken.
    wanted = max(documents_per_language, MIN_DOCUMENTS)
    share = F.lit(0.0)
    for lang, (_, texts) in sizes.items():
        share = F.when(F.col("lang") == lang, (wanted + 6 * wanted ** 0.5) / texts).otherwise(share)
    chance = F.pmod(key, F.lit(1 << 30)) / (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, chance in zip(*(batch.column(name).to_pylist() for name in ("lang", "text", "chance"))):
                n, letters = np.zeros(BUCKETS, np.int64), 0
                for _, features, _ in text_blocks([text]):
                    n += sum(np.bincount(f, minlength=BUCKETS) for f in features)
                    letters += int((features[0] > 0).sum())
                index = np.flatnonzero(n[1:]) + 1
                values = n[index] / max(1, letters)
                yield pa.RecordBatch.from_pydict({"lang": [lang], "chance": [chance], "features": [index.astype("<i4").tobytes()],
                                                  "shares": [values.astype("<f4").tobytes()]})

    sample = known.filter(chance < share).select("lang", F.col("text").cast("binary").alias("text"), chance.alias("chance")).distinct() \
        .mapInArrow(count, "lang string, chance double, features binary, shares binary").toPandas()
    sample = sample.sort_values(["chance", "features"]).groupby("lang").head(wanted)[["lang", "features", "shares"]]
    rows = [(index, np.frombuffer(b, "<f4") * idf[index], languages.index(lang)) for lang, a, b in
            sample.itertuples(index=False) if len(index := np.frombuffer(a, "<i4"))]
    rows.sort(key=lambda row: (row[0].tobytes(), row[2]))   # the same order whichever task came first
    order = np.random.default_rng(3).permutation(len(rows))
    fitted, kept = [rows[k] for k in order[len(rows) // 5:]], [rows[k] for k in order[:len(rows) // 5]]
    weights = follow_the_regularised_leader(fitted, len(languages))
    logits = np.array([x @ weights[index] for index, x, _ in kept]).reshape(-1, len(languages))
    temperature = best_temperature(logits, np.array([y for *_, y in kept], int))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), temperature)


def follow_the_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> np.ndarray:
    """Weights by FTRL-proximal updates, row after row; the L1 penalty sets weak ones to zero."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for index, x, y in rows:
            w = weights(z[index], n[index])
            gradient = x[:, None] * (softmax(x @ w) - (np.arange(classes) == y))
            grown = n[index] + gradient ** 2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / ALPHA * w
            n[index] = grown
    return weights(z, n)


def best_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits that makes the right classes most likely."""
    if not len(classes):
        return 1.0
    steps = np.geomspace(0.02, 20, 100)
    loss = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def identify_language(text: Column, model: LanguageModel, spark) -> Column:
    """``struct<lang_pred, score>`` for a string column.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = model.probabilities(texts.tolist())
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[found.argmax(1)], "score": found.max(1).astype(float)})

    return F.when(F.rlike(text, F.lit(r"\p{L}")), identify(text.cast("binary"))) \
        .otherwise(F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")))
