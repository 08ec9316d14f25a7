"""Groups of words that are variants of one spelling, such as typing errors and their correct forms.

Every single edit of every word is tested against Bloom filters of the vocabulary,
one for each length.  Only edits that pass are looked up in the vocabulary itself, which
removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.llm.textblocks import split_words, text_blocks
from recflow.sources.staging import materialize

MIN_LENGTH, MIN_COUNT = 5, 3
# A form must be this many times as frequent as the word.
DOMINANCE = 2
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Longer words share a filter.
LONGEST = 64
BITS_PER_WORD = 24
# Size of the filters that are broadcast at once; a larger vocabulary takes several passes.
FILTER_BYTES = 64 << 20
EDITS_AT_ONCE = 1 << 20


# ---------------------------------------------------------------- words

def _letters_only(texts: pa.Array) -> pa.Array:
    """All texts as one, in lower case, with a blank for each byte that isn't part of a letter."""
    data = np.frombuffer(b" ".join([*(text.as_buffer() for text in texts), b""]), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    lead = data == 0xC3                                    # of U+00C0 to U+00FF
    letter = (data >= 97) & (data <= 122) | lead
    letter[1:] |= lead[:-1]
    return pa.array([np.where(letter, data, np.uint8(32)).tobytes()], pa.binary()).cast(pa.string())


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for the runs of letters (A to Z in lower case, and U+00C0 to U+00FF) in column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch.column("text"), 16 << 20):
                words, _ = split_words(_letters_only(texts))
                found = pc.value_counts(words)
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- hashes and filters

def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64)))


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the numbers of its words, and their code points as a matrix."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        texts = np.array(words.take(pa.array(at)).to_pylist(), f"<U{length}")
        yield at, texts.view(np.uint32).reshape(len(at), length).astype(np.uint64)


def word_keys(words: pa.Array) -> np.ndarray:
    """A hash that changes predictably with each letter."""
    keys = np.zeros(len(words), np.uint64)
    for at, points in by_length(words):
        keys[at] = (points * _powers(BASE, points.shape[1] - 1)).sum(1, dtype=np.uint64)
    return keys


class Filters:
    """Blocked Bloom filters, one for each length, laid end to end; a block is one 64-bit number."""

    def __init__(self, words_by_length: dict[int, int]):
        sizes = [-(-words_by_length.get(length, 0) * BITS_PER_WORD // 64) for length in range(LONGEST + 1)]
        self.sizes = np.array(sizes, np.uint64)
        self.starts = np.append(0, np.cumsum(sizes)).astype(np.uint64)

    def place(self, keys: np.ndarray, length: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key, and the bits that it sets there."""
        mixed = (keys ^ (keys >> np.uint64(32))) * MIX
        mixed ^= mixed >> np.uint64(29)
        shard = np.minimum(length, LONGEST)
        block = self.starts[shard] + ((mixed >> np.uint64(32)) * self.sizes[shard] >> np.uint64(32))
        bits = np.zeros_like(mixed)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return block, bits

    def build(self, vocabulary: DataFrame, first: int, last: int) -> np.ndarray:
        """Blocks ``first`` to ``last`` of the filters of ``vocabulary``."""
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, length = (batch.column(name).to_numpy() for name in ("key", "length"))
                block, bits = self.place(keys.view(np.uint64), length)
                inside = (block >= first) & (block < last)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[inside].view(np.int64)), pa.array(bits[inside].view(np.int64))], ["block", "bits"])

        found = vocabulary.select("key", "length").mapInArrow(fill, "block long, bits long") \
            .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        blocks = np.zeros(last - first, np.uint64)
        blocks[found["block"].to_numpy() - first] = found["bits"].to_numpy().view(np.uint64)
        return blocks


# ---------------------------------------------------------------- edits

def edits(points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``length, row, key`` of the edits of each row of code points, some at a time.

    A letter is replaced by later ones of :data:`LETTERS` only, and none is inserted:
    what is missing is found from the other word of the pair.
    """
    rows, length = points.shape
    power = _powers(BASE, length - 1)
    terms = points * power
    total = terms.sum(1, dtype=np.uint64)
    step = max(1, EDITS_AT_ONCE // (rows * len(LETTERS)))
    for at in range(0, length, step):
        old = points[:, at:at + step, None]
        later = LETTERS > old
        changed = total[:, None, None] + (LETTERS - old) * power[at:at + step, None]
        yield length, np.repeat(np.arange(rows), later.sum((1, 2))), changed[later]
    # Deleting any of several equal letters in a row gives the same word.
    last = np.ones((rows, length), bool)
    last[:, :-1] = points[:, 1:] != points[:, :-1]
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    shorter = before - terms + (total[:, None] - before) * np.uint64(BASE_INVERSE)
    yield length - 1, np.nonzero(last)[0], shorter[last]


def likely_neighbours(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``source, target``: the id of a word and the key of an edit of it that the filters hold."""
    spark = vocabulary.sparkSession
    shard = F.least("length", F.lit(LONGEST)).alias("shard")
    filters = Filters({row.shard: row["count"] for row in vocabulary.groupBy(shard).count().collect()})
    total, step = int(filters.starts[-1]), filter_bytes // 8
    passes = []
    for first in range(0, max(total, 1), step):
        last = min(first + step, total)
        shared = spark.sparkContext.broadcast(filters.build(vocabulary, first, last))

        def probe(batches, shared=shared, first=first, last=last):
            blocks = shared.value
            for batch in batches:
                ids = batch.column("id").to_numpy()
                for at, points in by_length(batch.column("word")):
                    for low in range(0, len(at), 1024):
                        for length, row, keys in edits(points[low:low + 1024]):
                            shard = min(length, LONGEST)
                            if filters.starts[shard] >= last or filters.starts[shard + 1] <= first or not filters.sizes[shard]:
                                continue
                            block, bits = filters.place(keys, length)
                            if first or last < total:
                                inside = (block >= first) & (block < last)
                                block, bits, row, keys = block[inside], bits[inside], row[inside], keys[inside]
                            held = blocks[block - np.uint64(first)] & bits == bits
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(ids[at[low + row[held]]]), pa.array(keys[held].view(np.int64))], ["source", "target"])

        passes.append(vocabulary.select("id", "word").mapInArrow(probe, "source long, target long"))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found


# ---------------------------------------------------------------- variants

def build_vocabulary(words: DataFrame) -> DataFrame:
    """``word, n`` with what the search needs: ``length``, ``id`` and ``key``."""
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(word_keys(batch.column("word")).view(np.int64)))

    return materialize(words.select("word", "n", F.char_length("word").alias("length"), F.xxhash64("word").alias("id"))
                       .mapInArrow(add_keys, "word string, n long, length int, id long, key long"), "vocabulary")


def group_variants(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``word, n``.

    Words are near if one letter is inserted, deleted or replaced; ``n_near``
    counts them.  ``form`` is the most frequent near word (of equals the first in
    order), if it is at least twice as frequent, else null.  ``root`` is where the forms end that
    start from a word, or the word itself.  ``words`` has no word twice and no
    letters other than :func:`count_words` gives.  At most ``filter_bytes`` are broadcast.
    """
    vocabulary = build_vocabulary(words)
    one = vocabulary.select(F.col("id").alias("source"), F.struct("word", "n").alias("one"))
    other = vocabulary.select(F.col("key").alias("target"), F.struct("word", "n").alias("other"))
    pairs = likely_neighbours(vocabulary, filter_bytes).join(other, "target").join(one, "source") \
        .filter(F.levenshtein("one.word", "other.word", 1) == 1)
    both = F.array(F.struct(F.col("one.word").alias("word"), F.col("other").alias("near")),
                   F.struct(F.col("other.word").alias("word"), F.col("one").alias("near")))
    near = pairs.select(F.inline(both)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("form"))).alias("best"))
    found = F.when(-F.col("best.n") >= DOMINANCE * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))
    forms = materialize(vocabulary.select("word", "n").join(near, "word", "left")
                        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), found.alias("found"))
                        .select("word", "n", "n_near", "found.form", "found.form_n"), "forms")
    return forms.join(last_forms(forms), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each word with a form.

    Every round doubles the number of steps taken.  As each step at least doubles the
    frequency, there are few rounds.
    """
    links = forms.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(ahead, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        if links.filter("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """:func:`group_variants` of the words in column ``text`` with so many letters and occurrences.

    Null texts have no words; repeated rows count again.
    """
    return group_variants(count_words(docs).filter((F.char_length("word") >= min_length) & (F.col("n") >= min_count)))
