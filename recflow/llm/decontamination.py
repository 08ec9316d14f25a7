"""Benchmark passages in training documents: found by n-grams, scored by alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.llm.rows import text_key, without_rows
from recflow.llm.wordhash import Block, blocks, phrases
from recflow.sources.staging import materialize

SEED_WORDS = 5
MIN_SIMILARITY = 0.8
MATCH, MISMATCH, GAP = 2, -1, 1
# Characters of benchmark items that are sent to every executor at once; a larger benchmark takes more passes.
ITEM_CHARACTERS = 8 << 20
FOUND = "doc_id {}, item_id {}, similarity double, first_word long, last_word long"

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def lowered(texts: list[bytes | None]) -> list[bytes]:
    return [(t or b"").decode("utf-8", "replace").lower().encode("utf-8") for t in texts]


def block_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of the text it is in."""
    starts, ends = block.spans(IN_WORD)
    return block.hashes(starts, ends), block.owner(starts)


def block_seeds(words: np.ndarray, owner: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places, in order, of the n-grams that lie within one text and are seeds of ``items``, and their hashes."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size in items.sizes:
        found = phrases(words, size)
        at = items.known(found)
        at = at[owner[at] == owner[at + size - 1]]
        places.append(at)
        hashes.append(found[at])
    place, found = np.concatenate(places), np.concatenate(hashes)
    order = np.argsort(place, kind="stable")
    return place[order], found[order]


@dataclass
class Items:
    """Benchmark items as word hashes, with the n-grams that are looked up: hash, item and place in it."""
    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        words = [block_words(Block([text]))[0] for text in lowered([text for _, text in rows])]
        # An item with fewer words is its own seed.
        seeds = [phrases(w, min(SEED_WORDS, len(w))) if len(w) else np.zeros(0, np.uint64) for w in words]
        sizes = [len(s) for s in seeds]
        items = cls([i for i, _ in rows], words, np.concatenate([*seeds, np.zeros(0, np.uint64)]),
                    np.repeat(np.arange(len(rows)), sizes), np.concatenate([*map(np.arange, sizes), np.zeros(0, int)]).astype(int),
                    sorted({min(SEED_WORDS, len(w)) for w in words if len(w)}))
        return items.only(np.ones(len(items.seeds), bool))

    def only(self, kept: np.ndarray) -> Items:
        order = np.flatnonzero(kept)[np.argsort(self.seeds[kept], kind="stable")]
        return Items(self.ids, self.words, self.seeds[order], self.item[order], self.place[order], self.sizes)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Where in ``hashes`` there is a seed."""
        marks = np.zeros(1 << 20, bool)
        marks[self.seeds >> np.uint64(44)] = True
        some = np.flatnonzero(marks[hashes >> np.uint64(44)])
        return some[np.isin(hashes[some], self.seeds)]

    def rarest(self, frequency: np.ndarray, rare_documents: int) -> Items:
        """Drop each n-gram of over ``rare_documents`` documents that is more frequent than both of its neighbours in its item.

        So common phrases are left out, but of any ``SEED_WORDS + 1`` words
        that a document shares with an item at least one n-gram is looked up.
        """
        order = np.lexsort((self.place, self.item))
        count, item = frequency[order], self.item[order]
        below = np.append(False, (count[1:] > count[:-1]) & (item[1:] == item[:-1]))
        above = np.append((count[:-1] > count[1:]) & (item[1:] == item[:-1]), False)
        kept = np.empty(len(order), bool)
        kept[order] = ~(below & above & (count > rare_documents))
        return self.only(kept)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman: the best score of a local alignment and the end of its part of ``passage``.

    A row holds the best score of the alignments that end at each word.  Gaps
    in the item are taken from the row's running maximum.
    """
    slope = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        steps = np.maximum(np.append(0, row[:-1] + np.where(passage == word, MATCH, MISMATCH)), np.maximum(row - GAP, 0))
        row = np.maximum.accumulate(steps + slope) - slope
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def align_document(items: Items, words: np.ndarray, places: np.ndarray, seeds: np.ndarray) -> Iterator[tuple]:
    """The best alignment of each item that shares a seed: item number, similarity, first and last word."""
    first = np.searchsorted(items.seeds, seeds, "left")
    count = np.searchsorted(items.seeds, seeds, "right") - first
    which = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    item, start = items.item[which], np.repeat(places, count) - items.place[which]
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    for number in np.unique(item).tolist():
        wanted, starts = items.words[number], start[item == number]
        best = (0, 0, 0)
        # Seeds whose passages touch are aligned together.
        for near in np.split(starts, np.flatnonzero(np.diff(starts) > 2 * len(wanted)) + 1):
            low = max(0, int(near[0]) - len(wanted) // 2)
            passage = words[low:int(near[-1]) + len(wanted) + len(wanted) // 2]
            score, end = align(wanted, passage)
            if score > best[0]:
                _, size = align(wanted[::-1], passage[:end][::-1])
                best = (score, low + end - size, low + end - 1)
        yield number, best[0] / (MATCH * len(wanted)), *best[1:]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                            rare_documents: int | None = None) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, last_word``: benchmark items that documents repeat.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  An
    item and a document that share an n-gram of five words are aligned,
    and ``similarity`` is the alignment's share of the score of an exact copy:
    about 0.85 if every tenth word was replaced.  Words are compared in lower
    case without punctuation and are numbered from 0.  There is one row for a
    document and an item, with the best passage.  Shorter items are found
    where all their words stand together.  Null texts and items without words match nothing.

    With ``rare_documents``, n-grams that more documents have are left out if
    both their neighbours in the item are rarer.  That saves alignments where a
    benchmark is full of set phrases, but passages that share only such an n-gram are lost; None
    looks up every n-gram.  Frequencies are counted over all documents.  A benchmark of over
    :data:`ITEM_CHARACTERS` is handled in parts, each with its own passes.
    """
    benchmark = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_CHARACTERS
    schema = FOUND.format(*(df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id"))))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = None
    for part in range(parts):
        some = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", F.col("text").cast("binary"))
        items = Items.of([(i, bytes(t)) for i, t in sorted(map(tuple, some.collect()), key=repr)])
        if rare_documents is not None:
            items = _rare_seeds(texts, items, rare_documents)
        passages = _search(texts, items, min_similarity, schema)
        found = passages if found is None else found.union(passages)
    return found


def _rare_seeds(texts: DataFrame, items: Items, rare_documents: int) -> Items:
    """Count in how many documents each seed occurs, and leave out common phrases."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, total = shared.value, {}
        for batch in batches:
            for _, block in blocks(lowered(batch.column("text").to_pylist())):
                words, owner = block_words(block)
                places, hashes = block_seeds(words, owner, items)
                pairs = np.unique(np.stack([hashes, owner[places].astype(np.uint64)]), axis=1)
                for seed in pairs[0].tolist():
                    total[seed] = total.get(seed, 0) + 1
        yield pa.RecordBatch.from_pydict({"seed": pa.array(np.array(list(total), np.uint64).view(np.int64)),
                                          "n": pa.array(list(total.values()), pa.int64())})

    counts = texts.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect()
    known = {r.seed & 0xFFFFFFFFFFFFFFFF: r.n for r in counts}
    return items.rarest(np.array([known.get(seed, 0) for seed in items.seeds.tolist()], np.int64), rare_documents)


def _search(texts: DataFrame, items: Items, min_similarity: float, schema: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for first, block in blocks(lowered(batch.column("text").to_pylist())):
                words, owner = block_words(block)
                places, hashes = block_seeds(words, owner, items)
                texts, starts = np.unique(owner[places], return_index=True)
                rows, found = [], []
                for text, here, seeds in zip(texts.tolist(), np.split(places, starts[1:]), np.split(hashes, starts[1:])):
                    begin, end = np.searchsorted(owner, [text, text + 1])
                    for match in align_document(items, words[begin:end], here - begin, seeds):
                        if match[1] >= min_similarity:
                            rows.append(first + text)
                            found.append((items.ids[match[0]], *match[1:]))
                if rows:
                    columns = dict(zip(("item_id", "similarity", "first_word", "last_word"), map(list, zip(*found))))
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(rows))} | columns)

    return texts.mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns.

    Documents are told apart by id and text, so one that is clean stays even
    if another has its id, and a contaminated one goes even without an id.
    """
    marked = docs.select(F.struct("doc_id", text_key()).alias("doc_id"), "text")
    found = find_benchmark_passages(marked, benchmark, min_similarity).select("doc_id.*").distinct()
    return without_rows(docs, materialize(found, "contaminated"))
