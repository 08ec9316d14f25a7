"""Byte-pair encoding of texts with a public vocabulary, and decoding."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
NONE = np.iinfo(np.int64).max   # the key of a pair that doesn't merge
# Words whose ids a Python process keeps; symbols merged at once; characters encoded before results are sent on.
KEPT_WORDS = 400_000
MERGED_SYMBOLS = 1 << 16
SENT_CHARACTERS = 1 << 21
# So many words are merged together in arrays; fewer are faster one by one.
WORDS_AT_ONCE = 8


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Tokenizer:
    """Encodes lower-cased words with word ends, as the vocabulary's JSON file describes them."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.texts = {i: t for t, i in (vocabulary | self.special).items()}
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        letters = _byte_letters()
        self.first = np.array([[vocabulary[letters[b] + end] for b in range(256)] for end in ("", WORD_END)])
        self.width = max(self.texts) + 1
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        self.known: dict[str, bytes] = {}
        self.assigned: set[str] = set()

    def pieces(self, text: str) -> list[str]:
        """Special tokens as they are, and the words between them."""
        found: list[str] = []
        for k, part in enumerate(self.split.split(text)):
            if k % 2:
                found.append(part)
            elif part.isascii() or self.known_characters(part):   # each capital sigma becomes the same letter, also at the end of a word
                found += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            else:
                found += self.pieces_by_library(part)
        return found

    def known_characters(self, text: str) -> bool:
        """Whether Python's tables have all characters; of others they tell neither letters nor lower case."""
        new = set(text) - self.assigned
        self.assigned |= (found := {c for c in new if unicodedata.category(c) != "Cn"})
        return len(found) == len(new)

    def pieces_by_library(self, text: str) -> list[str]:
        """The words of a text with characters that only the tokenizers library's own tables may have."""
        from tokenizers import Regex, normalizers, pre_tokenizers

        text = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str(text)
        split = pre_tokenizers.Split(Regex(self.words.pattern), "removed", invert=True)
        return [word for word, _ in split.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.pieces(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if not self.known:
            self.known.update((text, np.array([i], "<u4").tobytes()) for text, i in self.special.items())
        new = list({piece for found in pieces for piece in found if piece not in self.known})
        self.known.update(zip(new, self.merge_words(new)))
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with blanks between them; the vocabulary has no decoder that would join words."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; words of like length are merged together."""
        data = [word.encode() for word in words]
        sizes = np.array([len(x) for x in data], np.int64)
        leaves = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        found: list[bytes] = [b""] * len(words)
        for width in np.unique(leaves).tolist():
            rows = np.flatnonzero(leaves == width)
            if len(rows) < WORDS_AT_ONCE or width * WORDS_AT_ONCE > MERGED_SYMBOLS:
                for row in rows.tolist():
                    found[row] = self._merge_word(data[row], width)
                continue
            for start in range(0, len(rows), max(1, MERGED_SYMBOLS // width)):
                some = rows[start:start + max(1, MERGED_SYMBOLS // width)]
                for row, ids in zip(some.tolist(), self._merge([data[r] for r in some.tolist()], sizes[some], width)):
                    found[row] = ids
        return found

    def keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank, then place of each pair in one number; ``NONE`` where an id is missing (-1) or nothing merges."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.ranks[at] * width + place, NONE)

    def _merge(self, data: list[bytes], sizes: np.ndarray, width: int) -> list[bytes]:
        """Merge pairs of up to ``width`` symbols a word, in all words at once.

        Each word has a segment tree over its pairs: a node has the smaller
        key of its two children, so the root names the leftmost pair of the
        lowest rank.  A merge changes three leaves and the nodes above them.
        """
        count, places = len(data), np.arange(width)
        inside = places < sizes[:, None]
        ids = np.full((count, width + 1), -1)   # the last column is what stands beyond either end
        symbols = np.frombuffer(b"".join(data), np.uint8)
        ids[:, :width][inside] = self.first[0][symbols]
        rows = np.arange(count)
        ids[rows, sizes - 1] = self.first[1][symbols[np.cumsum(sizes) - 1]]
        after = np.where(places + 1 < sizes[:, None], places + 1, width)
        after = np.hstack([after, np.full((count, 1), width)])
        before = np.broadcast_to(np.append(np.where(places > 0, places - 1, width), width), (count, width + 1)).copy()

        tree = np.full((count, 2 * width), NONE)
        tree[:, width:] = self.keys(ids[:, :width], np.take_along_axis(ids, after[:, :width], 1), places, width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])

        while len(rows := rows[tree[rows, 1] != NONE]):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, right] = right, at
            tree[rows, width + at] = self.keys(ids[rows, at], ids[rows, right], at, width)
            tree[rows, width + gone] = NONE
            some = np.flatnonzero(left < width)
            tree[rows[some], width + left[some]] = self.keys(ids[rows[some], left[some]], ids[rows[some], at[some]], left[some], width)
            nodes = np.stack([at, gone, np.where(left < width, left, at)]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])

        left_over = ids[:, :width] >= 0
        flat, ends = ids[:, :width][left_over].astype("<u4").tobytes(), np.cumsum(left_over.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_word(self, data: bytes, width: int) -> bytes:
        """The same for one word, with its tree in a plain list: a step in arrays takes as long for one word as for many."""
        ids = self.first[0][np.frombuffer(data, np.uint8)].tolist()
        ids[-1] = int(self.first[1][data[-1]])
        size = len(ids)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]

        def key(left: int, right: int) -> int:
            rank = self.rank_of.get(ids[left] * self.width + ids[right])
            return NONE if rank is None else rank * width + left

        tree = [NONE] * width + [key(k, k + 1) for k in range(size - 1)] + [NONE] * (width - size + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(place: int, value: int) -> None:
            node = place + width
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                value, node = value if value < other else other, node >> 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] != NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            right = after[at] = after[gone]
            ids[at], ids[gone] = int(self.merged[rank]), -1
            put(gone, NONE)
            if right < size:
                before[right] = at
            put(at, key(at, right) if right < size else NONE)
            if before[at] >= 0:
                put(before[at], key(before[at], at))
        return np.array([k for k in ids if k >= 0], "<u4").tobytes()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is visible Latin-1, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def encode_texts(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` and, if ``decode``, ``decoded`` for each row of ``doc_id, text``.

    ``vocabulary`` is the path of the vocabulary's JSON file on the driver.
    ``ids`` are little-endian unsigned 32-bit integers in one binary value.
    Null and empty texts have no ids.  Special tokens are recognised in the
    text, and none are added.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            parts = np.cumsum([len(text) for text in texts]) // SENT_CHARACTERS
            starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(texts)]):
                ids = tokenizer.encode(texts[start:end])
                out = {"doc_id": batch.column("doc_id").slice(start, end - start), "ids": pa.array(ids, pa.binary())}
                if decode:
                    out["decoded"] = pa.array([tokenizer.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary" + ", decoded string" * decode)
