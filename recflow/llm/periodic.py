"""Stretches of a text that repeat themselves, found on a grammar of its words.

Re-Pair replaces frequent pairs of neighbouring symbols by new symbols, whose
rules form a grammar of the texts.  What repeats across the middle of a rule is
looked for once, however often the rule is used, and then holds at every place
that derives from it.  A stretch seen only in part inside a rule is seen whole in
a larger one, so the parts are dropped in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from recflow.llm.textblocks import split_words, text_blocks

MIN_WORDS = 12      # the words of the shortest stretch
# Places in rules that are looked at together.
STEP = 1 << 20
# Primes below 2 to the 31, so that products fit 64 bits, and a base for each.
FIELDS = [(2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525)]

SCATTER = 2_654_435_761


class Nodes(NamedTuple):
    """Places where a rule was applied: words ``start`` to ``end``, whose right part begins at ``split``."""
    rule: np.ndarray
    start: np.ndarray
    split: np.ndarray
    end: np.ndarray


def derive(words: np.ndarray, owner: np.ndarray) -> Nodes:
    """The grammar's nodes with at least :data:`MIN_WORDS` words; ``owner`` tells the text of each word.

    In each round, every pair that occurs twice or more is replaced wherever none of
    its neighbours occurs more often.  When no pair is left, neighbours are
    joined two by two until each text is a single symbol.
    """
    symbols, starts, ends = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    rules = int(symbols.max(initial=0)) + 1
    nodes, repeats = [], True
    while True:
        inside = owner[:-1] == owner[1:]
        if not inside.any():
            break
        if repeats:
            pairs, _ = pd.factorize(np.where(inside, symbols[:-1] * rules + symbols[1:], -1))
            often = np.bincount(pairs)[pairs]
            # Greatest first.  Equally frequent pairs take a scattered order: by place, only one in a row of them would win.
            rank = np.where(inside & (often > 1), (often << 32) + (pairs * SCATTER & 0xFFFFFFFF), -1)
            around = np.concatenate([[-1], rank, [-1]])
            chosen = (rank >= 0) & (rank >= around[:-2]) & (rank >= around[2:]) & _every_second(rank)
            repeats = bool(chosen.any())
        if not repeats:
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            chosen = inside & (place[:-1] % 2 == 0)
            pairs = np.arange(len(chosen))
        at = np.flatnonzero(chosen)
        names, found = pd.factorize(pairs[at])
        large = ends[at + 1] - starts[at] >= MIN_WORDS
        nodes.append(Nodes(rules + names[large], starts[at[large]], starts[at[large] + 1], ends[at[large] + 1]))
        symbols[at], ends[at] = rules + names, ends[at + 1]
        rules += len(found)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, starts, ends, owner = symbols[left], starts[left], ends[left], owner[left]
    return Nodes(*(np.concatenate([np.zeros(0, np.int64), *columns]) for columns in zip(*nodes))) if nodes \
        else Nodes(*np.zeros((4, 0), np.int64))


def _every_second(rank: np.ndarray) -> np.ndarray:
    """Marks the first, third and so on of equal neighbours, as ``a a a`` has two overlapping pairs."""
    new = np.append(True, rank[1:] != rank[:-1])
    return (np.arange(len(rank)) - np.flatnonzero(new)[np.cumsum(new) - 1]) % 2 == 0


class Comparer:
    """Tells how far the words from two places on, or before them, are the same; by hashes modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.fields = []
        for prime, base in FIELDS:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            sums = np.cumsum((words + 1) % prime * powers[:len(words)] % prime)
            self.fields.append((prime, powers, np.append(0, sums % prime)))

    def same(self, one: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``one`` equal those from ``other``, which lies behind it."""
        equal = np.ones(len(one), bool)
        for prime, powers, sums in self.fields:
            first, second = (sums[one + size] - sums[one]) % prime, (sums[other + size] - sums[other]) % prime
            equal &= first * powers[other - one] % prime == second
        return equal

    def reach(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """The greatest size, at most ``limit``, at which they are the same."""
        def equal(at: np.ndarray, size: np.ndarray) -> np.ndarray:
            shift = size if back else 0
            return self.same(one[at] - shift, other[at] - shift, size)

        whole = equal(np.arange(len(limit)), limit)
        low, high = np.where(whole, limit, 0), np.where(whole, limit, limit - 1)
        while len(at := np.flatnonzero(low < high)):
            middle = (low[at] + high[at] + 1) // 2
            found = equal(at, middle)
            low[at[found]] = middle[found]
            high[at[~found]] = middle[~found] - 1
        return low


def across_middles(words: np.ndarray, rules: Nodes) -> tuple[np.ndarray, ...]:
    """``number of the rule, start, end, period`` of what repeats across the middle of each of ``rules``."""
    # A stretch has six words or more in a row that equal those one period later, so that
    # three of them next to the middle do, before it or after it.
    triples = np.zeros(len(words) + 3, np.uint64)
    for k in range(3):
        triples[3:len(words) + 3 - k] += words[k:].astype(np.uint64) * np.uint64((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)[k])
    comparer = None
    found = [np.zeros((4, 0), np.int64)]
    total = np.append(0, np.cumsum(rules.end - rules.start))
    for low in range(0, int(total[-1]), STEP):
        high = min(low + STEP, int(total[-1]))
        first, last = np.searchsorted(total, [low, high - 1], side="right") - 1
        part = np.arange(first, last + 1)
        count = np.minimum(total[part + 1], high) - np.maximum(total[part], low)
        place = np.arange(low, high) + np.repeat(rules.start[part] - total[part], count)
        split = np.repeat(rules.split[part], count)
        alike = (triples[place + 3] == triples[split + 3]) | (triples[place] == triples[split])
        alike &= place != split
        if not alike.any():
            continue
        comparer = comparer or Comparer(words)
        rule = np.repeat(part, count)[alike]
        place, split = place[alike], split[alike]
        one, other = np.minimum(place, split), np.maximum(place, split)
        start = one - comparer.reach(one, other, one - rules.start[rule], back=True)
        end = other + comparer.reach(one, other, rules.end[rule] - other)
        period = other - one
        good = (end - start >= np.maximum(MIN_WORDS, 2 * period)) & (start < split) & (split < end)
        found.append(np.stack([rule, start, end, period])[:, good])
        found = [_smallest_periods(np.concatenate(found, axis=1))]
    return tuple(found[0])


def _smallest_periods(found: np.ndarray) -> np.ndarray:
    """Of equal stretches of a rule the one with the smallest period."""
    rule, start, end, period = found = found[:, np.lexsort(found[::-1])]
    return found[:, np.append(True, (np.diff(rule) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0))[:len(rule)]]


def repeating_stretches(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all stretches, by start and then period.

    ``words`` are numbers for the words of all texts, ``owner`` the number of each word's text, ascending.
    """
    nodes = derive(words, owner)
    _, first, which = np.unique(nodes.rule, return_index=True, return_inverse=True)
    rule, start, end, period = across_middles(words, Nodes(*(column[first] for column in nodes)))
    # To all places that derive from the rule.
    lows, highs = np.searchsorted(rule, which), np.searchsorted(rule, which, side="right")
    count = highs - lows
    pick = np.arange(count.sum()) + np.repeat(lows - np.append(0, np.cumsum(count)[:-1]), count)
    shift = np.repeat(nodes.start - nodes.start[first][which], count)
    start, end, period = start[pick] + shift, end[pick] + shift, period[pick]
    # Drop what lies inside another stretch of the same period.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + np.cumsum(np.diff(period, prepend=0) != 0) * (len(words) + 1)
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(reach)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_repeating_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, stretches, collapsed`` for each row of ``doc_id, text``.

    ``stretches`` lists, by start and then period, each stretch of words that repeats
    itself: at least 12 words and two periods long, and as long as its smallest
    period lasts.  ``start`` counts words from 0; ASCII white space separates them.
    ``collapsed`` is the text with only the first period of each, its words
    joined by blanks.  A null text counts as empty.  Texts are worked on in
    blocks of about 4 MB; a longer one takes some 60 times its size in memory.
    """
    entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                words, owner = split_words(texts)
                start, end, period = repeating_stretches(words.dictionary_encode().indices.to_numpy(), owner)
                dropped = np.zeros(len(words) + 1, np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, end, -1)
                kept = np.cumsum(dropped)[:-1] == 0
                edges = np.arange(len(texts) + 1)
                begins = np.searchsorted(owner, edges)
                values = pa.StructArray.from_arrays(
                    [pa.array(start - begins[owner[start]]), pa.array(end - start), pa.array(period)], fields=list(entry))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[start], edges), pa.int32()), values),
                    pc.binary_join(pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[kept], edges), pa.int32()),
                                                            words.filter(pa.array(kept))), " "),
                ], ["doc_id", "stretches", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, stretches array<struct<start: long, length: long, period: long>>, collapsed string")
