"""Spelling variants and repeating stretches against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from recflow.llm import periodic
from recflow.llm.periodic import find_repeating_stretches, repeating_stretches
from recflow.llm.queries import stretch_summary
from recflow.llm.spelling import count_words, group_variants, spelling_variants

TEXT = "doc_id long, text string"


def near(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute_variants(words: dict[str, int]) -> set[tuple]:
    around = {word: [other for other in words if near(word, other)] for word in words}
    forms = {}
    for word, others in around.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    found = set()
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, words[word], len(around[word]), words.get(forms[word])))
    return found


@pytest.mark.parametrize("filter_bytes", [64 << 20, 400])
def test_variants_equal_brute_force(spark, filter_bytes):
    pick = random.Random(3)
    words = {"".join(pick.choices("abéz×", k=pick.randint(4, 6))): 3 + int(pick.paretovariate(0.4)) % 5000 for _ in range(400)}
    words |= {"x" * 63: 3, "x" * 64: 6, "x" * 65: 12, "x" * 66: 24, "y" + "x" * 65: 48}
    found = {tuple(row) for row in group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), filter_bytes).collect()}
    assert found == brute_variants(words)
    assert any(form and form != root for _, form, root, *_ in found)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Éclair É×÷ AbBa", "日本abba’abba Ãabba", "abba" * 30_000, "1 2"]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    want = Counter(word.translate({k: k + 32 for k in range(65, 91)}) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {row.word: row.n for row in count_words(rows).collect()} == want
    assert spelling_variants(rows.limit(0)).count() == 0
    assert spelling_variants(rows.union(rows).union(rows)).count() == 3      # "éclair" keeps its capital accent


def brute_stretches(words: list) -> list[tuple]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            end = at + period
            if end - start >= max(12, 2 * period) and not any(words[start:end - q] == words[start + q:end] for q in range(1, period)):
                found.append((start, end, period))
            at += at == start
    return sorted(found, key=lambda stretch: (stretch[0], stretch[2]))


def made_up_words(pick: random.Random) -> list[int]:
    words = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randint(0, 90))]
    if words and pick.random() < 0.6:
        at, period = pick.randrange(len(words)), pick.randint(1, 12)
        for k in range(at + period, min(len(words), at + period * pick.randint(2, 7))):
            words[k] = words[k - period]
    return words


@pytest.mark.parametrize("step", [7, 1 << 20])
def test_stretches_equal_brute_force(monkeypatch, step):
    monkeypatch.setattr(periodic, "STEP", step)
    pick = random.Random(step)
    for _ in range(300):
        texts = [made_up_words(pick) for _ in range(pick.randint(1, 4))]
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        begins = np.cumsum([0, *map(len, texts)])
        want = [(start + begin, end + begin, period) for begin, words in zip(begins, texts) for start, end, period in brute_stretches(words)]
        got = repeating_stretches(np.array(sum(texts, []), np.int32), owner)
        assert list(zip(*(column.tolist() for column in got))) == want


def test_texts_keep_the_first_period(spark):
    texts = [None, "", " \n", "a b\x1c " * 6 + "end", "say " + "x " * 12, "one two three"]
    got = {row.doc_id: row for row in find_repeating_stretches(spark.createDataFrame(list(enumerate(texts)), TEXT)).collect()}
    assert [got[k].collapsed for k in range(6)] == ["", "", "", "a b\x1c end", "say x", "one two three"]
    assert [tuple(found) for found in got[3].stretches] == [(0, 12, 2)]
    assert [tuple(found) for found in got[4].stretches] == [(1, 12, 1)]
    assert find_repeating_stretches(spark.createDataFrame([], TEXT)).count() == 0


def test_summary_names_the_longest_stretch(spark):
    rows = [(1, "a " * 13 + "- " + "b c " * 7), (2, "a b"), (None, "a " * 12 + "- " + "b " * 12)]
    got = {row.doc_id: row for row in stretch_summary(spark.createDataFrame(rows, TEXT)).collect()}
    assert tuple(got[1])[1:6] == (2, 14, 14, 2, 7000)
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert tuple(got[None])[1:6] == (2, 0, 12, 1, 12000)
