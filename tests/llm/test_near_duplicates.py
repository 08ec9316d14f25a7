"""SimHash groups against brute force, on texts and fingerprints made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash

from recflow.llm.components import connected_components
from recflow.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, near_links


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, distance):
    pick = random.Random(distance)
    values = [pick.getrandbits(64) for _ in range(12)]
    for _ in range(60):
        value = pick.choice(values)
        for bit in pick.sample(range(64), pick.randint(1, 4)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    want = groups_of(values, lambda a, b: (a ^ b).bit_count() <= distance)
    links = near_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), distance).collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= distance for r in links)
    pairs = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in links}
    assert groups_of(values, lambda a, b: frozenset((a, b)) in pairs) == want


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 50)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)]
    links += [(300, 300), (None, 5), (1, 0)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert sorted(map(len, [[n for n in found if found[n] == c] for c in set(found.values())])) == [9, 41, 50]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_bits_of_repeated_shingles():
    text = "A b  c\ta B c d é " * 30
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % (1 << 64) == want
    assert fingerprint(b"one Two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(b" \n") == 0


def test_odd_documents_and_one_of_each_group(spark):
    pick = random.Random(1)
    base = [f"w{pick.randrange(500)}" for _ in range(3000)]
    rows = [(5, " ".join(base), "x"), (3, " ".join(base), "y"), (4, " ".join([*base[:-1], "end"]), None), (9, None, "z"), (8, "", "z"),
            (7, "quite another text", None), (7, "quite another text", None), (None, "without id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")   # a clashing column name
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (4, 3), (9, 8), (8, 8), (7, 7), (7, 7), (None, None)], key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 8, 7, None], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_several_texts_never_empties_a_group(spark):
    pick = random.Random(2)
    one, other = (" ".join(f"w{pick.randrange(500)}" for _ in range(300)) for _ in range(2))
    rows = [(1, one), (5, one), (5, other), (6, other), (None, other), (None, None), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text or "") for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (5, other), (None, "")], key=str)
