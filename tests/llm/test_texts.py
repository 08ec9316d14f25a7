"""Operators on texts against brute force, a public library, round trips and held-out accuracy.  Texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

import corpus_pipeline
from recflow.llm import languages, quality_network, queries, wordhash
from recflow.llm.bpe import Tokenizer, encode_texts, vocabulary_path
from recflow.llm.decontamination import align, drop_contaminated, find_benchmark_passages
from recflow.llm.isolation import judge_quality
from recflow.llm.languages import fit_language_model, identify_language
from recflow.llm.licenses import MARGIN, anchors, scan_licenses, signature_rules
from recflow.llm.quality_network import Network, fit_quality_network, quality_score
from recflow.llm.sharding import assign_shards
from recflow.llm.text_statistics import COUNTS, IN_WORD, count_block
from recflow.llm.wordhash import Block

TEXT = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizers():
    path = vocabulary_path()
    with open(path, encoding="utf-8") as file:
        return Tokenizer(file.read()), Library.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x4FF, exclude_categories=["Cs", "Cn"]) | st.sampled_from("aabΣ' \n’한🙂"), max_size=40)))
def test_tokens_equal_the_library(tokenizers, texts):
    ours, library = tokenizers
    texts.append("it's " + "".join(texts) + "<|endoftext|> " + "an" * 700)
    for text, ids in zip(texts, ours.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert ours.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_tokens_of_every_character_equal_the_library(tokenizers):
    ours, library = tokenizers
    texts = [" ".join(f"a{chr(c)}b{chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
             for start in range(0, 0x110000, 64)]
    for text, ids, want in zip(texts, ours.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text


def test_words_alone_and_together_have_the_same_tokens(tokenizers):
    words = ["".join(part) for part in zip(*[iter("thereinandonceagainstationary" * 60)] * 29)]
    words = [word[k:] + word[:k] for k, word in enumerate(words[:29])]
    assert tokenizers[0].merge_words(words) == [tokenizers[0].merge_words([word])[0] for word in words]


def test_odd_texts_have_tokens(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (4, "a " * 100_000)], TEXT)
    got = {r.doc_id: (len(r.ids) // 4, r.decoded) for r in encode_texts(rows, vocabulary_path(), decode=True).collect()}
    assert got[1] == got[2] == (0, "") and got[None] == (1, "a</w>") and got[4][0] == 100_000
    assert encode_texts(rows.limit(0), vocabulary_path()).count() == 0


def test_different_lines_have_different_hashes():
    # Lines that agree in every hash modulo a power of two: a letter stands where the number of ones in its place is odd.
    one = bytes(97 + place.bit_count() % 2 for place in range(4096))
    other = bytes(195 - letter for letter in one)
    found = count_block(Block([one + b"\n" + other, one + b"\n" + one]))
    assert found["n_dup_lines"].tolist() == [0, 1]


def brute_counts(text: str) -> tuple:
    words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(re.findall("[A-Z]", text)), len(set(words)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab é\n\t#A\x85", max_size=40), min_size=1, max_size=6))
def test_statistics_equal_brute_force(texts):
    found = count_block(Block([text.encode() for text in texts]))
    assert list(zip(*(found[name].tolist() for name in COUNTS))) == [brute_counts(text) for text in texts]


def test_anomalies_on_odd_tables(spark):
    good = [(k, " ".join(random.Random(k).choices(["the", "river", "ran", "over", "old", "stones", "until", "rain", "fell"], k=80))) for k in range(60)]
    docs = spark.createDataFrame([*good, (98, "| $$$ " * 60 + "x y"), (99, None), (99, None)], TEXT)
    labels = spark.createDataFrame([(k, 1) for k in range(40)] + [(98, 0), (None, None)], "doc_id long, quality int")
    got = judge_quality(docs, labels).collect()
    assert len(got) == 63 and not any(r.kept for r in got if r.doc_id > 90) and sum(r.kept for r in got) >= 55
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_edited_benchmark_passages_are_found(spark):
    pick = random.Random(4)
    words = [f"w{k}" for k in range(2000)]
    items = [(k, " ".join(pick.choices(words, k=40))) for k in range(20)] + [(98, None), (99, "too short"), (100, "?")]
    edited = items[3][1].split()
    edited[9], edited[30] = "other", "words"
    rest = lambda: " ".join(pick.choices(words, k=300))
    docs = [(1, f"{rest()} {items[2][1].upper().replace(' ', ', ')} {rest()}"), (2, f"{rest()}\n{' '.join(edited)}"), (3, rest()), (4, None),
            (5, " ".join(items[5][1].split()[:20])), (6, f"{items[6][1]} {items[7][1]} {items[6][1]}"), (7, "Too short?"), (8, "too long, or short")]
    found = find_benchmark_passages(spark.createDataFrame(docs, TEXT), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 2), (2, 3), (6, 6), (6, 7), (7, 99)}
    exact = next(r for r in found if r.doc_id == 1)
    assert (exact.similarity, exact.first_word, exact.last_word) == (1.0, 300, 339)


def test_a_passage_that_shares_only_runs_of_five_words_is_found(spark):
    words = [f"word{k}" for k in range(18)]
    edited = " ".join([*words[:4], "new", *words[4:9], "new", *words[9:14], "new", *words[14:]])
    found = find_benchmark_passages(spark.createDataFrame([(1, edited)], TEXT), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, round(r.similarity, 2)) for r in found.collect()] == [(1, 7, 0.92)]


def test_passages_equal_the_alignment_of_all_pairs(spark):
    pick = random.Random(8)
    items = [[f"w{pick.randrange(60)}" for _ in range(size)] for size in (3, 12, 20, 35)]
    texts = []
    for number in range(60):
        words = [f"w{pick.randrange(60)}" for _ in range(30)]
        copied = list(items[number % 4])
        for _ in range(number % 3 if len(copied) > 10 else 0):
            copied[pick.randrange(len(copied))] = "edited"
        texts.append(words + copied + words[:5])
    found = find_benchmark_passages(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], TEXT),
                                    spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"))
    seeds = lambda words, size: {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
    want = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            share = align(np.array(item), np.array(text))[0] / (2 * len(item))
            if share >= 0.8 and seeds(item, min(5, len(item))) & seeds(text, min(5, len(item))):
                want[doc_id, item_id] = share
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == want and len(want) >= 45


def test_common_phrases_are_left_out_only_on_demand(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(k, item if k < 3 else "two three four five six") for k in range(9)], TEXT)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    for rare in (None, 3):
        found = find_benchmark_passages(docs, benchmark, min_similarity=0.6, rare_documents=rare)
        assert found.count() == (9 if rare is None else 3)


def test_a_long_text_counts_the_same_in_pieces(monkeypatch):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcßé한🙂 ", k=9)) for _ in range(900)]
    texts = [" ".join(pick.choices(words, k=size)).encode() for size in (20, 3000, 5, 700)]
    texts[2:2] = [b"", b"\n".join(texts[:2] * 2)]
    model = languages.LanguageModel(["x", "y"], np.random.default_rng(1).normal(0, 9, (languages.BUCKETS, 2)).astype("f4"))
    network = quality_network.Network()

    def results() -> tuple:
        return (model.probabilities(texts), network.scores(texts), Block(texts).hashes(*Block(texts).spans(IN_WORD)))

    whole = results()
    monkeypatch.setattr(languages, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(quality_network, "PORTION_BYTES", 1024)
    monkeypatch.setattr(wordhash, "PIECE_BYTES", 1000)
    for one, other in zip(whole, results()):
        np.testing.assert_allclose(one, other, rtol=1e-4, atol=1e-5)
    assert (whole[2] == results()[2]).all()


@pytest.mark.parametrize("score", [
    lambda text: languages.LanguageModel(["x"], np.ones((languages.BUCKETS, 1), "f4")).probabilities([text]),
    lambda text: quality_network.Network().scores([text]),
    lambda text: count_block(Block([text])),
])
def test_a_text_of_50_mb_takes_bounded_memory(score):
    text = b"some words and others stand here, 12 of them in a line\n" * 900_000
    tracemalloc.start()
    score(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(text)


def test_clean_documents_stay_when_another_has_their_id(spark):
    item = "the quick brown fox jumps over the lazy dog near the old mill"
    rows = [(1, item, "a"), (1, "a clean text of its own", "b"), (None, f"see {item}", "c"), (None, None, "d"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")   # a clashing column name
    kept = drop_contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r.text_key or "" for r in kept.collect()) == ["", "b", "d"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=8), st.lists(st.integers(0, 3), min_size=1, max_size=8))
def test_alignment_equals_the_plain_recurrence(a, b):
    score = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            score[i, j] = max(0, score[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), score[i - 1, j] - 1, score[i, j - 1] - 1)
    assert align(np.array(a), np.array(b))[0] == score.max()


def test_shards_are_even_and_few_rows_move(spark):
    docs = spark.range(5003).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).union(spark.createDataFrame([(None, None)] * 2, TEXT))
    rows = assign_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 5005 and sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert {r.size for r in rows} == {18, 16}
    grown = {r.doc_id: r.shard for r in assign_shards(docs, 8).collect()}
    assert sum(grown[r.doc_id] != r.shard for r in rows) < 0.35 * len(rows)   # a new shard alone takes an eighth
    assert assign_shards(docs.limit(0), 7).count() == 0


def test_licenses_and_their_overlaps(spark):
    texts = ["SPDX-License-Identifier: Apache-2.0\nLicensed under the MIT license", None, "mit License, MIT-license", "GNU Lesser General Public License v3",
             "the license of mit", "Licensed under CC BY-NC 4.0.", "plain text"]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), TEXT)).collect()}
    assert [got[k].labels for k in range(7)] == ["apache-2.0,mit", "", "mit", "gpl,lgpl-3.0", "", "cc-by-nc-4.0", ""]
    assert [p.at for p in got[2].places] == [0, 2] and got[2].n_words == 4 and got[1].n_words == 0
    assert got[0].score == 1.0 and got[6].score == 0.0
    spans = [(d.line[d.start:d.stop], d.label) for d in got[0].detections]
    assert spans == [("spdx-license-identifier: apache-2.0", "apache-2.0"), ("licensed under the mit license", "mit")]


def license_labels(spark, texts: list[str]) -> list[str]:
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), TEXT)).collect()
    return [r.labels for r in sorted(rows, key=lambda r: r.doc_id)]


def test_bare_license_names_are_found(spark):
    texts = {"This program is free software, GPL v3": "gpl-3.0", "Photo: Jane Doe, CC BY 4.0": "cc-by-4.0", "CC0": "cc0-1.0",
             "Apache-2.0": "apache-2.0", "BSD-3-Clause": "bsd-3-clause", "MPL 2.0": "mpl-2.0", "WTFPL": "wtfpl"}
    assert license_labels(spark, list(texts)) == list(texts.values())


def test_common_forms_of_license_names(spark):
    forms = {'"license": "MIT"': "mit", "GPL-3.0-or-later": "gpl-3.0", "GPL-3.0-only": "gpl-3.0", "the MIT licence": "mit",
             "GNU GPL version 3": "gpl-3.0", "GPLv2+": "gpl-2.0", "LGPL version 2.1": "lgpl-2.1", "a BSD license": "bsd", "new BSD license": "bsd-3-clause",
             "licensed under MIT": "mit", "published by MIT": "", "GPL-3.0-orphan": "", "GPL 30": ""}
    assert license_labels(spark, list(forms)) == list(forms.values())


def test_license_names_are_found_across_lines_and_windows(spark):
    notices = ["licensed under the GNU General Public\nLicense v3", "/*\n * under the Mozilla\n *\tPublic  License,\r\n * v. 2.0 */"]
    assert license_labels(spark, notices) == ["gpl,gpl-3.0", "mpl-2.0"]
    name = "licensed under the Mozilla Public\nLicense 2.0"
    long = ["é" * n + f" {name} " + "x" * 3000 + f" {name}" for n in range(900, 5100, 60)]
    found = scan_licenses(spark.createDataFrame(list(enumerate(long)), TEXT)).collect()
    assert {tuple(d.line[d.start:d.stop] for d in r.detections) for r in found} == {(name.lower().replace("\n", " "),) * 2}


def test_licenses_are_known_by_their_wording(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that: 2. Redistributions
        in binary form must reproduce the above copyright notice in the documentation and/or other materials provided with the distribution."""
    display = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
        This product includes software developed by the Example Institute."""
    name = "Neither the name of the Institute nor the names of its contributors may be used to endorse or promote products derived from it."
    notice = "under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License"
    texts = {"Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "mit",
             f"{bsd} THIS SOFTWARE IS PROVIDED": "bsd,bsd-2-clause", f"{bsd} {name}": "bsd,bsd-3-clause",
             f"{bsd} {display} {name}": "bsd,bsd-4-clause", notice.format("", 3): "gpl,gpl-3.0", notice.format("", 2): "gpl,gpl-2.0",
             notice.format("Lesser ", "2.1"): "gpl,lgpl-2.1", notice.format("Affero ", 3): "agpl-3.0,gpl",
             "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "isc"}
    assert license_labels(spark, list(texts)) == list(texts.values())


@settings(max_examples=1000, deadline=None)
@given(st.data())
def test_a_match_of_a_license_rule_has_its_keywords(data):
    rules = signature_rules()
    rule = data.draw(st.sampled_from(rules))
    match = data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
    assert all(keyword in match for keyword in rule.keywords) and any(anchor in match for anchor in anchors(rules))
    assert len(match) < MARGIN


def test_models_predict_held_out_documents(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "labels"))
    found = queries.document_languages(spark, mid_dir).filter("held_out").join(docs, "doc_id").filter(F.col("lang_pred") != "und")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = queries.document_quality(spark, mid_dir).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


@pytest.mark.parametrize("wanted, used", [(50, 50), (1, 20)])
def test_copies_do_not_shrink_the_sample_of_a_language(spark, monkeypatch, wanted, used):
    rows = [(f"text {'abcdefghij'[k % 10] * (1 + k // 10)}", "xx") for k in range(200)] + [("a copy", "xx")] * 3800 + [("one other", "yy")]
    fitted = []
    monkeypatch.setattr(languages, "follow_the_regularised_leader", lambda rows, classes: fitted.extend(rows) or np.zeros((languages.BUCKETS, classes)))
    fit_language_model(spark.createDataFrame(rows, "text string, lang string"), wanted)
    assert len(fitted) == used + 1 - (used + 1) // 5   # a fifth is kept for the temperature


def test_the_quality_network_learns_from_whole_texts(spark, monkeypatch):
    texts, seen = ["".join(f"{k} " for k in range(size)) for size in (5000, 10)], []
    monkeypatch.setattr(Network, "fit", lambda self, texts, labels: seen.extend(texts))
    fit_quality_network(spark.createDataFrame(list(enumerate(texts)), TEXT), spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, quality int"))
    assert sorted(seen) == sorted(text.encode() for text in texts)


def test_a_quality_score_does_not_depend_on_the_other_texts():
    random_bytes = np.random.default_rng(1).integers(32, 120, 1000, np.uint8).tobytes()
    texts = [random_bytes[:size] for size in (5, 247, 248, 252, 256, 600, 0, 30, 1000)]
    network = Network()
    assert np.allclose(network.scores(texts), [network.scores([text])[0] for text in texts], atol=1e-6)


def test_models_without_examples_and_odd_texts(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "123 !?", None), (None, "some words", "en"), (5, "a" * 300_000, "fr")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 0), (5, 1), (5, None), (None, 1)], "doc_id long, quality int")
    for known, labelled in ((rows, labels), (rows.limit(0), labels.limit(0))):
        model, network = fit_language_model(known), fit_quality_network(known, labelled)
        got = rows.select("doc_id", identify_language(F.col("text"), model, spark).alias("found"),
                          quality_score(F.col("text"), network, spark).alias("quality")).collect()
        assert [r.found.lang_pred for r in got[:3]] == ["und"] * 3
        assert all(0 <= r.found.score <= 1 and 0 <= r.quality <= 1 for r in got)
        assert rows.limit(0).select(identify_language(F.col("text"), model, spark)).count() == 0


def test_corpus_tokens_come_with_a_digest_of_their_text(spark, tokenizers):
    text = "Tokens of a made-up text, 12 words or fewer."
    row = corpus_pipeline.tokens(spark, spark.createDataFrame([(1, text)], TEXT), "").first()
    decoded = tokenizers[1].decode(tokenizers[1].encode(text, add_special_tokens=False).ids, skip_special_tokens=False)
    assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest() and row.n_tokens == len(row.ids) // 4


def test_digests_are_of_the_tokens(spark, small_dir, tokenizers):
    text = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").first()
    row = queries.token_round_trip(spark, small_dir).filter(F.col("doc_id") == text.doc_id).first()
    ids = np.array(tokenizers[1].encode(text.text, add_special_tokens=False).ids, "<u4")
    assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())


def test_the_language_mix_counts_every_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("source", "text", "lang").collect()
    mix = queries.language_mix(spark, small_dir).collect()
    for value, size in (("n_documents", lambda text: 1), ("n_bytes", lambda text: len((text or "").encode()))):
        found, want = Counter(), Counter()
        for row in mix:
            found[row.source] += row[value]
        for row in docs:
            want[row.source] += size(row.text)
        assert found == want
    for lang, count in Counter(row.lang for row in docs).items():
        assert abs(sum(row.n_documents for row in mix if row.language == lang) - count) <= 0.05 * len(docs)
