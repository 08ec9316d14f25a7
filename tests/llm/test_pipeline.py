"""The stages from documents to tokens, on made-up documents with nulls, and on empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, score double"
ENGLISH = "the river ran over old stones until more rain fell and people were going home with their dogs".split()
GERMAN = "der Fluss lief über alte Steine bis mehr Regen fiel und die Leute gingen mit ihren Hunden heim".split()
ITEM = "which of these seven planets has the largest number of known moons in our own solar system"
COPY = " ".join(random.Random(1).choices(ENGLISH, k=70))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with tables ``documents``, ``labels`` and ``benchmark``, and one where they are empty."""
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choices(words, k=60)), lang, "web", None)
            for k, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 40)]
    rows += [(200, COPY, "en", None, 1.0), (201, COPY, None, "web", 1.0), (None, COPY, "en", "web", None),
             (202, f"{' '.join(pick.choices(ENGLISH, k=30))} {ITEM} {' '.join(pick.choices(ENGLISH, k=30))}", "en", "web", None),
             (203, None, "en", "web", None), (204, "", None, None, None), (205, "12 34 | 56", "en", "web", None),
             (206, "# $ | the " * 40, "en", "web", None)]
    rows += [(300 + k, " ".join(pick.choices(["#", "$", "|", "the", "x9"], k=80)), "en", "web", None) for k in range(30)]
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, data, schema in [
        ("documents", rows, DOCUMENTS),
        ("labels", [(k, int(k < 300)) for k in [*range(80), *range(300, 330)]] + [(None, 1), (5, None)], "doc_id long, quality int"),
        ("benchmark", [(1, ITEM), (2, None)], "item_id long, text string"),
    ]:
        table = spark.createDataFrame(data, schema)
        table.write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def test_each_stage_drops_what_it_is_for(spark, corpus):
    docs, kept = spark.read.parquet(f"{corpus[0]}/documents.parquet"), {}
    everything = [r.doc_id for r in docs.collect()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, corpus[0])
        assert found.schema == docs.schema
        kept[name] = [r.doc_id for r in found.collect()]
        assert set(kept[name]) <= set(everything)
    assert not {203, 204, 205} & set(kept["language ID"]) and set(range(80)) <= set(kept["language ID"])
    assert not {*range(300, 330)} & set(kept["quality classifier"]) and len({*range(80)} & set(kept["quality classifier"])) >= 76
    near = kept["SimHash near-dedup"]
    assert len([k for k in near if k in (200, 201, None)]) == 1 and len({203, 204} & set(near)) == 1 and set(range(80)) <= set(near)
    assert sorted(map(str, kept["benchmark decontamination"])) == sorted(str(k) for k in everything if k != 202)


def test_all_stages_together(spark, corpus):
    found = corpus_pipeline.run(spark, corpus[0]).collect()
    ids = [r.doc_id for r in found]
    assert len({*range(80)} & set(ids)) >= 76 and len([k for k in ids if k in (200, 201, None)]) == 1
    assert not {202, 203, 204, 205, *range(300, 330)} & set(ids)
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in found)


def test_empty_tables_give_no_tokens(spark, corpus):
    assert corpus_pipeline.run(spark, corpus[1]).count() == 0


def test_stages_without_labels_and_benchmark(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for _, stage in (corpus_pipeline.STAGES[1], corpus_pipeline.STAGES[3]):
        assert stage(spark, docs, corpus[1]).count() == docs.count()
