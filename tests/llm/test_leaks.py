"""The report of repeated benchmark items, on small made-up rows and against its SQL."""

from __future__ import annotations

from conftest import duck
from helpers import assert_same_rows
from recflow.llm import leaks
from recflow.llm.queries import leak_report

ITEMS = [
    (1, "One two three four five six."),                # two sequences
    (2, "Élan  VITAL"),                                 # fewer words than a sequence has
    (3, "nobody ever wrote this down before"),
    (4, None), (5, " ... "),
    (6, "a a a a a a a a"),                             # one sequence, repeated
]
DOCS = [
    (10, "zero ONE, two: three four\nfive six seven"),
    (11, "one two three four five, then six"),          # half of item 1
    (11, "one two three four five, then six"),          # a repeated row counts again
    (12, "élan\tvital! one two three four"),
    (13, "a a a a a a"), (14, None), (15, ""), (None, "elan vital, élan vitale"),
]


def report(spark, docs, items):
    return leaks.report_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                              spark.createDataFrame(items, "item_id long, text string, sequence string"))


def wide(rows):
    """The same rows with a third column whose name clashes with one of the report's."""
    return [(*row, "x") for row in rows]


def test_counts_documents_by_the_share_of_sequences(spark):
    want = [(1, 3, 1, 1.0), (2, 1, 1, 1.0), (3, 0, 0, 0.0), (4, 0, 0, 0.0), (5, 0, 0, 0.0), (6, 1, 1, 1.0)]
    assert_same_rows(report(spark, wide(DOCS), wide(ITEMS)).collect(), want)


def test_shuffled_items_give_the_same_report(spark, monkeypatch):
    want = report(spark, wide(DOCS), wide(ITEMS)).collect()
    monkeypatch.setattr(leaks, "BROADCAST_SEQUENCES", 0)
    assert_same_rows(report(spark, wide(DOCS), wide(ITEMS)).collect(), want)


def test_empty_tables(spark):
    assert report(spark, wide(DOCS), []).collect() == []
    assert_same_rows(report(spark, [], wide(ITEMS[:2])).collect(), [(1, 0, 0, 0.0), (2, 0, 0, 0.0)])


def test_stored_tables_match_reference_sql(spark, mid_dir):
    assert_same_rows(leak_report(spark, mid_dir).collect(), duck(mid_dir).execute(leaks.BENCHMARK_LEAK_REPORT_SQL).fetchall())
