"""How many documents repeat each benchmark item, and how closely: shares of word sequences in common."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.sources.staging import materialize

SEQUENCE_WORDS = 5
MIN_CLOSENESS = 0.5
# Up to this many sequences of benchmark items go to every executor (about 50 MB); more are joined by a shuffle.
BROADCAST_SEQUENCES = 500_000


def words(text: Column) -> Column:
    """Runs of letters, marks and digits of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def sequences(text: Column, sizes: Iterable[int]) -> Column:
    """A 64-bit hash of every run of consecutive words, for runs of each of ``sizes`` words."""
    def runs(hashes: Column, size: int) -> Column:
        last = F.size(hashes) - size
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(hashes, at + k) for k in range(size))))
    # The outer transform hashes the words once a text; without it, they would be hashed again for every run.
    return F.transform(F.array(F.transform(words(text), lambda word: F.xxhash64(word))),
                       lambda hashes: F.concat(*(runs(hashes, size) for size in sizes)))[0]


def item_sequences(items: DataFrame) -> DataFrame:
    """``item_id, size, sequence, n_sequences``: the distinct sequences of each item; an item of fewer words is one sequence."""
    text, size = F.col("text"), F.least(F.size(words(F.col("text"))), F.lit(SEQUENCE_WORDS))
    found = F.coalesce(*(F.when(size == n, sequences(text, [n])) for n in range(1, SEQUENCE_WORDS + 1)))
    distinct = items.select("item_id", size.alias("size"), F.explode(found).alias("sequence")).distinct()
    per_item = distinct.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_sequences")).withColumnRenamed("item_id", "id")
    return distinct.join(per_item, F.col("item_id").eqNullSafe(F.col("id"))).drop("id")


def report_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id, n_documents, n_full, closest`` for every item.

    The closeness of a document to an item is the share of the item's word
    sequences that it contains.  ``n_documents`` have a closeness of at least
    a half, ``n_full`` contain all sequences, and ``closest`` is the greatest
    closeness of any document.

    Sequences are compared by 64-bit hashes.  Null and empty texts match
    nothing.  Each row of ``docs`` counts, also a repeated one.  Rows of
    ``items`` with the same id are one item with the sequences of all of
    them; a null id is an id like any other.
    """
    wanted = materialize(item_sequences(items), "item_sequences")
    sizes = {row["size"]: row["count"] for row in wanted.groupBy("size").count().collect()}
    side = F.broadcast(wanted) if sum(sizes.values()) <= BROADCAST_SEQUENCES else wanted
    found = sequences(F.col("text"), sorted(sizes)) if sizes else F.array().cast("array<long>")
    in_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.explode(F.array_distinct(found)).alias("sequence"))
    # A document has each sequence once, so a count above one tells how often the same row occurs.
    shared = in_docs.join(side, "sequence") \
        .groupBy("doc_id", "text_hash", "item_id", "n_sequences", "sequence").agg(F.count(F.lit(1)).alias("copies")) \
        .groupBy("doc_id", "text_hash", "item_id", "n_sequences") \
        .agg((F.count(F.lit(1)) / F.col("n_sequences")).alias("closeness"), F.max("copies").alias("copies"))
    unmatched = items.select("item_id", F.lit(0.0).alias("closeness"), F.lit(0).cast("long").alias("copies"))

    def at_least(closeness: float) -> Column:
        return F.sum(F.when(F.col("closeness") >= closeness, F.col("copies")).otherwise(0))
    return shared.select("item_id", "closeness", "copies").union(unmatched).groupBy("item_id") \
        .agg(at_least(MIN_CLOSENESS).alias("n_documents"), at_least(1.0).alias("n_full"), F.max("closeness").alias("closest"))


# ---------------------------------------------------------------- reference SQL

BENCHMARK_LEAK_REPORT_SQL = r"""
WITH items AS (
  SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS w
  FROM (SELECT item_id, text FROM benchmark UNION ALL SELECT item_id, text FROM quiz_items)),
docs AS (
  SELECT row_number() OVER () AS row_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS w
  FROM (SELECT text FROM documents UNION ALL SELECT text FROM quiz_documents)),
wanted AS (
  SELECT DISTINCT item_id, w[first : first + least(len(w), 5) - 1] AS s
  FROM (SELECT item_id, w, unnest(range(1, len(w) - least(len(w), 5) + 2)) AS first FROM items WHERE len(w) > 0)),
present AS (
  SELECT DISTINCT row_id, w[first : first + size - 1] AS s
  FROM (SELECT row_id, w, size, unnest(range(1, len(w) - size + 2)) AS first FROM docs, range(1, 6) AS sizes(size) WHERE len(w) >= size)),
totals AS (SELECT item_id, count(*) AS n FROM wanted GROUP BY item_id),
close AS (
  SELECT item_id, row_id, count(*) / any_value(n) AS closeness
  FROM wanted JOIN present USING (s) JOIN totals USING (item_id) GROUP BY item_id, row_id)
SELECT item_id, count(*) FILTER (closeness >= 0.5) AS n_documents, count(*) FILTER (closeness = 1) AS n_full,
       coalesce(max(closeness), 0.0) AS closest
FROM (SELECT DISTINCT item_id FROM items) LEFT JOIN close USING (item_id) GROUP BY item_id"""
