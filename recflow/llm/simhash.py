"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.llm.components import connected_components
from recflow.llm.rows import text_key, without_rows
from recflow.sources.staging import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
# Shingles whose bits are counted at once, so that a very long text needs no more memory.
BLOCK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 if it has no word.

    Words are separated by ASCII white space, and A-Z count as a-z.  A bit
    is set if over half of the shingles' XXH64 values have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
        total = len(words) - shingle_words + 1
    counts = np.zeros(BITS, np.int64)
    values = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, total, BLOCK):
        block = np.fromiter(values, "<u8", min(BLOCK, total - start))
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a string column as a long."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text.cast("binary"))


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``max_distance`` bits.

    ``fingerprints`` has a long column ``fingerprint`` without repeats.  Each
    one emits all numbers within half the distance (rounded up) of it, and
    two fingerprints within the distance meet at one of them at least.
    Those that meet at a number are linked to the smallest of them that is
    within half the distance rounded down.  So each link spans
    ``max_distance`` bits at most, which is verified, and there is no need to
    list all pairs.  A number can only have so many fingerprints around it
    (65 for distances 1 and 2), however many documents share them.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0 to 4: the numbers that are emitted grow as 64 to the power of half of it")
    reach, near = (max_distance + 1) // 2, max_distance // 2
    masks = [sum(1 << bit for bit in bits) for size in range(reach + 1) for bits in combinations(range(BITS), size)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    variants = fingerprints.select("fingerprint", F.explode(F.lit(signed)).alias("mask")) \
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))
    centre = F.min(F.when(distance <= near, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return variants.withColumn("centre", centre) \
        .filter(F.col("centre") != F.col("fingerprint")) \
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre"))) <= max_distance) \
        .select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_key, chosen`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach.  Null, empty
    and blank texts have fingerprint 0 and form a group like any other.
    Repeated rows are returned as often as they come, and a null ``doc_id``
    never names a group unless all ids in it are null.  ``chosen`` marks the
    one document that stands for its group: that with the smallest id and, if
    this id has several texts, the smallest ``text_key``.
    """
    marked = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"), text_key()),
                         "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    distinct = materialize(marked.groupBy("fingerprint").agg(first.alias("first")), "distinct_fingerprints")
    components = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    linked = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("first_of_all"))
    renamed = linked.join(smallest, "component").select("fingerprint", "first_of_all")
    named = materialize(distinct.join(renamed, "fingerprint", "left")
                        .select("fingerprint", F.coalesce("first_of_all", "first").alias("first")), "groups")
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return marked.join(named, "fingerprint") \
        .select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"), "text_key", chosen.alias("chosen"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near duplicates, as :func:`near_duplicate_groups` chooses it.

    All columns are kept.  Rows that repeat both ``doc_id`` and text count as
    one document, of which any row stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    copies = materialize(groups.filter(~F.col("chosen")).select("doc_id", "text_key").distinct(), "copies")
    key = "text key of near duplicates"
    return without_rows(docs, copies).withColumn(key, F.xxhash64("text")) \
        .dropDuplicates(["doc_id", key]).select(*docs.columns)
