"""Prepare a text corpus for training: five stages, each written before the next one starts.

``run`` applies them to the stored documents.  A stage takes
``(spark, docs, sf_dir)`` and returns the documents that it keeps with all
their columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.bpe import encode_texts, vocabulary_path
from recflow.llm.decontamination import drop_contaminated
from recflow.llm.languages import UNDETERMINED, fit_language_model, identify_language
from recflow.llm.quality_network import fit_quality_network, quality_score
from recflow.llm.simhash import drop_near_duplicates
from recflow.sources.staging import materialize
from recflow.sources.tables import read_table

# A document must reach these probabilities to stay.
LANGUAGE_SCORE, QUALITY_SCORE = 0.5, 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of no clear language.

    So null and empty texts go.  A null ``lang`` is not learned from, and
    without any ``lang`` no language is clear, so nothing stays.
    """
    model = fit_language_model(docs.select("text", "lang"))
    found = docs.select("*", identify_language(F.col("text"), model, spark).alias("language found"))
    kept = (F.col("language found.lang_pred") != UNDETERMINED) & (F.col("language found.score") >= LANGUAGE_SCORE)
    return found.filter(kept).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as bad.

    A null text counts as empty.  Without labels of both kinds every document
    scores 0.5 and stays.
    """
    network = fit_quality_network(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), network, spark) >= QUALITY_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Null, empty and blank texts are near duplicates of each other.  Repeated rows are too, also those without an id.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item.

    Null texts repeat nothing, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, n_tokens, decoded_sha256``: the tokens, and a digest of the text that they decode to.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    return encode_texts(docs, vocabulary_path(), decode=True) \
        .select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of all documents that pass every stage; none for an empty table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
