"""The corpus operators over the stored tables ``documents``, ``pages``, ``labels`` and ``benchmark``, or given ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.bpe import encode_texts, vocabulary_path
from recflow.llm.decontamination import find_benchmark_passages
from recflow.llm.isolation import judge_quality
from recflow.llm.languages import UNDETERMINED, fit_language_model, identify_language
from recflow.llm.leaks import report_leaks
from recflow.llm.licenses import scan_licenses
from recflow.llm.periodic import find_repeating_stretches
from recflow.llm.quality_network import fit_quality_network, quality_score
from recflow.llm.sharding import assign_shards
from recflow.llm.simhash import near_duplicate_groups
from recflow.llm.urls import Rule, judge_urls
from recflow.llm.warc import archive_round_trip
from recflow.sources.tables import read_table

SHARDS = 40
URL_RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by their id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    return archive_round_trip(spark, read_table(spark, data_dir, "pages")) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by rules on the host and path of their URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, as a model of the documents that aren't held out predicts it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       identify_language(F.col("text"), model, spark).alias("found")) \
        .select("doc_id", "held_out", "found.lang_pred", "found.score")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and their bytes per predicted language and source, to plan how often to sample each.

    Texts that are null or have no letter have no language.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.select("text", "lang"))
    found = identify_language(F.col("text"), model, spark)["lang_pred"]
    return docs.select(F.nullif(found, F.lit(UNDETERMINED)).alias("language"), "source", F.octet_length("text").alias("size")) \
        .groupBy("language", "source").agg(F.count(F.lit(1)).alias("n_documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("n_bytes"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards whose numbers of rows differ by one at most."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, as a network fitted on labels that aren't held out predicts it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    network = fit_quality_network(docs.filter(~held_out(F.col("doc_id"))), labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(F.col("text"), network, spark).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether rules and isolation forest keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "anomaly")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, exactly or edited, and where."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents repeat each benchmark item or quiz question, and how closely, to decide which to retire."""
    def texts(key: str, *tables: str) -> DataFrame:
        first, second = (read_table(spark, data_dir, table).select(key, "text") for table in tables)
        return first.union(second)
    return report_leaks(texts("doc_id", "documents", "quiz_documents"), texts("item_id", "benchmark", "quiz_items"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each document; the digests tell whether two runs agree on every token."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir), decode=True)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names."""
    return scan_licenses(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
                "base_labels", "labels", "score")


def stretch_summary(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself, its longest such stretch, and digests of all of them and of the text without repeats."""
    found = find_repeating_stretches(docs)
    # Of equally long ones the first, then that with the smallest period.
    longest = F.array_max(F.transform("stretches", lambda s: F.struct(s.length.alias("length"), (-s.start).alias("start"), (-s.period).alias("period"))))
    lines = F.transform("stretches", lambda s: F.concat(F.concat_ws(",", s.start, s.length, s.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("stretches").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
