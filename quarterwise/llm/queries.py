"""The corpus jobs over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterwise.llm import (
    archives,
    credentials,
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    page_text,
    quality,
    repeated_lines,
    toxicity,
    vector_search,
)
from quarterwise.llm.shared import held_out, learning_rows
from quarterwise.sinks.storage import session_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and a checksum of what stays."""
    report = repeated_lines.line_report(_table(spark, folder, "documents"))
    return report.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    models = language_id.learn_languages(docs.where(learning_rows(docs)))
    found = language_id.language_of(models)(F.col("text")).alias("found")
    return docs.select("doc_id", held_out(docs).alias("held_out"), found).select("doc_id", "held_out", "found.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    overlap = decontamination.benchmark_overlap(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    ids = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes from every document."""
    return mixing.mix_plan(_table(spark, folder, "documents"))


def main_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then read the archives back: one row per record."""
    target = session_location(spark, "web-archive")
    archives.write_archives(_table(spark, folder, "pages"), target)
    return archives.read_archives(spark, target)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts the rules rest on."""
    return quality.quality_verdicts(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds what looks like a credential, without the credentials themselves."""
    ratios = credentials.log_ratios(credentials.labelled_samples(spark))
    found = credentials.secret_spans(_table(spark, folder, "documents"), ratios)
    counts = [credentials.span_count(F.col("base"), pattern.kind).alias(f"n_{pattern.kind}") for pattern in credentials.PATTERNS]
    base, spans = credentials.span_list(F.col("base")), credentials.span_list(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn_toxic_words(docs, labels.where(learning_rows(labels)), toxicity.corpus_decoder(docs))
    scored = docs.select("doc_id", held_out(docs).alias("held_out"), toxicity.toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, among all."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
