"""From raw documents to a training mix, one stage after the other.

Each stage takes the documents the one before it kept and returns those it
keeps, with the same columns; the last returns the mix.  Between stages the
documents are written as Parquet to the session's shared folder and read back,
so a lost executor or a failed stage never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterwise.llm import decontamination, language_id, mixing, near_duplicates, repeated_lines
from quarterwise.llm.shared import learning_rows
from quarterwise.sinks.storage import session_location


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that labelled documents have."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs.where(learning_rows(docs))))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share."""
    return repeated_lines.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out so that every source has its weight."""
    return mixing.mixed(docs)


STAGES = [
    ("language identification", identified_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made from ``documents`` in ``sf_dir`` by all stages."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        target = session_location(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
