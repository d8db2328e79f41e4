"""The corpus pipeline from documents to mix, on the small tables."""

import re

from pyspark.sql import functions as F

import corpus_pipeline
from quarterwise.llm import decontamination


def test_the_mix_holds_whole_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    given = {r["doc_id"]: r for r in docs.collect()}
    mix = corpus_pipeline.run(spark, small_dir)
    assert mix.columns == [*docs.columns, "mix_pass"]
    rows = mix.collect()
    assert rows and len({(r["doc_id"], r["mix_pass"]) for r in rows}) == len(rows)
    for r in rows:
        whole = iter((given[r["doc_id"]]["text"] or "").split("\n"))
        # Only whole lines may be missing, so the others follow each other as they did.
        assert all(line in whole for line in r["text"].split("\n"))
        assert r["n_chars"] == len(r["text"]) and r["source"] == given[r["doc_id"]]["source"]
    kept = {re.sub(r"\s+", " ", r["text"]).strip().lower(): r["doc_id"] for r in rows}
    assert len(kept) == len({r["doc_id"] for r in rows})
    overlap = decontamination.benchmark_overlap(mix, spark.read.parquet(f"{small_dir}/benchmark.parquet"))
    assert overlap.where(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).isEmpty()
