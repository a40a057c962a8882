"""The pipeline's stage that drops near copies. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from moodline.llm import shingle_join


def test_near_copies_are_dropped_if_files_are_cut_anew_between_jobs(spark, tmp_path, monkeypatch):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    for part in range(12):
        rows = [(part * 10 + i, text(0 if i == 3 else part * 10 + i)) for i in range(10)]
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    search, setting = shingle_join.similar_texts, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)

    def search_and_cut(*args, **options):
        found = search(*args, **options)
        found = found.sparkSession.createDataFrame(found.collect(), found.schema)
        spark.conf.set(setting, "3000")
        return found

    monkeypatch.setattr(shingle_join, "similar_texts", search_and_cut)
    try:
        kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.doc_id for r in kept) == [i for i in range(120) if i % 10 != 3]


def test_copies_with_scattered_edits_or_added_text_are_dropped(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"other{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
    texts = [words, edited, words + [f"more{i}" for i in range(40)], [f"new{i}" for i in range(200)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 3]
