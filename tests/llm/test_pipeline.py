"""The corpus pipeline on small tables with nulls, repeated rows, clashing column names and no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodline.session import stored

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")


def test_stages_keep_columns_and_drop_what_they_should(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("features", F.lit(1)).withColumn("n_words", F.lit("x"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, odd_dir), "stage")
        counts.append(docs.count())
        assert docs.columns[:len(columns)] == columns, name
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > 0


def test_stages_take_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir), "stage")
        assert docs.count() == 0
