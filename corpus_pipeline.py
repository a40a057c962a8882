"""Turns raw documents into token ids: drops poor texts, near copies and benchmark leaks, and hides personal data.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of the other tables; all but the
last return the columns of the documents.  ``run`` writes what a stage returns
as Parquet in the shared checkpoint folder and gives the next one the files.

A stage may get documents with nulls in any column, repeated rows, or extra
columns of any name, and empty tables.  Of rows that are the same, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import decontamination, jobs, piece_codec, pseudonyms, quality, shingle_join
from moodline.llm.batches import tokenizer_file
from moodline.session import stored


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with column names that no operator uses, and the new name of ``text``."""
    names = [f"_column_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("text")]


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts that score at least as high as the threshold learnt from the quality labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id")
    labelled = shingle_join.semi_join(docs.select("doc_id", "text"), labels, "doc_id")
    model = jobs.fit_quality(spark, quality.text_features(labelled), data_dir)
    rows, text = _numbered(docs)
    scored = quality.text_features(rows, text, rows.columns, into="features")
    return scored.where(model.score() >= quality.CUT).drop("features").toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, by id, of every group whose five-word n-grams have a Jaccard similarity of 0.8 or more."""
    # Rows are known by their id and a hash of all they hold, so no numbered copy of the texts is needed.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("row"))
    placed = docs.withColumn("_moodline_place", order)
    groups = stored(shingle_join.similar_texts(
        placed.select(F.col("_moodline_place").alias("place"), "text"), n=5, percent=80, key="place"), "groups")
    copies = groups.where("place <> component_id").select(F.col("place").alias("_moodline_place"))
    kept = shingle_join.semi_join(placed, copies, "_moodline_place", "left_anti")
    equal = groups.groupBy(F.col("place").alias("_moodline_place")).count().where("count > 1").drop("count")
    if not equal.isEmpty():
        once = shingle_join.semi_join(kept, equal, "_moodline_place").dropDuplicates(["_moodline_place"])
        kept = shingle_join.semi_join(kept, equal, "_moodline_place", "left_anti").unionByName(once)
    return kept.drop("_moodline_place")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts that repeat no ten words of a benchmark item."""
    rows, text = _numbered(docs)
    found = decontamination.find_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), text=text, keep=rows.columns)
    return found.where("n_hit = 0").select(rows.columns).toDF(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms of the same length."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts into SentencePiece ids and decode them again."""
    return piece_codec.encode_pieces(docs, tokenizer_file(jobs.PIECE_MODEL), keep=docs.columns)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
