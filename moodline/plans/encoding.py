"""Jobs that encode reviews into sub-word ids for neural models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators import encode as enc
from moodline.operators.ranking import row_numbers
from moodline.operators.training import assign_length_batches
from moodline.plans.common import latest_by_review, reviews
from moodline.session import run_dir
from moodline.sources.corpus import is_example, rename_label
from moodline.sources.tables import read_table

MAX_LENGTH = 256
EVAL_BATCH = 32


def tokenizer(spark: SparkSession, data_dir: str) -> enc.Tokenizer:
    return enc.Tokenizer.from_table(read_table(spark, data_dir, "vocab"))


def _encoded_examples(spark: SparkSession, data_dir: str, tok: enc.Tokenizer, max_length: int) -> DataFrame:
    """Newest copies that can train or test, encoded where they lie, so that no text is shuffled."""
    rows = reviews(spark, data_dir).withColumn("text", F.when(is_example(), F.col("text")))
    encoded = enc.encode_corpus(rows, tok, "text", max_length)
    latest = latest_by_review(encoded.select("review_id", "crawled_at", "split", "label", "input_ids", "length"))
    return latest.where(F.col("input_ids").isNotNull())


def encode_corpus(spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Sub-word ids of every review row: [CLS], the first pieces, [SEP]; unpadded, with length."""
    tok = tokenizer(spark, data_dir)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "text")
    return enc.encode_corpus(rows, tok, "text", max_length).select("review_id", "crawled_at", "input_ids", "length")


def prepare_training_tensors(spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """Fixed-length ids, attention masks and labels of usable train and test reviews, stored by split.

    Returns the tensors as read back from the split-partitioned Parquet copy.
    """
    tok = tokenizer(spark, data_dir)
    encoded = enc.pad_fixed(_encoded_examples(spark, data_dir, tok, max_length), tok, max_length)
    tensors = enc.model_inputs(rename_label(encoded, "label", "labels"), keep=("review_id", "split"))
    path = f"{run_dir(spark, 'tensors')}/tensors"
    tensors.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("review_id", "split", "input_ids", "attention_mask", "labels")


def pad_longest(spark: SparkSession, data_dir: str, batch_size: int = EVAL_BATCH, max_length: int = MAX_LENGTH) -> DataFrame:
    """Test reviews in evaluation batches of 32 (review_id order), each padded to its longest row."""
    tok = tokenizer(spark, data_dir)
    test = _encoded_examples(spark, data_dir, tok, max_length).where(F.col("split") == "test")
    numbered = row_numbers(test.select("review_id", "input_ids", "length"), ["review_id"], out="rank")
    batched = numbered.withColumn("batch", F.floor((F.col("rank") - 1) / batch_size).cast("int"))
    return enc.pad_longest(batched, tok, "batch").select("review_id", "batch", "input_ids", "attention_mask")


def length_grouped_batches(spark: SparkSession, data_dir: str, batch_size: int = 16, epochs: int = 2, seed: int = 42) -> DataFrame:
    """Training mini-batches of reviews with a similar number of ids, dealt anew every epoch, to waste less work on padding."""
    encoded = _encoded_examples(spark, data_dir, tokenizer(spark, data_dir), MAX_LENGTH)
    train = encoded.where(F.col("split") == "train").select("review_id", "length")
    return assign_length_batches(train, "review_id", "length", batch_size, epochs, seed)


def unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the share of sub-word pieces that are [UNK] (newest copy of each review, text present).

    Pieces are counted on every row before the newest copy is chosen, so only
    two counts per row are shuffled, never the text.
    """
    tok = tokenizer(spark, data_dir)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "split", "text")
    pieces = enc.piece_ids(spark, "text", tok)
    counted = rows.withColumn("_ids", pieces).select(
        "review_id", "crawled_at", "split", F.col("text").isNotNull().alias("has_text"),
        F.size("_ids").alias("n"),
        F.size(F.filter("_ids", lambda x: x == F.lit(tok.unk_id))).alias("unk"),
    )
    latest = latest_by_review(counted).where(F.col("has_text"))
    agg = latest.groupBy("split").agg(
        F.sum("n").cast("bigint").alias("pieces"), F.sum("unk").cast("bigint").alias("unk_pieces")
    )
    return agg.withColumn(
        "unk_rate", F.when(F.col("pieces") > 0, F.col("unk_pieces") / F.col("pieces"))
    )
