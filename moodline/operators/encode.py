"""Corpus encoding for neural models: sub-word ids, truncation, padding and masks.

Sub-word pieces come from an iterator pandas UDF that runs the WordPiece
helper on Arrow batches; the vocabulary is broadcast once and the encoder
is built once per task.  Everything around it (special tokens, cutting,
padding, masks, batch-wise padding) is built-in array expressions.
Sequences are stored unpadded and padded last, so storage and shuffles
never carry padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.functions.wordpiece import WordPiece
from moodline.session import ship_package

# Largest vocabulary shipped to executors.
VOCAB_MAX_ROWS = 5_000_000


@dataclass
class Tokenizer:
    """A WordPiece vocabulary with its special-token ids, shipped to executors once."""

    vocab: dict[str, int]
    pad_id: int
    unk_id: int
    cls_id: int
    sep_id: int
    shipped: object = None

    @classmethod
    def from_table(cls, vocab: DataFrame) -> Tokenizer:
        n = vocab.count()
        if n > VOCAB_MAX_ROWS:
            raise ValueError(f"vocabulary of {n} rows exceeds {VOCAB_MAX_ROWS}")
        table = {r["token"]: int(r["token_id"]) for r in vocab.select("token_id", "token").collect()}
        missing = [s for s in ("[PAD]", "[UNK]", "[CLS]", "[SEP]") if s not in table]
        if missing:
            raise ValueError(f"vocabulary lacks special tokens {missing}")
        return cls(table, table["[PAD]"], table["[UNK]"], table["[CLS]"], table["[SEP]"])

    def broadcast(self, spark: SparkSession):
        if self.shipped is None:
            self.shipped = spark.sparkContext.broadcast(self.vocab)
        return self.shipped


def piece_ids(spark: SparkSession, text: Column | str, tokenizer: Tokenizer, limit: int | None = None) -> Column:
    """Sub-word ids of ``text`` (no special tokens); null text gives null.

    With ``limit`` only the first ``limit`` pieces are produced, which bounds
    the work per row for very long texts.
    """
    ship_package(spark)
    shipped = tokenizer.broadcast(spark)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wp = WordPiece(shipped.value)
        for texts in batches:
            yield pd.Series(
                [None if t is None else wp.encode(t, limit) for t in texts], dtype=object
            )

    col = F.col(text) if isinstance(text, str) else text
    return encode(col)


def with_specials(ids: Column, tokenizer: Tokenizer, max_length: int) -> Column:
    """[CLS], the first ``max_length - 2`` ids, [SEP]; null stays null."""
    return F.when(
        ids.isNotNull(),
        F.concat(F.array(F.lit(tokenizer.cls_id)), F.slice(ids, 1, max_length - 2), F.array(F.lit(tokenizer.sep_id))),
    )


def truncate_ids(df: DataFrame, ids: str, tokenizer: Tokenizer, max_length: int = 256, out: str | None = None) -> DataFrame:
    """Cut a piece-id column to [CLS], the first ``max_length - 2`` ids and [SEP]."""
    return df.withColumn(out or ids, with_specials(F.col(ids), tokenizer, max_length))


def model_inputs(df: DataFrame, keep=("review_id",), label: str = "labels") -> DataFrame:
    """Only the model's inputs and the key: int arrays ``input_ids``, ``attention_mask`` and an int label."""
    return df.select(
        *keep,
        F.col("input_ids").cast("array<int>").alias("input_ids"),
        F.col("attention_mask").cast("array<int>").alias("attention_mask"),
        F.col(label).cast("int").alias(label),
    )


def pad_to(ids: Column, length: Column | int, pad_id: int) -> Column:
    """Right-pad ``ids`` with ``pad_id`` up to ``length`` entries."""
    n = F.lit(length) if isinstance(length, int) else length
    return F.concat(ids, F.array_repeat(F.lit(pad_id), F.greatest(n - F.size(ids), F.lit(0))))


def attention_mask(real: Column, length: Column | int) -> Column:
    """1 for each of the ``real`` leading positions, 0 for padding up to ``length``."""
    n = F.lit(length) if isinstance(length, int) else length
    return F.concat(F.array_repeat(F.lit(1), real), F.array_repeat(F.lit(0), F.greatest(n - real, F.lit(0))))


def encode_corpus(
    df: DataFrame, tokenizer: Tokenizer, text: str = "text", max_length: int = 256
) -> DataFrame:
    """Add ``input_ids`` ([CLS] + first pieces + [SEP], unpadded) and ``length``."""
    spark = df.sparkSession
    ids = with_specials(piece_ids(spark, text, tokenizer, limit=max_length - 2), tokenizer, max_length)
    return df.withColumn("input_ids", ids).withColumn(
        "length", F.when(F.col("input_ids").isNotNull(), F.size("input_ids"))
    )


def pad_fixed(df: DataFrame, tokenizer: Tokenizer, max_length: int = 256) -> DataFrame:
    """Pad ``input_ids`` to ``max_length`` and add the matching ``attention_mask``."""
    return df.withColumn("attention_mask", attention_mask(F.col("length"), max_length)).withColumn(
        "input_ids", pad_to(F.col("input_ids"), max_length, tokenizer.pad_id)
    )


def pad_longest(df: DataFrame, tokenizer: Tokenizer, batch: str = "batch") -> DataFrame:
    """Pad each row to the longest sequence of its batch, with the matching mask."""
    longest = F.max("length").over(Window.partitionBy(batch))
    return (
        df.withColumn("_longest", longest)
        .withColumn("attention_mask", attention_mask(F.col("length"), F.col("_longest")))
        .withColumn("input_ids", pad_to(F.col("input_ids"), F.col("_longest"), tokenizer.pad_id))
        .drop("_longest")
    )
