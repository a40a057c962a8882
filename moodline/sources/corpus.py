"""The labelled review corpus: validated reading, split selection and latest copies.

Reviews are re-crawled, so one ``review_id`` can have several rows.  Rows
equal in ``review_id`` and ``crawled_at`` are copies, so the newest row of a
review is well defined.  ``latest_copies`` picks it with one aggregate keyed
by review whose partial phase already collapses copies inside each input
partition.  Callers project to the few columns they need before calling it,
so long texts are only shuffled when a job truly needs them, and jobs that
carry only numbers, flags and times get a hash aggregate rather than a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.sources.tables import REVIEWS

SPLITS = ("train", "test", "unsupervised")
LABELLED_SPLITS = ("train", "test")


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a corpus in Parquet, JSON Lines or CSV with the declared review schema.

    The schema is enforced: Parquet files whose column types differ raise an
    error when scanned, and JSON or CSV files are parsed in FAILFAST mode.
    A folder of ``split=<name>`` partitions is discovered as the split column.
    """
    reader = spark.read.schema(REVIEWS).format(fmt)
    if fmt in ("json", "csv"):
        # Crawl times carry microseconds; accept up to six fractional digits.
        reader = reader.option("mode", "FAILFAST").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    from moodline.sources.tables import spread

    return spread(reader.load(path))


def corpus_reject_reason() -> Column:
    """Why a corpus row cannot be used, or null when it is valid."""
    split, label, text = F.col("split"), F.col("label"), F.col("text")
    return (
        F.when(text.isNull(), F.lit("null_text"))
        .when(split.isNull() | ~split.isin(*SPLITS), F.lit("unknown_split"))
        .when(label.isNull(), F.lit("null_label"))
        .when(split.isin(*LABELLED_SPLITS) & ~label.isin(0, 1), F.lit("bad_label"))
        .when((split == "unsupervised") & (label != -1), F.lit("bad_label"))
    )


def split_valid_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate valid corpus rows from rejects; rejects carry a ``reason``."""
    tagged = df.withColumn("reason", corpus_reject_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull())
    return valid, rejects


def select_split(df: DataFrame, name: str) -> DataFrame:
    """Rows whose split equals ``name`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col("split") == F.lit(name))


def rename_label(df: DataFrame, old: str = "label", new: str = "labels") -> DataFrame:
    """Rename the target column, refusing a missing column instead of ignoring it."""
    if old not in df.columns:
        raise ValueError(f"column {old!r} not found among {df.columns}")
    return df.withColumnRenamed(old, new)


def latest_copies(
    df: DataFrame, key: str | Sequence[str] = "review_id", order: str = "crawled_at"
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Works on any projection of the corpus; rows that tie on ``order`` must
    be copies, which the corpus guarantees for ``(review_id, crawled_at)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(_fixed_width(types[c]) for c in rest):
        # One max_by per column keeps every aggregation buffer fixed-width, so
        # Spark plans a hash aggregate instead of sorting by key; rows tying
        # on ``order`` are copies, so the columns all come from one row.
        return df.groupBy(*keys).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in rest])
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "_latest.*")


_FIXED_TYPES = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def _fixed_width(dt: T.DataType) -> bool:
    """Whether Spark keeps a value of this type in a mutable hash-aggregate buffer."""
    return isinstance(dt, _FIXED_TYPES) or (isinstance(dt, T.DecimalType) and dt.precision <= 18)


def is_example(has_text: str = "text is not null") -> Column:
    """Whether a row can train or test: label 0 or 1, text present (an SQL condition), split train or test."""
    usable = F.col("label").isin(0, 1) & F.expr(has_text) & F.col("split").isin(*LABELLED_SPLITS)
    return F.coalesce(usable, F.lit(False))


def store_corpus(df: DataFrame, out_dir: str) -> tuple[str, str]:
    """Store a corpus in one pass: valid rows and rejects, each partitioned by split.

    Every row is checked once and written once into ``status=valid`` or
    ``status=rejected``; rejects keep their ``reason``.  Returns the folders
    of the valid rows and of the rejects.
    """
    tagged = df.withColumn("reason", corpus_reject_reason()).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )
    tagged.write.mode("overwrite").partitionBy("status", "split").parquet(f"{out_dir}/corpus")
    return f"{out_dir}/corpus/status=valid", f"{out_dir}/corpus/status=rejected"
