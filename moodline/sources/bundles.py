"""Model bundles, vocabularies and their checks.

A bundle is one folder per model, readable without this library:

  <bundle>/metadata/   one JSON line: model_id, name, classes, bias,
                       max_length, binary, format
  <bundle>/weights/    Parquet: token, class_id, weight
  <bundle>/vocab/      Parquet: token_id, token (the tokenizer vocabulary)
  <bundle>/optimizer/  Parquet: optimizer state, for training checkpoints

All parts are written with Spark, so bundles can live on any file system the
cluster reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.operators.linear import InvalidModel, LinearModel

BUNDLE_FORMAT = "moodline-linear-v1"
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")

METADATA_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("max_length", T.IntegerType()),
    T.StructField("binary", T.BooleanType()),
    T.StructField("format", T.StringType()),
])


def model_checks(models: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per model: class count, weight rows and whether the bundle is consistent.

    Valid means one bias per class, every class_id inside the class list and
    no repeated (token, class_id) pair.  A model without weights is valid.
    """
    pair_repeats = weights.groupBy("model_id", "token", "class_id").agg(F.count(F.lit(1)).alias("_n"))
    per_model = pair_repeats.groupBy("model_id").agg(
        F.sum("_n").alias("weights"),
        F.max(F.col("_n")).alias("_most"),
        F.min("class_id").alias("_lo"),
        F.max("class_id").alias("_hi"),
    )
    m = models.select("model_id", "name", F.size("classes").alias("n_classes"), F.size("bias").alias("_nb"))
    j = m.join(per_model, "model_id", "left")
    valid = (F.col("_nb") == F.col("n_classes")) & (
        F.col("weights").isNull()
        | ((F.col("_lo") >= 0) & (F.col("_hi") < F.col("n_classes")) & (F.col("_most") == 1))
    )
    return j.select(
        "model_id", "name", F.col("n_classes").cast("int"),
        F.coalesce(F.col("weights"), F.lit(0)).cast("bigint").alias("weights"),
        valid.alias("valid"),
    )


def vocabulary_checks(vocab: DataFrame) -> DataFrame:
    """Size, special-token ids and validity of a tokenizer vocabulary, as one row."""
    tid, tok = F.col("token_id"), F.col("token")

    def special(name: str):
        return F.min(F.when(tok == name, tid)).alias(f"{name[1:-1].lower()}_id")

    stats = vocab.agg(
        F.count(F.lit(1)).cast("int").alias("vocab_size"),
        *[special(s) for s in SPECIAL_TOKENS],
        F.min(tid).alias("_lo"), F.max(tid).alias("_hi"),
        F.count_distinct(tid).alias("_ids"), F.count_distinct(tok).alias("_toks"),
        F.count(tid).alias("_nn_ids"), F.count(tok).alias("_nn_toks"),
    )
    n = F.col("vocab_size")
    valid = (
        (F.col("_lo") == 0) & (F.col("_hi") == n - 1) & (F.col("_ids") == n) & (F.col("_toks") == n)
        & (F.col("_nn_ids") == n) & (F.col("_nn_toks") == n)
        & F.col("pad_id").isNotNull() & F.col("unk_id").isNotNull()
        & F.col("cls_id").isNotNull() & F.col("sep_id").isNotNull()
    )
    return stats.select(
        "vocab_size", "pad_id", "unk_id", "cls_id", "sep_id", F.coalesce(valid, F.lit(False)).alias("valid")
    )


def save_bundle(
    model: LinearModel, path: str, vocab: DataFrame | None = None, optimizer: DataFrame | None = None
) -> str:
    """Write ``model`` as a self-contained bundle in a new folder.

    A folder that holds a bundle is refused, so parts of two bundles never mix.
    """
    spark = model.weights.sparkSession
    model.check()
    meta = spark.createDataFrame(
        [(model.model_id, model.name, list(model.classes), [float(b) for b in model.bias],
          int(model.max_length), bool(model.binary), BUNDLE_FORMAT)],
        METADATA_SCHEMA,
    )
    meta.coalesce(1).write.json(f"{path}/metadata")
    model.weights.select("token", "class_id", "weight").write.parquet(f"{path}/weights")
    if vocab is not None:
        vocab.select("token_id", "token").write.parquet(f"{path}/vocab")
    if optimizer is not None:
        optimizer.write.parquet(f"{path}/optimizer")
    return path


def read_bundle_metadata(spark: SparkSession, path: str) -> dict:
    rows = spark.read.schema(METADATA_SCHEMA).json(f"{path}/metadata").collect()
    if len(rows) != 1:
        raise InvalidModel(f"bundle {path}: expected one metadata record, found {len(rows)}")
    meta = rows[0].asDict()
    if meta["format"] != BUNDLE_FORMAT:
        raise InvalidModel(f"bundle {path}: unknown format {meta['format']!r}")
    return meta


def load_bundle(spark: SparkSession, path: str) -> LinearModel:
    """Read a bundle back as a checked model; a logit width that differs from the classes is refused."""
    meta = read_bundle_metadata(spark, path)
    weights = spark.read.parquet(f"{path}/weights").select("token", "class_id", "weight")
    model = LinearModel(
        classes=list(meta["classes"]), bias=list(meta["bias"]), weights=weights,
        binary=bool(meta["binary"]), max_length=int(meta["max_length"]),
        name=meta["name"] or "", model_id=meta["model_id"],
    )
    return model.materialise()
