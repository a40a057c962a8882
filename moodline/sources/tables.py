"""Declared schemas of the workload's tables and a reader that enforces them.

Reading with a declared schema means a file whose column types differ fails
at once instead of silently producing nulls downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("agent", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
])

SENTENCE_VECTORS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

EVAL_OUTPUTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

TRAIN_STEPS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("global_step", T.LongType()),
    T.StructField("epoch", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("grad_norm", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

VOCAB = T.StructType([
    T.StructField("token_id", T.IntegerType()),
    T.StructField("token", T.StringType()),
])

MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("max_length", T.IntegerType()),
    T.StructField("binary", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "reviews": REVIEWS,
    "request_log": REQUEST_LOG,
    "sentence_vectors": SENTENCE_VECTORS,
    "eval_outputs": EVAL_OUTPUTS,
    "train_steps": TRAIN_STEPS,
    "vocab": VOCAB,
    "models": MODELS,
    "model_weights": MODEL_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the data; their scans are spread over the cluster.
GROWING = frozenset({"reviews", "request_log", "sentence_vectors", "eval_outputs", "train_steps"})


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A few large unsplittable files (one row group each) would otherwise put
    all row-local work (tokenising, scoring, parsing) on a handful of tasks.
    Scans that already yield enough partitions are left untouched, so large
    inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in GROWING else df
