"""Which model is served: a folder of bundles with a log of what was published.

  <registry>/bundles/<name>   model bundles, never changed once written
  <registry>/published        one row per publication: sequence, bundle, time

Publishing adds one file of one row, so readers see either the model served
before or the new one, never parts of both.  The row with the largest sequence
counts; publishing an older bundle again takes a model back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators.linear import LinearModel
from moodline.session import path_exists
from moodline.sources.bundles import load_bundle, save_bundle

PUBLISHED = "sequence bigint, bundle string, published_at timestamp"


def publications(spark: SparkSession, registry: str) -> DataFrame:
    """The log of a registry, without rows if nothing was published."""
    path = f"{registry}/published"
    return spark.read.schema(PUBLISHED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PUBLISHED)


def publish(model: LinearModel, registry: str, vocab: DataFrame | None = None) -> str:
    """Save ``model`` with its tokenizer's vocabulary as a new bundle, then serve it; returns the bundle's folder."""
    spark = model.weights.sparkSession
    bundle = save_bundle(model, f"{registry}/bundles/{uuid.uuid4().hex}", vocab=vocab)
    last = publications(spark, registry).agg(F.max("sequence")).first()[0] or 0
    row = spark.range(1).select(F.lit(last + 1).cast("bigint").alias("sequence"), F.lit(bundle).alias("bundle"),
                                F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{registry}/published")
    return bundle


def served_model(spark: SparkSession, registry: str) -> LinearModel:
    """Load the model that was published last."""
    last = publications(spark, registry).orderBy(F.desc("sequence"), F.desc("published_at"), "bundle").first()
    if last is None:
        raise ValueError(f"no model has been published in {registry}")
    return load_bundle(spark, last["bundle"])
