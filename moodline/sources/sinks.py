"""Prediction sinks: JSON lines ``{..., label, scores: {class: p}}`` and Parquet.

Writes overwrite their target folder, so a rerun replaces rather than
appends.  ``read_predictions_json`` reads the records back with a declared
schema and flattens them to ``score_<class>`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def prediction_records(df: DataFrame, key: str, classes: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """``key``, extra columns, ``label`` and a ``scores`` map from class name to probability."""
    names = F.array(*[F.lit(c) for c in classes])
    scores = F.when(F.col("probs").isNotNull(), F.map_from_arrays(names, F.col("probs")))
    return df.select(key, *extra, "label", scores.alias("scores"))


def write_predictions(records: DataFrame, path: str, fmt: str = "json") -> str:
    """Write prediction records as JSON lines or Parquet, replacing any earlier output."""
    records.write.mode("overwrite").option("ignoreNullFields", "false").format(fmt).save(path)
    return path


def read_predictions(
    spark: SparkSession, path: str, key: str, key_type: T.DataType, classes: Sequence[str],
    fmt: str = "json", extra: Sequence[tuple[str, T.DataType]] = (),
) -> DataFrame:
    """Read prediction records back and flatten ``scores`` into one column per class."""
    schema = T.StructType(
        [T.StructField(key, key_type)]
        + [T.StructField(n, t) for n, t in extra]
        + [
            T.StructField("label", T.StringType()),
            T.StructField("scores", T.MapType(T.StringType(), T.DoubleType())),
        ]
    )
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(
        key, *[n for n, _ in extra], "label",
        *[F.col("scores")[c].alias(f"score_{c}") for c in classes],
    )
