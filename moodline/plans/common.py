"""Shared loading steps for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators.linear import LinearModel, model_from_tables
from moodline.sources.tables import read_table


def load_linear_model(spark: SparkSession, data_dir: str, model_id: int = 1) -> LinearModel:
    """Model ``model_id`` of the models and model_weights tables, checked and ready to score."""
    return model_from_tables(
        read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_weights"), model_id
    )


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def latest_by_review(df: DataFrame) -> DataFrame:
    """Newest row per review of an already projected (and possibly scored) corpus."""
    from moodline.sources.corpus import latest_copies

    return latest_copies(df, "review_id", "crawled_at")
