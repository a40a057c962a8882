"""Jobs that run the streaming service over the request log until it is caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.plans.common import load_linear_model
from moodline.session import run_dir
from moodline.sources.tables import table_path
from moodline.streaming import service


def _log_files(data_dir: str) -> str:
    """The request log, as a pattern: a stream takes a single file only where a pattern finds it."""
    return table_path(data_dir, "request_log").replace("request_log.", "request_log[.]")


def _run_service(spark: SparkSession, data_dir: str) -> str:
    model = load_linear_model(spark, data_dir)
    out = run_dir(spark, "service")
    stream = service.read_request_stream(spark, _log_files(data_dir))
    q = service.start_service(stream, model, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return out


def stream_request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests written by the streaming service, one per distinct request."""
    out = _run_service(spark, data_dir)
    return service.read_outputs(spark, out, "predictions", service.PREDICTION_COLUMNS)


def stream_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the streaming service could not score, with the reason and the raw input."""
    out = _run_service(spark, data_dir)
    return service.read_outputs(spark, out, "rejects", service.REJECT_COLUMNS)


def stream_label_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted streamed predictions per UTC hour of arrival and label, late requests included."""
    model = load_linear_model(spark, data_dir)
    out = run_dir(spark, "hourly")
    stream = service.read_request_stream(spark, _log_files(data_dir))
    q = service.start_hourly_counts(stream, model, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/hourly_counts").select("hour", "label", "requests")
