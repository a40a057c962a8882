"""Score arriving prediction requests once each, route rejects aside, survive restarts.

The request log is read as a file stream with a declared schema.  Each
request is parsed and validated by built-in expressions (see
``moodline.sources.requests``), replays are removed by streaming
de-duplication on ``request_id`` (its state holds one key per request and is
kept in the checkpoint), and every micro-batch is written by
``foreachBatch`` into a folder named after its batch id, replacing that
folder if the batch is replayed after a failure.  Together with the
checkpoint this gives each request exactly one answer or one rejection,
whatever the micro-batch boundaries and however late a request arrives.

For large request volumes, configure the RocksDB state store provider so
the de-duplication keys live off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.linear import LinearModel, predict
from moodline.sources import requests as rq
from moodline.sources.tables import REQUEST_LOG

PREDICTION_COLUMNS = ["request_id", "received_at", "method", "label", "score_negative", "score_positive"]
REJECT_COLUMNS = ["request_id", "received_at", "method", "reason", "raw"]


MAX_FILES_PER_TRIGGER = 1000


def read_request_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A streaming DataFrame over the Parquet request-log files of ``folder``, oldest first.

    ``max_files_per_trigger`` bounds each micro-batch, so catching up on a
    long backlog (``availableNow``) runs as a series of bounded batches
    rather than one batch holding the whole log.
    """
    reader = spark.readStream.schema(REQUEST_LOG).option("latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def answered_requests(stream: DataFrame) -> DataFrame:
    """Prediction requests with their text or rejection reason, each request_id once."""
    texts = rq.request_texts(stream.select("request_id", "received_at", "method", "url", "body"))
    return texts.select("request_id", "received_at", "method", "text", "reason", "raw").dropDuplicates(["request_id"])


def start_service(stream: DataFrame, model: LinearModel, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream: predictions to ``out_dir/predictions``, rejects to ``out_dir/rejects``."""
    model.check()
    classes = list(model.classes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = batch.where(F.col("reason").isNull())
        scored = predict(valid, model, key=("request_id",))
        scored.select(
            "request_id", "received_at", "method", "label", *[F.col(f"score_{c}") for c in classes]
        ).write.mode("overwrite").parquet(f"{out_dir}/predictions/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/rejects/batch={batch_id}"
        )
        batch.unpersist()

    writer = answered_requests(stream).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_hourly_counts(stream: DataFrame, model: LinearModel, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start a stream counting accepted predictions per UTC hour of arrival and label.

    Scoring is row-local for models that fit the literal-map or broadcast
    plans, so it runs inside the streaming plan; the hour counts are
    streaming state updated whenever a late request arrives, and every
    micro-batch rewrites the (small) table.
    """
    if model.n_tokens is None:
        model.materialise()
    if model.lookup is None:
        raise ValueError("hourly counts score inside the stream and need a model small enough to broadcast")
    answered = answered_requests(stream).where(F.col("reason").isNull())
    scored = predict(answered, model)
    counts = scored.groupBy(F.window("received_at", "1 hour").start.alias("hour"), "label").agg(
        F.count(F.lit(1)).alias("requests")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/hourly_counts")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_outputs(spark: SparkSession, out_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read one output table of the service (all micro-batch folders)."""
    return spark.read.option("basePath", f"{out_dir}/{name}").parquet(f"{out_dir}/{name}/batch=*").select(*columns)
