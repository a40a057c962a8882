"""Jobs over the prediction service's request log, answered in batch.

Replayed requests are exact copies of an earlier row, so one row per
``request_id`` is kept; de-duplication happens after each row is reduced to
the few columns a job returns.  Scoring uses the same linear model and
scorer as the review jobs, on the text exactly as received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.functions import scores
from moodline.functions import text as textfn
from moodline.operators import cleaning
from moodline.operators.linear import predict
from moodline.plans.common import load_linear_model
from moodline.session import run_dir
from moodline.sources import requests as rq
from moodline.sources import sinks
from moodline.sources.tables import read_table


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def read_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every POST /predict row with its extracted text, a validity flag and an error message."""
    df = rq.read_json_requests(request_log(spark, data_dir))
    return df.select("request_id", "text", "valid", "error")


def read_url_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every GET /predict row with its decoded text parameter, a validity flag and an error message."""
    df = rq.read_url_requests(request_log(spark, data_dir))
    return df.select("request_id", "text", "valid", "error")


def default_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid GET /predict rows with the service's default text filled in where none was given."""
    df = rq.default_text(rq.read_url_requests(request_log(spark, data_dir)))
    return df.where(F.col("valid")).select("request_id", "text", "defaulted")


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log without replayed copies: one row per request_id, all columns."""
    return rq.distinct_requests(request_log(spark, data_dir))


def _valid_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = rq.read_json_requests(request_log(spark, data_dir).select("request_id", "method", "url", "body"))
    return df.where(F.col("valid")).select("request_id", "text").dropDuplicates(["request_id"])


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid POST texts, one per request, trimmed of surrounding white space as a browser does."""
    return cleaning.trim_text(_valid_post_texts(spark, data_dir), "text")


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed valid POST texts, without those left empty."""
    return cleaning.drop_blank(_valid_post_texts(spark, data_dir), "text")


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prediction requests per method and rejection reason ('ok' when valid).

    Copies of a request share its method and reason, so a distinct count of
    request ids per group equals counting after de-duplication; Spark plans
    it as hash aggregates whose partial phase collapses copies in each task.
    """
    texts = rq.request_texts(request_log(spark, data_dir).select("request_id", "method", "url", "body"))
    tagged = texts.select("request_id", "method", F.coalesce("reason", F.lit("ok")).alias("reason"))
    return tagged.groupBy("method", "reason").agg(F.count_distinct("request_id").alias("requests"))


def approx_distinct_request_texts(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct valid request texts per UTC day.

    Replays are copies with the same text and day, so they need no removal
    before a distinct count.  Each task builds a DataSketches HLL sketch per
    day and only sketches are shuffled and merged, never texts.  These
    sketches keep small sets as exact coupon lists, so quiet days are
    counted exactly and busy days within about 0.4% (lg_k = 16).  Sketches
    ignore empty strings, so every text gets the same one-character prefix
    first, which keeps distinct texts distinct and counts the empty text.
    """
    texts = rq.request_texts(request_log(spark, data_dir).select("received_at", "method", "url", "body"))
    valid = texts.where(F.col("reason").isNull())
    sketches = valid.groupBy(textfn.utc_day("received_at").alias("day")).agg(
        F.hll_sketch_agg(F.concat(F.lit("t"), F.col("text")), lg_k).alias("_sketch")
    )
    return sketches.select("day", F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_texts"))


def _serve(spark: SparkSession, data_dir: str, rows: DataFrame, raw: str, name: str,
           extra: tuple[str, ...] = ()) -> DataFrame:
    """Score, de-duplicate and write validated requests in one pass over the log.

    Invalid rows carry a null text, which scores to null, so responses and
    rejects come out of the same scan; copies of a request share its id and
    body, so one de-duplication keyed by request covers both.  The JSON sink
    is partitioned by outcome and leaves out null fields, so a response holds
    its label and scores and a reject its error and raw input.
    """
    model = load_linear_model(spark, data_dir)
    texts = rows.select(
        "request_id", "valid", F.when(F.col("valid"), F.col("text")).alias("text"), "error", F.col(raw).alias("raw")
    )
    scored = predict(texts, model, key=("request_id",))
    names = F.array(*[F.lit(c) for c in model.classes])
    scores = F.when(F.col("probs").isNotNull(), F.map_from_arrays(names, F.col("probs")))
    records = scored.select(
        "request_id", *extra, "label", scores.alias("scores"), "error",
        F.when(~F.col("valid"), F.col("raw")).alias("raw"),
        F.when(F.col("valid"), "response").otherwise("reject").alias("outcome"),
    ).dropDuplicates(["request_id"])
    out = run_dir(spark, name)
    records.write.mode("overwrite").partitionBy("outcome").json(f"{out}/requests")
    back = sinks.read_predictions(
        spark, f"{out}/requests/outcome=response", "request_id", T.LongType(), model.classes,
        extra=[(e, T.StringType()) for e in extra],
    )
    return back.select("request_id", "label", *[f"score_{c}" for c in model.classes], *extra)


def serve_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every POST /predict request once: validate, score, write responses, quarantine rejects.

    Returns the responses as read back from the JSON sink.
    """
    rows = rq.read_json_requests(request_log(spark, data_dir).select("request_id", "method", "url", "body"))
    return _serve(spark, data_dir, rows, "body", "serve-json")


def serve_url_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every GET /predict request once, with URL decoding and the default text.

    Returns the responses (with the text that was scored) as read back from the JSON sink.
    """
    rows = rq.default_text(rq.read_url_requests(request_log(spark, data_dir).select("request_id", "method", "url", "body")))
    return _serve(spark, data_dir, rows, "url", "serve-url", extra=("text",))


def browser_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-card rows for GET requests: trimmed non-blank text, headline, one percentage per class."""
    model = load_linear_model(spark, data_dir)
    rows = rq.default_text(rq.read_url_requests(request_log(spark, data_dir).select("request_id", "method", "url", "body")))
    texts = (
        rows.where(F.col("valid"))
        .select("request_id", textfn.browser_trim("text").alias("text"))
        .where(F.length("text") > 0)
    )
    # Score every copy where it lies, then remove copies of a request using
    # only its id, class index and probabilities, so no text is shuffled.
    k = len(model.classes)
    scored = predict(texts, model, key=("request_id",)).select(
        "request_id", "prediction", *[F.get("probs", i).alias(f"_p{i}") for i in range(k)]
    ).dropDuplicates(["request_id"])
    names = F.array(*[F.lit(c) for c in model.classes])
    probs = F.array(*[F.col(f"_p{i}") for i in range(k)])
    cards = scored.select(
        "request_id", textfn.display_label(scores.class_name("prediction", model.classes)).alias("display"),
        F.inline(F.arrays_zip(F.transform(names, F.upper).alias("class"), probs.alias("p"))),
    )
    return cards.select("request_id", "display", "class", textfn.percent_text(F.col("p") * 100.0).alias("percent"))
