"""Monitoring jobs: is the model's confidence trustworthy, who calls the service, does its input drift, what would another model answer?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import scores
from moodline.functions.text import utc_day
from moodline.operators.linear import linear_logits, models_from_tables, predict
from moodline.plans.common import load_linear_model
from moodline.plans.evaluation import score_models
from moodline.sources import requests as rq
from moodline.sources.tables import read_table

CALIBRATION_BINS = 10


def calibration_report(spark: SparkSession, data_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per two-class model and probability bin of the test reviews: mean predicted positive probability
    against the observed share of positive labels.

    Bin b holds scores in [b / bins, (b + 1) / bins), the last bin also 1.0.
    All models score the rows in one projection before any shuffle, and one
    aggregate keyed by (model, bin) builds the report.
    """
    models = read_table(spark, data_dir, "models")
    weights = read_table(spark, data_dir, "model_weights")
    ids = [r["model_id"] for r in models.where(F.size("classes") == 2).select("model_id").collect()]
    loaded = models_from_tables(models, weights, ids) if ids else {}
    rows = score_models(spark, data_dir, loaded).where(F.col("p").isNotNull())
    rows = rows.withColumn("model_id", F.col("model_key").cast("bigint"))
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy("model_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("p").alias("mean_score_positive"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"),
    )


def client_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per client and UTC day, with prediction requests and the share rejected.

    Replays are removed on request_id first (they are exact copies), keeping
    only numbers, dates and flags so the removal is a hash aggregate; the hot
    monitoring client is then just one more key of a partial-aggregated
    grouping.
    """
    log = read_table(spark, data_dir, "request_log").select("request_id", "received_at", "client_id", "method", "url", "body")
    post, get = rq.is_post_predict(), rq.is_get_predict()
    _, _, ureason = rq.url_text_fields("url")
    tagged = rq.with_body_fields(log).select(
        "request_id", "client_id", utc_day("received_at").alias("day"),
        (post | get).alias("is_prediction"),
        F.when(post, F.col("body_fields.reason")).when(get, ureason).isNotNull().alias("is_rejected"),
    ).dropDuplicates(["request_id"])
    per = tagged.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_prediction"), 1)).alias("prediction_requests"),
        F.count(F.when(F.col("is_prediction") & F.col("is_rejected"), 1)).alias("rejected"),
    )
    return per.withColumn(
        "rejected_share", F.try_divide(F.col("rejected").cast("double"), F.col("prediction_requests").cast("double"))
    )


def served_score_drift(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Per UTC day of arrival: answered requests, their mean positive probability and positive share.

    Texts are scored row-locally as received (GET default included), then
    only (request_id, day, score) rows are de-duplicated and grouped.
    """
    model = load_linear_model(spark, data_dir, model_id)
    texts = rq.request_texts(read_table(spark, data_dir, "request_log").select("request_id", "received_at", "method", "url", "body"))
    valid = texts.where(F.col("reason").isNull()).select("request_id", "received_at", "text")
    positive = model.classes.index("positive") if "positive" in model.classes else model.n_classes - 1
    scored = predict(valid, model, key=("request_id",)).select(
        "request_id", utc_day("received_at").alias("day"),
        F.get(F.col("probs"), positive).alias("p"), (F.col("prediction") == positive).alias("is_positive"),
    ).dropDuplicates(["request_id"])
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("p").alias("mean_score_positive"),
        F.avg(F.col("is_positive").cast("double")).alias("positive_share"),
    )


def shadow_score_requests(spark: SparkSession, data_dir: str, candidate: int = 3, served: int = 1) -> DataFrame:
    """How a candidate model would have answered the logged requests: per agent and pair of labels, requests and mean positive scores.

    Both models score a text where it lies; replays are removed after that,
    when a request is only two labels and two numbers.
    """
    found = models_from_tables(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_weights"), [served, candidate])
    log = read_table(spark, data_dir, "request_log").select("request_id", "agent", "method", "url", "body")
    rows = rq.request_texts(log).where(F.col("reason").isNull()).select("request_id", "agent", "text")
    for name, model_id in (("served", served), ("candidate", candidate)):
        rows = linear_logits(rows, found[model_id], key=("request_id",), out=f"_{name}")
    answers = []
    for name, model_id in (("served", served), ("candidate", candidate)):
        answers += [scores.class_name(scores.argmax(f"_{name}"), found[model_id].classes).alias(f"{name}_label"),
                    F.get(scores.softmax(f"_{name}"), 1).alias(f"{name}_score")]
    distinct = rows.select("request_id", "agent", *answers).dropDuplicates(["request_id"])
    return distinct.groupBy("agent", "served_label", "candidate_label").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("served_score").alias("mean_served_score"), F.avg("candidate_score").alias("mean_candidate_score"))
