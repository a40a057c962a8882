"""Jobs that decide which classifier is trained further, saved or served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators import metrics, training
from moodline.operators.linear import LinearModel, predict
from moodline.operators.ranking import row_numbers
from moodline.operators.selection import cross_validate, label_scores
from moodline.plans.common import load_linear_model, reviews
from moodline.plans.training import labelled_examples
from moodline.session import cut_lineage, run_dir
from moodline.sources import bundles, registry
from moodline.sources.tables import read_table

WEIGHT_DECAYS = (0.0, 0.01, 0.1)


def metrics_on(test: DataFrame, model: LinearModel) -> dict:
    """Accuracy and macro-F1 of ``model`` on examples with tokens, and how many there are; null without any."""
    scored = predict(test.withColumnRenamed("label", "true_label"), model, key=("review_id",), tokens="tokens")
    found = metrics.evaluate_predictions(scored, "true_label", "prediction").first()
    return found.asDict() if found else {"accuracy": None, "f1_macro": None, "counted": 0}


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the weight decay by five-fold cross-validation, refit with it and report its macro-F1 on the test reviews.

    The choice reads training reviews only.  The refitted model is saved with
    the tokenizer's vocabulary and its class names.
    """
    train, test = labelled_examples(reviews(spark, data_dir))
    train = cut_lineage(train)
    scores = cross_validate(train, WEIGHT_DECAYS)
    chosen = max(WEIGHT_DECAYS, key=lambda value: (-1.0 if scores[value] is None else scores[value], -value))
    final = None
    if not train.isEmpty():
        model = training.fit_classifier(train, tokens="tokens", reg_param=chosen)
        bundles.save_bundle(model, f"{run_dir(spark, 'tuned')}/bundle", vocab=read_table(spark, data_dir, "vocab"))
        final = metrics_on(test, model)["f1_macro"]
    rows = [(value, scores[value], value == chosen, final if value == chosen else None) for value in WEIGHT_DECAYS]
    return spark.createDataFrame(rows, "weight_decay double, cv_f1_macro double, chosen boolean, test_f1_macro double")


def audit_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labelled reviews by how likely their label is wrong, the most doubtful first, for people to check.

    Every review is scored by a classifier that was fitted without it.
    """
    train, test = labelled_examples(reviews(spark, data_dir))
    examples = cut_lineage(train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))))
    ranked = row_numbers(label_scores(examples), ["label_score", "review_id"], out="rank")
    return ranked.select("review_id", "split", "label", "label_score", "rank")


def retrain_and_promote(spark: SparkSession, data_dir: str, served_in: str | None = None) -> DataFrame:
    """Fit a classifier on the labelled reviews and serve it if its macro-F1 on the test reviews beats the served model's.

    The better model is published in the registry folder ``served_in`` (by
    default a new one), from which ``registry.served_model`` loads it.
    """
    train, test = labelled_examples(reviews(spark, data_dir))
    test = cut_lineage(test)
    served = load_linear_model(spark, data_dir)
    before = metrics_on(test, served)
    candidate, after = None, {"accuracy": None, "f1_macro": None}
    if not train.isEmpty():
        candidate = training.fit_classifier(train, tokens="tokens")
        after = metrics_on(test, candidate)
    promoted = None not in (before["f1_macro"], after["f1_macro"]) and after["f1_macro"] > before["f1_macro"]
    registry.publish(candidate if promoted else served, served_in or run_dir(spark, "served"), read_table(spark, data_dir, "vocab"))
    return spark.createDataFrame(
        [(before["counted"], before["accuracy"], before["f1_macro"], after["accuracy"], after["f1_macro"], promoted)],
        "test_rows bigint, served_accuracy double, served_f1_macro double, candidate_accuracy double, "
        "candidate_f1_macro double, promoted boolean")
