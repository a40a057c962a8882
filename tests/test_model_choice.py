"""Choosing, publishing and explaining models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodline.functions.tokens import word_tokens
from moodline.operators import linear
from moodline.operators.selection import cross_validate, label_scores
from moodline.plans import evaluation, model_choice
from moodline.plans.common import load_linear_model, reviews
from moodline.plans.training import labelled_examples
from moodline.session import run_dir
from moodline.sources import registry


def test_the_published_model_gives_the_winners_metrics(spark, sf001):
    folder = run_dir(spark, "registry")
    row = model_choice.retrain_and_promote(spark, sf001, folder).first()
    assert row.candidate_f1_macro >= 0.8 and row.promoted == (row.candidate_f1_macro > row.served_f1_macro)
    _, test = labelled_examples(reviews(spark, sf001))
    found = model_choice.metrics_on(test, registry.served_model(spark, folder))
    assert found["counted"] == row.test_rows
    assert found["f1_macro"] == pytest.approx(max(row.served_f1_macro, row.candidate_f1_macro))


def test_the_last_publication_is_served_and_can_be_taken_back(spark, sf0001):
    folder = run_dir(spark, "registry")
    with pytest.raises(ValueError, match="published"):
        registry.served_model(spark, folder)
    first, second = load_linear_model(spark, sf0001, 1), load_linear_model(spark, sf0001, 2)
    for model in (first, second, first):
        registry.publish(model, folder)
        assert registry.served_model(spark, folder).bias == model.bias
    assert [r.sequence for r in registry.publications(spark, folder).orderBy("sequence").collect()] == [1, 2, 3]


def test_tuning_chooses_the_best_value_and_tests_it_once(spark, sf001):
    rows = model_choice.tune_classifier(spark, sf001).collect()
    assert [r.weight_decay for r in rows] == [0.0, 0.01, 0.1]
    chosen, = (r for r in rows if r.chosen)
    assert chosen.cv_f1_macro == max(r.cv_f1_macro for r in rows) and chosen.test_f1_macro >= 0.8
    assert [r.test_f1_macro for r in rows if not r.chosen] == [None, None]


def test_cross_validation_needs_two_folds(spark):
    one = spark.createDataFrame([(1, 1, ["a"])], "review_id long, label int, tokens array<string>")
    assert cross_validate(one, [0.1]) == {0.1: None}


@pytest.mark.parametrize("plan", ["literal", "broadcast", "join"])
@pytest.mark.parametrize("model_id", [1, 2])
def test_contributions_add_up_to_the_difference_of_the_logits(spark, sf0001, monkeypatch, plan, model_id):
    model = load_linear_model(spark, sf0001, model_id)
    monkeypatch.setattr(linear, "LITERAL_MAX_TOKENS", 10_000 if plan == "literal" else 0)
    rows = reviews(spark, sf0001).dropDuplicates(["review_id"]).where("text is not null").select(
        "review_id", word_tokens("text").alias("tokens"))
    logits = {r.review_id: r.logits for r in linear.linear_logits(rows, model, tokens="tokens").collect()}
    if plan == "join":
        model.lookup = None
    kept = rows.withColumn("tokens", linear.weighted_tokens(F.col("tokens"), model))
    sums = dict(linear.token_contributions(kept, model, ["review_id"]).groupBy("review_id").agg(F.sum("contribution")).collect())
    start = model.bias[1] - model.bias[0]
    assert sums and {k: start + sums.get(k, 0.0) for k in logits} == pytest.approx({k: z[1] - z[0] for k, z in logits.items()})


def test_checkpoints_are_listed_without_test_reviews(spark, sf0001, tmp_path):
    for table in ("reviews", "models", "model_weights"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        (rows.where("split <> 'test'") if table == "reviews" else rows).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = sorted(map(tuple, evaluation.evaluate_run_checkpoints(spark, str(tmp_path)).collect()))
    assert found == [(1, None, None, 0), (2, None, None, 0)]


def test_swapped_labels_are_found(spark, sf001):
    train, test = labelled_examples(reviews(spark, sf001))
    swapped = F.pmod(F.xxhash64("review_id", F.lit("swap")), F.lit(20)) == 0
    rows = train.unionByName(test).withColumn("swapped", swapped).withColumn("label", F.when(swapped, 1 - F.col("label")).otherwise(F.col("label")))
    found = sorted(label_scores(rows, keep=("review_id", "swapped")).collect(), key=lambda r: r.label_score)
    worst = found[:len(found) // 10]
    assert len(found) == rows.count() and 2 * sum(r.swapped for r in worst) >= sum(r.swapped for r in found) > 0
    assert sum(r.label_score > 0.5 for r in found) >= 0.75 * len(found)


def test_label_audit_ranks_every_labelled_review(spark, odd_dir):
    found = sorted(model_choice.audit_review_labels(spark, odd_dir).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    assert found == sorted(found, key=lambda r: (r.label_score, r.review_id)) and len({r.review_id for r in found}) == len(found)
    one = spark.createDataFrame([(1, "test", 1, ["a"])], "review_id long, split string, label int, tokens array<string>")
    assert [tuple(r) for r in label_scores(one).collect()] == [(1, "test", 1, 0.5)]
