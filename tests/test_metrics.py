"""Accuracy and macro-F1 on hand-worked label and prediction lists."""

from __future__ import annotations

import numpy as np
import pytest

from moodline.operators import metrics

CASES = [
    ([0, 0, 0, 0, 1, 1], [0, 0, 0, 1, 1, 0], 0.666667, 0.625),
    ([0, 0, 0, 1], [0, 0, 0, 0], 0.75, 0.428571),
    ([1, 1], [1, 0], 0.5, 0.333333),
    ([1, 1], [1, 1], 1.0, 1.0),
]


@pytest.mark.parametrize("labels,preds,acc,f1", CASES)
def test_accuracy_and_macro_f1(spark, labels, preds, acc, f1):
    df = spark.createDataFrame(list(zip(labels, preds)), "label int, prediction int")
    r = metrics.evaluate_predictions(df).first()
    assert r["accuracy"] == pytest.approx(acc, abs=1e-6)
    assert r["f1_macro"] == pytest.approx(f1, abs=1e-6)
    assert r["counted"] == len(labels) and r["skipped"] == 0


def test_class_metrics_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int")
    t = {r["class_id"]: r for r in metrics.class_metrics(metrics.confusion_counts(df)).collect()}
    assert (t[0]["tp"], t[0]["fp"], t[0]["fn"]) == (3, 1, 0)
    assert t[0]["f1"] == pytest.approx(0.857143, abs=1e-6)
    assert (t[1]["tp"], t[1]["fp"], t[1]["fn"], t[1]["f1"]) == (0, 0, 1, 0.0)


def test_rows_without_prediction_are_skipped_per_group(spark):
    rows = [("a", 0, 0), ("a", 1, None), ("b", 1, 1), ("b", 0, 1)]
    df = spark.createDataFrame(rows, "g string, label int, prediction int")
    out = {r["g"]: r for r in metrics.evaluate_predictions(df, by=["g"]).collect()}
    assert (out["a"]["counted"], out["a"]["skipped"], out["a"]["accuracy"]) == (1, 1, 1.0)
    assert out["b"]["accuracy"] == 0.5


def test_cross_entropy_skips_bad_rows(spark):
    rows = [([0.0, 0.0], 1), (None, 1), ([float("nan"), 1.0], 0), ([0.0, 2.5], 1)]
    df = spark.createDataFrame(rows, "logits array<double>, label int")
    r = metrics.mean_cross_entropy(df).first()
    assert r["counted"] == 2
    assert r["cross_entropy"] == pytest.approx((0.693147 + 0.078890) / 2, abs=1e-6)


def test_intervals_equal_those_of_drawing_row_by_row(spark):
    cells = [(1, 0, 0, 150), (1, 0, 1, 30), (1, 1, 1, 100), (1, 1, 0, 20), (1, 1, None, 9), (2, 1, 1, 3), (3, 0, None, 4)]
    confusion = spark.createDataFrame(cells, "run long, label int, prediction int, rows long")
    found = {r.run: r for r in metrics.macro_f1_intervals(confusion, ["run"]).collect()}
    assert set(found) == {1, 2} and found[1].counted == 300
    assert (found[2].f1_macro, found[2].lower, found[2].upper) == (1.0, 1.0, 1.0)
    label, prediction = np.repeat([c[1:3] for c in cells[:4]], [c[3] for c in cells[:4]], axis=0).astype(int).T
    rng = np.random.default_rng(0)
    scores = []
    for _ in range(4000):
        drawn = rng.integers(300, size=300)
        a, b = label[drawn], prediction[drawn]
        scores.append(np.mean([2 * np.sum((a == c) & (b == c)) / (np.sum(a == c) + np.sum(b == c)) for c in (0, 1)]))
    lower, upper = np.quantile(scores, [0.025, 0.975])
    assert abs(found[1].lower - lower) < 0.05 * (upper - lower) and abs(found[1].upper - upper) < 0.05 * (upper - lower)
    assert metrics.macro_f1_intervals(confusion.where("run = 3"), ["run"]).count() == 0
