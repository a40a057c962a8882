"""Trainers: quality beats the majority class, the optimizer follows AdamW, logs are windowed."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.operators import metrics
from moodline.operators.training import BIAS_ID, AdamW, step_gradient, token_ids
from moodline.plans import evaluation, training, training_logs
from moodline.plans.common import reviews


def _f1(df):
    return metrics.evaluate_predictions(df, "label", "prediction").first()["f1_macro"]


def test_fit_save_load_predict_beats_majority(spark, sf001):
    out = training.fit_save_load_predict(spark, sf001).cache()
    assert out.where((F.col("prediction") == 1) != (F.col("score_positive") > 0.5)).count() == 0
    f1 = _f1(out)
    majority = evaluation.majority_baseline(spark, sf001).first()["f1_macro"]
    assert out.count() >= 300 and f1 >= 0.8 and f1 > majority


def test_fit_head_beats_majority(spark, sf001):
    out = training.fit_head(spark, sf001)
    assert _f1(out) >= 0.8


def test_classifier_weights_come_from_training_tokens(spark, sf001):
    weights = training.fit_classifier(spark, sf001)
    vocab = training.training_vocabulary(spark, sf001)
    assert weights.join(vocab, "token", "left_anti").count() == 0


def test_adamw_matches_a_plain_numpy_step():
    w, b = np.array([[0.5, -0.5]]), np.array([0.1, 0.0])
    gw, gb = np.array([[0.2, -0.1]]), np.array([0.05, 0.0])
    opt = AdamW(lr=0.1, weight_decay=0.01, clip=0.0)
    opt.step(w, b, gw, gb, 0.1)
    m, v = 0.1 * gw, 0.001 * gw * gw
    expected = np.array([[0.5, -0.5]]) * (1 - 0.1 * 0.01) - 0.1 * (m / 0.1) / (np.sqrt(v / 0.001) + 1e-8)
    assert np.allclose(w, expected)
    mb, vb = 0.1 * gb, 0.001 * gb * gb
    assert np.allclose(b, np.array([0.1, 0.0]) - 0.1 * (mb / 0.1) / (np.sqrt(vb / 0.001) + 1e-8))


def test_gradient_norm_is_clipped():
    w, b = np.zeros((1, 2)), np.zeros(2)
    opt = AdamW(lr=0.1, clip=1.0)
    norm = opt.step(w, b, np.array([[3.0, 4.0]]), np.zeros(2), 0.1)
    assert norm == pytest.approx(5.0)


def test_epoch_training_learns_and_checkpoints(spark, sf001):
    run, metrics_df, out = training._train_run(spark, sf001)
    rows = {r["epoch"]: r for r in metrics_df.collect()}
    assert set(rows) == {1, 2}
    assert rows[2]["f1_macro"] >= 0.8
    steps = run.steps.orderBy("global_step").collect()
    assert steps[-1]["epoch"] == pytest.approx(2.0) and steps[-1]["learning_rate"] > 0
    assert np.mean([s["loss"] for s in steps[-5:]]) < steps[0]["loss"]
    saved = spark.read.json(f"{out}/checkpoints/*/metadata").collect()
    assert sorted(r["model_id"] for r in saved) == [1, 2]
    assert spark.read.parquet(f"{out}/checkpoints/epoch=1/optimizer").count() > 0
    final = spark.read.parquet(f"{out}/final/weights")
    last = spark.read.parquet(f"{out}/checkpoints/epoch=2/weights")
    assert final.exceptAll(last).count() == 0 and last.exceptAll(final).count() == 0


def test_loss_windows_need_all_steps(spark):
    rows = [(1, s, 1.0 if s != 7 else float("nan")) for s in range(1, 101)] + [(2, s, 2.0) for s in range(1, 50)]
    df = spark.createDataFrame(rows, "run_id long, global_step long, loss double")
    out = sorted(tuple(r) for r in training_logs.loss_windows(df).collect())
    assert len(out) == 2 and out[0][:2] == (1, 50) and np.isnan(out[0][2]) and out[1] == (1, 100, 1.0)


def test_step_gradient_equals_a_plain_numpy_gradient(spark):
    rng = np.random.default_rng(7)
    vocab = ["a", "b", "c", "d"]
    w = rng.normal(size=(4, 2))
    b = np.array([0.3, -0.2])
    # Made-up token rows; "zz" is outside the vocabulary and one row has no tokens.
    rows = [(1, 0, ["a", "b"]), (2, 1, ["c"]), (3, 1, ["a", "zz", "d"]), (4, 0, []), (5, 1, ["b", "c", "d"])]
    batch = token_ids(spark.createDataFrame(rows, "review_id long, y int, tokens array<string>"), "tokens", vocab)
    got = {r["id"]: r for r in step_gradient(batch, w, b).collect()}

    pos = {t: i for i, t in enumerate(vocab)}
    grads, loss = {BIAS_ID: np.zeros(2)}, 0.0
    for _, y, toks in rows:
        ids = [pos[t] for t in toks if t in pos]
        z = b + sum((w[i] for i in ids), np.zeros(2))
        r = np.exp(z) / np.exp(z).sum() - np.eye(2)[y]
        loss += np.log(np.exp(z).sum()) - z[y]
        for i in [BIAS_ID, *ids]:
            grads[i] = grads.get(i, np.zeros(2)) + r
    assert got[BIAS_ID]["n"] == len(rows)
    assert got[BIAS_ID]["loss"] == pytest.approx(loss, rel=1e-12)
    assert set(got) == set(grads)
    for i, g in grads.items():
        assert [got[i]["g0"], got[i]["g1"]] == pytest.approx(list(g), abs=1e-12)


def test_a_training_run_saves_the_mean_loss_of_every_50_steps(spark, sf01):
    run, _, out = training._train_run(spark, sf01)
    losses = [r["loss"] for r in run.steps.orderBy("global_step").collect()]
    saved = [tuple(r)[1:] for r in spark.read.parquet(f"{out}/loss_log").orderBy("step").collect()]
    assert len(saved) == len(losses) // 50 >= 1
    for step, loss in saved:
        assert loss == pytest.approx(np.mean(losses[step - 50:step]))


def test_batches_and_vocabulary_use_the_same_newest_copies(spark, odd_dir):
    train, _ = training.labelled_examples(reviews(spark, odd_dir))
    batches = training.assign_batches(spark, odd_dir, epochs=1)
    assert sorted(r[0] for r in batches.select("review_id").collect()) == sorted(r[0] for r in train.select("review_id").collect())
