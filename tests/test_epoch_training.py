"""Runs that stop and go on, and weights in a table, give the model of one uninterrupted run on the driver."""

from __future__ import annotations

import random

import pytest

from moodline.operators.epoch_training import continue_run, finished_epochs, fit_epochs, start_run
from moodline.session import run_dir


@pytest.fixture(scope="module")
def train(spark):
    """Made-up reviews whose words hint at their label; some hold no known word."""
    draw = random.Random(2)
    rows = []
    for i in range(70):
        label = i % 2
        words = draw.choices(["good", "fine"] if label else ["bad", "dull"], k=draw.randint(0, 3)) + draw.choices("abcdefg", k=4)
        rows.append((i, label, words if i % 9 else [f"once{i}"]))
    return spark.createDataFrame(rows, "review_id long, label int, tokens array<string>").repartition(3)


@pytest.fixture(scope="module")
def whole(train):
    return fit_epochs(train, tokens="tokens")


def same(run, other) -> None:
    steps, expected = (r.steps.orderBy("global_step").collect() for r in (run, other))
    assert len(steps) == len(expected) == 10
    for a, b in zip(steps, expected):
        assert tuple(a) == pytest.approx(tuple(b), rel=1e-9)
    weights, known = ({(r.token, r.class_id): r.weight for r in m.model.weights.collect()} for m in (run, other))
    assert weights == pytest.approx(known, rel=1e-9) and run.model.bias == pytest.approx(other.model.bias, rel=1e-9)


@pytest.mark.parametrize("driver_tokens", [1_000_000, 0])
def test_a_stopped_run_goes_on_from_its_files(spark, train, whole, driver_tokens):
    path = run_dir(spark, "stopped")
    start_run(train, path, tokens="tokens", driver_tokens=driver_tokens)
    first = continue_run(spark, path, until=1)
    assert first.model.name == "epoch-1" and first.steps.count() == 5
    # What a run leaves that died while it saved its second epoch.
    spark.range(1).write.parquet(f"{path}/checkpoints/epoch=2/weights")
    same(continue_run(spark, path), whole)
    assert [r.epoch for r in finished_epochs(spark, path).orderBy("epoch").collect()] == [1, 2]
    same(continue_run(spark, path), whole)  # a finished run has nothing left to do


def test_a_run_without_rows_gives_a_model_without_weights(spark, train):
    run = fit_epochs(train.limit(0), tokens="tokens")
    assert run.steps.count() == 0 and run.model.weights.count() == 0 and run.model.bias == [0.0, 0.0]


def test_the_loss_of_a_resumed_run_has_whole_windows(spark, sf001):
    from moodline.plans.training import resume_training

    rows = {(r.kind, r.step): r.mean_loss for r in resume_training(spark, sf001).collect()}
    (last, loss), = [(step, loss) for (kind, step), loss in rows.items() if kind == "run"]
    assert sorted(step for kind, step in rows if kind == "window") == list(range(50, last + 1, 50))
    assert loss < 0.69
