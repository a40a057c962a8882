"""Softmax, argmax, class names and cross-entropy on hand-worked logits, plus their laws."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodline.functions import scores

# (logits, label, negative, positive, cross-entropy when the truth is 1)
CASES = [
    ([0.0, 0.0], "negative", 0.5, 0.5, 0.693147),
    ([0.0, 0.5], "positive", 0.377541, 0.622459, 0.474077),
    ([0.0, 2.5], "positive", 0.075858, 0.924142, 0.078890),
    ([4.0, 0.5], "negative", 0.970688, 0.029312, 3.529750),
    ([1000.0, 999.0], "negative", 0.731059, 0.268941, 1.313262),
    ([-1000.0, 1000.0], "positive", 0.0, 1.0, 0.0),
]


def test_hand_worked_logits(spark):
    df = spark.createDataFrame([(z,) for z, *_ in CASES], "z array<double>")
    out = df.select(
        scores.decode_label("z").alias("label"),
        scores.softmax("z").alias("p"),
        scores.cross_entropy("z", F.lit(1)).alias("ce"),
        scores.score_map("z").alias("m"),
    ).collect()
    for row, (_, label, neg, pos, ce) in zip(out, CASES):
        assert row["label"] == label
        assert row["p"][0] == pytest.approx(neg, abs=1e-6)
        assert row["p"][1] == pytest.approx(pos, abs=1e-6)
        assert row["ce"] == pytest.approx(ce, abs=1e-6)
        assert row["m"]["positive"] == pytest.approx(pos, abs=1e-6)


def test_bad_logits_give_nulls(spark):
    rows = [(None,), ([float("nan"), 0.0],), ([float("inf"), 0.0],), ([0.0, None],)]
    df = spark.createDataFrame(rows, "z array<double>")
    out = df.select(
        scores.argmax("z").alias("a"), scores.softmax("z").alias("p"), scores.decode_label("z").alias("l")
    ).collect()
    assert all(r["a"] is None and r["p"] is None and r["l"] is None for r in out)


def test_out_of_range_class_and_width_mismatch(spark):
    df = spark.createDataFrame([([0.0, 1.0, 2.0],)], "z array<double>")
    r = df.select(scores.decode_label("z").alias("l"), scores.score_map("z").alias("m")).first()
    assert r["l"] is None and r["m"] is None


logit_lists = st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=2, max_size=4)


@settings(max_examples=25, deadline=None)
@given(z=logit_lists, shift=st.floats(min_value=-100, max_value=100, allow_nan=False))
def test_softmax_laws(spark, z, shift):
    df = spark.createDataFrame([(z, [x + shift for x in z])], "a array<double>, b array<double>")
    r = df.select(scores.softmax("a").alias("pa"), scores.softmax("b").alias("pb"),
                  scores.argmax("a").alias("ia")).first()
    assert math.fsum(r["pa"]) == pytest.approx(1.0, abs=1e-9)
    for x, y in zip(r["pa"], r["pb"]):
        assert x == pytest.approx(y, abs=1e-6)
    assert r["ia"] == z.index(max(z))
