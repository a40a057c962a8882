"""The linear scorer: all three physical plans agree, null/blank rows behave, bundles round-trip."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from moodline.operators import linear
from moodline.operators.linear import InvalidModel, LinearModel, predict, weights_frame
from moodline.plans.common import load_linear_model
from moodline.session import run_dir
from moodline.sources import bundles

# Made-up review texts for the test, including blank, null and repeated rows.
TEXTS = [
    (1, "The best, most AMAZING film of the year!"),
    (2, "stupid and pathetic; the worst"),
    (3, ""),
    (4, "   "),
    (5, None),
    (6, "amazing amazing amazing of of"),
    (6, "amazing amazing amazing of of"),
]


def _model(spark, binary=False):
    rows = [("amazing", 1, 2.0), ("best", 1, 1.0), ("the", 1, 0.0625), ("of", 0, 0.0625),
            ("stupid", 0, 2.0), ("pathetic", 0, 2.0), ("AMAZING", 0, 5.0)]
    return LinearModel(classes=["negative", "positive"], bias=[0.0, 0.5], weights=weights_frame(spark, rows),
                       binary=binary, model_id=99).materialise()


def _logits(df, model, monkeypatch, mode):
    if mode == "udf":
        monkeypatch.setattr(linear, "LITERAL_MAX_TOKENS", 0)
    if mode == "join":
        model.lookup = None
    out = linear.linear_logits(df, model, key=("id",))
    return sorted((r["id"], None if r["logits"] is None else tuple(r["logits"])) for r in out.collect())


@pytest.mark.parametrize("binary", [False, True])
def test_plans_agree(spark, monkeypatch, binary):
    df = spark.createDataFrame(TEXTS, "id long, text string")
    results = {}
    for mode in ("literal", "udf", "join"):
        results[mode] = _logits(df, _model(spark, binary), monkeypatch, mode)
        monkeypatch.undo()
    assert results["literal"] == results["udf"] == results["join"]
    got = dict(results["literal"])
    assert got[5] is None
    assert got[3] == got[4] == (0.0, 0.5)
    if binary:
        assert got[6] == (0.0625, 0.5 + 2.0)
    else:
        assert got[6] == (0.125, 0.5 + 6.0)
    assert got[1] == (0.0625, 0.5 + 1.0 + 2.0 + 0.0625 * (1 if binary else 2))


def test_predictions_laws(spark):
    model = _model(spark)
    df = spark.createDataFrame(TEXTS, "id long, text string")
    out = {r["id"]: r for r in predict(df, model, key=("id",)).collect()}
    assert out[5]["label"] is None and out[5]["score_positive"] is None
    for r in out.values():
        if r["probs"] is not None:
            assert sum(r["probs"]) == pytest.approx(1.0)
            assert (r["prediction"] == 1) == (r["score_positive"] > 0.5)


def test_tie_is_negative(spark):
    model = LinearModel(classes=["negative", "positive"], bias=[0.0, 0.0], weights=weights_frame(spark, []))
    r = predict(spark.createDataFrame([("x",)], "text string"), model).first()
    assert r["label"] == "negative" and r["score_positive"] == 0.5


def test_invalid_models_are_refused(spark):
    with pytest.raises(InvalidModel):
        LinearModel(classes=["a", "b"], bias=[0.0], weights=weights_frame(spark, [])).materialise()
    with pytest.raises(InvalidModel):
        LinearModel(classes=["a", "b"], bias=[0.0, 0.0], weights=weights_frame(spark, [("x", 2, 1.0)])).materialise()
    with pytest.raises(InvalidModel):
        LinearModel(classes=["a", "b"], bias=[0.0, 0.0],
                    weights=weights_frame(spark, [("x", 0, 1.0), ("x", 0, 2.0)])).materialise()


def test_three_class_model_scores_three_logits(spark, sf001):
    model = load_linear_model(spark, sf001, 4)
    df = spark.createDataFrame([("terrible but fine",)], "text string")
    r = predict(df, model).first()
    assert len(r["logits"]) == 3 and r["label"] in model.classes


def test_bundle_round_trip_is_bit_exact(spark, sf001):
    model = load_linear_model(spark, sf001, 2)
    path = f"{run_dir(spark, 'bundle-test')}/b"
    bundles.save_bundle(model, path)
    back = bundles.load_bundle(spark, path)
    assert back.classes == model.classes and back.bias == model.bias and back.binary == model.binary
    assert back.lookup == model.lookup


def test_a_bundle_is_never_mixed_with_an_earlier_one(spark, sf001):
    model = load_linear_model(spark, sf001, 1)
    path = f"{run_dir(spark, 'bundle-twice')}/b"
    bundles.save_bundle(model, path, optimizer=model.weights)
    with pytest.raises(AnalysisException):
        bundles.save_bundle(load_linear_model(spark, sf001, 2), path)
    assert bundles.load_bundle(spark, path).bias == model.bias


def test_bundle_with_wrong_width_is_refused(spark):
    model = LinearModel(classes=["a", "b"], bias=[0.0, 0.0], weights=weights_frame(spark, []))
    path = f"{run_dir(spark, 'bundle-bad')}/b"
    bundles.save_bundle(model, path)
    bad = spark.read.json(f"{path}/metadata").withColumn("bias", F.array(F.lit(0.0)))
    bad.write.mode("overwrite").json(f"{path}/metadata2")
    bad_path = f"{run_dir(spark, 'bundle-bad2')}/b"
    bad.write.mode("overwrite").json(f"{bad_path}/metadata")
    spark.read.parquet(f"{path}/weights").write.mode("overwrite").parquet(f"{bad_path}/weights")
    with pytest.raises(InvalidModel):
        bundles.load_bundle(spark, bad_path)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from moodline.plans import reviews

    a = sorted(tuple(r) for r in reviews.predict_reviews(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in reviews.predict_reviews(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_corpus_reads_json_lines_and_refuses_type_mismatch(spark, sf0001, tmp_path):
    from moodline.sources.corpus import read_reviews

    src = spark.read.parquet(f"{sf0001}/reviews.parquet")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    src.write.mode("overwrite").option("timestampFormat", micros).option("timestampNTZFormat", micros).json(
        str(tmp_path / "jsonl")
    )
    back = read_reviews(spark, str(tmp_path / "jsonl"), "json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.select(*back.columns).collect()))
    # A made-up row whose review_id is not a number.
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.json").write_text('{"review_id": "x", "split": "train"}\n')
    with pytest.raises(Exception):
        read_reviews(spark, str(tmp_path / "bad"), "json").collect()


def test_batch_token_sums_equal_a_plain_loop():
    import numpy as np
    import pandas as pd

    table = {"good": (0.25, 1.5), "bad": (2.0, -0.75), "é": (0.1, 0.2), "": (3.0, 3.0)}
    index = pd.Index(list(table), dtype=object)
    matrix = np.asarray(list(table.values()))
    bias = np.asarray([0.5, -0.5])
    batch = pd.Series([
        np.array(["good", "bad", "good"], dtype=object), None, np.array([], dtype=object),
        np.array(["unknown", "é", ""], dtype=object), np.array(["bad"], dtype=object),
    ], dtype=object)
    got = linear.sum_token_weights(batch, index, matrix, bias)
    for toks, g in zip(batch, got):
        if toks is None:
            assert g is None
            continue
        acc = list(bias)
        for t in toks:
            for c, w in enumerate(table.get(t, (0.0, 0.0))):
                acc[c] += w
        assert g == acc


def test_join_plan_matches_broadcast_plan_on_a_corpus(spark, sf001, monkeypatch):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet").select("review_id", "crawled_at", "text")
    key = ("review_id", "crawled_at")
    udf = load_linear_model(spark, sf001, 2)
    monkeypatch.setattr(linear, "LITERAL_MAX_TOKENS", 0)
    # Weights that are no binary fractions, so that sums depend on the order of additions.
    udf.lookup = {t: [w * 0.1 for w in ws] for t, ws in udf.lookup.items()}
    by_udf = {(r[0], r[1]): r[2] for r in linear.linear_logits(reviews, udf, key=key).select(*key, "logits").collect()}
    joined = load_linear_model(spark, sf001, 2)
    joined.lookup = None
    joined.weights = joined.weights.withColumn("weight", F.col("weight") * F.lit(0.1))
    rows = linear.linear_logits(reviews, joined, key=key).select(*key, "logits").collect()
    assert len(rows) == reviews.count()
    for r in rows:
        assert r[2] == by_udf[(r[0], r[1])]
