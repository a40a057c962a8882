"""The streaming service answers each request once across restarts and equals a batch run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodline.operators.linear import LinearModel, predict, weights_frame
from moodline.sources import requests as rq
from moodline.sources.tables import REQUEST_LOG
from moodline.streaming import service

T = dt.datetime(2026, 3, 1, 10, 0, 0)

# Made-up requests for the test: valid and invalid bodies, URLs, a replay
# that arrives in the second file, and a late request two days back.
PART1 = [
    (1, T, 7, "ui-browser", "POST", "/predict", '{"text": "amazing film"}'),
    (2, T + dt.timedelta(minutes=5), 7, None, "GET", "/predict?text=stupid+plot", None),
    (3, T + dt.timedelta(minutes=6), 8, None, "POST", "/predict", "{"),
    (4, T + dt.timedelta(minutes=7), 8, None, "GET", "/health", None),
    (5, T + dt.timedelta(minutes=8), 9, None, "GET", "/predict", None),
]
PART2 = [
    (1, T, 7, "ui-browser", "POST", "/predict", '{"text": "amazing film"}'),
    (6, T + dt.timedelta(hours=2), 9, None, "GET", "/predict?text=%zz", None),
    (7, T - dt.timedelta(days=2), 9, None, "POST", "/predict", '{"text": ""}'),
    (8, T + dt.timedelta(hours=3), 9, None, "POST", "/predict", '{"text": 5}'),
]


@pytest.fixture()
def model(spark):
    rows = [("amazing", 1, 2.0), ("stupid", 0, 2.0)]
    return LinearModel(classes=["negative", "positive"], bias=[0.0, 0.5], weights=weights_frame(spark, rows)).materialise()


def _write(spark, rows, path):
    spark.createDataFrame(rows, REQUEST_LOG).coalesce(1).write.mode("overwrite").parquet(path)


def test_restart_gives_batch_result(spark, model, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    _write(spark, PART1, str(src / "part1"))
    q = service.start_service(service.read_request_stream(spark, str(src / "*")), model, out, str(tmp_path / "ck"))
    q.awaitTermination()
    first = service.read_outputs(spark, out, "predictions", service.PREDICTION_COLUMNS).count()
    assert first == 3
    _write(spark, PART2, str(src / "part2"))
    q = service.start_service(service.read_request_stream(spark, str(src / "*")), model, out, str(tmp_path / "ck"))
    q.awaitTermination()
    got = service.read_outputs(spark, out, "predictions", service.PREDICTION_COLUMNS)
    rejects = service.read_outputs(spark, out, "rejects", service.REJECT_COLUMNS)
    log = spark.createDataFrame(PART1 + PART2, REQUEST_LOG)
    texts = rq.request_texts(log).dropDuplicates(["request_id"])
    batch = predict(texts.where(F.col("reason").isNull()), model, key=("request_id",)).select(*service.PREDICTION_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(r["request_id"] for r in got.collect()) == [1, 2, 5, 7]
    assert {(r["request_id"], r["reason"]) for r in rejects.collect()} == {(3, "bad_json"), (6, "bad_escape"), (8, "not_string")}


def test_hourly_counts_update_late_hours(spark, model, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    _write(spark, PART1, str(src / "part1"))
    q = service.start_hourly_counts(service.read_request_stream(spark, str(src / "*")), model, out, str(tmp_path / "ck"))
    q.awaitTermination()
    _write(spark, PART2, str(src / "part2"))
    q = service.start_hourly_counts(service.read_request_stream(spark, str(src / "*")), model, out, str(tmp_path / "ck"))
    q.awaitTermination()
    counts = {(r["hour"], r["label"]): r["requests"] for r in spark.read.parquet(f"{out}/hourly_counts").collect()}
    assert sum(counts.values()) == 4
    assert counts[(dt.datetime(2026, 2, 27, 10), "positive")] == 1


def test_hourly_counts_with_a_broadcast_model_equal_a_batch_count(spark, tmp_path, monkeypatch):
    from moodline.operators import linear

    # Made-up weights; a literal-map bound of 0 sends this model through the Arrow scorer.
    monkeypatch.setattr(linear, "LITERAL_MAX_TOKENS", 0)
    rows = [("amazing", 1, 2.0), ("stupid", 0, 2.0), ("film", 1, 0.25), ("plot", 0, 0.25)]
    model = LinearModel(classes=["negative", "positive"], bias=[0.0, 0.5], weights=weights_frame(spark, rows)).materialise()
    src, out = tmp_path / "src", str(tmp_path / "out")
    _write(spark, PART1 + PART2, str(src / "part1"))
    q = service.start_hourly_counts(service.read_request_stream(spark, str(src / "*")), model, out, str(tmp_path / "ck"))
    q.awaitTermination()
    got = {(r["hour"], r["label"]): r["requests"] for r in spark.read.parquet(f"{out}/hourly_counts").collect()}
    texts = rq.request_texts(spark.createDataFrame(PART1 + PART2, REQUEST_LOG)).dropDuplicates(["request_id"])
    scored = predict(texts.where(F.col("reason").isNull()), model, key=("request_id",))
    want = {
        (r["hour"], r["label"]): r["n"]
        for r in scored.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "label").count()
        .withColumnRenamed("count", "n").collect()
    }
    assert got == want
