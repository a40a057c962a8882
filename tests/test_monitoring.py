"""Monitoring jobs against plain-Python readings of the request log."""

from __future__ import annotations

import collections

import duckdb
import pytest

from moodline.operators.linear import predict
from moodline.plans import monitoring
from moodline.plans.common import load_linear_model
from moodline.sources import requests
from tests.test_requests import _body, _url


def _log(data_dir):
    return duckdb.sql(
        f"select request_id, received_at, client_id, method, url, body from '{data_dir}/request_log.parquet'"
    ).fetchall()


def _parsed(row):
    rid, ts, cid, m, u, b = row
    if m == "POST" and u == "/predict":
        return True, _body(b)
    if m == "GET" and u.split("?")[0] == "/predict":
        return True, _url(u)
    return False, (None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_client_request_volume(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    seen = {}
    for row in _log(data_dir):
        seen[row[0]] = row
    expected = collections.defaultdict(lambda: [0, 0, 0])
    for row in seen.values():
        is_pred, (_, reason) = _parsed(row)
        e = expected[(row[2], row[1].date())]
        e[0] += 1
        e[1] += is_pred
        e[2] += bool(is_pred and reason)
    got = {(r["client_id"], r["day"]): [r["requests"], r["prediction_requests"], r["rejected"]]
           for r in monitoring.client_request_volume(spark, data_dir).collect()}
    assert got == dict(expected)


def test_served_score_drift(spark, sf001):
    valid = {}
    for row in _log(sf001):
        is_pred, (text, reason) = _parsed(row)
        if is_pred and reason is None:
            valid[row[0]] = (row[0], row[1].date(), text)
    model = load_linear_model(spark, sf001)
    df = spark.createDataFrame(list(valid.values()), "request_id long, day date, text string")
    scored = predict(df, model).select("day", "score_positive", "label").collect()
    per = collections.defaultdict(list)
    for r in scored:
        per[r["day"]].append((r["score_positive"], r["label"] == "positive"))
    got = {r["day"]: r for r in monitoring.served_score_drift(spark, sf001).collect()}
    assert set(got) == set(per)
    for day, vals in per.items():
        assert got[day]["requests"] == len(vals)
        assert got[day]["mean_score_positive"] == pytest.approx(sum(v for v, _ in vals) / len(vals))
        assert got[day]["positive_share"] == pytest.approx(sum(p for _, p in vals) / len(vals))


def test_candidate_answers_cover_every_answered_request(spark, odd_dir):
    same = monitoring.shadow_score_requests(spark, odd_dir, candidate=1).collect()
    assert same and all(r.served_label == r.candidate_label and r.mean_served_score == r.mean_candidate_score for r in same)
    texts = requests.request_texts(spark.read.parquet(f"{odd_dir}/request_log.parquet")).where("reason is null")
    answered = texts.select("request_id").distinct().count()
    other = monitoring.shadow_score_requests(spark, odd_dir).collect()
    assert sum(r.requests for r in same) == sum(r.requests for r in other) == answered
    assert len({(r.agent, r.served_label, r.candidate_label) for r in other}) == len(other)
