"""Request validation against hand-worked cases and a plain-Python reading of the whole log."""

from __future__ import annotations

import collections
import json
import re
import urllib.parse

import duckdb
import pytest

from moodline.functions.text import browser_trim
from moodline.plans import requests as plans
from moodline.sources import requests as rq

BODIES = [
    ('{"text":"a","x":1}', "a", None),
    ('{"text":""}', "", None),
    ('{"text":"a","text":"b"}', "b", None),
    ('{"text":1}', None, "not_string"),
    ('{"text":null}', None, "not_string"),
    ("{}", None, "missing_text"),
    ("[]", None, "not_object"),
    ("{", None, "bad_json"),
    (None, None, "bad_json"),
    ("null", None, "not_object"),
    ('{"text":{"a":1,"a":2},"text":"ok"}', "ok", None),
    ('{"text":"ok","text":{"a":1,"a":2}}', None, "not_string"),
    ('{"text":{"a":1,"a":2}}', None, "not_string"),
    ('{"x":{"a":1,"a":2},"text":"ok"}', "ok", None),
    ('{"text":"a"},{"text":"b"}', None, "bad_json"),
    ('{"text":"a","x":NaN}', None, "bad_json"),
]

URLS = [
    ("/predict?text=a%20b+c", "a b c", True, None),
    ("/predict?text=a&text=b", "b", True, None),
    ("/predict?text=", "", True, None),
    ("/predict", None, False, None),
    ("/predict?text=%zz", None, True, "bad_escape"),
    ("/predict?text=%C3", None, True, "bad_escape"),
]


def test_body_cases(spark):
    df = spark.createDataFrame([(i, "POST", "/predict", b) for i, (b, _, _) in enumerate(BODIES)],
                               "request_id long, method string, url string, body string")
    got = {r["request_id"]: (r["text"], r["error"]) for r in rq.read_json_requests(df).collect()}
    for i, (_, text, reason) in enumerate(BODIES):
        assert got[i] == (text, reason)


def test_url_cases_and_default(spark):
    df = spark.createDataFrame([(i, "GET", u, None) for i, (u, *_) in enumerate(URLS)],
                               "request_id long, method string, url string, body string")
    out = {r["request_id"]: r for r in rq.default_text(rq.read_url_requests(df)).collect()}
    for i, (_, text, present, reason) in enumerate(URLS):
        assert out[i]["error"] == reason
        if reason is None and not present:
            assert out[i]["text"] == rq.DEFAULT_TEXT and out[i]["defaulted"]
        else:
            assert out[i]["text"] == text and not out[i]["defaulted"]


def test_browser_trim(spark):
    df = spark.createDataFrame([("\t a b\n",), ("　 x﻿",), (" \n",), ("",)], "t string")
    assert [r[0] for r in df.select(browser_trim("t")).collect()] == ["a b", "x", "", ""]


def _body(b):
    if b is None:
        return None, "bad_json"
    try:
        v = json.loads(b)
    except ValueError:
        return None, "bad_json"
    if not isinstance(v, dict):
        return None, "not_object"
    if "text" not in v:
        return None, "missing_text"
    if not isinstance(v["text"], str):
        return None, "not_string"
    return v["text"], None


def _url(u):
    q = u.split("?", 1)[1] if "?" in u else None
    named = [p for p in (q.split("&") if q is not None else []) if p == "text" or p.startswith("text=")]
    if not named:
        return rq.DEFAULT_TEXT, None
    v = named[-1].split("=", 1)[1] if "=" in named[-1] else ""
    if re.search(r"%(?![0-9A-Fa-f]{2})", v):
        return None, "bad_escape"
    try:
        return urllib.parse.unquote_plus(v, errors="strict"), None
    except UnicodeDecodeError:
        return None, "bad_escape"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log_matches_plain_python(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    log = duckdb.sql(f"select request_id, method, url, body from '{data_dir}/request_log.parquet'").fetchall()
    expected_post = sorted((r[0], *_body(r[3])) for r in log if r[1] == "POST" and r[2] == "/predict")
    got_post = sorted((r["request_id"], r["text"], r["error"]) for r in plans.read_json_requests(spark, data_dir).collect())
    assert got_post == expected_post
    gets = [r for r in log if r[1] == "GET" and r[2].split("?")[0] == "/predict"]
    expected_get = sorted((r[0], *_url(r[2])) for r in gets if _url(r[2])[1] is None)
    got_get = sorted((r["request_id"], r["text"], None) for r in plans.default_text(spark, data_dir).collect())
    assert got_get == expected_get
    seen = {}
    for r in log:
        if r[1] == "POST" and r[2] == "/predict":
            seen[r[0]] = ("POST", _body(r[3])[1] or "ok")
        elif r[1] == "GET" and r[2].split("?")[0] == "/predict":
            seen[r[0]] = ("GET", _url(r[2])[1] or "ok")
    got = {(r["method"], r["reason"]): r["requests"] for r in plans.request_error_summary(spark, data_dir).collect()}
    assert got == dict(collections.Counter(seen.values()))


def test_distinct_texts_estimate_within_five_percent(spark, sf001):
    log = duckdb.sql(f"select request_id, received_at, method, url, body from '{sf001}/request_log.parquet'").fetchall()
    per_day = collections.defaultdict(set)
    for rid, ts, m, u, b in log:
        if m == "POST" and u == "/predict":
            t, err = _body(b)
        elif m == "GET" and u.split("?")[0] == "/predict":
            t, err = _url(u)
        else:
            continue
        if err is None:
            per_day[ts.date()].add(t)
    got = {r["day"]: r["distinct_texts"] for r in plans.approx_distinct_request_texts(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, texts in per_day.items():
        assert abs(got[day] - len(texts)) <= 0.05 * len(texts)


def test_served_answers_once_per_request(spark, sf001):
    out = plans.serve_json_requests(spark, sf001)
    assert out.count() == out.select("request_id").distinct().count()
    r = out.where("score_positive is not null").first()
    assert r["score_negative"] + r["score_positive"] == pytest.approx(1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("method", ["POST", "GET"])
def test_served_responses_equal_scoring_each_valid_request(spark, sf001, odd_dir, folder, method):
    from moodline.operators.linear import predict
    from moodline.plans.common import load_linear_model

    data_dir = sf001 if folder == "sf0.01" else odd_dir
    log = spark.read.parquet(f"{data_dir}/request_log.parquet").select("request_id", "method", "url", "body")
    if method == "POST":
        got_df = plans.serve_json_requests(spark, data_dir)
        rows = rq.read_json_requests(log)
    else:
        got_df = plans.serve_url_requests(spark, data_dir)
        rows = rq.default_text(rq.read_url_requests(log))
    valid = rows.where("valid").select("request_id", "text").dropDuplicates(["request_id"])
    want_df = predict(valid, load_linear_model(spark, data_dir))
    cols = ["request_id", "label", "score_negative", "score_positive"]
    got = sorted(tuple(r) for r in got_df.select(*cols).collect())
    want = sorted(tuple(r) for r in want_df.select(*cols).collect())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx(w[2:], abs=1e-12) if w[2] is not None else g[2:] == w[2:]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_cards_equal_scoring_each_trimmed_request(spark, sf001, odd_dir, folder):
    from pyspark.sql import functions as F

    from moodline.functions import text as textfn
    from moodline.operators.linear import predict
    from moodline.plans.common import load_linear_model

    data_dir = sf001 if folder == "sf0.01" else odd_dir
    model = load_linear_model(spark, data_dir)
    log = spark.read.parquet(f"{data_dir}/request_log.parquet").select("request_id", "method", "url", "body")
    rows = rq.default_text(rq.read_url_requests(log)).where("valid")
    texts = rows.select("request_id", browser_trim("text").alias("text")).where(F.length("text") > 0)
    want = {}
    for r in predict(texts.dropDuplicates(["request_id"]), model).collect():
        for c, p in zip(model.classes, r["probs"]):
            want[(r["request_id"], c.upper())] = (r["label"], p)
    got = plans.browser_result_cards(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        label, p = want[(r["request_id"], r["class"])]
        face = textfn.POSITIVE_FACE if label == "positive" else textfn.NEGATIVE_FACE
        assert r["display"] == f"{face} {label.upper()}"
        assert r["percent"] == f"{p * 100:.1f}%" or abs(float(r["percent"][:-1]) - p * 100) <= 0.05 + 1e-9
