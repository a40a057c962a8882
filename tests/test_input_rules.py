"""Rules for request bodies, URLs, days and texts that ordinary inputs rarely reach. All inputs are made up."""

from __future__ import annotations

import datetime
import shutil

import pytest
from pyspark.sql import functions as F

from moodline.functions.text import browser_trim, utc_day
from moodline.functions.wordpiece import words
from moodline.plans import streams
from moodline.sources import requests as rq


@pytest.mark.parametrize(("body", "expected"), [
    ('{"text":"a"}', ("a", None)),
    ('\n{"text":"a","text":"b"}', ("b", None)),
    ('{"text":"a"} xyz', (None, "bad_json")),
    ('{"text":"a"}{"text":"b"}', (None, "bad_json")),
    ("{'text':'a'}", (None, "bad_json")),
    ('1],"c":[2', (None, "bad_json")),
    ("[1]", (None, "not_object")),
    ("null", (None, "not_object")),
    ("{}", (None, "missing_text")),
    ('{"text":5}', (None, "not_string")),
    ("", (None, "bad_json")),
    (None, (None, "bad_json")),
])
def test_a_body_is_one_json_object(spark, body, expected):
    row = rq.with_body_fields(spark.createDataFrame([(body,)], "body string")).select("body_fields.*").first()
    assert tuple(row) == expected


@pytest.mark.parametrize("value", ["%+1", "%zz", "%", "%4", "%１２"])
def test_malformed_escapes_are_refused(spark, value):
    text, present, reason = rq.url_text_fields("url")
    row = spark.createDataFrame([(f"/predict?text=a{value}",)], "url string").select(text, present, reason).first()
    assert tuple(row) == (None, True, "bad_escape")


def test_days_are_utc_days_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.range(1).select(utc_day(F.timestamp_seconds(F.lit(86400 * 3 + 60))).alias("day"))
        assert df.first().day == datetime.date(1970, 1, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trim_leaves_white_space_before_an_inner_line_break(spark):
    df = spark.createDataFrame([(" a \u0085",)], "t string")
    assert df.select(browser_trim("t")).first()[0] == "a \u0085"


def test_line_and_paragraph_separators_part_words():
    assert words("one two three") == ["one", "two", "three"]


def test_streams_read_a_log_in_part_files(spark, sf0001, tmp_path):
    for name in ("models", "model_weights"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    log = spark.read.parquet(f"{sf0001}/request_log.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "request_log.parquet"))
    one = streams.stream_request_predictions(spark, sf0001).select("request_id", "label").collect()
    parts = streams.stream_request_predictions(spark, str(tmp_path)).select("request_id", "label").collect()
    assert one and sorted(one) == sorted(parts)
