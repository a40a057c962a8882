"""Corpus helpers: the newest copy of each review in both physical forms, and one-pass storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moodline.sources.corpus import latest_copies

T0 = dt.datetime(2025, 1, 1)

# Small rows built for the test: re-crawled reviews, exact copies that tie on the
# crawl time, a review whose only crawl time is null, and a newest row with a null
# label and a null score.
ROWS = [
    (1, T0, "train", 1, 0.9),
    (1, T0 + dt.timedelta(days=2), "test", 0, 0.2),
    (1, T0 + dt.timedelta(days=2), "test", 0, 0.2),
    (1, None, "unsupervised", -1, 0.5),
    (2, None, "test", 1, 0.7),
    (3, T0, "test", 1, 0.4),
    (3, T0 + dt.timedelta(hours=1), "train", None, None),
    (4, T0, None, 0, 0.1),
]
SCHEMA = "review_id bigint, crawled_at timestamp, split string, label int, score double"


def expected(rows, cols):
    pos = {"review_id": 0, "crawled_at": 1, "split": 2, "label": 3, "score": 4}
    out = {}
    for r in rows:
        rid = r[0]
        best = out.get(rid)
        if best is None:
            out[rid] = r
        elif r[1] is not None and (best[1] is None or r[1] > best[1]):
            out[rid] = r
    # A review whose crawl times are all null has no newest row: every column is null.
    result = []
    for rid, r in sorted(out.items()):
        if r[1] is None:
            result.append((rid, *([None] * (len(cols) - 1))))
        else:
            result.append(tuple(r[pos[c]] for c in cols))
    return result


def test_fixed_width_payload_uses_a_hash_aggregate(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).select(
        "review_id", "crawled_at", (F.col("split") == "test").alias("is_test"), "label", "score"
    )
    got = latest_copies(df)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    rows = sorted(tuple(r) for r in got.collect())
    base = expected(ROWS, ["review_id", "crawled_at", "split", "label", "score"])
    want = [(r[0], r[1], None if r[2] is None else r[2] == "test", r[3], r[4]) for r in base]
    assert rows == want


def test_string_payload_keeps_whole_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in latest_copies(df).collect())
    assert got == expected(ROWS, ["review_id", "crawled_at", "split", "label", "score"])


def test_both_forms_agree_on_a_corpus(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    fixed = reviews.select("review_id", "crawled_at", "label", "movie_id")
    with_text = reviews.select("review_id", "crawled_at", "label", "movie_id", F.lit("x").alias("tag"))
    a = sorted(tuple(r) for r in latest_copies(fixed).collect())
    b = sorted(tuple(r)[:4] for r in latest_copies(with_text).collect())
    assert a == b
    assert len(a) == reviews.select("review_id").distinct().count()


def test_corpus_store_keeps_every_row_once(spark, tmp_path):
    from moodline.sources.corpus import split_valid_rows, store_corpus
    from moodline.sources.tables import REVIEWS

    # Made-up corpus rows: valid rows of each split and one reject of each kind.
    rows = [
        (1, 10, "train", 1, "good", T0), (2, 10, "test", 0, "bad", T0), (3, 11, "unsupervised", -1, "meh", T0),
        (4, 11, "train", 1, None, T0), (5, 12, None, 0, "x", T0), (6, 12, "dev", 0, "x", T0),
        (7, 12, "test", None, "x", T0), (8, 13, "train", 2, "x", T0), (9, 13, "unsupervised", 1, "x", T0),
    ]
    df = spark.createDataFrame(rows, REVIEWS)
    valid_path, reject_path = store_corpus(df, str(tmp_path))
    valid = spark.read.schema(REVIEWS).parquet(valid_path).select(*REVIEWS.fieldNames())
    rejects = spark.read.parquet(reject_path)
    want_valid, want_rejects = split_valid_rows(df)
    assert sorted(tuple(r) for r in valid.collect()) == sorted(tuple(r) for r in want_valid.collect())
    assert sorted((r["review_id"], r["reason"]) for r in rejects.collect()) == sorted(
        (r["review_id"], r["reason"]) for r in want_rejects.collect()
    )
    assert valid.count() + rejects.count() == len(rows)
