"""Prediction tables: a batched table keeps each key's newest row and ignores reruns, older copies and unfinished writes; sink copies agree."""

from __future__ import annotations

import datetime as dt

from moodline.operators.upsert import BatchedTable
from moodline.session import run_dir

SCHEMA = "review_id long, crawled_at timestamp, label string"


def test_merges_are_idempotent_and_keep_newest(spark):
    t0, t1, t2 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    table = BatchedTable(spark, f"{run_dir(spark, 'upsert-test')}/t", compact_after=2)
    assert table.read() is None
    first = spark.createDataFrame([(1, t1, "a"), (2, t1, "b"), (2, t1, "b")], SCHEMA)
    table.merge(first, "a")
    table.merge(first, "a")
    assert len(table.folders()) == 1
    table.merge(spark.createDataFrame([(1, t0, "old"), (3, t2, "c")], SCHEMA), "b")
    first.limit(1).write.parquet(f"{table.path}/rows/unfinished")
    assert len(table.folders()) == 2
    out = table.merge(spark.createDataFrame([(2, t2, "new")], SCHEMA), "c")
    assert len(table.folders()) == 1  # compacted
    assert sorted(tuple(r) for r in out.collect()) == [(1, t1, "a"), (2, t2, "new"), (3, t2, "c")]
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(tuple(r) for r in out.collect())


def test_a_batch_merged_again_replaces_itself(spark):
    day = dt.datetime(2025, 1, 1)
    table = BatchedTable(spark, f"{run_dir(spark, 'upsert-test')}/t")
    table.merge(spark.createDataFrame([(1, day, "a"), (2, day, "b")], SCHEMA), "a")
    assert [tuple(r) for r in table.merge(spark.createDataFrame([(2, day, "c")], SCHEMA), "a").collect()] == [(2, day, "c")]


def test_a_merge_tells_what_it_changes_before_it_is_published(spark):
    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    table = BatchedTable(spark, f"{run_dir(spark, 'upsert-test')}/t")
    told = []

    def merge(rows, batch):
        table.merge(spark.createDataFrame(rows, SCHEMA), batch, lambda *changes: told.append((*changes, table.batches())))

    merge([], "a")
    merge([(1, t2, "a"), (1, t2, "a"), (2, t1, "b"), (2, t2, "c"), (None, t1, "d")], "b")
    merge([(1, t1, "old"), (2, t3, "new"), (3, None, "e"), (3, None, "e"), (None, t2, "f")], "c")
    merge([(2, t3, "new"), (3, t1, "g")], "d")
    assert told == [(0, 0, []), (3, 0, ["a"]), (2, 1, ["a", "b"]), (1, 0, ["a", "b", "c"])]  # rows without a key or time count as new
    assert sorted(r["review_id"] or 0 for r in table.read().collect()) == [0, 1, 2, 3]


def test_keys_and_times_are_read_without_other_columns(spark):
    table = BatchedTable(spark, f"{run_dir(spark, 'upsert-test')}/t")
    table.merge(spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "a")], SCHEMA), "a")
    known = table.read(["review_id", "crawled_at"])
    assert known.columns == ["review_id", "crawled_at"]
    assert "label" not in known._jdf.queryExecution().executedPlan().toString()


def test_a_merge_reads_the_log_once_and_without_a_shuffle(spark, monkeypatch):
    day = dt.datetime(2025, 1, 1)
    table = BatchedTable(spark, f"{run_dir(spark, 'upsert-test')}/t", compact_after=2)
    for batch in "ab":
        table.merge(spark.createDataFrame([(1, day, "a")], SCHEMA), batch)
    read, logs, group = table._log, [], "reads-of-the-log"

    def watched():
        spark.sparkContext.setJobGroup(group, "")
        logs.append(read())
        spark.sparkContext.setJobGroup("others", "")
        return logs[-1]

    monkeypatch.setattr(table, "_log", watched)
    table.merge(spark.createDataFrame([(2, day, "b")], SCHEMA), "c")
    tracker = spark.sparkContext.statusTracker()
    jobs = tracker.getJobIdsForGroup(group)
    assert len(logs) == len(jobs) == 1 and len(tracker.getJobInfo(jobs[0]).stageIds) == 1
    assert [(line["number"], line["batch"]) for line in read()] == [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    assert len(table.folders()) == 1


def test_prediction_copies_read_back_identically(spark, sf001):
    import glob
    import os

    from pyspark.sql import types as T

    from moodline.plans import reviews as jobs
    from moodline.session import shared_dir
    from moodline.sources import sinks

    got = jobs.write_predictions(spark, sf001)
    n = got.count()
    out = max(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/predictions-*"), key=os.path.getmtime)
    classes = ["negative", "positive"]
    copies = [sinks.read_predictions(spark, f"{out}/{fmt}", "review_id", T.LongType(), classes, fmt=fmt)
              for fmt in ("json", "parquet")]
    rows = [sorted(tuple(r) for r in c.collect()) for c in copies]
    assert rows[0] == rows[1]
    assert len(rows[0]) == n == spark.read.parquet(f"{sf001}/reviews.parquet").count()
