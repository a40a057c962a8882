"""The corpus intake reads every file once, keeps the newest valid rows and survives failed runs. All reviews are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodline.operators.intake import ReviewIntake
from moodline.session import run_dir
from moodline.sources.corpus import SPLITS
from moodline.sources.tables import REVIEWS


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


FIRST = [(1, 7, "train", 1, "good", day(1)), (1, 7, "train", 1, "good", day(1)), (2, 7, "test", 0, "bad", day(2)), (3, 7, "train", 5, "odd", day(2))]
SECOND = [(1, 7, "test", 1, "better", day(5)), (2, 7, "test", 0, "older", day(1)), (4, 8, "unsupervised", -1, "new", day(6)), (5, 8, "test", 1, None, day(6))]
COUNTS = ["rows_read", "quarantined", "new_reviews", "updated_reviews", "stored_reviews"]


@pytest.fixture
def inbox(spark):
    path = run_dir(spark, "inbox")

    def deliver(rows):
        spark.createDataFrame(rows, REVIEWS).coalesce(1).write.mode("append").parquet(path)
        return [path]

    return deliver


def test_files_are_read_once_and_the_newest_row_stays(spark, inbox):
    intake = ReviewIntake(spark, run_dir(spark, "intake"))
    assert intake.deliveries().count() == intake.quarantined().count() == 0
    assert intake.take(inbox(FIRST)) and intake.take(inbox([])) and intake.take(paths := inbox(SECOND))
    assert intake.take(paths) is None
    found = intake.deliveries().orderBy("stored_reviews", "rows_read").select(*COUNTS).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 0, 0, 2), (4, 1, 1, 1, 3), (4, 1, 2, 0, 2)]
    stored = intake.corpus.read().select("review_id", "split", "text").orderBy("review_id").collect()
    assert list(map(tuple, stored)) == [(1, "test", "better"), (2, "test", "bad"), (4, "unsupervised", "new")]
    assert sorted(map(tuple, intake.quarantined().select("review_id", "reason").collect())) == [(3, "bad_label"), (5, "null_text")]


def test_a_failed_run_is_made_up_for_by_the_next(spark, inbox, monkeypatch):
    intake = ReviewIntake(spark, run_dir(spark, "intake"))
    paths = inbox(FIRST)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(intake.corpus, "merge", fail)
        with pytest.raises(OSError):
            intake.take(paths)
    assert intake.deliveries().count() == intake.quarantined().count() == 0
    intake.take(paths)
    assert [tuple(r) for r in intake.deliveries().select(*COUNTS).collect()] == [(4, 1, 2, 0, 2)]
    assert intake.quarantined().count() == 1


def test_each_delivered_file_is_read_once_for_invalid_and_once_for_valid_rows(spark, inbox, monkeypatch):
    intake = ReviewIntake(spark, run_dir(spark, "intake"))
    intake.take(inbox(FIRST))
    paths, reads = inbox(SECOND), spark.sparkContext.accumulator(0)

    def reason():
        def tell(split):
            reads.add(1)
            return None if split in SPLITS else "unknown_split"

        return F.udf(tell)("split")

    monkeypatch.setattr("moodline.operators.intake.corpus_reject_reason", reason)
    intake.take(paths)
    assert reads.value == 2 * len(SECOND)


def test_a_delivery_of_invalid_rows_alone_is_logged(spark, inbox):
    intake = ReviewIntake(spark, run_dir(spark, "intake"))
    intake.take(inbox([(3, 7, "train", 5, "odd", day(4)), (3, 7, "train", 5, "odd", day(3))]))
    found = intake.deliveries().select("first_crawled_at", *COUNTS).collect()
    assert list(map(tuple, found)) == [(day(3), 2, 2, 0, 0, 0)]
    assert intake.corpus.read().count() == 0 and intake.quarantined().count() == 2
