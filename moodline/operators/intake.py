"""Takes newly delivered review files into a stored corpus, each file once.

  <path>/corpus        the valid reviews, a batched table partitioned by split
  <path>/quarantine    invalid rows with their ``reason``, a folder for each run
  <path>/deliveries    a row for each run that started: its files and what they changed

A run counts once the corpus has published its batch, which is its last and only
visible step.  Files of a run that failed before are read again by the next one,
and what it left behind is never read, so that nothing is lost or taken twice.
Files are known by their path: a file that changes later is not read again.
There must be one run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from moodline.operators.upsert import BatchedTable
from moodline.session import path_exists
from moodline.sources.corpus import corpus_reject_reason
from moodline.sources.tables import REVIEWS

DELIVERY = ("run string, files array<string>, first_crawled_at timestamp, rows_read bigint, quarantined bigint, "
            "new_reviews bigint, updated_reviews bigint, stored_reviews bigint")


class ReviewIntake:
    """A stored review corpus that grows by the files delivered to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.corpus = BatchedTable(spark, f"{self.path}/corpus", schema=REVIEWS, partition_by=("split",))

    def deliveries(self) -> DataFrame:
        """One row for each finished run: its files, rows read and rejected, and reviews added, replaced and stored."""
        path = f"{self.path}/deliveries"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], DELIVERY)
        return self.spark.read.schema(DELIVERY).parquet(path).where(F.col("run").isin(self.corpus.batches()))

    def quarantined(self) -> DataFrame:
        """The invalid rows of all finished runs with the reason for each."""
        folders = [f"{self.path}/quarantine/{run}" for run in self.corpus.batches()]
        schema = REVIEWS.simpleString()[len("struct<"):-1].replace(":", " ") + ", reason string"
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def new_files(self, paths: Sequence[str]) -> list[str]:
        """The Parquet files in the folders ``paths`` that no finished run has read."""
        return self._unread(paths, self._finished())

    def _finished(self) -> list[Row]:
        """The files of each finished run and the number of reviews stored after it."""
        return self.deliveries().select("files", "stored_reviews").collect()

    def _unread(self, paths: Sequence[str], finished: list[Row]) -> list[str]:
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        offered = {r["path"] for r in listing.load(list(paths)).select("path").collect()}
        return sorted(offered.difference(*(r["files"] for r in finished)))

    def take(self, paths: Sequence[str]) -> str | None:
        """Read the new files in ``paths`` into the corpus; returns the name of the run, or None without new files."""
        finished = self._finished()
        files = self._unread(paths, finished)
        if not files:
            return None
        run = uuid.uuid4().hex
        tagged = self.spark.read.schema(REVIEWS).parquet(*files).withColumn("reason", corpus_reject_reason())
        seen = Observation()
        counts = [F.min("crawled_at").alias("first"), F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad")]
        tagged.observe(seen, *counts).where("reason is not null").write.parquet(f"{self.path}/quarantine/{run}")
        valid = tagged.where("reason is null").drop("reason")
        before = max((r["stored_reviews"] for r in finished), default=0)  # reviews are never removed

        def log(new: int, updated: int) -> None:
            rows = seen.get
            row = (run, files, rows["first"], rows["n"], rows["bad"], new, updated, before + new)
            self.spark.createDataFrame([row], DELIVERY).coalesce(1).write.mode("append").parquet(f"{self.path}/deliveries")

        self.corpus.merge(valid, run, log)
        return run
