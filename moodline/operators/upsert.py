"""A keyed table that takes in batches and always shows each key's newest row.

Merging a batch writes that batch alone, into a folder of its own under
``rows``.  One line in ``log`` then publishes the folder, so readers never see
a write that has not finished.  Readers combine the published folders and keep
the row with the greatest ``order`` value per key; rows equal in both must be
copies.  Merging a batch again under its name replaces it.

After ``compact_after`` batches their rows are merged into one folder.  Batches
merged before that are part of it: merging one of them again adds its rows, and
the newest row per key still wins.  Folders that are no longer published stay
where they are, since readers may still be using them.  A table has one writer
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.sources.corpus import latest_copies

LOG = "number long, batch string, folder string"


class BatchedTable:
    """A keyed table stored as published Parquet folders, one for each batch.

    Tables partitioned by columns need a ``schema``, as a batch without rows
    leaves no files that could tell it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "review_id", order: str = "crawled_at", compact_after: int = 64,
                 schema: StructType | None = None, partition_by: Sequence[str] = ()):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order
        self.compact_after, self.schema, self.partition_by = compact_after, schema, list(partition_by)

    def _log(self) -> list[Row]:
        """One row per write, oldest first."""
        try:
            lines = self.spark.read.schema(LOG).parquet(f"{self.path}/log").collect()
            return sorted(lines, key=lambda line: line["number"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def batches(self) -> list[str]:
        """The names of all batches merged so far."""
        return sorted({line["batch"] for line in self._log() if line["batch"] is not None})

    def folders(self) -> list[str]:
        """The published folders that make up the table."""
        return self._folders(self._log())

    def _folders(self, log: list[Row]) -> list[str]:
        found: dict[str | None, str] = {}
        for line in log:
            if line["batch"] is None:  # a compacted table holds all batches before it
                found.clear()
            found[line["batch"]] = f"{self.path}/rows/{line['folder']}"
        return list(found.values())

    def read(self, columns: Sequence[str] = ()) -> DataFrame | None:
        """The newest row of every key, or None before the first merge.

        With ``columns``, which must hold the key and ``order``, only these are read and shuffled.
        """
        return self._read(self._log(), columns)

    def _read(self, log: list[Row], columns: Sequence[str] = ()) -> DataFrame | None:
        folders = self._folders(log)
        if not folders:
            return None
        if self.partition_by:
            rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*folders).select(self.schema.names)
        else:
            rows = self.spark.read.parquet(*folders)
        return latest_copies(rows.select(*columns) if columns else rows, self.key, self.order)

    def merge(self, updates: DataFrame, batch: str, note: Callable[[int, int], None] | None = None) -> DataFrame:
        """Take in ``updates`` (same columns as the table) as ``batch`` and return the table.

        ``note`` is called once the rows are written and before they are published, with
        the number of keys that are new to the table and of those that get a newer row.
        """
        log = self._log()  # read once, as nobody else writes meanwhile
        rows = latest_copies(updates, self.key, self.order)
        if note is None:
            self._write(rows, batch, log)
        else:
            changes = Observation()
            compared = self._compared(rows, self._read(log, [self.key, self.order]), changes)
            self._write(compared, batch, log, lambda: note(changes.get["new"], changes.get["updated"]))
        if len(self._folders(log)) > self.compact_after:
            self._write(self._read(log), None, log)
        return self._read(log)

    def _compared(self, rows: DataFrame, known: DataFrame | None, changes: Observation) -> DataFrame:
        """``rows`` as they are; writing them counts in ``changes`` how they differ from the ``known`` keys and times."""
        if known is None:
            return rows.observe(changes, F.count(F.lit(1)).alias("new"), F.lit(0).alias("updated"))
        both = rows.join(known.withColumnRenamed(self.order, "_stored"), self.key, "left")
        newer = F.count_if(F.col(self.order) > F.col("_stored"))
        return both.observe(changes, F.count_if(F.isnull("_stored")).alias("new"), newer.alias("updated")).select(rows.columns)

    def _write(self, rows: DataFrame, batch: str | None, log: list[Row], written: Callable[[], None] = lambda: None) -> None:
        """Write ``rows`` to a new folder, call ``written``, publish the folder and add its line to ``log``."""
        folder = ("load=" if self.partition_by else "") + uuid.uuid4().hex  # partitions in many folders must be those of one table
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/rows/{folder}")
        written()
        line = Row(number=max((line["number"] for line in log), default=0) + 1, batch=batch, folder=folder)
        self.spark.createDataFrame([line], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        log.append(line)
