"""Exact row numbers over a whole table or very large groups, without one-task windows.

``Window.orderBy`` without a partition, or partitioned by a handful of huge
groups, sends each group to a single task.  ``row_numbers`` instead range-
partitions the rows on (group, order), counts rows per (group, range),
turns the counts into offsets (a table of groups x ranges rows) and numbers
rows inside each range.  Every task holds one range, so work stays balanced
however large a group is.  The range-partitioned rows are checkpointed to
the shared folder first, so counting and numbering see the same ranges even
if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.session import cut_lineage


def row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    out: str = "row_number",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` within its group.

    ``order`` must be unique within a group for the numbering to be
    deterministic.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    g = list(groups)
    ranged = df.repartitionByRange(n, *[F.col(c) for c in g], *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy(*g, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*g, "_range").orderBy(*order_cols))
    numbered = ranged.withColumn("_local", local)
    return (
        numbered.join(offsets, [*g, "_range"], "inner")
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_range", "_local", "_offset")
    )
