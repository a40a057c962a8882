"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it can reach, for every id of ``links`` (``a``, ``b``).

    In each round every id moves to its smallest neighbour, and from there up
    to three moves further; then the links are redrawn between the ids moved
    to.  Ids that are linked either meet or stay linked, so when no link is
    left between different ids, each one has arrived at the smallest of its
    component.  Only pairs of ids are shuffled.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(ordered, "links")
    found = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not edges.isEmpty():
        step = edges.groupBy("a").agg(F.min("b").alias("p"))
        for _ in range(2):
            onward = step.select(F.col("a").alias("p"), F.col("p").alias("next"))
            step = step.join(onward, "p", "left").select("a", F.coalesce("next", "p").alias("p"))
        step = stored(step, "moves")
        found = stored(found.join(step.withColumnRenamed("a", "component"), "component", "left").select(
            "id", F.coalesce("p", "component").alias("component")), "components")
        moved = edges.join(step, "a").select("p", "b").join(
            step.select(F.col("a").alias("b"), F.col("p").alias("q")), "b", "left").select("p", F.coalesce("q", "b").alias("q"))
        edges = stored(moved.where("p <> q").select(
            F.greatest("p", "q").alias("a"), F.least("p", "q").alias("b")).distinct(), "links")
    return found
