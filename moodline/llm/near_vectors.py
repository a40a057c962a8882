"""Finds near-duplicate vectors with NN-descent.

Every distinct vector is a node with a list of its ``size`` nearest neighbours
found so far.  The first lists come from random hyperplanes: nodes on the same
side of all of them are compared in small groups.  Then neighbours of
neighbours are compared, round by round, until a round finds hardly any new
link.  An audit takes nodes until they have enough links, compares them with all
others and measures how many of these links were found; below the recall asked
for, new hyperplanes and another round follow.

A list that holds links only may be too short.  Nodes with such lists are
searched again for links that leave their component, until no more components
merge.  Then the members of each of these components are compared block by
block; only their counts of links leave the tasks.

Cosines are computed in double precision, and pairs below the threshold are
never linked.  Vectors that are null, empty, zero, or hold null or non-finite
components, link with nothing and are components of their own; vectors link
only with those of their length.  Equal vectors are one node and link with each
other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.components import connected_components
from moodline.session import ship_package, stored

GROUP = 128  # nodes compared with each other at a time
AUDIT = 300  # nodes that an audit compares with all others at first
AUDIT_MOST = 8192  # and at a time
AUDIT_LINKS = 200  # links that an audit has to see, unless it asks all nodes


def _unit(vectors: pa.Array, rows: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _each_group(groups: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work(members, unit vectors)`` to every row of ``groups``, whose ``members`` are structs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                members = batch.column("members").slice(row, 1).flatten()
                found.append(work(members, _unit(members.field("vector"), len(members))))
            if found:
                names = list(found[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[n] for f in found])) for n in names], names)

    return groups.select("members").mapInArrow(run, schema)


def _nearest(groups: DataFrame, size: int) -> DataFrame:
    """For every member of a group its ``size`` nearest there with another ``own``: ``a``, ``b``, ``cosine``."""

    def work(members: pa.Array, unit: np.ndarray) -> dict:
        node, own = members.field("node").to_numpy(), members.field("own").to_numpy()
        cosine = unit @ unit.T
        cosine[own[:, None] == own[None, :]] = -2
        k = min(size, len(node) - 1)
        best = np.argpartition(-cosine, max(k - 1, 0), axis=1)[:, :k]
        return {"a": np.repeat(node, k), "b": node[best].ravel(), "cosine": np.take_along_axis(cosine, best, 1).ravel()}

    return _each_group(groups.where(F.size("members") > 1), work, "a long, b long, cosine double").where("cosine > -2")


def _grouped(rows: DataFrame, *by: str) -> DataFrame:
    """Groups of about ``GROUP`` rows with equal ``by``; larger ones are dealt out by a hash."""
    sizes = rows.groupBy(*by).agg(F.ceil(F.count("*") / GROUP).alias("deal"))
    dealt = rows.join(sizes, list(by)).withColumn("deal", F.pmod(F.xxhash64("node", *by), F.col("deal")))
    return dealt.groupBy(*by, "deal").agg(F.collect_list(F.struct("node", "own", "vector")).alias("members"))


def _by_hyperplanes(nodes: DataFrame, count: int, trees: int, seed: int) -> DataFrame:
    """Groups of nodes on the same side of random hyperplanes, for each of ``trees`` sets of planes."""
    bits = min(60, max(1, int(np.ceil(np.log2(max(count, 2) / (GROUP / 2))))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                unit = _unit(part.column("vector"), part.num_rows)
                planes = np.random.default_rng([seed, length]).standard_normal((length, trees * bits))
                sides = (unit @ planes > 0).reshape(part.num_rows, trees, bits) @ (1 << np.arange(bits, dtype=np.int64))
                for tree in range(trees):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("node"), pa.array(np.full(len(unit), tree << 32 | length)), pa.array(sides[:, tree])],
                        ["node", "tree", "side"])

    sides = nodes.select("node", "vector").mapInArrow(run, "node long, tree long, side long")
    return _grouped(sides.join(nodes.select("node", "own", "vector"), "node"), "tree", "side")


def _shorten(neighbours: DataFrame, size: int) -> DataFrame:
    """The ``size`` best entries of every list."""
    entry = F.struct((-F.col("cosine")).alias("far"), "b")
    best = neighbours.groupBy("a").agg(F.slice(F.array_sort(F.collect_set(entry)), 1, size).alias("best"))
    return best.select("a", F.explode("best").alias("e")).select("a", "e.b", (-F.col("e.far")).alias("cosine"))


def _meet_neighbours(nodes: DataFrame, lists: DataFrame, size: int) -> DataFrame:
    """The lists after all that stand in one list, or have one node in theirs, were compared."""
    around = lists.select(F.col("a").alias("centre"), F.col("b").alias("node"))
    around = around.union(lists.select("b", "a")).union(nodes.select("node", "node")).distinct()
    groups = _grouped(around.join(nodes.select("node", "own", "vector"), "node"), "centre")
    return stored(_shorten(lists.union(_nearest(groups, size)), size), "neighbours")


def _pairs(lists: DataFrame, threshold: float) -> DataFrame:
    """The links in ``lists``, once each."""
    return lists.where(F.col("cosine") >= threshold).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _merge_components(crowded: DataFrame, links: DataFrame, threshold: float, size: int, trees: int, seed: int) -> DataFrame:
    """``links`` and more that join components of ``crowded`` nodes, whose lists had no room for them."""
    while True:
        own = connected_components(links).select(F.col("id").alias("node"), F.col("component").alias("own"))
        placed = stored(crowded.select("node", "vector").join(own, "node"), "crowded")
        if placed.select("own").distinct().limit(2).count() < 2:
            return links
        lists = stored(_shorten(_nearest(_by_hyperplanes(placed, placed.count(), trees, seed), size), size), "neighbours")
        more = stored(_pairs(_meet_neighbours(placed, lists, size), threshold), "links")
        if more.isEmpty():
            return links
        links = stored(links.union(more), "links")
        seed += 1


def _true_links(nodes: DataFrame, asked: pa.Table, threshold: float) -> DataFrame:
    """All links ``a``, ``b`` of the nodes ``asked``."""
    ids, vectors = asked["node"].to_numpy(), asked["vector"].combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    groups = {n: (ids[sizes == n], _unit(vectors.filter(pa.array(sizes == n)), int((sizes == n).sum()))) for n in np.unique(sizes).tolist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
                for length in set(np.unique(lengths).tolist()) & set(groups):
                    part, (own, unit) = batch.filter(pa.array(lengths == length)), groups[length]
                    row, column = np.nonzero(_unit(part.column("vector"), part.num_rows) @ unit.T >= threshold)
                    yield pa.RecordBatch.from_arrays([pa.array(own[column]), pa.array(part.column("node").to_numpy()[row])], ["a", "b"])

    return nodes.select("node", "vector").mapInArrow(run, "a long, b long").where("a <> b")


def _audit(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """The share of links found, of all those that some nodes have; 1 without any only if all nodes were asked."""
    # A link counts as found if it lies in a list, or leads to the same neighbour as another one does.
    components = stored(connected_components(links), "components")
    at = lambda side: components.select(F.col("id").alias(side), F.col("component").alias(f"{side}_in"))
    place, places, count = F.pmod(F.xxhash64("node"), F.lit(1 << 30)), 1 << 30, max(nodes.count(), 1)
    start, block, n, found = 0, AUDIT, 0, 0
    while start < places and n < AUDIT_LINKS:
        end = start + block * places // count + 1
        asked = nodes.where((place >= start) & (place < end)).select("node", "vector").toArrow()
        if asked.num_rows:
            held = _true_links(nodes, asked, threshold).join(at("a"), "a", "left").join(at("b"), "b", "left")
            more = held.agg(F.count("*"), F.count(F.when(F.col("a_in") == F.col("b_in"), 1))).first()
            n, found = n + more[0], found + more[1]
        start, block = end, min(2 * block, AUDIT_MOST)
    return found / n if n else 1.0


def near_vectors(
    df: DataFrame, threshold: float = 0.9, size: int = 8, trees: int = 12, recall: float = 0.95,
    key: str = "vec_id", vector: str = "embedding", seed: int = 11,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` (the smallest key that links lead to) and ``kept`` of every row."""
    ship_package(df.sparkSession)
    source = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = source.select("id", F.when(usable, F.xxhash64("vector")).alias("node"), "vector")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn("own", F.col("node")), "vectors")
    count = nodes.count()

    lists = stored(_shorten(_nearest(_by_hyperplanes(nodes, count, trees, seed), size), size), "neighbours")
    is_link = F.col("cosine") >= threshold
    while True:
        known = lists.where(is_link).count()
        while True:
            lists = _meet_neighbours(nodes, lists, size)
            before, known = known, lists.where(is_link).count()
            if known <= before * 1.01:
                break
        full = lists.where(is_link).groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") >= size).select(F.col("a").alias("node"))
        links = _merge_components(nodes.join(full, "node"), stored(_pairs(lists, threshold), "links"), threshold, size, trees, seed)
        if _audit(nodes, links, threshold) >= recall:
            break
        seed += 1
        lists = stored(_shorten(lists.union(_nearest(_by_hyperplanes(nodes, count, trees, seed), size)), size), "neighbours")

    placed = stored(nodes.join(connected_components(links).withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "components")
    both = links.union(links.select("b", "a"))
    listed = both.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("n"))
    crowded = placed.join(full, "node").select("component").distinct()
    counted = _count_links(placed.join(crowded, "component"), threshold)
    totals = counted.withColumn("exact", F.lit(1)).unionByName(listed.select(F.col("a").alias("node"), "n", F.lit(0).alias("exact")))
    n_links = totals.groupBy("node").agg(F.max_by("n", "exact").alias("n"))

    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    result = placed.join(names, "component").join(n_links, "node", "left").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.select("id", "node").join(result, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``n``, the vectors linked with it in its component, other than its copies."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / (4 * GROUP)).alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asks = dealt.withColumn("other", every).select("component", F.col("own").alias("i"), F.col("other").alias("j"), "node", "copies", "vector", F.lit(True).alias("asks"))
    answers = dealt.withColumn("other", every).select("component", F.col("other").alias("i"), F.col("own").alias("j"), "node", "copies", "vector", F.lit(False).alias("asks"))
    groups = asks.union(answers).groupBy("component", "i", "j").agg(
        F.collect_list(F.struct("node", "vector", "copies", "asks")).alias("members"))

    def work(found: pa.Array, unit: np.ndarray) -> dict:
        node, copies = found.field("node").to_numpy(), found.field("copies").to_numpy()
        asking = found.field("asks").to_numpy(zero_copy_only=False)
        linked = (unit[asking] @ unit[~asking].T >= threshold) & (node[asking][:, None] != node[~asking][None, :])
        return {"node": node[asking], "n": linked @ copies[~asking]}

    return _each_group(groups, work, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
