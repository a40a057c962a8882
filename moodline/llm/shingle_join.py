"""Joins texts whose sets of word n-grams have a Jaccard similarity above a threshold.

N-grams are hashed, which puts all of them in one global order.  The order is
cut into fragments (vertical partitioning), and a text's set with it:

1. Texts with equal sets are one node.
2. Two linked sets of some size can differ in so many n-grams at most.  With
   more fragments than that, one fragment at least is the same in both, so
   only nodes that share a whole fragment are compared.  Words or passages that
   many texts share do not make their fragments equal.  Where fragments would be
   too small for that, nodes are compared that share a run of neighbours.
3. Pairs whose checksums show too large a difference are left out.  A set has
   about one for every n-gram or two, so few other pairs are left.
4. A pair's overlap is counted in each of a few wider fragments separately and
   summed.

Within a group of nodes that share a fragment not all pairs are joined.  First
all are compared with two pivots, which connects most groups of near copies.
Where a group still falls into several components, blocks of its nodes compare
short signatures: a checksum for each of ``CHECKS`` narrow fragments.  Two sets
differ in at least as many n-grams as checksums, so only pairs that can still
be similar, and are not yet connected, leave a block to be counted.

Null and empty texts, and texts without words, have an empty set and are
linked with nothing.  A text of fewer than ``n`` words has one n-gram, all its
words.  Rows without a key join their component, but do not name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.llm.batches import by_size, map_texts
from moodline.llm.components import connected_components
from moodline.session import stored

UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPARE = 2  # fragments beyond the largest difference, in case some are empty
PARTS = 8  # fragments in which overlaps are counted
BROADCAST_ROWS = 2_000_000
CHECKS = 256
MOST_CHECKS = 4096  # checksums of a large set
BLOCK = 1024  # nodes of a group whose signatures meet in a task


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, n: int = 3) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams."""
    words = text.encode().translate(UPPER_TO_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    if not size:
        return hashes
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mix(total * np.uint64(31) + hashes[i:len(words) - size + 1 + i])
    return np.unique(total)


def _sums(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the mixed hashes from each start to the next."""
    total = np.r_[np.uint64(0), np.cumsum(_mix(order))]
    return total[starts[1:]] - total[starts[:-1]]


def _fragment_keys(order: np.ndarray, count: int) -> np.ndarray:
    """A key for each of ``count`` fragments that is not empty."""
    starts = np.searchsorted(((order >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32), np.arange(count + 1))
    full = np.flatnonzero(np.diff(starts))
    return _mix(_sums(order, starts)[full] + full.astype(np.uint64))


def _run_keys(order: np.ndarray, width: int, percent: int) -> np.ndarray:
    """Keys of the first runs of ``width`` neighbours in the global order.

    An n-gram that only this set has breaks ``width`` of its runs, and one that
    only the partner has breaks one less, so the first run that both have is
    among as many as the largest difference can break, and one.
    """
    size = len(order)
    broken = max(width * size * (100 - percent) // 100, (width - 1) * size * (100 - percent) // percent)
    runs = np.zeros(min(broken + 1, max(size - width + 1, 0)), np.uint64)
    for i in range(width):
        runs = _mix(runs + order[i:len(runs) + i])
    return _mix(runs + np.uint64(width))


_LEVELS = [1]
while _LEVELS[-1] < 1 << 40:
    _LEVELS.append(max(_LEVELS[-1] + 1, _LEVELS[-1] * 3 // 2))


def _level(size: int) -> int:
    return int(np.searchsorted(_LEVELS, size, side="right")) - 1


@lru_cache(maxsize=None)
def _plan(level: int, percent: int) -> tuple[int, int, int]:
    """For pairs whose smaller set has a size of ``level``: the largest difference, and the number of fragments and width of runs.

    Both sets of a pair follow the same plan, whatever their own sizes are.
    There are no fragments if the smallest sets would leave too many empty.
    Large sets afford fragments of fewer n-grams, some more of them as spare.
    """
    least, most = _LEVELS[level], (_LEVELS[level + 1] - 1) * (100 - percent) // percent
    count = most + 1 + SPARE
    differ = np.arange(1, most + 1)
    shared = np.maximum(-(-differ * percent // (100 - percent)), -(-least * percent // 100))
    width = next(w for w in (3, 2, 1) if (shared > (w - 1) * (differ + 1)).all())
    filled = 4
    if least < filled * count and most >= 30:
        filled, count = 2.5, count + most // 12
    return most, count if least >= filled * count else 0, width


def candidate_keys(order: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets share one at least if their similarity is ``percent`` or more."""
    size = len(order)
    smallest = -(-size * percent // 100)  # of a partner
    if size * (100 - percent) < percent:
        return np.empty(0, np.uint64)  # only an equal set is as similar
    keys, widths = [], set()
    for level in range(_level(smallest), _level(size) + 1):
        most, count, width = _plan(level, percent)
        found = _fragment_keys(order, count) if count else order[:0]
        keys.append(_mix(found + np.uint64(level)))
        if most and len(found) <= most:  # each full fragment may hold a difference
            widths.add(width)
    return np.concatenate(keys + [_run_keys(order, width, percent) for width in sorted(widths)])


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)))


def _name(sets: list[np.ndarray]) -> pa.Array:
    """The node of each set: equal sets have the same."""
    return pa.array(np.array([_mix(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64))


def _describe(docs: DataFrame, n: int) -> DataFrame:
    def setup():
        def work(texts: list[str]) -> list:
            sets = [shingles(t, n) for t in texts]
            return [_name(sets), pa.array([len(x) for x in sets], pa.int64())]

        return work

    return map_texts(docs, "text", ["id"], [T.StructField("node", T.LongType()), T.StructField("n_shingles", T.LongType())], setup)


def _keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``node`` and ``key`` for every candidate key of each text."""
    def setup():
        def work(texts: list[str]) -> list:
            sets = [shingles(t, n) for t in texts]
            return [_name(sets), _lists([candidate_keys(x, percent) for x in sets])]

        return work

    found = map_texts(docs, "text", [], [T.StructField("node", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))], setup)
    return found.select("node", F.explode("keys").alias("key"))


def checksums(order: np.ndarray, count: int) -> np.ndarray:
    """A byte for each of ``count`` fragments, a power of two.  Those of neighbours add up to that of both together."""
    starts = np.searchsorted(order >> np.uint64(65 - count.bit_length()), np.arange(count + 1))
    return _sums(order, starts).astype(np.uint8)


def fewest_differences(a: np.ndarray, b: np.ndarray) -> int:
    """In how many n-grams two sets differ at least, by their checksums."""
    count = min(len(a), len(b))
    a, b = (x if len(x) == count else x.reshape(count, -1).sum(axis=1, dtype=np.uint8) for x in (a, b))
    return np.count_nonzero(a != b)


def _most_differences(both: np.ndarray, percent: int) -> np.ndarray:
    """In how many n-grams similar sets differ at most, by the sum of their sizes."""
    # They share at least percent / (100 + percent) of that sum.
    return both - 2 * -(-both * percent // (100 + percent))


def _fragments(docs: DataFrame, n: int) -> DataFrame:
    """``node``, its n-grams in each part of the global order, its signature, and checksums by its size."""
    def setup():
        def work(texts: list[str]) -> list:
            sets = [shingles(t, n) for t in texts]
            cut = [np.split(x, np.searchsorted(x >> np.uint64(61), np.arange(1, PARTS))) for x in sets]
            inner = _lists([part for parts in cut for part in parts])
            return [_name(sets), pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * PARTS, pa.int32()), inner),
                    pa.array([checksums(x, CHECKS).tobytes() for x in sets], pa.binary()),
                    pa.array([checksums(x, min(MOST_CHECKS, 1 << max(len(x).bit_length() - 1, 0))).tobytes() for x in sets],
                             pa.binary())]

        return work

    return map_texts(docs, "text", [], [
        T.StructField("node", T.LongType()), T.StructField("parts", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("signature", T.BinaryType()), T.StructField("checksums", T.BinaryType())], setup)


def _may_be_linked(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a group's nodes in different components whose signatures allow the similarity.

    ``members`` has ``key``, ``size`` of the group, ``node``, ``component``, ``n_shingles`` and ``signature``.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    groups = dealt.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("node", "component", "n_shingles", "signature")).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = batch.column("members").slice(row, 1).flatten()
                node, component, size = (found.field(c).to_numpy() for c in ("node", "component", "n_shingles"))
                signature = np.frombuffer(b"".join(found.field("signature").to_pylist()), np.uint8).reshape(len(node), CHECKS)
                for i in range(len(node) - 1):
                    most = _most_differences(size[i] + size[i + 1:], percent)
                    rest = np.flatnonzero((component[i + 1:] != component[i]) & (
                        np.minimum(size[i], size[i + 1:]) * 100 >= np.maximum(size[i], size[i + 1:]) * percent))
                    differ = np.count_nonzero(signature[i + 1 + rest] != signature[i], axis=1)
                    near = node[i + 1 + rest[differ <= most[rest]]]
                    if len(near):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(near, node[i])), pa.array(np.maximum(near, node[i]))], ["a", "b"])

    return groups.select("members").mapInArrow(compare, "a long, b long").distinct()


def semi_join(left: DataFrame, ids: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``left`` whose ``on`` is in ``ids`` (``left_anti``: is not), which is broadcast if it is small."""
    small = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    right = ids.select(F.col(on).alias("_on"))
    return left.join(F.broadcast(right) if small else right, F.col(on).eqNullSafe(F.col("_on")), how)


def _checked(pairs: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (``a``, ``b``), those whose sizes ``n_a``, ``n_b`` and checksums allow the similarity."""
    a, b = (sizes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    near = pairs.join(a, "a").join(b, "b").where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    x, y = (sets.select(F.col("node").alias(of), F.col("checksums").alias(name)) for of, name in (("a", "x"), ("b", "y")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "x", 1 << 20):
                x, y = ([np.frombuffer(c, np.uint8) for c in part.column(name).to_pylist()] for name in "xy")
                most = _most_differences(part.column("n_a").to_numpy() + part.column("n_b").to_numpy(), percent)
                differ = np.fromiter(map(fewest_differences, x, y), np.int64, len(x))
                yield part.select(["a", "b", "n_a", "n_b"]).filter(pa.array(differ <= most))

    return near.join(x, "a").join(y, "b").select("a", "b", "n_a", "n_b", "x", "y").mapInArrow(
        check, "a long, b long, n_a long, n_b long")


def _linked(pairs: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs`` (``a``, ``b``), those with the similarity asked for."""
    # Stored, so that Spark sees how few pairs are left and sends them to the sets instead of the sets to them.
    near = stored(_checked(pairs, sizes, sets, percent), "near")
    fragments = sets.select("node", F.posexplode("parts").alias("part", "grams"))
    fragments = semi_join(fragments, near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    first = near.join(fragments.select(F.col("node").alias("a"), "part", F.col("grams").alias("x")), "a")
    both = first.join(fragments.select(F.col("node").alias("b"), "part", F.col("grams").alias("y")), ["b", "part"])
    overlap = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("x", "y")).alias("shared"))
    summed = overlap.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return summed.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent).select("a", "b")


def _unconnected(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) that do not lie in one component of ``found``."""
    a, b = (found.select(F.col("id").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    return pairs.join(a, "a", "left").join(b, "b", "left").where("not coalesce(of_a = of_b, false)").select("a", "b")


def similar_texts(
    df: DataFrame, n: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to, of every row."""
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = stored(_describe(docs, n), "shingles")
    filled = rows.where("n_shingles > 0")
    nodes = stored(filled.groupBy("node", "n_shingles").agg(F.min("id").alias("first")), "nodes")

    # Keys are dealt once; counting a group and finding its members read the same shuffle.
    dealt = _keys(semi_join(docs, nodes.select(F.col("first").alias("id")).distinct(), "id"), n, percent).repartition("key")
    groups = dealt.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"), F.count("*").alias("size"))
    shared = stored(dealt.join(groups.where("pivot <> last"), "key"), "candidates")
    compared = shared.select("node").distinct()
    originals = semi_join(nodes, compared, "node").select(F.col("first").alias("id")).distinct()
    sets = stored(semi_join(_fragments(semi_join(docs, originals, "id"), n), compared, "node"), "sets")
    if not sets.groupBy("node").count().where("count > 1").isEmpty():  # rows that repeat a key
        sets = stored(sets.dropDuplicates(["node"]), "sets")

    # The second pivot meets only nodes that the first has not connected with it.
    links = nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    found = nodes.select(F.col("node").alias("id"), F.col("node").alias("component")).limit(0)
    for pivot in ("pivot", "last"):
        met = shared.select(F.least("node", pivot).alias("a"), F.greatest("node", pivot).alias("b")).where("a <> b").distinct()
        pairs = stored(_unconnected(met, found), "pairs")
        links = stored(links.union(_linked(pairs, nodes, sets, percent)), "links")
        found = connected_components(links)

    # In groups of up to three nodes, the pivots have met all others.
    inside = shared.where("size > 3").select("key", "size", "node").join(
        found.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    parted = inside.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
    signed = sets.select("node", "signature").join(nodes.select("node", "n_shingles"), "node")
    more = _may_be_linked(inside.join(parted.select("key"), "key").join(signed, "node"), percent)
    more_links = stored(_linked(stored(more, "pairs"), nodes, sets, percent), "links")
    if not more_links.isEmpty():
        found = connected_components(links.union(more_links))

    placed = nodes.join(found.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
