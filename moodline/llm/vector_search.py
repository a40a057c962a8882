"""Finds the rows of a table with the largest inner products, exactly and without scoring every pair.

Vectors are sorted by the nearest of a few pivots and cut into blocks of
neighbouring rows.  A block keeps its vectors (a forward index) and the largest
value of every term, a term being a component in one direction, up or down.
The sum of these maxima, each times the query's own value, is a bound for all
scores in the block.  A query meets blocks from the largest bound on, until the
bound falls below its k-th best score.

Queries are searched in sets of ``QUERIES``, each broadcast to all tasks: a
stated number of vectors, whatever the table's size.  They start with the k-th
score that they reach within their own block, so tasks skip most blocks of
unlike vectors from the outset.

Vectors that are null, or have a component that is null or not finite, take no
part, nor do rows without a key.  Of equal scores the smaller key wins.  Rows
with a query's own key are not among its matches; a repeated query is answered
once for each row, and a repeated row can match more than once.  An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.vectors import as_lists, matrix, scaled, whole, width
from moodline.operators.ranking import row_numbers
from moodline.session import run_dir, ship_package, stored

PIVOTS = 256
BLOCK = 1024  # vectors
QUERIES = 4096
NONE = -(1 << 62)  # below all scores


class Best:
    """The ``k`` best matches of each query so far, and the score and key that new ones have to reach."""

    def __init__(self, score: np.ndarray, key: np.ndarray, k: int):
        self.limit, self.last = score.copy(), key.copy()
        self.scores, self.keys = np.full((len(score), k), NONE), np.zeros((len(score), k), np.int64)

    def may_grow(self, queries: np.ndarray, bound: np.ndarray, least: int) -> np.ndarray:
        """Whether scores of at most ``bound``, with keys from ``least`` on, could still count."""
        return (bound > self.limit[queries]) | ((bound == self.limit[queries]) & (least <= self.last[queries]))

    def add(self, queries: np.ndarray, own: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        """Take in ``scores`` of ``queries`` (rows) with ``keys`` (columns)."""
        limit, last = self.limit[queries, None], self.last[queries, None]
        row, column = np.nonzero(((scores > limit) | ((scores == limit) & (keys <= last))) & (keys != own[:, None]))
        if not len(row):
            return
        k, met = self.scores.shape[1], np.unique(row)
        old = queries[met]
        row = np.r_[row, np.repeat(met, k)]
        score = np.r_[scores[row[:len(column)], column].astype(np.int64), self.scores[old].ravel()]
        key = np.r_[keys[column], self.keys[old].ravel()]
        order = np.lexsort((key, -score, row))
        first = np.searchsorted(row[order], met)
        chosen = order[first[:, None] + np.arange(k)]
        self.scores[old], self.keys[old] = score[chosen], key[chosen]
        full = old[self.scores[old, -1] > NONE]
        self.limit[full], self.last[full] = self.scores[full, -1], self.keys[full, -1]


def search_blocks(queries: np.ndarray, own: np.ndarray, best: Best, blocks: list[tuple[np.ndarray, np.ndarray]],
                  highs: np.ndarray, lows: np.ndarray) -> None:
    """Add to ``best`` what ``blocks`` of ``(keys, vectors)`` hold, each query in the order of its bounds."""
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    live = np.arange(len(queries))
    for step in range(len(blocks)):
        # Later blocks have lower bounds, so a query ends with the first bound below its limit.
        live = live[bounds[live, order[live, step]] >= best.limit[live]]
        block = order[live, step]
        for b in np.unique(block):
            keys, vectors = blocks[b]
            here = live[block == b]
            here = here[best.may_grow(here, bounds[here, b], keys.min())]
            best.add(here, own[here], queries[here] @ vectors.T, keys)


def _in_blocks(rows: DataFrame, columns: int) -> DataFrame:
    """``keys``, ``vectors`` one after the other, and the ``high`` and ``low`` of each component, per block of like vectors."""
    chosen = rows.select("key", "vector").orderBy(F.xxhash64("key"), "vector").limit(PIVOTS).toArrow()
    pivots = matrix(chosen["vector"], columns)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = (matrix(batch.column("vector"), columns) @ pivots.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot.astype(np.int32))], ["key", "asked", "vector", "pivot"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = matrix(part.column("vector"), columns).astype(np.int32)
                keys, asked = (part.column(c).to_numpy(zero_copy_only=False) for c in ("key", "asked"))
                yield pa.RecordBatch.from_arrays(
                    [as_lists(x.reshape(1, -1)) for x in (keys, asked, vectors, vectors.max(axis=0), vectors.min(axis=0))],
                    ["keys", "asked", "vectors", "high", "low"])

    near = rows.mapInArrow(nearest, "key long, asked boolean, vector array<int>, pivot int")
    ranged = near.repartitionByRange("pivot", "key").sortWithinPartitions("pivot", "key").drop("pivot")
    return ranged.mapInArrow(cut, "keys array<long>, asked array<boolean>, vectors array<int>, high array<int>, low array<int>")


def _blocks(batch: pa.RecordBatch, columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
    keys, vectors = batch.column("keys"), batch.column("vectors")
    return [(keys[i].values.to_numpy(), vectors[i].values.to_numpy().astype(float).reshape(-1, columns)) for i in range(len(keys))]


def _first_limits(blocks: DataFrame, columns: int, k: int) -> DataFrame:
    """The queries with the score and key of their k-th match in their own block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (keys, vectors) in enumerate(_blocks(batch, columns)):
                asked = np.flatnonzero(batch.column("asked")[i].values.to_numpy(zero_copy_only=False))
                best = Best(np.full(len(asked), NONE), np.zeros(len(asked), np.int64), k)
                best.add(np.arange(len(asked)), keys[asked], vectors[asked] @ vectors.T, keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[asked]), as_lists(vectors[asked].astype(np.int32)), pa.array(best.limit), pa.array(best.last)],
                    ["query", "vector", "score", "last"])

    return blocks.select("keys", "asked", "vectors").mapInArrow(run, "query long, vector array<int>, score long, last long")


def largest_products(
    df: DataFrame, asked: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query``, ``rank``, ``key`` and ``score`` of the ``k`` best other rows for every row that ``asked`` holds for.

    The score is the inner product of vectors whose components ``x`` are ``floor(scale * x)``.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.where(F.col(key).isNotNull() & whole(vector)).select(
        F.col(key).cast("long").alias("key"), F.coalesce(asked, F.lit(False)).alias("asked"), scaled(vector, scale).alias("vector"))
    columns = width(rows, "vector")
    blocks = stored(_in_blocks(rows, columns), "blocks")
    queries = stored(row_numbers(_first_limits(blocks, columns, k), ["query", "vector"], out="number"), "queries")
    path = run_dir(spark, "matches")
    schema = "number long, query long, key long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/set=-1")
    for start in range(0, queries.count(), QUERIES):
        some = queries.where(F.col("number").between(start + 1, start + QUERIES)).toArrow()
        number, own, score, last = (some[c].to_numpy() for c in ("number", "query", "score", "last"))
        sent = spark.sparkContext.broadcast((number, own, score, last, matrix(some["vector"], columns)))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            number, own, score, last, vectors = sent.value
            best = Best(score, last, k)
            for batch in batches:
                highs, lows = (matrix(batch.column(c), columns) for c in ("high", "low"))
                search_blocks(vectors, own, best, _blocks(batch, columns), highs, lows)
            row, place = np.nonzero(best.scores > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (number[row], own[row], best.keys[row, place], best.scores[row, place])],
                ["number", "query", "key", "score"])

        blocks.select("keys", "vectors", "high", "low").mapInArrow(run, schema).write.parquet(f"{path}/set={start}")
        sent.unpersist()
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "key"))
    found = spark.read.schema(schema).parquet(path).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.select("query", "rank", "key", "score")
