"""Compresses vectors to one byte per part, with codebooks learnt by ball k-means.

Vectors are cut into ``parts`` pieces of equal length.  Each piece position has
a codebook of ``entries`` vectors and a part is stored as the number of its
nearest entry.  The result is that of plain k-means with squared Euclidean
distances, to the last bit, but few distances are computed:

* The parts that a batch holds of an entry form a ball, whose radius is the
  distance of its farthest part.  Only entries whose distance from the centre
  is at most twice the radius, its neighbours, can be nearer to any of them.
* A part whose distance from the centre is below half that of the nearest
  neighbour lies in the stable core and stays.
* For the other parts the same rule sets the neighbours that come into question
  by the ring they lie in; rings end where the number of neighbours doubles.

In the first round all parts start in the ball of entry 0.  Every round is
stored, so a lost executor costs no more than its share of one round.  Only
codebooks, whose size does not depend on the table, pass through the driver.

Vectors that are null, or have a component that is null or not finite, are left
out.  Shorter vectors, and lengths that ``parts`` does not divide, are filled up
with zeros.  Of rows with equal keys, the smaller vector comes first when the
codebooks are started.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.vectors import as_lists, matrix, scaled, whole, width
from moodline.session import ship_package, stored

LABELS_TO_BROADCAST = 1_000_000
FIRST_RING = 8  # neighbours


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` from all of ``y``; whole numbers stay exact."""
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)


def move_parts(parts: np.ndarray, code: np.ndarray, book: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row, and its squared distance.

    ``code`` has the entry in whose ball a row lies so far, ``between`` the
    squared distances between entries.  Of equally near entries the first wins.
    """
    code = code.copy()
    near = ((parts - book[code]) ** 2).sum(axis=1)
    by_ball = np.argsort(code, kind="stable")
    balls, starts = np.unique(code[by_ball], return_index=True)
    for ball, members in zip(balls, np.split(by_ball, starts[1:])):
        neighbours = np.argsort(between[ball], kind="stable")
        neighbours = neighbours[neighbours != ball]
        # An entry is no farther than the centre only if it is within twice that distance of it.
        asked = np.searchsorted(between[ball, neighbours], 4 * near[members], side="right")
        inner, outer = 0, FIRST_RING
        while inner < asked.max():
            ring = members[(asked > inner) & (asked <= outer)]
            if len(ring):
                candidates = np.sort(np.r_[ball, neighbours[:outer]])
                found = distances(parts[ring], book[candidates])
                code[ring], near[ring] = candidates[found.argmin(axis=1)], found.min(axis=1)
            inner, outer = outer, 2 * outer
    return code, near


def assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with each part moved to the nearest entry of its codebook, and ``error``, the summed squared distance."""
    between = [distances(book, book) for book in books]
    count, _, size = books.shape
    names = ["key", "label", "vector", "code", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), count * size)
            code = matrix(batch.column("code"), count).astype(np.int32)
            error = np.zeros(len(vectors))
            for i, book in enumerate(books):
                code[:, i], near = move_parts(vectors[:, i * size:(i + 1) * size], code[:, i], book, between[i])
                error += near
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:3]), as_lists(code), pa.array(error.astype(np.int64))], names)

    return rows.select(names[:4]).mapInArrow(run, rows.select(names[:4]).schema.add("error", "long"))


def centres(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry at the mean of its parts, rounded down; entries without parts stay."""
    count, entries, size = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count * entries, size + 1), np.int64)  # the last column counts
        for batch in batches:
            vectors = matrix(batch.column("vector"), count * size).astype(np.int64)
            entry = matrix(batch.column("code"), count).astype(np.int64) + np.arange(count) * entries
            parts = np.c_[vectors.reshape(-1, size), np.ones(entry.size, np.int64)]
            order = np.argsort(entry.ravel(), kind="stable")
            used, starts = np.unique(entry.ravel()[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(parts[order], starts)
        used = np.flatnonzero(sums[:, -1])
        place = np.repeat(used, size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(np.tile(np.arange(size + 1), len(used))), pa.array(sums[used].ravel())],
            ["entry", "position", "sum"])

    sums = rows.select("vector", "code").mapInArrow(run, "entry long, position long, sum long")
    found = sums.groupBy("entry", "position").agg(F.sum("sum").alias("sum")).toArrow()
    total = np.zeros((count * entries, size + 1), np.int64)
    total[found["entry"].to_numpy(), found["position"].to_numpy()] = found["sum"].to_numpy()
    moved = books.reshape(-1, size).copy()
    used = total[:, -1] > 0
    moved[used] = total[used, :-1] // total[used, -1:]
    return moved.reshape(books.shape)


def compress_vectors(
    df: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``label``, ``code`` (an entry number per part) and ``error`` of every vector, and the codebooks.

    Components ``x`` are ``floor(scale * x)``.  Codebooks start as the parts of
    the ``entries`` smallest keys and hold [part, entry, component].
    """
    ship_package(df.sparkSession)
    start = F.array_repeat(F.lit(0), parts).alias("code")
    rows = df.where(whole(vector)).select(
        F.col(key).alias("key"), F.col(label).alias("label"), scaled(vector, scale).alias("vector"), start)
    size = max(1, -(-width(rows, "vector") // parts))
    first = matrix(rows.select("key", "vector").orderBy("key", "vector").limit(entries).toArrow()["vector"], parts * size)
    books = np.ascontiguousarray(first.reshape(len(first), parts, size).transpose(1, 0, 2))
    for _ in range(rounds):
        rows = stored(assign(rows, books), "assigned")
        books = centres(rows, books)
    return stored(assign(rows, books).drop("vector"), "codes"), books.astype(np.int64)


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed error of all rows with an equal label; null labels count as equal."""
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    small = sums.limit(LABELS_TO_BROADCAST + 1).count() <= LABELS_TO_BROADCAST
    return codes.join(F.broadcast(sums) if small else sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
