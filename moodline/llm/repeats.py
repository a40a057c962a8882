"""Removes passages that stand earlier in a corpus, with a logarithmic family of suffix arrays.

A byte goes if a string of ``WINDOW`` bytes around it also starts earlier: in a
document with a smaller key, or further ahead in the same one.  So only the
first ``WINDOW`` bytes of a suffix matter, and the arrays sort suffixes by a
64-bit hash of them: equal passages meet, whatever the order of the rest.

1. The starts in a text are cut into runs by the smallest hash of 32 bytes in
   the window, which depends on the window alone.  A run that is repeated as a
   whole goes as a whole.  A run whose smallest hash occurs with other
   surroundings only is open; all others occur once, and stay.
2. Open runs are cut out of the texts and dealt out by their smallest hash,
   which equal suffixes share.  Every task sorts the suffixes that start in its
   runs batch by batch and keeps a family of arrays.  A new batch is
   merge-scanned against all of them, of two equal suffixes the earlier one
   stays, and arrays of equal size are merged, so there are few of them.

Where more than ``FREQUENT`` open runs have one smallest hash, their suffixes
are dealt out by their own hashes instead.  A batch then sends one entry for
equal suffixes, however many it has, which keeps passages that very many
documents share from meeting in one task.  Null and
empty texts have no bytes.  Rows without a key come first; rows that share a
key are ordered by a checksum of their text, and rows that are equal in both
are one document and get one result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import TEXT, by_size
from moodline.session import ship_package, stored

WINDOW, PART = 100, 32
BATCH_BYTES = 48 << 20
BASE = 0x9E3779B97F4A7C15
NO_KEY = np.iinfo(np.int64).min
FREQUENT = 10_000
STAYS, GOES, OPEN, OFTEN = 0, 1, 2, 3
#: A run of starts: its smallest hash, a hash of all its bytes, document, first start, number of starts, what is known,
#: and for how many runs of its batch that may be open it stands.
RUN = np.dtype([("low", "<u8"), ("all", "<u8"), ("key", "<i8"), ("crc", "<u4"), ("start", "<u4"), ("size", "u1"), ("fate", "u1"),
                ("count", "<u4")])
SUFFIX = np.dtype([("hash", "<u8"), ("key", "<i8"), ("crc", "<u4"), ("start", "<u4"), ("fate", "u1")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice the length from those of ``size`` bytes."""
    return h[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + h[size:]


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start of a window, its hash and the smallest hash of ``PART`` bytes in it."""
    h, size, part = data.astype(np.uint64) + np.uint64(1), 1, None
    while size < 64:
        h, size = _joined(h, size), size * 2
        if size == PART:
            part = _mix(h)
    whole = _mix(h[:64 - WINDOW] * np.uint64(BASE) + _mix(h[WINDOW - 64:]))
    span = WINDOW - PART + 1
    for step in (1, 2, 4, 8, 16, 32):
        part = np.minimum(part[:-step], part[step:])
    return whole, np.minimum(part[:64 - span], part[span - 64:])


def _runs(texts: Sequence[bytes], keys: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """The runs of all texts, none of which spans two texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return np.empty(0, RUN)
    whole, low = window_hashes(data)
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(np.r_[0, sizes[:-1]])
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(low)]
    inside = np.arange(len(low)) - first[owner]
    valid = inside + WINDOW <= sizes[owner]
    new = np.r_[True, (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])]
    # Runs of one repeated hash can be long; pieces of 100 starts are covered by their first and last window.
    since = np.arange(len(low)) - np.maximum.accumulate(np.where(new, np.arange(len(low)), 0))
    begin = np.flatnonzero((new | (since % WINDOW == 0)) & valid)
    last = np.flatnonzero(np.r_[(new | (since % WINDOW == 0))[1:] | ~valid[1:], True] & valid)
    out = np.zeros(len(begin), RUN)
    out["low"], out["start"], out["size"] = low[begin], inside[begin], last - begin + 1
    out["all"] = _mix(whole[begin] * np.uint64(BASE) + _mix(whole[last] + out["size"]))
    out["key"], out["crc"] = keys[owner[begin]], crcs[owner[begin]]
    # Text of a short period repeats itself within a run.
    run = np.cumsum(np.isin(np.arange(len(low)), begin, assume_unique=True)) - 1
    tagged = (whole + _mix(run.astype(np.uint64) + np.uint64(1)))[valid]
    order = np.sort(tagged)
    if len(twice := order[1:][order[1:] == order[:-1]]):
        out["fate"][np.unique(run[valid][np.isin(tagged, twice)])] = OPEN
    return out


def _ordered(rows: np.ndarray, *by: str) -> np.ndarray:
    """Rows sorted by ``by`` and then by their place in the corpus, each place once."""
    rows = rows[np.lexsort([rows[c] for c in ("start", "crc", "key", *by[::-1])])]
    return rows[~(_repeats(rows, "start") & _repeats(rows, "crc") & _repeats(rows, "key"))]


def _repeats(rows: np.ndarray, by: str) -> np.ndarray:
    """Which of sorted rows have the same ``by`` as the one before."""
    return np.r_[False, rows[by][1:] == rows[by][:-1]][:len(rows)]


def judge_runs(runs: np.ndarray) -> np.ndarray:
    """Find runs that go or are open, among runs that hold all with the same smallest hash."""
    known, runs = runs[runs["fate"] == GOES], _ordered(runs[runs["fate"] != GOES], "low", "all")
    again = _repeats(runs, "low") & _repeats(runs, "all")
    runs["fate"][again] = GOES
    edge = np.flatnonzero(np.r_[True, ~_repeats(runs, "low")[1:]]) if len(runs) else np.empty(0, np.int64)
    if len(edge):
        kinds = np.add.reduceat(~again, edge)
        shared = np.repeat(kinds > 1, np.diff(np.r_[edge, len(runs)]))
        runs["fate"][shared & (runs["fate"] == STAYS)] = OPEN
    return np.concatenate([known, runs])


def _send_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Settle what a batch can tell by itself; of runs with one smallest hash, two at most are left undecided."""
    runs = judge_runs(runs)
    runs = _ordered(runs, "low")
    undecided = runs["fate"] == OPEN
    seen = np.cumsum(undecided)
    start = np.maximum.accumulate(np.where(_repeats(runs, "low"), 0, np.r_[0, seen[:-1]]))
    # The first two stand for all others in the eyes of other batches; being open already, they stay so.
    keep = undecided & (seen - start <= 2)
    runs["count"] = runs["fate"] == STAYS
    if len(runs):
        totals = np.add.reduceat(undecided, np.flatnonzero(~_repeats(runs, "low")), dtype=np.int64)
        runs["count"][undecided & (seen - start == 1)] = totals[totals > 0]
    return runs[(runs["fate"] != OPEN) | keep], runs[undecided & ~keep]


class SuffixFamily:
    """Sorted arrays of distinct suffixes, each at least twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Take in a sorted batch of distinct suffixes and return those, old or new, that have an earlier equal."""
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["hash"], batch["hash"]), len(level) - 1)
            equal = level["hash"][at] == batch["hash"]
            old, new = level[at[equal]], batch[equal]
            earlier = (new["key"] < old["key"]) | (new["key"] == old["key"]) & (
                (new["crc"] < old["crc"]) | (new["crc"] == old["crc"]) & (new["start"] < old["start"]))
            same = (new["key"] == old["key"]) & (new["crc"] == old["crc"]) & (new["start"] == old["start"])
            yield np.where(earlier, old, new)[~same]
            level[at[equal]] = np.where(earlier, new, old)
            batch = batch[~equal]
        if len(batch):
            self.levels.append(batch)
        while len(self.levels) > 1 and 2 * len(self.levels[-1]) > len(self.levels[-2]):
            both = np.concatenate([self.levels.pop(-2), self.levels.pop()])
            self.levels.append(both[np.argsort(both["hash"], kind="stable")])


def _pack(rows: np.ndarray) -> bytes:
    """All first bytes of the rows, then all second ones and so on: in the order of the corpus, most compress well."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes()


def _unpack(packed: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _deal(rows: np.ndarray, by: str, tasks: int) -> pa.RecordBatch:
    """One packed row for every task that gets some of ``rows``."""
    task = ((_mix(rows[by].astype(np.uint64)) >> np.uint64(24)) % np.uint64(tasks)).astype(np.min_scalar_type(tasks))
    order = np.argsort(task, kind="stable")
    names, starts = np.unique(task[order], return_index=True)
    packed = [_pack(part) for part in np.split(rows[order], starts[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(packed, pa.binary())], ["task", "packed"])


def _spans(rows: np.ndarray, sizes: np.ndarray | int = 1) -> pa.RecordBatch:
    low = rows["low"].view(np.int64) if "low" in rows.dtype.names else np.zeros(len(rows), np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["key"]), pa.array(rows["crc"].astype(np.int64)), pa.array(rows["start"].astype(np.int64)),
         pa.array(rows["start"].astype(np.int64) + sizes), pa.array(rows["fate"].astype(np.int32)),
         pa.array(np.where(rows["fate"] == GOES, 0, low))],
        ["key", "crc", "start", "stop", "fate", "low"])


def _joined_spans(rows: np.ndarray) -> pa.RecordBatch:
    """One span for suffixes that start next to each other."""
    rows = _ordered(rows)
    after = _repeats(rows, "key") & _repeats(rows, "crc") & np.r_[False, np.diff(rows["start"].astype(np.int64)) == 1][:len(rows)]
    first = np.flatnonzero(~after)
    return _spans(rows[first], np.diff(np.r_[first, len(rows)]))


SPANS = "key long, crc long, start long, stop long, fate int, low long"


def _texts(part: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    return ([(t or "").encode() for t in part.column(TEXT).to_pylist()], part.column("key").to_numpy(),
            part.column("crc").to_numpy().astype(np.uint32))


def _find_runs(docs: DataFrame, tasks: int, frequent: int) -> DataFrame:
    """The spans of starts that go or are open, and the smallest hashes of more than ``frequent`` open runs."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in by_size(batch, TEXT, 1 << 20):
                texts, keys, crcs = _texts(part)
                held.append(_runs(texts, keys, crcs))
                size += sum(map(len, texts))
                if size > BATCH_BYTES:
                    yield from send(held)
                    held, size = [], 0
        if held:
            yield from send(held)

    def send(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        undecided, settled = _send_runs(np.concatenate(held))
        yield _deal(_ordered(undecided), "low", tasks)
        yield _deal(_ordered(settled), "all", tasks)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("packed").to_pylist():
                found = judge_runs(np.concatenate([_unpack(one, RUN) for one in packed]))
                lows, which = np.unique(found["low"], return_inverse=True)
                often = np.zeros(len(lows), RUN)
                often["low"], often["fate"] = lows, OFTEN
                yield _spans(often[(np.bincount(which, found["count"], len(lows)) > frequent)
                                   & (np.bincount(which, found["fate"] == OPEN, len(lows)) > 0)])
                found = found[found["fate"] != STAYS]
                yield _spans(found, found["size"].astype(np.int64))

    dealt = docs.mapInArrow(sort, "task long, packed binary")
    return dealt.groupBy("task").agg(F.collect_list("packed").alias("packed")).select("packed").mapInArrow(judge, SPANS)


def _cut_out(docs: DataFrame) -> DataFrame:
    """The bytes of all windows that start in an ``open`` run, with its place and smallest hash."""
    data = F.col(TEXT).cast("binary")
    pieces = F.transform("open", lambda run: F.struct(run.low.alias("low"), run.start.alias("start"), F.substring(
        data, (run.start + 1).cast("int"), (run.stop - run.start + WINDOW - 1).cast("int")).alias("piece")))
    return docs.select("key", "crc", F.explode(pieces).alias("run")).select("key", "crc", "run.*")


def _suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Of the suffixes that start in a batch's pieces, the first of equal ones, sorted, and all others."""
    pieces = np.zeros(batch.num_rows, [("key", "<i8"), ("crc", "<u4"), ("start", "<u4"), ("row", "<i8")])
    for name in ("key", "crc", "start"):
        pieces[name] = batch.column(name).to_numpy()
    pieces["row"] = np.arange(len(pieces))
    pieces, texts = _ordered(pieces), batch.column("piece").to_pylist()
    texts = [texts[row] for row in pieces["row"]]
    if not texts:
        return np.empty(0, SUFFIX), np.empty(0, SUFFIX)
    lengths = np.array([len(t) for t in texts])
    sizes = lengths - WINDOW + 1
    piece = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(piece)) - (np.cumsum(sizes) - sizes)[piece]
    rows = np.zeros(len(piece), SUFFIX)
    rows["hash"] = window_hashes(np.frombuffer(b"".join(texts), np.uint8))[0][(np.cumsum(lengths) - lengths)[piece] + inside]
    rows["key"], rows["crc"], rows["start"] = pieces["key"][piece], pieces["crc"][piece], pieces["start"][piece] + inside
    rows = rows[np.argsort(rows["hash"], kind="stable")]
    again = _repeats(rows, "hash")
    rows["fate"][again] = GOES
    return rows[~again], rows[again]


def _find_suffixes(pieces: DataFrame, tasks: int) -> DataFrame:
    """Spans of the starts whose window starts earlier elsewhere."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixFamily()
        for batch in batches:
            first, others = _suffixes(batch)
            yield _joined_spans(np.concatenate([others, *family.add(first)]))

    return pieces.repartition(tasks, "low").mapInArrow(scan, SPANS)


def _find_frequent_suffixes(pieces: DataFrame, tasks: int) -> DataFrame:
    """The same for pieces of which very many share their smallest hash."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, others = _suffixes(batch)
            yield _deal(_ordered(first), "hash", tasks)
            yield _deal(_ordered(others), "start", tasks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("packed").to_pylist():
                family = SuffixFamily()
                for one in packed:
                    rows = _unpack(one, SUFFIX)
                    new = rows[rows["fate"] == STAYS]
                    yield _joined_spans(np.concatenate(
                        [rows[rows["fate"] == GOES], *family.add(new[np.argsort(new["hash"])])]))

    dealt = pieces.mapInArrow(sort, "task long, packed binary")
    return dealt.groupBy("task").agg(F.collect_list("packed").alias("packed")).select("packed").mapInArrow(scan, SPANS)


def _with(docs: DataFrame, found: DataFrame, how: str, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Join what was found to its documents.

    Few rows are broadcast, so that texts need no shuffle; with more, texts are
    shuffled but not sorted, as sorting would write them to disk once more.
    """
    few = found.limit(broadcast_rows + 1).count() <= broadcast_rows
    return docs.join(F.broadcast(found) if few else found.hint("shuffle_hash"), ["key", "crc"], how)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Every document without what stands earlier in the corpus.

    ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes),
    ``kept_sha256`` of the bytes that stay, and the removed ``spans`` as starts
    and ends in turn.
    """
    spark = df.sparkSession
    ship_package(spark)
    tasks = max(4 * df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.lit(int(NO_KEY))).alias("key"), F.crc32(whole).alias("crc"), whole.alias(TEXT))

    runs = stored(_find_runs(docs, tasks, frequent), "runs")
    open_runs = runs.where(F.col("fate") == OPEN).groupBy("key", "crc").agg(
        F.collect_set(F.struct("start", "stop", "low")).alias("open"))
    pieces = _cut_out(_with(docs, stored(open_runs, "open-runs"), "inner"))
    often = runs.where(F.col("fate") == OFTEN).select("low")
    if often.isEmpty():
        suffixes = _find_suffixes(pieces, tasks)
    else:
        suffixes = _find_suffixes(pieces.join(F.broadcast(often), "low", "left_anti"), tasks).union(
            _find_frequent_suffixes(pieces.join(F.broadcast(often), "low", "left_semi"), tasks))
    gone = runs.where(F.col("fate") == GOES).union(suffixes).drop("fate", "low")
    spans = gone.groupBy("key", "crc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for found in batch.column("found"):
                start, stop = (found.values.field(n).to_numpy() for n in ("start", "stop"))
                stop = np.maximum.accumulate(stop + WINDOW - 1)
                new = np.r_[True, start[1:] > stop[:-1]]
                merged.append(np.c_[start[new], stop[np.r_[new[1:], True]]].ravel().tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("crc"), pa.array(merged, pa.list_(pa.int64()))], ["key", "crc", "spans"])

    spans = stored(spans.mapInArrow(join, "key long, crc long, spans array<long>"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(TEXT).to_pylist(), batch.column("spans").to_pylist()):
                data, found = text.encode(), found or []
                edges = [0, *found, len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(found) // 2, sha256(kept).hexdigest(), found))
            types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    schema = "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>"
    result = _with(docs, spans, "left").select("key", TEXT, "spans").mapInArrow(cut, schema)
    return result.select(F.when(F.col("key") != int(NO_KEY), F.col("key")).alias(key), *result.columns[1:])
