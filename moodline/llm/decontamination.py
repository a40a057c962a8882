"""Finds benchmark passages in training texts with suffix arrays.

Every slice of a corpus partition is a shard.  Its words become numbers.  Only
passages whose neighbouring words are neighbours in the benchmark too can
match; their positions are sorted by the words that follow them: a suffix
array.  Every suffix of the benchmark is looked up by binary search, one word
deeper at a time, which gives all places where its window of words occurs.  A
benchmark above the block size is searched block by block, so memory does not
grow with it; hits of earlier blocks are carried along.

Words are runs of digits, letters a to z (A to Z in lower case) and characters
beyond ASCII.  A window is ``window`` words of an item; a shorter item is one
window.  Matches lie within one text.  Null and empty texts have no words and
no hits, and neither do items without words; repeated rows and items give
repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.llm.batches import TEXT, by_size
from moodline.session import cut_lineage, ship_package

#: Every byte that belongs to a word, in lower case; a space for others.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Block:
    """The windows of some benchmark items, as numbered words."""

    def __init__(self, items: Sequence[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        words, first, length, item = [], [], [], []
        for place, (_, text) in enumerate(items):
            found = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            size = min(window, len(found))
            count = len(found) - size + 1 if found else 0
            first += range(len(words), len(words) + count)
            length += [size] * count
            item += [place] * count
            words += found
        self.names = [name for name, _ in items]
        self.window = window
        self.words, self.first, self.length, self.item = (np.array(x, np.int64) for x in (words, first, length, item))
        self.pairs = np.unique(self.neighbours(self.words))
        self.least = np.full(len(self.numbers) + 1, window + 1)  # of the windows that start with a word; the last is for unknown words
        np.minimum.at(self.least, self.words[self.first], self.length)

    def neighbours(self, words: np.ndarray) -> np.ndarray:
        """A number for each word and the next one; unknown words are -1."""
        return (words[:-1].astype(np.int64) + 1) * (len(self.numbers) + 1) + words[1:] + 1


def possible_places(words: np.ndarray, block: Block) -> np.ndarray:
    """Whether each word is in a run of the block's word pairs that is long enough for a window starting there."""
    pairs = block.neighbours(words)
    linked = np.r_[block.pairs, -1][np.searchsorted(block.pairs, pairs)] == pairs
    starts = np.flatnonzero(np.r_[True, ~linked])
    sizes = np.diff(np.r_[starts, len(words)])
    left = np.repeat(starts + sizes, sizes) - np.arange(len(words))
    return np.repeat(np.logical_or.reduceat(left >= block.least[words], starts), sizes)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of known words, sorted by the ``depth`` words from there on; unknown words are -1."""
    rank, size = words.astype(np.int64) + 1, 1
    while size < depth:
        rank = rank * (int(rank.max()) + 1) + np.r_[rank[size:], np.zeros(min(size, len(rank)), np.int64)]
        rank = np.unique(rank, return_inverse=True)[1]
        size *= 2
    known = np.flatnonzero(words >= 0)
    return known[np.argsort(rank[known], kind="stable")]


def _bound(at: np.ndarray, low: np.ndarray, high: np.ndarray, word: np.ndarray, after: bool) -> np.ndarray:
    """First place from ``low`` to ``high`` of sorted ``at[...]`` not below, or above, each word."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = at[np.minimum(middle, len(at) - 1)]
        up = open_ & (value <= word if after else value < word)
        low = np.where(up, middle + 1, low)
        high = np.where(open_ & ~up, middle, high)
    return low


def find_windows(words: np.ndarray, block: Block) -> Iterator[tuple[int, int, np.ndarray]]:
    """Windows of ``block`` that occur in ``words``: item, length and all their places."""
    possible = possible_places(words, block)
    if not possible.any():
        return
    places = np.flatnonzero(possible | np.r_[False, possible[:-1]])  # the word after a run stays, as an unknown one that parts it from the next
    words = np.where(possible, words, -1)[places]
    order = suffix_array(words, block.window)
    padded = np.r_[words, np.full(block.window, -1)]
    query = np.arange(len(block.first))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
    for depth in range(block.window):
        deeper = depth < block.length[query]
        at = padded[order + depth]
        word = block.words[np.minimum(block.first[query] + depth, len(block.words) - 1)]
        from_ = _bound(at, low, np.where(deeper, high, low), word, False)
        to = _bound(at, low, np.where(deeper, high, low), word, True)
        low, high = np.where(deeper, from_, low), np.where(deeper, to, high)
        alive = low < high
        query, low, high = query[alive], low[alive], high[alive]
    for q, a, b in zip(query.tolist(), low.tolist(), high.tolist()):
        yield int(block.item[q]), int(block.length[q]), places[order[a:b]]


def _search(texts: list[str], before: list[list[int]], block: Block) -> tuple[list[int], list[list[int]], list[set]]:
    """Words, hit spans (start, end, start, ...) and items of every text."""
    numbered = []  # text by text, as the words themselves take several times the memory of their numbers
    for text in texts:
        words = words_of(text)
        numbered.append(np.fromiter(chain(map(block.numbers.get, words, repeat(-1)), (-1,)), np.int32, len(words) + 1))
    sizes = np.array([len(x) - 1 for x in numbered])
    starts = np.cumsum(np.r_[0, sizes + 1])  # an unknown word parts two texts
    numbers = np.concatenate(numbered)
    del numbered
    change = np.zeros(len(numbers) + 1, np.int32)
    items: list[set] = [set() for _ in texts]
    for start, spans in zip(starts.tolist(), before):
        for a, b in zip(spans[::2], spans[1::2]):
            change[start + a] += 1
            change[start + b] -= 1
    if len(block.first):
        for item, length, places in find_windows(numbers, block):
            np.add.at(change, places, 1)
            np.add.at(change, places + length, -1)
            for text in np.unique(np.searchsorted(starts, places, side="right") - 1).tolist():
                items[text].add(block.names[item])
    hit = np.r_[False, np.cumsum(change[:-1]) > 0, False]
    edges = np.flatnonzero(hit[1:] != hit[:-1])
    owner = np.searchsorted(starts, edges, side="right") - 1
    spans: list[list[int]] = [[] for _ in texts]
    for i in range(0, len(edges), 2):
        own = int(owner[i])
        spans[own] += [int(edges[i] - starts[own]), int(edges[i + 1] - starts[own])]
    return sizes.tolist(), spans, items


def find_leaks(
    df: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", keep: Sequence[str] = ("doc_id",),
    item_id: str = "item_id", item_text: str = "text", block_bytes: int = 16 << 20,
) -> DataFrame:
    """Columns ``keep`` with what was found of the benchmark in each text.

    ``n_words``; ``n_hit``, the words inside a match; ``longest_match``, the
    longest run of them; ``hit_spans``, where each run starts and ends; and
    ``items``, the sorted ids of the items that occur.
    """
    spark = df.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    added = {"n_words": T.LongType(), "hit_spans": T.ArrayType(T.IntegerType()), "items": T.ArrayType(T.StringType())}
    kept = [c for c in keep if c not in {*added, "n_hit", "longest_match"}]
    found = df.select(*kept, F.col(text).cast("string").alias(TEXT), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<int>").alias("hit_spans"), F.array().cast("array<string>").alias("items"))
    names, schema = found.columns, found.schema

    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == number) if blocks > 1 else items
        shared = spark.sparkContext.broadcast(Block([(r.id or "", r.t) for r in part.collect()], window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in by_size(batch, TEXT, 8 << 20):
                    before = rows.column("hit_spans").to_pylist()
                    n, spans, new = _search(rows.column(TEXT).to_pylist(), before, shared.value)
                    all_items = [sorted({*a, *b}) for a, b in zip(rows.column("items").to_pylist(), new)]
                    yield pa.RecordBatch.from_arrays(
                        [*(rows.column(c) for c in kept), rows.column(TEXT), pa.array(n, pa.int64()),
                         pa.array(spans, pa.list_(pa.int32())), pa.array(all_items, pa.list_(pa.string()))], names)

        found = found.mapInArrow(run, schema)
        if number + 1 < blocks:
            found = cut_lineage(found)
    spans = F.col("hit_spans")
    lengths = F.filter(F.transform(spans, lambda x, i: F.when(i % 2 == 1, x - F.get(spans, i - 1))), lambda x: x.isNotNull())
    return found.select(
        *kept, "n_words", F.aggregate(lengths, F.lit(0).cast("long"), lambda s, x: s + x).alias("n_hit"),
        F.coalesce(F.array_max(lengths), F.lit(0)).cast("long").alias("longest_match"), "hit_spans", "items")
