"""Counts the tokens of texts under a SentencePiece BPE model without producing ids.

A text is cut into words.  Words not met before are merged together, as ragged
NumPy arrays: in every round each word applies its best-ranked pair of
neighbouring symbols, all words at once, until none has a pair left.  What
remains is counted; a character that the vocabulary lacks counts as its UTF-8
bytes.

A pair that occurs several times in a word is merged from left to right, up to
the first place where the merge makes a pair of better rank, which then goes
first.  So the order of merges, and hence the count, is that of the reference
library, also in long runs of one character.

Null and empty texts have 0 bytes and 0 tokens.  Rows are independent, so
repeated rows and keys give repeated results.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from moodline.llm.batches import map_texts
from moodline.llm.piece_codec import WORDS
from moodline.llm.piece_model import BPE, NORMAL, SPACE, USER_DEFINED, UNUSED, read_model, words_are_separate
from moodline.llm.word_memo import WordMemo, once_per_worker

NONE = np.iinfo(np.int32).max  # the rank of a pair that forms no piece


class MergeTable:
    """Ranks and results of merges, and which characters are symbols."""

    def __init__(self, data: bytes):
        model = read_model(data)
        if (model.algorithm != BPE or not model.byte_fallback or model.charsmap or model.squeeze_spaces
                or not words_are_separate(model) or {USER_DEFINED, UNUSED} & set(model.kinds)):
            raise ValueError("counts need a BPE model with byte fallback, identity normalisation and separate words")
        self.prefix = SPACE if model.add_space_prefix else ""
        ids = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds)) if k == NORMAL}
        order = {s: r for r, s in enumerate(sorted({model.scores[i] for i in ids.values()}, reverse=True))}
        merges = sorted(
            (ids[p[:i]] << 32 | ids[p[i:]], order[model.scores[ids[p]]], ids[p])
            for p in ids for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids
        )
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges))
        single = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
        self.chars, self.char_ids = (np.array(x, np.int64) for x in zip(*single))
        self.unknown = len(model.pieces)

    def symbols(self, chars: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.chars, chars), len(self.chars) - 1)
        return np.where(self.chars[at] == chars, self.char_ids[at], self.unknown)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, or NONE, and the symbol that it merges into."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.merged[at]

    def count(self, words: list[str]) -> list[int]:
        """The number of tokens of each word; a word is not empty."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol = self.symbols(chars)
        lacking = symbol == self.unknown
        extra = np.where(lacking, (chars > 0x7F) * 1 + (chars > 0x7FF) + (chars > 0xFFFF), 0)
        total = np.bincount(word, extra, len(words)).astype(np.int64)
        while len(symbol):
            rank, result = self.pairs(symbol, word)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == NONE
            total += np.bincount(word[done], minlength=len(words))
            take = self.leftmost(symbol, word, rank, result, best)
            symbol = np.where(take, result, symbol)
            left = ~done & ~np.r_[False, take[:-1]]
            symbol, word = symbol[left], word[left]
        return total.tolist()

    def pairs(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol the rank and result of its pair with the next one of the same word."""
        rank, result = self.look_up(symbol, np.r_[symbol[1:], 0])
        return np.where(word == np.r_[word[1:], -1], rank, NONE), result

    def leftmost(self, symbol, word, rank, result, best) -> np.ndarray:
        """Which pairs to merge in this round."""
        hit = np.flatnonzero((rank == best) & (rank != NONE))
        if not len(hit):
            return np.zeros(len(symbol), bool)
        # Of pairs that overlap, every second one, counted from the left.
        first = np.r_[True, np.diff(hit) > 1]
        place = np.arange(len(hit))
        hit = hit[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
        made = result[hit]
        beside = np.r_[False, np.diff(hit) == 2]
        before = np.where(beside, np.r_[0, made[:-1]], symbol[hit - 1])
        after = np.minimum(hit + 2, len(symbol) - 1)
        left = np.where((hit > 0) & (word[hit - 1] == word[hit]), self.look_up(before, made)[0], NONE)
        right = np.where((hit + 2 < len(symbol)) & (word[after] == word[hit]), self.look_up(made, symbol[after])[0], NONE)
        better = np.minimum(left, right) <= best[hit]
        seen = np.cumsum(better) - better
        new = np.r_[True, word[hit][1:] != word[hit][:-1]]
        at_start = np.maximum.accumulate(np.where(new, seen, 0))
        take = np.zeros(len(symbol), bool)
        take[hit[seen == at_start]] = True
        return take


def count_tokens(
    df: DataFrame, model: bytes, limit: int = 4096, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Columns ``keep`` with ``n_bytes``, ``n_tokens`` and ``over_limit``: more than ``limit`` tokens."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    name = sha256(model).hexdigest()

    def build():
        table = MergeTable(shared.value)
        return table.prefix, WordMemo(table.count)

    def setup():
        prefix, memo = once_per_worker(("token counts", name), build)

        def work(texts: list[str]) -> list:
            words = [WORDS.findall(prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
            counts = np.array([sum(x) for x in memo.look_up(words)], np.int64)
            return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts), pa.array(counts > limit)]

        return work

    return map_texts(df, text, keep, [
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType())], setup)
