"""Sub-word pieces for neural models (an uncased WordPiece tokenizer).

Per word the rules are: lower-case; decompose accents and drop the marks;
drop control characters; split on white space; every punctuation character
(Unicode P*, plus ASCII symbols) and every CJK ideograph stands alone.  A
word longer than ``max_word_chars`` is one unknown piece; otherwise the
longest vocabulary entry from the word's start is taken, then the longest
``##`` continuations; if some position cannot be covered, the whole word
is one unknown piece.

This module is the per-row helper behind ``moodline.operators.encode``,
which runs it in Arrow batches on the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import regex

CONTINUATION = "##"
MAX_WORD_CHARS = 100

# CJK ideograph blocks that are split into single characters: Unified
# Ideographs and Extensions A-E, plus the compatibility blocks.
CJK_RANGES = (
    (0x4E00, 0x9FFF),
    (0x3400, 0x4DBF),
    (0x20000, 0x2A6DF),
    (0x2A700, 0x2B73F),
    (0x2B740, 0x2B81F),
    (0x2B820, 0x2CEAF),
    (0xF900, 0xFAFF),
    (0x2F800, 0x2FA1F),
)


_CJK_CLASS = "".join(f"\\U{lo:08X}-\\U{hi:08X}" for lo, hi in CJK_RANGES)
# ASCII symbols that stand alone besides Unicode punctuation: ! through /,
# : through @, [ through `, { through ~.
_ASCII_SYMBOLS = r"\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E"
# NUL, the replacement character, and every control/format/private/unassigned
# character except tab, LF and CR.
_DROPPED = regex.compile(r"[\x00\uFFFD]|[^\P{C}\t\n\r]")
_MARKS = regex.compile(r"\p{Mn}+")
_PIECES = regex.compile(
    rf"[\p{{P}}{_ASCII_SYMBOLS}]|[{_CJK_CLASS}]|[^ \t\n\r\p{{Z}}\p{{P}}{_ASCII_SYMBOLS}{_CJK_CLASS}]+"
)


def words(text: str) -> list[str]:
    """Normalised words and single-character punctuation/CJK pieces, in order.

    Controls are dropped, the text is lower-cased, accents are decomposed
    and their marks removed; white space (tab, LF, CR and Unicode separators)
    separates words.
    """
    cleaned = _DROPPED.sub("", text)
    return _PIECES.findall(_MARKS.sub("", unicodedata.normalize("NFD", cleaned.lower())))


class WordPiece:
    """Greedy longest-match-first sub-word encoder over a ``{piece: id}`` vocabulary."""

    def __init__(self, vocab: dict[str, int], unk: str = "[UNK]", max_word_chars: int = MAX_WORD_CHARS):
        self.vocab = vocab
        self.unk_id = vocab[unk]
        self.max_word_chars = max_word_chars
        self._memo: dict[str, tuple[int, ...]] = {}

    def word_ids(self, word: str) -> tuple[int, ...]:
        hit = self._memo.get(word)
        if hit is not None:
            return hit
        ids = self._encode_word(word)
        if len(self._memo) < 200_000:
            self._memo[word] = ids
        return ids

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if len(word) > self.max_word_chars:
            return (self.unk_id,)
        ids: list[int] = []
        start, n = 0, len(word)
        while start < n:
            end = n
            found = None
            while start < end:
                piece = word[start:end] if start == 0 else CONTINUATION + word[start:end]
                found = self.vocab.get(piece)
                if found is not None:
                    break
                end -= 1
            if found is None:
                return (self.unk_id,)
            ids.append(found)
            start = end
        return tuple(ids)

    def encode(self, text: str, limit: int | None = None) -> list[int]:
        """Piece ids of ``text``; with ``limit``, only the first ``limit`` pieces."""
        ids: list[int] = []
        for w in words(text):
            ids.extend(self.word_ids(w))
            if limit is not None and len(ids) >= limit:
                return ids[:limit]
        return ids


def vocab_from_rows(rows: Iterable[tuple[int, str]]) -> dict[str, int]:
    return {tok: int(tid) for tid, tok in rows}
