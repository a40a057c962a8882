"""Encodes each distinct word once per worker and looks the rest up."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import chain


class WordMemo:
    """Maps words to what ``encode`` returns for them, for encoders that treat words one by one.

    Natural text repeats its words, so most look-ups need no encoding.  Once
    the memo holds ``limit`` words, it keeps only those of the texts at hand,
    which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 1_000_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def look_up(self, texts: Sequence[Sequence[str]]) -> list[Iterable]:
        """For each text, given as its words, the results of its words in order."""
        words = set(chain.from_iterable(texts))
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known = {w: self.known[w] for w in words if w in self.known}
        if new:
            self.known.update(zip(new, self.encode(new)))
        return [map(self.known.__getitem__, text) for text in texts]


_KEPT: dict[Hashable, object] = {}


def once_per_worker(key: Hashable, build: Callable[[], object]):
    """What ``build`` returned for ``key`` in this worker process; tasks that follow reuse it."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]
