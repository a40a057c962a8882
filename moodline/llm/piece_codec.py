"""Encodes texts into SentencePiece ids and back with the ``tokenizers`` library.

The model file is rebuilt as a ``tokenizers`` pipeline: its normaliser, the
marker that stands for a space, the piece scores and the fallback to bytes.
A unigram model keeps its scores; in a BPE model, where a piece's score is its
merge priority, every split of a piece into two pieces becomes a merge of that
priority.  Before a corpus is encoded, ``check_parity`` encodes every piece of
the vocabulary with this pipeline and with the ``sentencepiece`` library and
refuses a model on which they differ.

Null and empty texts have no ids and decode to the empty string.  Rows are
independent: repeated rows and keys give repeated results, and an empty table
gives an empty result.  An output replaces a kept column of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from moodline.llm.batches import map_texts
from moodline.llm.piece_model import (BPE, BYTE, CONTROL, SPACE, UNKNOWN, PieceModel, read_model,
                                      words_are_separate)
from moodline.llm.word_memo import WordMemo, once_per_worker

WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
KEPT_WORDS = 150_000  # whose ids a worker remembers; most others occur once
AT_ONCE = 4096  # words given to the library together, whose results take much more memory than the ids
SLICE = 1 << 20  # bytes of text whose words are in memory together


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to build a piece from two others, best score first."""
    usable = {p: s for p, s, k in zip(model.pieces, model.scores, model.kinds) if k not in (BYTE, CONTROL, UNKNOWN)}
    found = [
        (-score, piece[:i], piece[i:])
        for piece, score in usable.items()
        for i in range(1, len(piece))
        if piece[:i] in usable and piece[i:] in usable
    ]
    return [(a, b) for _, a, b in sorted(found, key=lambda x: x[0])]


def build_tokenizer(model: PieceModel):
    """The ``tokenizers.Tokenizer`` that gives the ids of a SentencePiece model."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    if model.algorithm == BPE:
        vocab = {p: i for i, p in enumerate(model.pieces)}
        core = models.BPE(vocab, _merges(model), unk_token=model.pieces[model.unknown_id], cache_capacity=0,
                          fuse_unk=not model.byte_fallback, byte_fallback=model.byte_fallback)
    else:
        core = models.Unigram(list(zip(model.pieces, model.scores)), model.unknown_id, model.byte_fallback)
    out = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_space_prefix:
        steps.append(normalizers.Prepend(SPACE))
    if model.escape_spaces:
        steps.append(normalizers.Replace(" ", SPACE))
    out.normalizer = normalizers.Sequence(steps)
    tail = [decoders.Strip(" ", 1, 0)] if model.add_space_prefix else []
    out.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *tail])
    return out


def check_parity(data: bytes) -> None:
    """Raise ``ValueError`` if the rebuilt pipeline and ``sentencepiece`` differ on any piece of the model."""
    import sentencepiece

    model = read_model(data)
    texts = [p.replace(SPACE, " ") for p in model.pieces]
    ours = [e.ids for e in build_tokenizer(model).encode_batch_fast(texts, add_special_tokens=False)]
    theirs = sentencepiece.SentencePieceProcessor(model_proto=data).encode(texts)
    if differ := [t for t, a, b in zip(texts, ours, theirs) if a != b]:
        raise ValueError(f"{len(differ)} pieces are encoded differently, the first is {differ[0]!r}")


class Codec:
    """Encodes and decodes texts of one worker; ids are packed as 32-bit integers."""

    def __init__(self, data: bytes):
        from tokenizers import normalizers

        model = read_model(data)
        self.words = build_tokenizer(model)
        self.normalise = self.words.normalizer.normalize_str
        self.words.normalizer = normalizers.Sequence([])  # words are cut from normalised texts
        self.cut = WORDS.findall if words_are_separate(model) else lambda text: [text]
        self.memo = WordMemo(self._encode, limit=KEPT_WORDS)
        self.prefix = model.add_space_prefix
        self.bytes = [
            bytes([int(p[3:5], 16)]) if k == BYTE else p.replace(SPACE, " ").encode()
            for p, k in zip(model.pieces, model.kinds)
        ]

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), AT_ONCE):
            for found in self.words.encode_batch_fast(words[start:start + AT_ONCE], add_special_tokens=False):
                yield np.array(found.ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.cut(self.normalise(t)) if t else [] for t in texts]
        return [np.frombuffer(b"".join(x), np.int32) for x in self.memo.look_up(words)]

    def decode(self, ids: np.ndarray) -> str:
        joined = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        try:
            text = joined.decode("utf-8")
        except UnicodeDecodeError:  # byte pieces that form no character
            return self.words.decode(ids.tolist(), skip_special_tokens=False)
        return text.removeprefix(" ") if self.prefix else text


def encode_pieces(df: DataFrame, model: bytes, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``token_ids``, ``n_tokens`` and the text that the ids decode to, ``decoded``."""
    check_parity(model)
    shared = df.sparkSession.sparkContext.broadcast(model)
    name = sha256(model).hexdigest()

    def setup():
        codec = once_per_worker(("piece codec", name), lambda: Codec(shared.value))

        def work(texts: list[str]) -> list:
            ids = codec.encode(texts)
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([*ids, np.empty(0, np.int32)])
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                    pa.array(np.diff(ends)), [codec.decode(x) for x in ids]]

        return work

    return map_texts(df, text, keep, [
        T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
        T.StructField("decoded", T.StringType())], setup, chunk_bytes=SLICE)
