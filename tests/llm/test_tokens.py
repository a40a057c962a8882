"""Token ids, counts and files against the tokenizer libraries. All texts are made up."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from moodline.llm import piece_codec, token_blocks, token_counts
from moodline.llm.word_memo import WordMemo

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
ODD = [None, "", " ", "  a", "\0a b\0", "<s>a</s><unk>", "<|endoftext|> x", "It's !!'s l'eau", "é é 漢字 \U0001f600", "=" * 3000,
       " " * 500, "a▁ b　c", "ΑΣ Σ", "\x1c a\x1fb", "<0x0A>", "word " * 5000,
       "a\U00013b96b", "Don't_x\x1c9!\x7f?"]


def texts() -> list:
    draw = random.Random(1)
    return ODD + ["".join(draw.choices("abest in=-aé\n0'T", k=draw.randint(1, 300))) for _ in range(200)]


def frame(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        return f.read()


def test_pieces_and_counts_equal_the_sentencepiece_library(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [library.encode(t or "") for t in texts()]
    coded = piece_codec.encode_pieces(frame(spark, texts()), model).orderBy("doc_id").collect()
    assert [r.token_ids for r in coded] == ids
    assert [r.decoded for r in coded] == [library.decode(x) for x in ids]
    counted = token_counts.count_tokens(frame(spark, texts()), model).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in counted] == [(len((t or "").encode()), len(x), len(x) > 4096) for t, x in zip(texts(), ids)]


def test_files_give_back_the_ids_in_key_order(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(f"{FOLDER}/word_bpe_49k.json", "rb") as f:
        data = f.read()
    library, at, expected = Tokenizer.from_buffer(data), 0, []
    for key, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((key, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    token_blocks.write_tokens(frame(spark, texts()).repartition(5), data, str(tmp_path / "ids"), 1)
    found = token_blocks.read_token_index(spark, str(tmp_path / "ids"))
    assert sorted(map(tuple, found.collect())) == expected


def test_encoder_gives_the_library_distinct_words_in_few_texts(monkeypatch):
    with open(f"{FOLDER}/word_bpe_49k.json", "rb") as f:
        encoder = token_blocks.Encoder(f.read())
    draw = random.Random(3)
    signs = [*"abstHKRdlveΣσİß''19_-!   \n\t\x1c\x85\xa0\u3000\u2000\u0331\u0301\u0378٣Ⅷ½漢가", "<|endoftext|>", "<|ENDOFTEXT|>", "H\u0331", "\u212a"]
    made_up = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(2000)]
    expected = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in made_up]
    ids, ends = encoder.encode(pa.array(made_up), 7)
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == expected
    assert [x.tolist() for x in encoder.encode(pa.array([None, "", " \n"], pa.string()), 7)] == [[7, 7, 7], [1, 2, 3]]

    given, whole = [], encoder.whole
    monkeypatch.setattr(encoder, "whole", lambda texts: given.extend(texts) or whole(texts))
    words = [f"{a}{b}z" for a in "abcdefghij" for b in "klmnopqrst"]
    ids, ends = encoder.encode(pa.array([None, " ".join(words * 3), "", "Akz, akz!"]), 7)
    assert len(given) <= 3 and sum(map(len, given)) <= len(" ".join(words)) + 4
    assert ids.tolist() == [i for t in ("", " ".join(words * 3), "", "Akz, akz!")
                            for i in [*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 7]]


def test_blocks_round_trip():
    draw = np.random.default_rng(2)
    for size in (0, 1, 4095, 4096, 4097, 20000):
        for high in (1, 2, 300, 2**32 - 1):
            ids = np.where(draw.random(size) < 0.05, draw.integers(0, 2**32, size), draw.integers(0, high, size)).astype(np.uint32)
            payload, starts = token_blocks.pack(ids)
            assert np.array_equal(token_blocks.unpack(payload, starts, 0, size), ids)
            assert np.array_equal(token_blocks.unpack(payload, starts, size // 3, size // 2), ids[size // 3:size // 2])


def test_full_memo_keeps_the_words_in_use():
    asked = []

    def encode(words):
        asked.extend(words)
        return [w.upper() for w in words]

    memo = WordMemo(encode, limit=3)
    assert [list(x) for x in memo.look_up([["a", "b"], ["c"]])] == [["A", "B"], ["C"]]
    assert [list(x) for x in memo.look_up([["a", "d", "a"]])] == [["A", "D", "A"]]
    assert sorted(asked) == ["a", "b", "c", "d"] and sorted(memo.known) == ["a", "d"]


NEW_WORDS = """
import re, sys
from moodline.llm.piece_codec import Codec

def highest():
    return int(re.search(r"VmHWM:\\s+(\\d+)", open("/proc/self/status").read())[1]) / 1024

codec = Codec(open(sys.argv[1], "rb").read())
before = highest()
for start in range(0, 400_000, 100_000):  # made-up words, none of which comes twice
    codec.encode([" ".join(f"w{i * 7919:x}q" for i in range(start, start + 100_000))])
print(highest() - before)
"""


@pytest.mark.skipif(not os.path.exists("/proc/self/status"), reason="the system does not tell a process's memory")
def test_codec_takes_little_memory_for_words_that_come_once():
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    run = subprocess.run([sys.executable, "-c", NEW_WORDS, model], capture_output=True, text=True, check=True,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert float(run.stdout) < 120
