"""Word tokens for linear models and sub-word pieces for neural models."""

from __future__ import annotations

import duckdb
import pytest

from moodline.functions.tokens import counted_tokens, word_tokens
from moodline.functions.wordpiece import WordPiece, words
from moodline.operators import encode as enc


def test_word_token_examples(spark):
    rows = [("CAFÉ bad!",), ("<br />",), ("10/10",), ("",), ("  \t",), (None,), ("a　b c",), ("東京タワー great",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in df.select(word_tokens("text")).collect()]
    assert got[0] == ["café", "bad", "!"]
    assert got[1] == ["<", "br", "/", ">"]
    assert got[2] == ["10", "/", "10"]
    assert got[3] == [] and got[4] == [] and got[5] is None
    assert got[6] == ["a", "b", "c"]
    assert got[7] == ["東京タワー", "great"]


def test_counted_tokens_keep_first_254(spark):
    df = spark.createDataFrame([(" ".join(f"w{i}" for i in range(300)),)], "text string")
    toks = df.select(counted_tokens("text")).first()[0]
    assert len(toks) == 254 and toks[-1] == "w253"


VOCAB = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "this", "product", "is", "amaz", "##ing", "!", "bad", "cafe"]


@pytest.fixture(scope="module")
def tiny_tokenizer(spark):
    table = spark.createDataFrame(list(enumerate(VOCAB)), "token_id int, token string")
    return enc.Tokenizer.from_table(table)


def test_wordpiece_fixture_cases(spark, tiny_tokenizer):
    rows = [("This product is amazing!",), ("",), ("CAFÉ bad",), ("amazed",), (" ".join(["bad"] * 9),), (None,)]
    df = spark.createDataFrame(rows, "text string")
    enc8 = enc.pad_fixed(enc.encode_corpus(df, tiny_tokenizer, "text", 8).where("text is not null"), tiny_tokenizer, 8)
    got = [(list(r["input_ids"]), list(r["attention_mask"])) for r in enc8.collect()]
    assert got == [
        ([2, 4, 5, 6, 7, 8, 9, 3], [1] * 8),
        ([2, 3, 0, 0, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0, 0, 0]),
        ([2, 11, 10, 3, 0, 0, 0, 0], [1, 1, 1, 1, 0, 0, 0, 0]),
        ([2, 1, 3, 0, 0, 0, 0, 0], [1, 1, 1, 0, 0, 0, 0, 0]),
        ([2, 10, 10, 10, 10, 10, 10, 3], [1] * 8),
    ]
    nulls = enc.encode_corpus(df.where("text is null"), tiny_tokenizer, "text", 8).first()
    assert nulls["input_ids"] is None and nulls["length"] is None


def test_words_split_punctuation_cjk_and_controls():
    assert words("Héllo,​wörld\x00 東京!") == ["hello", ",", "world", "東", "京", "!"]
    wp = WordPiece({"[UNK]": 1, "a": 2})
    assert wp.encode("a" * 101) == [1]


def test_wordpiece_matches_tokenizer_library(sf001):
    tokenizers = pytest.importorskip("tokenizers")
    from tokenizers.models import WordPiece as LibWordPiece
    from tokenizers.normalizers import BertNormalizer
    from tokenizers.pre_tokenizers import BertPreTokenizer

    vocab = {t: i for i, t in duckdb.sql(f"select token_id, token from '{sf001}/vocab.parquet'").fetchall()}
    lib = tokenizers.Tokenizer(LibWordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=100))
    lib.normalizer = BertNormalizer(clean_text=True, handle_chinese_chars=True, strip_accents=True, lowercase=True)
    lib.pre_tokenizer = BertPreTokenizer()
    ours = WordPiece(vocab)
    texts = [t for (t,) in duckdb.sql(f"select text from '{sf001}/reviews.parquet' where text is not null").fetchall()]
    for t in texts:
        assert ours.encode(t) == lib.encode(t, add_special_tokens=False).ids
