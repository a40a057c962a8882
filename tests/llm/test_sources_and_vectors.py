"""Source comparison, vector search and vector compression against brute force. All texts and vectors are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from moodline.llm import jobs
from moodline.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from moodline.llm.vector_codes import compress_vectors, move_parts, distances
from moodline.llm.vector_search import largest_products

DOCS = "doc_id long, text string, lang string, source string, term string, count int"
VECTORS = "vec_id long, embedding array<float>, label int, key string, pivot int"


def save(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(path))
    return str(path.parent)


def documents() -> list[tuple]:
    draw = random.Random(3)
    words = ["The", "the", "été", "ÉTÉ", "x1y", "don't", "漢字", "one", "two", "three", *(f"w{chr(97 + i)}" for i in range(26)), *map(chr, range(913, 1013))]
    often = [1 + 400 // (i + 2) for i in range(len(words))]
    rows = [(i, " ".join(draw.choices(words, often, k=draw.randint(0, 60))), draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", None]))
            for i in range(1800)]
    rows += [(1800, None, "en", "silent"), (1801, "", "xx", "only"), (1802, "12 34", "xx", "other"), (1803, "the " * 5000, "en", "a"), rows[3], rows[3]]
    return [(*row, "clash", 1) for row in rows]


def test_source_divergence_equals_its_sql_and_a_plain_count(spark, tmp_path):
    rows = documents()
    folder = save(spark, rows, DOCS, tmp_path / "documents.parquet")
    found = sorted(map(tuple, jobs.compare_sources(spark, folder).collect()))
    con = duckdb.connect()
    con.register("documents", pa.table({c: [r[i] for r in rows] for i, c in enumerate(("doc_id", "text", "lang", "source"))}))
    assert found == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())

    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
            for _, text, lang, source, *_ in rows]
    held = Counter(t for lang, _, terms in docs if lang == "en" for t in set(terms))
    kept = [t for t in held if held[t] >= 30]
    assert 64 < len(kept) < len(held)

    def shares(source):
        counts = Counter(t for lang, s, terms in docs if lang == "en" and s == source for t in terms)
        total = sum(counts[t] for t in kept) + 5 * len(kept)
        return [1 + 10**9 * (counts[t] + 5) // total for t in kept]

    value = {(r[1], r[3]): r[4] for r in found if r[:1] == ("en",) and r[2] == "pair"}
    for a, b in (("a", "b"), ("silent", ""), ("é", "silent")):
        assert value[a, b] == value[b, a] == sum(abs(p - q) for p, q in zip(shares(a), shares(b)))
    assert [r for r in found if r[0] == "xx"] == [("xx", "only", "pair", "other", 0, 1), ("xx", "other", "pair", "only", 0, 1)]


def vectors() -> list[tuple]:
    draw = np.random.default_rng(5)
    clumps = draw.normal(size=(6, 8))
    rows = [(i * 7, (clumps[i % 6] * 0.2 + draw.normal(size=8) * 0.05 * (i % 3)).tolist(), i % 4 or None) for i in range(2600)]
    rows += [(50_000 + i, [0.5] * 8, 9) for i in range(1500)]  # one vector many times over
    odd = [None, [None] + [0.1] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 8, [-0.3] * 8]
    return [(*row, "clash", 0) for row in rows + [(100_000 + 50 * i, v, 1) for i, v in enumerate(odd)]]


def usable(rows, scale):
    good = sorted((r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()), key=lambda r: r[0])
    return good, np.floor(scale * np.array([r[1] for r in good], np.float32).astype(float)).astype(np.int64)


def test_search_finds_the_best_of_all_rows(spark, tmp_path):
    rows = vectors()
    found = sorted(map(tuple, jobs.search_vectors(spark, save(spark, rows, VECTORS, tmp_path / "embeddings.parquet")).collect()))
    good, whole = usable(rows, 256)
    expected = []
    for i, (key, *_) in enumerate(good):
        if key % 50 == 0:
            scores = whole @ whole[i]
            order = [j for j in np.argsort(-scores, kind="stable") if j != i][:5]
            expected += [(key, rank, good[j][0], int(scores[j])) for rank, j in enumerate(order, 1)]
    assert found == expected


def test_search_returns_all_rows_of_a_small_table(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 2.0]), (2, [0.5, 2.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    found = largest_products(rows, rows.vec_id == 1, scale=2).collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 4), (1, 2, 2, 2), (1, 3, 2, 2)]


def test_codes_equal_plain_k_means(spark, tmp_path):
    rows = vectors()
    found = sorted(map(tuple, jobs.encode_vectors(spark, save(spark, rows, VECTORS, tmp_path / "embeddings.parquet")).collect()))
    good, whole = usable(rows, 1024)
    codes, books, error = [], [], 0
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for step in range(5):
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            code = apart.argmin(axis=1)
            for entry in set(code.tolist()) if step < 4 else ():
                book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        books += map(str, book.ravel())
        error = error + apart.min(axis=1)
    of_label = Counter()
    for (_, _, label, *_), e in zip(good, error):
        of_label[label] += int(e)
    digest = sha256(",".join(books).encode()).hexdigest()
    assert found == [(key, "".join(f"{code[i]:02x}" for code in codes), int(error[i]), of_label[label], digest)
                     for i, (key, _, label, *_) in enumerate(good)]


@pytest.mark.parametrize("spread", [0.01, 1, 40])
def test_balls_give_the_nearest_entry_and_the_first_of_equals(spread):
    draw = np.random.default_rng(8)
    book = draw.integers(-50, 50, (256, 3)).astype(float)
    book[40:60] = book[:20]
    parts = np.floor(book[draw.integers(0, 256, 3000)] + draw.normal(size=(3000, 3)) * spread)
    code, near = move_parts(parts, draw.integers(0, 256, 3000), book, distances(book, book))
    every = distances(parts, book)
    assert np.array_equal(code, every.argmin(axis=1)) and np.array_equal(near, every.min(axis=1))


def test_empty_tables_give_no_rows(spark):
    docs, rows = spark.createDataFrame([], DOCS), spark.createDataFrame([], VECTORS)
    assert source_divergence(docs).collect() == []
    assert largest_products(rows, rows.vec_id % 50 == 0).collect() == []
    assert compress_vectors(rows)[0].collect() == []
