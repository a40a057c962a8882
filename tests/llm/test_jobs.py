"""What the benchmark and quality jobs return, against brute force and held-out labels."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

from moodline.llm import jobs


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_leaks_equal_brute_force(spark, sf0001):
    windows: dict[tuple, set] = {}
    for item in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        found = words(item.text)
        for i in range(max(len(found) - 9, min(len(found), 1))):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(item.item_id)
    sizes = {len(w) for w in windows}
    expected = []
    for doc in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        found, hit, items = words(doc.text), set(), set()
        for n in sizes:
            for i in range(len(found) - n + 1):
                if known := windows.get(tuple(found[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= known
        digest = sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((doc.doc_id, len(found), len(hit), len(items), digest, bool(hit)))
    rows = jobs.find_benchmark_leaks(spark, sf0001).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, rows)) == sorted(expected) and any(r[5] for r in expected)


def test_quality_scores_tell_held_out_labels_apart(spark, sf001):
    rows = jobs.score_quality(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null").collect()}
    tested = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert sum(tested) >= 0.9 * len(tested) > 0
