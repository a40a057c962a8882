"""Distributed row numbers, batch assignment and batch-wise padding."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from moodline.operators.ranking import row_numbers
from moodline.operators.training import assign_batches
from moodline.plans import encoding


def test_row_numbers_match_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    out = row_numbers(df, ["k"], groups=["g"], out="rn", ranges=7).collect()
    by_group = collections.defaultdict(list)
    for r in out:
        by_group[r["g"]].append((r["k"], r["rn"]))
    for rows in by_group.values():
        rows.sort()
        assert [rn for _, rn in rows] == list(range(1, len(rows) + 1))


def test_assign_batches_laws(spark):
    keys = spark.range(1, 1001).withColumnRenamed("id", "review_id")
    out = assign_batches(keys, "review_id", batch_size=16, shards=4, epochs=2, seed=42).collect()
    assert len(out) == 2000
    per = collections.defaultdict(collections.Counter)
    for r in out:
        per[(r["epoch"], r["shard"])][r["step"]] += 1
    for counts in per.values():
        steps = sorted(counts)
        assert steps == list(range(len(steps)))
        assert all(counts[s] == 16 for s in steps[:-1]) and 1 <= counts[steps[-1]] <= 16
    first = {(r["review_id"]): (r["shard"], r["step"]) for r in out if r["epoch"] == 1}
    second = {(r["review_id"]): (r["shard"], r["step"]) for r in out if r["epoch"] == 2}
    assert first != second
    again = assign_batches(keys.repartition(5), "review_id", 16, 4, 2, 42).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_pad_longest_batches(spark, sf001):
    out = encoding.pad_longest(spark, sf001).collect()
    ids = sorted(r["review_id"] for r in out)
    batch_of = {r["review_id"]: r["batch"] for r in out}
    assert [batch_of[i] for i in ids] == [i // 32 for i in range(len(ids))]
    widths = collections.defaultdict(set)
    for r in out:
        widths[r["batch"]].add(len(r["input_ids"]))
        assert len(r["attention_mask"]) == len(r["input_ids"])
        n = sum(r["attention_mask"])
        assert all(x == 0 for x in r["input_ids"][n:]) and r["input_ids"][n - 1] == 3
    assert all(len(w) == 1 for w in widths.values())


def test_training_tensors_fixed_length(spark, sf001):
    out = encoding.prepare_training_tensors(spark, sf001)
    rows = out.collect()
    assert out.count() == out.select("review_id").distinct().count()
    for r in rows[:200]:
        assert len(r["input_ids"]) == 256 == len(r["attention_mask"])
        n = sum(r["attention_mask"])
        assert r["input_ids"][0] == 2 and r["input_ids"][n - 1] == 3 and r["labels"] in (0, 1)


def test_length_batches_are_full_reshuffled_and_need_little_padding(spark, sf001):
    rows = encoding.length_grouped_batches(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, encoding.length_grouped_batches(spark, sf001).collect()))
    groups = []
    for epoch in (1, 2):
        batches: dict[int, list] = {}
        for r in (r for r in rows if r.epoch == epoch):
            batches.setdefault(r.batch, []).append(r)
        assert sorted(batches) == list(range(len(batches)))
        assert sorted(map(len, batches.values()))[1:] == [16] * (len(batches) - 1)
        assert all(r.padded_length == max(x.length for x in b) for b in batches.values() for r in b)
        tops = [batches[i][0].padded_length for i in range(len(batches))]
        assert tops != sorted(tops) and tops != sorted(tops, reverse=True)
        groups.append({frozenset(r.review_id for r in b) for b in batches.values()})
        lengths = [r.length for r in sorted(rows, key=lambda r: r.review_id) if r.epoch == epoch]
        plain = sum(max(lengths[i:i + 16]) * len(lengths[i:i + 16]) for i in range(0, len(lengths), 16)) - sum(lengths)
        assert 2 * sum(r.padded_length - r.length for r in rows if r.epoch == epoch) <= plain
    assert groups[0] != groups[1]
