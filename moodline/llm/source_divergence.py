"""Compares the word use of the sources of each language, exactly.

Terms are runs of letters and characters beyond ASCII; only A-Z are
lower-cased.  A language keeps the terms found in at least ``min_docs`` of its
documents.  In a group (a source of a language, or the whole language) a term
found ``count`` times has the smoothed share

    p = 1 + floor(10^9 * (count + 5) / (N + 5 * V))

with V kept terms in the language and N occurrences of them in the group.

Two sources differ by the sum of ``abs(p - q)`` over all kept terms.  As p
depends on nothing but the group and the count, terms are not compared one by
one: each group has, for each count, a set of term numbers held as bits of
64-bit words, the terms it lacks being the complement of all its sets.  AND and
a population count of two words give the number of terms with such a pair of
counts, which is multiplied by their difference.  Terms are numbered from the
most frequent on, so terms of a word have similar counts and share sets.

Null texts, languages and sources are empty strings.  A group whose texts hold
no term takes part with counts of zero; without kept terms all sources of a
language differ by 0.  Repeated rows count as documents of their own, and an
empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.batches import by_size
from moodline.operators.ranking import row_numbers
from moodline.session import ship_package, stored

#: Letters as they are, A-Z in lower case, bytes of other characters; all else separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SCALE, SMOOTHING = 1_000_000_000, 5
TERMS_IN_MEMORY = 1_000_000  # of a task, before it sends its counts on
COUNTS = "lang string, source string, term string, count long, docs long"


def count_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per ``lang``, ``source`` and kept term its ``count``, there and ``in_lang``, and a row without term for each group.

    Tasks send sums, which are dealt by term once for all that follows.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, holding = defaultdict(Counter), defaultdict(Counter)

        def sums() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in found.items():
                size = len(counts) + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * size), pa.array([source] * size),
                    pa.array([None, *counts], pa.binary()).cast(pa.string()), pa.array([0, *counts.values()], pa.int64()),
                    pa.array([0, *map(holding[lang, source].__getitem__, counts)], pa.int64())],
                    ["lang", "source", "term", "count", "docs"])
            found.clear()
            holding.clear()

        for batch in batches:
            for part in by_size(batch, "text", 4 << 20):
                for *group, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                    terms = text.translate(TERM_BYTES).split()
                    found[tuple(group)].update(terms)
                    holding[tuple(group)].update(set(terms))
                if sum(map(len, found.values())) > TERMS_IN_MEMORY:
                    yield from sums()
        yield from sums()

    counts = docs.mapInArrow(run, COUNTS).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    summed = counts.withColumn("in_lang", F.sum("count").over(of_term)).withColumn("docs", F.sum("docs").over(of_term))
    return summed.where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs")


def _share(count: str, total: str, terms: str) -> Column:
    """The smoothed share; decimals keep the product exact at any count."""
    return F.expr(f"1 + (cast({count} + {SMOOTHING} as decimal(28, 0)) * {SCALE}) div ({total} + {SMOOTHING} * {terms})")


def _bit_sets(cells: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``bits`` of the terms in each ``word`` that a group has with a share of ``p``, those it lacks included."""
    bit = F.expr("bit_or(shiftleft(1L, cast((id - 1) % 64 as int)))").alias("bits")
    word = F.expr("(id - 1) div 64").alias("word")
    held = cells.groupBy("lang", "source", word, "count").agg(bit)
    every = groups.select("lang", "source").join(terms.groupBy("lang", word).agg(bit), "lang")
    seen = held.groupBy("lang", "source", "word").agg(F.expr("bit_or(bits)").alias("seen"))
    lacking = every.join(seen, ["lang", "source", "word"], "left").select(
        "lang", "source", "word", F.lit(0).cast("long").alias("count"), F.expr("bits & ~coalesce(seen, 0L)").alias("bits"))
    return held.unionByName(lacking.where("bits <> 0")).join(groups, ["lang", "source"]).select(
        "lang", "source", "word", "bits", _share("count", "total", "terms").alias("p"))


def source_divergence(
    df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 30, top: int = 50
) -> DataFrame:
    """How sources of a language differ from each other, and which terms set each of them apart from the language.

    ``part`` is ``pair`` (``item`` is another source, ``value`` the summed
    difference) or ``term`` (``item`` is one of the ``top`` terms of which the
    source has a larger share than the language, ``value`` the difference);
    ``rank`` counts from the largest value, ties by ``item``.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)]
    docs = df.select(filled[0].alias("lang"), filled[1].alias("source"), filled[2].cast("binary").alias("text"))
    counted = stored(count_terms(docs, min_docs), "terms")
    kept = counted.where("term is not null").select("lang", "term", "in_lang").distinct()
    terms = stored(row_numbers(kept, [F.col("in_lang").desc(), "term"], ["lang"], "id"), "kept-terms")
    cells = counted.join(terms.drop("in_lang"), ["lang", "term"])

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(
        counted.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]), "groups")

    bits = stored(_bit_sets(cells, groups.where("terms > 0"), terms), "bit-sets")
    a, b = (bits.select("lang", "word", *[F.col(c).alias(f"{c}_{x}") for c in ("source", "bits", "p")]) for x in "ab")
    joint = a.join(b, ["lang", "word"]).where("source_a < source_b and bits_a & bits_b <> 0")
    summed = joint.groupBy("lang", "source_a", "source_b").agg(
        F.expr("sum(bit_count(bits_a & bits_b) * abs(p_a - p_b))").alias("value"))
    both_ways = summed.select("lang", F.explode(F.expr(
        "array(struct(source_a as source, source_b as item), struct(source_b as source, source_a as item))")).alias("of"), "value")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where(
        "source <> item").join(both_ways.select("lang", "of.*", "value"), ["lang", "source", "item"], "left").na.fill(0, ["value"])

    value = _share("count", "total", "terms") - _share("in_lang", "lang_total", "terms")
    above = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), value.alias("value")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [x.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank.alias("rank"))
             for name, x in (("pair", pairs), ("term", above))]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= top))


#: DuckDB: the result for the table ``documents``, term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
found AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS in_lang FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(in_lang) AS n FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS c FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
  SELECT lang, source, term, coalesce(c, 0) AS c, in_lang, v, n, sum(coalesce(c, 0)) OVER (PARTITION BY lang, source) AS m
  FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang) JOIN langs USING (lang)
  LEFT JOIN counts USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, c, 1 + (1000000000 * (c + 5)::HUGEINT) // (m + 5 * v) AS p,
         1 + (1000000000 * (in_lang + 5)::HUGEINT) // (n + 5 * v) AS q FROM cells),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b
    ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source AS s, y.source AS t, sum(abs(x.p - y.p)) AS value
             FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) d
    ON d.lang = a.lang AND d.s = a.source AND d.t = b.source),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (FROM pairs UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE c > 0 AND p > q))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
