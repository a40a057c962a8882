"""Scores texts for quality with a Bradley-Terry model learnt from preference pairs.

Every text is described by a few statistics of its letters, words and lines.
The labelled texts are dealt into groups, in which all are paired, good with
poor ones; the model gives each text a worth, linear in its statistics, such
that the logistic function of the difference of two worths is the chance that
the first is preferred.  It is fitted by Newton's method on the differences of
the statistics; each step sums over the pairs of all groups.  The threshold
is the quantile of the labelled worths that equals the share of poor labels;
scores are scaled so that this worth scores 0.3.

Null and empty texts have all statistics 0 and are scored like others.  Labels
that are null, or neither 0 nor 1, are left out.  Without labels of both kinds
nothing can be preferred, and every text scores 0.3.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.llm.batches import map_texts
from moodline.session import stored

FEATURES = ("length", "letters", "capitals", "digits", "signs", "word_length", "long_words", "ending_signs",
            "repeated_neighbours", "repeated_words", "top_word", "repeated_lines", "short_lines", "single_signs")
CUT = 0.3
GROUP = 2048  # labelled texts that are paired with each other
KIND = 64  # of either kind that a group gets on average, at least
PAIRS = 32_768  # drawn in a group; every text of it is in some of them
RANKS = 1_000_000  # the threshold's rank among the labelled texts is exact to one part in so many


def describe(text: str) -> list[float]:
    """The statistics named in ``FEATURES``."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    letters = sum(map(str.isalpha, text))
    capitals = sum(map(str.isupper, text))
    digits = sum(map(str.isdigit, text))
    spaces = size - sum(map(len, words))
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        np.log1p(size), letters / size, capitals / max(letters, 1), digits / size,
        (size - letters - digits - spaces) / size, np.log(sum(map(len, words)) / n), sum(len(w) > 15 for w in words) / n,
        sum(not w[-1].isalnum() for w in words) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(counts) / n, max(counts.values()) / n, 1 - len(set(lines)) / len(lines),
        sum(len(x) < 20 for x in lines) / len(lines), sum(len(w) == 1 and not w.isalnum() for w in words) / n,
    ]


def text_features(
    df: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), into: str = "features"
) -> DataFrame:
    """Columns ``keep`` and the array ``into`` with the statistics of every row."""

    def setup():
        def work(texts: list[str]) -> list:
            found = np.array([describe(t) for t in texts], np.float64)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))]

        return work

    return map_texts(df, text, keep, [T.StructField(into, T.ArrayType(T.DoubleType()))], setup)


@dataclass(frozen=True)
class QualityModel:
    """Worth of a text: ``weights`` times its statistics; ``threshold`` parts good from poor."""

    weights: list[float]
    threshold: float

    def worth(self, features: str | Column = "features") -> Column:
        column = F.col(features) if isinstance(features, str) else features
        return sum((column[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, features: str | Column = "features") -> Column:
        """From 0 to 1, and 0.3 at the threshold."""
        return 1 / (1 + (1 - CUT) / CUT * F.exp(F.least(F.lit(self.threshold) - self.worth(features), F.lit(700.0))))


def _dealt(rows: DataFrame, counts: dict[bool, int]) -> DataFrame:
    """Groups of about ``GROUP`` labelled rows each, which hold both kinds.

    Where one kind is rare, each of its rows is dealt to several groups.
    """
    groups = -(-sum(counts.values()) // GROUP)
    copies = {kind: -(-KIND * groups // n) if groups > 1 else 1 for kind, n in counts.items()}
    last = F.when(F.col("good"), copies[True]).otherwise(copies[False])
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), last))).groupBy(
        F.pmod(F.xxhash64("row", "copy"), F.lit(groups)).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("row", "copy", "good", "features"))).alias("members"))


def _sums(dealt: DataFrame, scale: np.ndarray, weights: np.ndarray, seed: int) -> np.ndarray:
    """Number of pairs, slope and curvature of the likelihood at ``weights``, summed over the pairs of all groups."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(weights) * (1 + len(weights)))
        for batch in batches:
            for row, group in enumerate(batch.column("group").to_pylist()):
                members = batch.column("members").slice(row, 1).flatten()
                good = np.array(members.field("good").to_pylist(), bool)
                x = members.field("features").flatten().to_numpy().reshape(len(good), -1)
                if good.all() or not good.any():
                    continue
                draw = np.random.default_rng([seed, group])
                first, second = (draw.permutation(np.resize(np.flatnonzero(kind), max(PAIRS, len(good)))) for kind in (good, ~good))
                differences = (x[first] - x[second]) / scale
                chance = 1 / (1 + np.exp(-differences @ weights))
                bend = (differences * (chance * (1 - chance))[:, None]).T @ differences
                total += np.r_[len(first), differences.T @ (1 - chance), bend.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r.sums for r in dealt.mapInArrow(add, "sums array<double>").collect()], axis=0)


def fit_quality(labelled: DataFrame, label: str = "quality", seed: int = 7) -> QualityModel:
    """Fit on all rows with ``features`` and a ``label`` of 0 or 1."""
    rows = stored(labelled.where(F.col(label).isin(0, 1)).select(
        "features", (F.col(label) == 1).alias("good"), F.xxhash64(*labelled.columns).alias("row")), "labelled")
    n, n_good, *deviations = rows.agg(
        F.count("*"), F.count_if("good"), *(F.stddev_pop(F.col("features")[i]) for i in range(len(FEATURES)))).first()
    if not 0 < n_good < n:
        return QualityModel([0.0] * len(FEATURES), 0.0)
    scale, weights = np.array(deviations) + 1e-9, np.zeros(len(FEATURES))
    dealt = stored(_dealt(rows, {True: n_good, False: n - n_good}), "preferences")
    for _ in range(30):
        pairs, *sums = _sums(dealt, scale, weights, seed)
        slope, bend = np.array(sums[:len(weights)]), np.array(sums[len(weights):]).reshape(len(weights), -1)
        ridge = 1e-3 * pairs
        step = np.linalg.solve(bend + ridge * np.eye(len(weights)), slope - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    model = QualityModel((weights / scale).tolist(), 0.0)
    # The worths on both sides of the share of poor labels; the threshold lies between them.
    poor = n - n_good
    low, high = rows.agg(F.percentile_approx(model.worth(), [(poor - 0.5) / n, (poor + 0.5) / n], RANKS)).first()[0]
    return QualityModel(model.weights, low + (high - low) * (1 - poor / n))
