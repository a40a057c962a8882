"""Uses cross-validation to choose a classifier's weight decay and to find doubtful labels.

Texts are tokenised and turned into features once; every fit reads that table.
Folds are a hash of the key, so they stay the same however rows are stored.
The fits of all folds and values run side by side, as each is a row of small jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.metrics import evaluate_predictions
from moodline.session import cut_lineage

FITS_AT_ONCE = 5


def _folded_features(train: DataFrame, folds: int, min_df: int, key: str, label: str, tokens: str, keep: Sequence[str] = ()) -> tuple[DataFrame, list[int]]:
    """``fold``, label ``y`` and word ``features`` of every row, stored, and the folds that have rows; no features for fewer than two."""
    fold = F.pmod(F.xxhash64(key), F.lit(folds)).cast("int").alias("fold")
    data = train.select(*keep, fold, F.col(label).cast("double").alias("y"), F.col(tokens).alias("tokens"))
    filled = sorted(r["fold"] for r in data.select("fold").distinct().collect())
    if len(filled) < 2:
        return data.drop("tokens"), filled
    counts = CountVectorizer(inputCol="tokens", outputCol="features", minDF=float(min_df), binary=True, vocabSize=(1 << 31) - 1)
    return cut_lineage(counts.fit(data).transform(data).drop("tokens")), filled


def cross_validate(
    train: DataFrame, values: Sequence[float], folds: int = 5, min_df: int = 3, max_iter: int = 30,
    key: str = "review_id", label: str = "label", tokens: str = "tokens",
) -> dict[float, float | None]:
    """The mean macro-F1 over all folds that have rows, for each weight decay of ``values``.

    A fold is predicted by a model fitted on the others.  The values are null if fewer than two folds have rows.
    """
    features, filled = _folded_features(train, folds, min_df, key, label, tokens)
    if len(filled) < 2:
        return dict.fromkeys(values)

    def score(fit: tuple[float, int]) -> float:
        value, held = fit
        trainer = LogisticRegression(labelCol="y", family="multinomial", regParam=value, maxIter=max_iter)
        model = trainer.fit(features.where(F.col("fold") != held))
        found = model.transform(features.where(F.col("fold") == held)).select(F.col("y").cast("int").alias("y"), F.col("prediction").cast("int"))
        return evaluate_predictions(found, "y", "prediction").first()["f1_macro"]

    fits = [(value, held) for value in values for held in filled]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scores = dict(zip(fits, pool.map(score, fits)))
    return {value: sum(scores[value, held] for held in filled) / len(filled) for value in values}


def label_scores(
    examples: DataFrame, folds: int = 5, weight_decay: float = 0.1, min_df: int = 3, max_iter: int = 30,
    key: str = "review_id", label: str = "label", tokens: str = "tokens", keep: Sequence[str] = ("review_id", "split", "label"),
) -> DataFrame:
    """Columns ``keep`` with ``label_score``, the probability of a row's own label by a model fitted on the other folds.

    A label that the other folds do not have scores 0.  If all rows are in one fold, nothing speaks against
    any label, and all score 0.5.
    """
    features, filled = _folded_features(examples, folds, min_df, key, label, tokens, keep)
    if len(filled) < 2:
        return features.select(*keep, F.lit(0.5).alias("label_score"))

    def score(held: int) -> DataFrame:
        trainer = LogisticRegression(labelCol="y", family="multinomial", regParam=weight_decay, maxIter=max_iter)
        found = trainer.fit(features.where(F.col("fold") != held)).transform(features.where(F.col("fold") == held))
        own = F.get(vector_to_array("probability"), F.col("y").cast("int"))
        return found.select(*keep, F.coalesce(own, F.lit(0.0)).alias("label_score"))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scored = list(pool.map(score, filled))
    return reduce(DataFrame.unionByName, scored)
