"""Classification metrics as grouped aggregates.

Everything is derived from one small table of confusion counts per group:
``(by..., label, prediction, rows)``.  Building it is a hash aggregate with a
map-side partial phase, so even a group holding most of the rows is reduced
before the shuffle; every later step (per-class counts, F1, accuracy) works
on that table, whose size is groups x classes x classes.

Macro-F1 is the unweighted mean of per-class ``F1 = 2TP / (2TP + FP + FN)``
over classes that occur among labels or predictions; this form never
divides by zero.  Rows without a prediction are not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions import scores
from moodline.session import ship_package

#: Draws made at a time are at most so many numbers.
DRAWN_AT_ONCE = 1 << 22


def _by(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def confusion_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Rows per group, label and prediction; rows without a prediction keep a null prediction."""
    g = _by(by)
    return df.groupBy(*g, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_metrics(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN and F1 per group and class, from confusion counts of counted rows."""
    g = _by(by)
    counted = confusion.where(F.col("prediction").isNotNull() & F.col("label").isNotNull())
    lab, pred, n = F.col("label"), F.col("prediction"), F.col("rows")
    per_class = counted.select(
        *g, lab, pred, n, F.explode(F.array_distinct(F.array(lab, pred))).alias("class_id")
    )
    c = F.col("class_id")
    sums = per_class.groupBy(*g, "class_id").agg(
        F.sum(F.when((lab == c) & (pred == c), n).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when((pred == c) & (lab != c), n).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when((lab == c) & (pred != c), n).otherwise(0)).cast("bigint").alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return sums.withColumn("f1", (2.0 * tp) / (2.0 * tp + fp + fn)).withColumn(
        "class_id", F.col("class_id").cast("int")
    )


def macro_f1(class_table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of per-class F1 per group."""
    return class_table.groupBy(*_by(by)).agg(F.avg("f1").alias("f1_macro"))


def accuracy(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of counted rows whose prediction equals the label, with counted and skipped rows."""
    lab, pred, n = F.col("label"), F.col("prediction"), F.col("rows")
    has = pred.isNotNull() & lab.isNotNull()
    counted = F.sum(F.when(has, n).otherwise(0))
    return confusion.groupBy(*_by(by)).agg(
        F.try_divide(F.sum(F.when(has & (lab == pred), n).otherwise(0)).cast("double"), counted.cast("double")).alias("accuracy"),
        counted.cast("bigint").alias("counted"),
        F.sum(F.when(has, 0).otherwise(n)).cast("bigint").alias("skipped"),
    )


def evaluate_predictions(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Accuracy, macro-F1, counted and skipped rows per group from labels and predicted classes.

    One chain of aggregates and no join: each confusion cell is expanded to
    the classes it touches (or to a "skipped" entry when it has no
    prediction), summed per class, then per group.  Correct rows are the
    sum of per-class TP, counted rows the sum of TP + FN.
    """
    g = _by(by)
    conf = confusion_counts(df, label, prediction, g)
    lab, pred, n = F.col("label"), F.col("prediction"), F.col("rows")
    has = pred.isNotNull() & lab.isNotNull()
    touched = F.when(has, F.array_distinct(F.array(lab, pred))).otherwise(F.array(F.lit(None).cast("int")))
    cells = conf.select(*g, lab, pred, n, has.alias("_has"), F.explode(touched).alias("class_id"))
    c = F.col("class_id")
    per_class = cells.groupBy(*g, "class_id").agg(
        F.sum(F.when(F.col("_has") & (lab == c) & (pred == c), n).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_has") & (pred == c) & (lab != c), n).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("_has") & (lab == c) & (pred != c), n).otherwise(0)).alias("fn"),
        F.sum(F.when(~F.col("_has"), n).otherwise(0)).alias("skip"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    f1 = F.when(c.isNotNull(), (2.0 * tp) / (2.0 * tp + fp + fn))
    counted = F.sum(F.when(c.isNotNull(), tp + fn).otherwise(0))
    return per_class.groupBy(*g).agg(
        F.try_divide(F.sum("tp").cast("double"), counted.cast("double")).alias("accuracy"),
        counted.cast("bigint").alias("counted"),
        F.sum("skip").cast("bigint").alias("skipped"),
        F.avg(f1).alias("f1_macro"),
    )


def evaluate_logits(
    df: DataFrame, logits: str = "logits", label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Logits and true labels to accuracy and macro-F1: argmax first, then the counts."""
    return evaluate_predictions(df.withColumn("_pred", scores.argmax(logits)), label, "_pred", by)


def mean_cross_entropy(
    df: DataFrame, logits: str = "logits", label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Mean of log-sum-exp(z) - z[label] over rows with finite logits, per group."""
    loss: Column = scores.cross_entropy(logits, label)
    kept = df.where(scores.finite(logits)).withColumn("_loss", loss)
    return kept.groupBy(*_by(by)).agg(
        F.avg("_loss").alias("cross_entropy"), F.count(F.lit(1)).alias("counted")
    )


def drawn_macro_f1(labels: np.ndarray, predictions: np.ndarray, rows: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Macro-F1 of ``draws`` random draws, with replacement, of as many rows as the confusion counts hold.

    Drawing rows one by one and counting them gives the same distribution as
    drawing the counts, which takes no longer for more rows.
    """
    classes = np.union1d(labels, predictions)
    is_label, is_prediction = labels[:, None] == classes, predictions[:, None] == classes
    right, touched = (is_label & is_prediction).astype(float), is_label.astype(float) + is_prediction
    rng = np.random.default_rng(seed)
    found = []
    at_once = max(1, DRAWN_AT_ONCE // len(rows))
    for start in range(0, draws, at_once):
        drawn = rng.multinomial(rows.sum(), rows / rows.sum(), size=min(at_once, draws - start))
        parts = drawn @ touched
        f1 = np.divide(2.0 * (drawn @ right), parts, out=np.zeros_like(parts), where=parts > 0)
        found.append(f1.sum(axis=1) / (parts > 0).sum(axis=1))
    return np.concatenate(found)


def macro_f1_intervals(
    confusion: DataFrame, by: Sequence[str] = (), confidence: float = 0.95, draws: int = 20_000, seed: int = 42
) -> DataFrame:
    """``counted`` rows, ``f1_macro`` and its ``lower`` and ``upper`` bootstrap bounds per group of confusion counts.

    Only the counts of a group, at most one for each pair of classes, are
    brought together.  Groups without a prediction have no row.  The same
    counts always give the same bounds.
    """
    ship_package(confusion.sparkSession)
    tail = (1 - confidence) / 2

    @F.pandas_udf("lower double, upper double")
    def bounds(labels: pd.Series, predictions: pd.Series, rows: pd.Series) -> pd.DataFrame:
        found = [np.quantile(drawn_macro_f1(*map(np.asarray, cells), draws, seed), [tail, 1 - tail]) for cells in zip(labels, predictions, rows)]
        return pd.DataFrame(found, columns=["lower", "upper"], dtype=float)

    g = _by(by)
    counted = confusion.where("prediction is not null and label is not null")
    cells = counted.groupBy(*g).agg(
        F.sum("rows").cast("bigint").alias("counted"), F.sort_array(F.collect_list(F.struct("label", "prediction", "rows"))).alias("cells"))
    found = cells.withColumn("bounds", bounds("cells.label", "cells.prediction", "cells.rows"))
    return macro_f1(class_metrics(counted, g), g).join(found, g).select(*g, "counted", "f1_macro", "bounds.lower", "bounds.upper")
