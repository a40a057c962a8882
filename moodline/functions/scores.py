"""Logits to probabilities, predicted classes, class names and losses.

All expressions work on an ``array<double>`` of logits, one per class, and
stay in the JVM.  Null logits, or logits holding NaN or an infinite value,
produce null results rather than a misleading class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CLASSES = ("negative", "positive")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(logits: Column | str) -> Column:
    """True when the logits are present and every entry is a finite number."""
    z = _col(logits)
    return z.isNotNull() & F.forall(
        z, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )


def softmax(logits: Column | str) -> Column:
    """exp(z - max z) / sum exp(z - max z); subtracting the maximum avoids overflow."""
    z = _col(logits)
    top = F.array_max(z)
    shifted = F.transform(z, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(finite(z), F.transform(shifted, lambda x: x / total))


def argmax(logits: Column | str) -> Column:
    """0-based index of the largest logit; the lowest index wins a tie."""
    z = _col(logits)
    idx = (F.array_position(z, F.array_max(z)) - 1).cast("int")
    return F.when(finite(z) & (F.size(z) > 0), idx)


def class_name(index: Column | str, classes: Sequence[str] | Column = DEFAULT_CLASSES) -> Column:
    """``classes[index]``; null for a null or out-of-range index."""
    names = classes if isinstance(classes, Column) else F.array(*[F.lit(c) for c in classes])
    return F.get(names, _col(index))


def decode_label(logits: Column | str, classes: Sequence[str] | Column = DEFAULT_CLASSES) -> Column:
    """Name of the class with the largest logit."""
    return class_name(argmax(logits), classes)


def score_map(logits: Column | str, classes: Sequence[str] | Column = DEFAULT_CLASSES) -> Column:
    """Map from class name to probability; null unless there is one logit per class."""
    z = _col(logits)
    names = classes if isinstance(classes, Column) else F.array(*[F.lit(c) for c in classes])
    return F.when(F.size(z) == F.size(names), F.map_from_arrays(names, softmax(z)))


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """log(sum exp z) - z[label], computed as max + log(sum exp(z - max)) - z[label]."""
    z = _col(logits)
    top = F.array_max(z)
    lse = top + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))
    return F.when(finite(z), lse - F.get(z, _col(label)))
