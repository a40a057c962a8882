"""Linear bag-of-tokens models and their scorer.

A linear model holds class names, a bias per class and a weight per
(token, class); a missing weight is 0.  The logit of class c is
``bias[c] + sum of weight(token, c)`` over the counted tokens of a text,
each occurrence counting, or each distinct token once for a ``binary``
model.

Three physical plans compute the same logits, adding weights to the bias in token order:

* Lexicon-sized models (up to ``LITERAL_MAX_TOKENS`` tokens) become literal
  maps inside one projection.  Scoring is then row-local: no join, no
  shuffle, and it works unchanged inside a streaming query.
* Mid-sized models (up to ``BROADCAST_MAX_TOKENS`` tokens) are broadcast once
  to every executor as a dictionary and summed per row by an Arrow-batched
  pandas UDF: still row-local, still no shuffle.
* Larger models are scored by exploding the counted tokens, joining them to
  the weight table with a shuffle join (adaptive execution splits hot
  tokens) and summing per text key in the order of positions; this plan needs
  key columns that identify each text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline.functions import scores
from moodline.functions.tokens import DEFAULT_MAX_LENGTH, content_limit, word_tokens
from moodline.session import ship_package

# Largest vocabulary scored through literal maps inside the projection.
LITERAL_MAX_TOKENS = 256
# Largest vocabulary broadcast to executors as a dictionary.
BROADCAST_MAX_TOKENS = 1_000_000

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])


class InvalidModel(ValueError):
    """A model bundle whose parts disagree; it must not be used for scoring."""


@dataclass
class LinearModel:
    """A linear text classifier.

    ``weights`` is a DataFrame ``(token, class_id, weight)``.  ``lookup``
    holds the same weights as ``{token: [w_0, ..., w_k]}`` when the model is
    small enough to live in the plan; it is filled by ``materialise``.
    """

    classes: list[str]
    bias: list[float]
    weights: DataFrame
    binary: bool = False
    max_length: int = DEFAULT_MAX_LENGTH
    name: str = ""
    model_id: int | None = None
    lookup: dict[str, list[float]] | None = field(default=None, repr=False)
    n_tokens: int | None = None
    shipped: object = field(default=None, repr=False)
    shipped_key: str = field(default="", repr=False)

    @property
    def n_classes(self) -> int:
        return len(self.classes)

    def check(self) -> LinearModel:
        """Refuse a model whose bias width differs from its class list."""
        if not self.classes:
            raise InvalidModel("a model needs at least one class")
        if len(self.bias) != len(self.classes):
            raise InvalidModel(
                f"model {self.model_id}: {len(self.bias)} biases for {len(self.classes)} classes"
            )
        return self

    def materialise(self) -> LinearModel:
        """Count the model's tokens and, when few, pull them into ``lookup``.

        Also refuses class ids outside the class list and repeated
        (token, class) pairs.  The checks run as one Spark aggregate.
        """
        self.check()
        w = self.weights
        stats = w.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("token").alias("tokens"),
            F.count_distinct("token", "class_id").alias("pairs"),
            F.min("class_id").alias("lo"),
            F.max("class_id").alias("hi"),
        ).first()
        rows, tokens = stats["rows"], stats["tokens"]
        if rows and (stats["lo"] < 0 or stats["hi"] >= self.n_classes):
            raise InvalidModel(f"model {self.model_id}: class id outside 0..{self.n_classes - 1}")
        if rows != stats["pairs"]:
            raise InvalidModel(f"model {self.model_id}: a (token, class_id) pair repeats")
        self.n_tokens = tokens
        if tokens <= BROADCAST_MAX_TOKENS:
            table: dict[str, list[float]] = {}
            for r in w.select("token", "class_id", "weight").toLocalIterator():
                table.setdefault(r["token"], [0.0] * self.n_classes)[r["class_id"]] = r["weight"]
            self.lookup = table
        return self

    def broadcast_lookup(self, spark: SparkSession):
        """Ship the lookup dictionary to every executor once."""
        if self.shipped is None:
            self.shipped_key = uuid.uuid4().hex
            self.shipped = spark.sparkContext.broadcast(
                {t: tuple(ws) for t, ws in self.lookup.items()}
            )
        return self.shipped


def models_from_tables(models: DataFrame, weights: DataFrame, model_ids=None) -> dict[int, LinearModel]:
    """Load several models at once: one check aggregate and one collect for all of them.

    ``model_ids`` defaults to every row of ``models``.  Each model is checked
    as ``LinearModel.materialise`` does; models too large for the driver keep
    only their weight DataFrame and are scored with the join plan.
    """
    metas = models.collect() if model_ids is None else models.where(F.col("model_id").isin(*model_ids)).collect()
    found = {m["model_id"]: m for m in metas}
    missing = [i for i in (model_ids or []) if i not in found]
    if missing:
        raise InvalidModel(f"no model {missing}")
    ids = sorted(found)
    w = weights.where(F.col("model_id").isin(*ids)) if ids else weights.limit(0)
    stats = {
        r["model_id"]: r
        for r in w.groupBy("model_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("token").alias("tokens"),
            F.count_distinct("token", "class_id").alias("pairs"),
            F.min("class_id").alias("lo"),
            F.max("class_id").alias("hi"),
        ).collect()
    }
    out: dict[int, LinearModel] = {}
    small = []
    for mid in ids:
        meta = found[mid]
        model = LinearModel(
            classes=list(meta["classes"]), bias=[float(b) for b in meta["bias"]],
            weights=weights.where(F.col("model_id") == F.lit(mid)).select("token", "class_id", "weight"),
            binary=bool(meta["binary"]), max_length=int(meta["max_length"]),
            name=meta["name"] or "", model_id=mid,
        ).check()
        st = stats.get(mid)
        rows, tokens = (st["rows"], st["tokens"]) if st else (0, 0)
        if rows and (st["lo"] < 0 or st["hi"] >= model.n_classes):
            raise InvalidModel(f"model {mid}: class id outside 0..{model.n_classes - 1}")
        if rows and rows != st["pairs"]:
            raise InvalidModel(f"model {mid}: a (token, class_id) pair repeats")
        model.n_tokens = tokens
        model.lookup = {} if tokens <= BROADCAST_MAX_TOKENS else None
        if model.lookup is not None and tokens:
            small.append(mid)
        out[mid] = model
    if small:
        for r in w.where(F.col("model_id").isin(*small)).select("model_id", "token", "class_id", "weight").toLocalIterator():
            m = out[r["model_id"]]
            m.lookup.setdefault(r["token"], [0.0] * m.n_classes)[r["class_id"]] = r["weight"]
    return out


def model_from_tables(models: DataFrame, weights: DataFrame, model_id: int = 1) -> LinearModel:
    """Load model ``model_id`` from a models table and its weight table."""
    return models_from_tables(models, weights, [model_id])[model_id]


def _counted(tokens: Column, model: LinearModel) -> Column:
    kept = F.slice(tokens, 1, content_limit(model.max_length))
    return F.array_distinct(kept) if model.binary else kept


def _adder(table: Column):
    def add(acc: Column, token: Column) -> Column:
        return acc + F.coalesce(F.try_element_at(table, token), F.lit(0.0))

    return add


def _literal_logits(tokens: Column, model: LinearModel) -> Column:
    counted = _counted(tokens, model)
    per_class = []
    for c in range(model.n_classes):
        pairs = [(t, ws[c]) for t, ws in sorted(model.lookup.items()) if ws[c] != 0.0]
        bias = F.lit(float(model.bias[c]))
        if not pairs:
            per_class.append(bias)
            continue
        table = F.map_from_arrays(
            F.array(*[F.lit(t) for t, _ in pairs]),
            F.array(*[F.lit(float(w)) for _, w in pairs]),
        )
        per_class.append(F.aggregate(counted, bias, _adder(table)))
    return F.when(tokens.isNotNull(), F.array(*per_class))


def linear_logits(
    df: DataFrame,
    model: LinearModel,
    tokens: str | Column | None = None,
    text: str = "text",
    key: Sequence[str] = (),
    out: str = "logits",
) -> DataFrame:
    """Add ``out`` = one logit per class for every row of ``df``.

    Tokens default to the word tokens of ``text``.  ``key`` names columns
    that identify a text (rows equal on them hold equal text); it is only
    needed when the model is too large for the row-local plan.
    """
    if model.n_tokens is None:
        model.materialise()
    tok = word_tokens(text) if tokens is None else (F.col(tokens) if isinstance(tokens, str) else tokens)
    if model.lookup is not None and model.n_tokens <= LITERAL_MAX_TOKENS:
        return df.withColumn(out, _literal_logits(tok, model))
    if model.lookup is not None:
        return df.withColumn(out, _python_logits(df.sparkSession, tok, model))
    if not key:
        raise ValueError("a large model needs key columns that identify each text")
    return _joined_logits(df, model, tok, list(key), out)


def _python_logits(spark: SparkSession, tok: Column, model: LinearModel) -> Column:
    ship_package(spark)
    shipped = model.broadcast_lookup(spark)
    key = model.shipped_key
    bias = np.asarray([float(b) for b in model.bias])

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def token_sums(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, matrix = lookup_arrays(key, shipped)
        for tokens in batches:
            yield sum_token_weights(tokens, index, matrix, bias)

    return F.when(tok.isNotNull(), token_sums(_counted(tok, model)))


# Models whose lookup arrays a Python worker keeps between tasks (oldest dropped first).
_LOOKUPS_KEPT = 8
_LOOKUPS: dict[str, tuple[pd.Index, np.ndarray]] = {}


def lookup_arrays(key: str, shipped) -> tuple[pd.Index, np.ndarray]:
    """A shipped ``{token: weights}`` dictionary as a token index and a weight matrix.

    Built once per Python worker and shipped model, then reused by every task
    the worker runs.
    """
    got = _LOOKUPS.get(key)
    if got is None:
        if len(_LOOKUPS) >= _LOOKUPS_KEPT:
            _LOOKUPS.pop(next(iter(_LOOKUPS)))
        table = shipped.value
        index = pd.Index(list(table.keys()), dtype=object)
        matrix = np.asarray(list(table.values()), dtype=np.float64).reshape(len(index), -1)
        got = _LOOKUPS[key] = (index, matrix)
    return got


def sum_token_weights(tokens: pd.Series, index: pd.Index, matrix: np.ndarray, bias: np.ndarray) -> pd.Series:
    """``bias + sum of weight rows`` of each row's tokens; null rows give null.

    Tokens are looked up for the whole batch at once; ``np.add.at`` then
    adds each row's weights in token order, starting from the bias, which
    is the same order of additions as the literal-map plan.
    """
    n = len(tokens)
    present = tokens.notna().to_numpy()
    arrays = [t if p else () for t, p in zip(tokens, present)]
    lengths = np.fromiter((len(a) for a in arrays), dtype=np.int64, count=n)
    out = np.tile(bias, (n, 1))
    if lengths.sum():
        flat = np.concatenate([np.asarray(a, dtype=object) for a in arrays if len(a)])
        ids = index.get_indexer(flat)
        rows = np.repeat(np.arange(n), lengths)
        known = ids >= 0
        np.add.at(out, rows[known], matrix[ids[known]])
    return pd.Series([list(out[i]) if present[i] else None for i in range(n)], dtype=object)


def _joined_logits(df: DataFrame, model: LinearModel, tok: Column, key: list[str], out: str) -> DataFrame:
    k = model.n_classes
    wide = model.weights.groupBy("token").agg(
        *[F.sum(F.when(F.col("class_id") == c, F.col("weight"))).alias(f"_w{c}") for c in range(k)]
    )
    # Tokens are exploded with their positions where the rows lie; copies of a
    # text (rows equal on ``key``) then collapse on (key, position), so only
    # small (key, position, token) rows are shuffled, never whole token arrays.
    counted = df.select(*key, _counted(tok, model).alias("_tokens"))
    exploded = counted.select(*key, F.posexplode("_tokens").alias("_pos", "token")).dropDuplicates([*key, "_pos"])
    # A text has at most ``max_length`` of them.
    weighted = F.array_sort(F.collect_list(F.struct("_pos", *[f"_w{c}" for c in range(k)])))
    found = exploded.join(wide, "token", "inner").groupBy(*key).agg(weighted.alias("_found"))
    present = counted.where(F.col("_tokens").isNotNull()).select(*key).dropDuplicates(key)

    def total(c: int) -> Column:
        bias = F.lit(float(model.bias[c]))
        added = F.aggregate("_found", bias, lambda acc, t: acc + F.coalesce(t[f"_w{c}"], F.lit(0.0)))
        return F.coalesce(added, bias)

    logits = present.join(found, key, "left").select(*key, F.array(*map(total, range(k))).alias(out))
    return df.join(logits, key, "left")


def weighted_tokens(tokens: Column, model: LinearModel) -> Column:
    """The counted tokens of a text; a lexicon-sized model keeps only those that it has a weight for."""
    counted = F.slice(tokens, 1, content_limit(model.max_length))
    if model.lookup is None or model.n_tokens > LITERAL_MAX_TOKENS:
        return counted
    known = F.array(*[F.lit(t) for t in sorted(model.lookup)]).cast("array<string>")
    return F.filter(counted, lambda t: F.array_contains(known, t))


def token_contributions(df: DataFrame, model: LinearModel, key: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """What each token of ``weighted_tokens`` added to the logit of class 1 over that of class 0.

    One row per ``key`` and token whose ``contribution`` is not 0, with its
    ``occurrences``.  Weights are literals for a lexicon-sized model, a
    broadcast table for a mid-sized one and a shuffled table beyond that, as for
    logits; only tokens that have a weight are grouped.
    """
    keys = list(key)
    found = df.select(*keys, F.explode(tokens).alias("token"))
    if model.lookup is not None and model.n_tokens <= LITERAL_MAX_TOKENS:
        apart = {t: ws[1] - ws[0] for t, ws in sorted(model.lookup.items())}
        table = F.create_map(*[F.lit(x) for pair in apart.items() for x in pair]).cast("map<string,double>")
        found = found.withColumn("apart", F.try_element_at(table, F.col("token")))
    else:
        apart = F.sum(F.when(F.col("class_id") == 1, F.col("weight")).when(F.col("class_id") == 0, -F.col("weight")))
        table = model.weights.groupBy("token").agg(apart.alias("apart"))
        found = found.join(F.broadcast(table) if model.lookup is not None else table, "token")
    counted = found.where("apart <> 0").groupBy(*keys, "token", "apart").agg(F.count("*").alias("occurrences"))
    times = F.lit(1) if model.binary else F.col("occurrences")
    return counted.select(*keys, "token", "occurrences", (F.col("apart") * times).alias("contribution"))


def add_predictions(df: DataFrame, model: LinearModel, logits: str = "logits") -> DataFrame:
    """Add ``probs``, ``prediction`` (class index) and ``label`` (class name) from logits."""
    return (
        df.withColumn("probs", scores.softmax(logits))
        .withColumn("prediction", scores.argmax(logits))
        .withColumn("label", scores.class_name("prediction", model.classes))
    )


def predict(
    df: DataFrame,
    model: LinearModel,
    text: str = "text",
    key: Sequence[str] = (),
    tokens: str | Column | None = None,
) -> DataFrame:
    """Text to label and class probabilities: tokens, logits, softmax, argmax, names.

    Adds ``logits``, ``probs``, ``prediction``, ``label`` and one
    ``score_<class>`` column per class.  One row out per row in.
    """
    scored = add_predictions(linear_logits(df, model, tokens=tokens, text=text, key=key), model)
    for c, name in enumerate(model.classes):
        scored = scored.withColumn(f"score_{name}", F.get(F.col("probs"), c))
    return scored


def weights_frame(spark: SparkSession, rows: list[tuple[str, int, float]]) -> DataFrame:
    """A weight table from driver-side rows (used by trainers for model-sized data)."""
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
