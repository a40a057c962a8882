"""Trains a linear classifier in epochs of shuffled mini-batches, and goes on where a run stopped.

A run is a folder.  ``start_run`` writes what does not change:

  <run>/settings     one JSON line: epochs, steps, learning rate, weight decay
  <run>/vocabulary   the tokens that get a weight
  <run>/batches      the training rows, partitioned by epoch and step

``continue_run`` trains from the last finished epoch on, and after each epoch adds

  <run>/checkpoints/epoch=N   a model bundle with the optimizer's moments
  <run>/progress              one row: the epoch, its checkpoint and the log of its steps

The row of progress is one file and is written last, so an epoch counts either
whole or not at all.  Weights, moments, step numbers and losses all come from the
folder: a run that was stopped gives the same log and model as one that was not.

Weights live in one of two places.  Up to ``BROADCAST_MAX_TOKENS`` tokens, the
driver holds them as arrays and broadcasts them for each step.  Larger
vocabularies stay in a table; a step joins its tokens to the table, and the
summed gradients back to it, so that nothing but sums over the whole batch
reaches the driver.  Both follow the same formulas and share the file format.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.tokens import DEFAULT_MAX_LENGTH, counted_tokens
from moodline.operators.linear import BROADCAST_MAX_TOKENS, LinearModel
from moodline.operators.training import (BIAS_ID, CLASSES, GRADIENT, AdamW, assign_batches, step_gradient,
                                         token_document_frequency, token_ids)
from moodline.session import cut_lineage, path_exists, run_dir, stored
from moodline.sources import bundles

ROWS_PER_FILE = 20_000  # of a training step
SETTINGS = "epochs int, steps array<int>, rate double, weight_decay double, max_length int, in_table boolean"
STEP = "global_step bigint, epoch double, loss double, learning_rate double, grad_norm double"
PROGRESS = f"epoch int, checkpoint string, steps array<struct<{STEP.replace(' ', ': ').replace(',:', ',')}>>"
MOMENTS = "token string, class_id int, m double, v double, t bigint"


@dataclass
class EpochRun:
    """A training run: its folder, the log of all steps so far and the model of its last finished epoch."""

    path: str
    steps: DataFrame
    model: LinearModel


def start_run(
    train: DataFrame,
    path: str,
    text: str = "text",
    label: str = "label",
    key: str = "review_id",
    epochs: int = 2,
    batch_size: int = 16,
    shards: int | None = None,
    steps_per_epoch: int = 50,
    lr: float = 0.05,
    weight_decay: float = 0.01,
    min_df: int = 3,
    seed: int = 42,
    max_length: int = DEFAULT_MAX_LENGTH,
    tokens: str | None = None,
    driver_tokens: int = BROADCAST_MAX_TOKENS,
) -> None:
    """Write the settings, vocabulary and batches of a new run to ``path``.

    Each shard acts as one device, so a step's global batch is
    ``batch_size x shards`` rows; by default there are as many shards as
    leave ``steps_per_epoch`` full steps, and one if the rows are too few for
    that.  Tokens in fewer than ``min_df`` rows get no weight.  ``tokens`` names
    a column of counted tokens to train on in place of ``text``.  Vocabularies
    above ``driver_tokens`` are trained in a table.
    """
    spark = train.sparkSession
    data = cut_lineage(train.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("y"),
        F.array_distinct(tokens or counted_tokens(text, max_length)).alias("tokens")))
    token_document_frequency(data, "tokens", min_df).select("token").write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    in_table = vocabulary.count() > driver_tokens
    if shards is None:
        shards = max(1, data.count() // (batch_size * steps_per_epoch))
    batches = assign_batches(data.select("key"), "key", batch_size, shards, epochs, seed)
    rows = data if in_table else token_ids(data, "tokens", _sorted_tokens(vocabulary))
    files = F.pmod(F.xxhash64("key"), F.lit(math.ceil(shards * batch_size / ROWS_PER_FILE)))
    table = batches.join(rows, "key").select("epoch", "step", "key", "y", "tokens")
    table.repartition("epoch", "step", files).write.partitionBy("epoch", "step").parquet(f"{path}/batches")
    last = {r["epoch"]: r["last"] for r in batches.groupBy("epoch").agg(F.max("step").alias("last")).collect()}
    steps = [last.get(e, -1) + 1 for e in range(1, epochs + 1)]
    spark.createDataFrame([(epochs, steps, lr, weight_decay, max_length, in_table)], SETTINGS).coalesce(1).write.json(f"{path}/settings")


def _sorted_tokens(vocabulary: DataFrame) -> list[str]:
    return sorted(vocabulary.select("token").toArrow()["token"].to_pylist())


class DriverWeights:
    """Weights and moments as arrays on the driver."""

    def __init__(self, vocabulary: DataFrame, weight_decay: float):
        self.spark, self.vocab = vocabulary.sparkSession, _sorted_tokens(vocabulary)
        self.w, self.b = np.zeros((len(self.vocab), len(CLASSES))), np.zeros(len(CLASSES))
        self.optimizer = AdamW(lr=0.0, weight_decay=weight_decay)

    def load(self, bias: list[float], weights: DataFrame, moments: DataFrame) -> None:
        place = {token: i for i, token in enumerate([*self.vocab, None])}
        m, v = np.zeros((2, len(place), len(CLASSES)))
        saved = moments.toArrow()
        at = [place[t] for t in saved["token"].to_pylist()], saved["class_id"].to_numpy()
        m[at], v[at] = saved["m"].to_numpy(), saved["v"].to_numpy()
        self.optimizer.m, self.optimizer.v, self.optimizer.mb, self.optimizer.vb = m[:-1], v[:-1], m[-1], v[-1]
        self.optimizer.t = saved["t"][0].as_py()
        kept = weights.toArrow()
        self.w[[place[t] for t in kept["token"].to_pylist()], kept["class_id"].to_numpy()] = kept["weight"].to_numpy()
        self.b[:] = bias

    def step(self, batch: DataFrame, rate: float) -> tuple[float, float]:
        """Take one step; returns the mean loss before it and the norm of the gradient."""
        got = {c: x.to_numpy() for c, x in zip(GRADIENT, step_gradient(batch, self.w, self.b).toArrow().columns)}
        of_bias = got["id"] == BIAS_ID
        both = np.c_[got["g0"], got["g1"]] / got["n"].sum()
        gradient = np.zeros_like(self.w)
        gradient[got["id"][~of_bias]] = both[~of_bias]
        norm = self.optimizer.step(self.w, self.b, gradient, both[of_bias].sum(axis=0), rate)
        return float(got["loss"].sum() / got["n"].sum()), norm

    def tables(self) -> tuple[list[float], DataFrame, DataFrame]:
        """The bias, the weights that are not 0, and the moments with those of the bias under a null token."""
        row, column = np.nonzero(self.w)
        names = np.array([*self.vocab, None], dtype=object)
        weights = pa.table({"token": pa.array(names[row], pa.string()), "class_id": column.astype(np.int32), "weight": self.w[row, column]})
        opt, k = self.optimizer, len(CLASSES)
        moments = pa.table({
            "token": pa.array(np.repeat(names, k), pa.string()), "class_id": np.tile(np.arange(k, dtype=np.int32), len(names)),
            "m": np.r_[np.ravel(opt.m), opt.mb] if opt.t else np.zeros(k * len(names)),
            "v": np.r_[np.ravel(opt.v), opt.vb] if opt.t else np.zeros(k * len(names)),
            "t": np.full(k * len(names), opt.t)})
        return self.b.tolist(), self.spark.createDataFrame(weights), self.spark.createDataFrame(moments)


class TableWeights:
    """Weights and moments as a table with a row per token: w0, w1, m0, m1, v0, v1."""

    def __init__(self, vocabulary: DataFrame, weight_decay: float):
        self.spark = vocabulary.sparkSession
        zeros = [F.lit(0.0).alias(f"{x}{c}") for x in "wmv" for c in range(2)]
        self.table = vocabulary.select("token", *zeros)
        self.b = np.zeros((1, 2))
        # The bias, two numbers, is stepped by the same optimizer on the driver; clipping needs the whole gradient.
        self.optimizer = AdamW(lr=0.0, weight_decay=weight_decay, clip=0.0)

    def load(self, bias: list[float], weights: DataFrame, moments: DataFrame) -> None:
        def of(column: str, c: int, name: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("class_id") == c, F.col(column))), F.lit(0.0)).alias(f"{name}{c}")

        w = weights.groupBy("token").agg(of("weight", 0, "w"), of("weight", 1, "w"))
        mv = moments.where("token is not null").groupBy("token").agg(*[of(x, c, x) for x in "mv" for c in range(2)])
        self.table = mv.join(w, "token", "left").na.fill(0.0, ["w0", "w1"])
        own = sorted(moments.where("token is null").collect(), key=lambda r: r["class_id"])
        opt = self.optimizer
        opt.t, opt.mb, opt.vb = own[0]["t"], np.array([r["m"] for r in own]), np.array([r["v"] for r in own])
        opt.m, opt.v = np.zeros((0, 2)), np.zeros((0, 2))
        self.b = np.array(bias)[None]

    def gradient(self, batch: DataFrame) -> DataFrame:
        """Summed gradient ``g0``, ``g1`` per token; the row without token has that of the bias, the ``loss`` and the rows ``n``."""
        nothing = F.array(F.lit(None).cast("string"))
        asked = batch.select("key", "y", F.explode(F.concat("tokens", nothing)).alias("token"))
        found = asked.join(self.table.select("token", "w0", "w1"), "token", "left").where("token is null or w0 is not null")
        z = [F.lit(float(b)) + F.coalesce(F.sum(f"w{c}"), F.lit(0.0)) for c, b in enumerate(self.b[0])]
        rows = found.groupBy("key", "y").agg(z[0].alias("z0"), z[1].alias("z1"), F.collect_list("token").alias("tokens"))
        total = F.expr("greatest(z0, z1) + log1p(exp(-abs(z0 - z1)))")
        left = rows.withColumn("total", total).select(
            F.expr("exp(z0 - total) - if(y = 0, 1, 0)").alias("r0"), F.expr("exp(z1 - total) - if(y = 1, 1, 0)").alias("r1"),
            F.expr("total - if(y = 1, z1, z0)").alias("loss"), F.explode(F.concat("tokens", nothing)).alias("token"))
        return left.groupBy("token").agg(
            F.sum("r0").alias("g0"), F.sum("r1").alias("g1"), F.sum("loss").alias("loss"), F.count("*").alias("n"))

    def step(self, batch: DataFrame, rate: float) -> tuple[float, float]:
        """Take one step; returns the mean loss before it and the norm of the gradient."""
        gradient = stored(self.gradient(batch), "gradient")
        of_bias = {c: F.max(F.when(F.col("token").isNull(), F.col(c))).alias(c) for c in ("g0", "g1", "loss", "n")}
        sums = gradient.agg(F.sum(F.expr("g0 * g0 + g1 * g1")).alias("squares"), *of_bias.values()).first()
        norm = math.sqrt(sums["squares"]) / sums["n"]
        scale = 1 / sums["n"] / max(1.0, norm)
        opt = self.optimizer
        opt.step(np.zeros((0, 2)), self.b[0], np.zeros((0, 2)), np.array([sums["g0"], sums["g1"]]) * scale, rate)
        c1, c2 = 1 - opt.beta1 ** opt.t, 1 - opt.beta2 ** opt.t
        moved = self.table.join(gradient.select("token", "g0", "g1"), "token", "left")
        for c in range(2):
            g = F.coalesce(F.col(f"g{c}"), F.lit(0.0)) * scale
            moved = moved.withColumn(f"m{c}", F.col(f"m{c}") * opt.beta1 + g * (1 - opt.beta1)).withColumn(
                f"v{c}", F.col(f"v{c}") * opt.beta2 + g * g * (1 - opt.beta2)).withColumn(
                f"w{c}", F.col(f"w{c}") * (1 - rate * opt.weight_decay) - F.col(f"m{c}") / c1 * rate / (F.sqrt(F.col(f"v{c}") / c2) + opt.eps))
        self.table = stored(moved.drop("g0", "g1"), "weights")
        return sums["loss"] / sums["n"], norm

    def tables(self) -> tuple[list[float], DataFrame, DataFrame]:
        """The bias, the weights that are not 0, and the moments with those of the bias under a null token."""
        each = "stack(2, 0, w0, m0, v0, 1, w1, m1, v1) as (class_id, weight, m, v)"
        rows = self.table.selectExpr("token", each)
        opt = self.optimizer
        own = [(None, c, float(opt.mb[c]) if opt.t else 0.0, float(opt.vb[c]) if opt.t else 0.0, opt.t) for c in range(2)]
        moments = rows.select("token", "class_id", "m", "v", F.lit(opt.t).cast("bigint").alias("t"))
        return (self.b[0].tolist(), rows.where("weight <> 0").select("token", "class_id", "weight"),
                moments.unionByName(self.spark.createDataFrame(own, MOMENTS)))


def finished_epochs(spark: SparkSession, path: str) -> DataFrame:
    """One row per finished epoch of a run, with its checkpoint and the log of its steps."""
    found = path_exists(spark, f"{path}/progress")
    return spark.read.schema(PROGRESS).parquet(f"{path}/progress") if found else spark.createDataFrame([], PROGRESS)


def continue_run(
    spark: SparkSession, path: str, until: int | None = None, vocab: DataFrame | None = None,
    on_epoch: Callable[[int, LinearModel], None] | None = None,
) -> EpochRun:
    """Train the run in ``path`` from its last finished epoch to the end, or to epoch ``until``.

    ``vocab`` is the tokenizer's vocabulary, saved with every checkpoint.
    ``on_epoch(epoch, model)`` is called after each epoch.
    """
    settings = spark.read.schema(SETTINGS).json(f"{path}/settings").first()
    kind = TableWeights if settings["in_table"] else DriverWeights
    weights = kind(spark.read.schema("token string").parquet(f"{path}/vocabulary"), settings["weight_decay"])
    last = finished_epochs(spark, path).orderBy(F.desc("epoch")).first()
    done, at, model = 0, 0, None
    if last:
        done, at = last["epoch"], max([s["global_step"] for s in last["steps"]], default=0)
        model = bundles.load_bundle(spark, last["checkpoint"])
        weights.load(model.bias, model.weights, spark.read.schema(MOMENTS).parquet(f"{last['checkpoint']}/optimizer"))
    tokens = "array<string>" if settings["in_table"] else "array<int>"
    if any(settings["steps"]):
        batches = spark.read.schema(f"key long, y int, tokens {tokens}, epoch int, step int").parquet(f"{path}/batches")
    per_epoch = max(settings["steps"], default=0)
    for epoch in range(done + 1, min(until or settings["epochs"], settings["epochs"]) + 1):
        log = []
        for step in range(settings["steps"][epoch - 1]):
            rate = settings["rate"] * (1 - at / (per_epoch * settings["epochs"]))
            loss, norm = weights.step(batches.where((F.col("epoch") == epoch) & (F.col("step") == step)), rate)
            at += 1
            log.append((at, round(epoch - 1 + (step + 1) / per_epoch, 4), loss, rate, norm))
        bias, table, moments = weights.tables()
        model = LinearModel(classes=list(CLASSES), bias=bias, weights=table, binary=True, max_length=settings["max_length"],
                            name=f"epoch-{epoch}", model_id=epoch)
        folder = f"{path}/checkpoints/epoch={epoch}"
        if path_exists(spark, folder):  # left by a run that stopped before the epoch was finished
            folder += f"-{uuid.uuid4().hex[:8]}"
        bundles.save_bundle(model, folder, vocab=vocab, optimizer=moments)
        spark.createDataFrame([(epoch, folder, log)], PROGRESS).coalesce(1).write.mode("append").parquet(f"{path}/progress")
        model = bundles.load_bundle(spark, folder)
        if on_epoch is not None:
            on_epoch(epoch, model)
    return EpochRun(path, finished_epochs(spark, path).select(F.inline("steps")), model)


def fit_epochs(train: DataFrame, path: str | None = None, vocab: DataFrame | None = None,
               on_epoch: Callable[[int, LinearModel], None] | None = None, **settings) -> EpochRun:
    """Start a run with ``settings`` (see ``start_run``) in a new folder and train it to its end."""
    path = path or run_dir(train.sparkSession, "epochs")
    start_run(train, path, **settings)
    return continue_run(train.sparkSession, path, vocab=vocab, on_epoch=on_epoch)
