"""Training linear text classifiers on Spark.

Two trainers and the steps of a third share one model format (``LinearModel``):

* ``fit_classifier``: MLlib ``CountVectorizer`` + multinomial
  ``LogisticRegression`` on counted word tokens, exported as a weight table.
  Multinomial (not binomial) logistic regression is used even for two
  classes, so that the softmax of bias plus summed weights is the model's
  probability.
* ``fit_head``: multinomial logistic regression on frozen sentence vectors.
* ``moodline.operators.epoch_training`` trains in epochs of shuffled mini-batches.
  Here are its batches, the gradient of one and the optimizer: AdamW with
  gradient-norm clipping and decoupled weight decay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.tokens import DEFAULT_MAX_LENGTH, counted_tokens
from moodline.operators.linear import LinearModel, weights_frame
from moodline.operators.ranking import row_numbers

CLASSES = ["negative", "positive"]


def token_document_frequency(df: DataFrame, tokens: str = "tokens", min_df: int = 3) -> DataFrame:
    """Tokens found in at least ``min_df`` rows, with the number of rows holding them.

    Each row counts a token once.  The count is a hash aggregate with a
    map-side partial phase, so very common tokens are pre-summed per task.
    """
    per_doc = df.select(F.explode(F.array_distinct(F.col(tokens))).alias("token"))
    return per_doc.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq")).where(F.col("doc_freq") >= min_df)


def fit_classifier(
    train: DataFrame,
    text: str = "text",
    label: str = "label",
    classes: Sequence[str] = CLASSES,
    min_df: int = 3,
    binary: bool = True,
    reg_param: float = 0.01,
    elastic_net: float = 0.0,
    max_iter: int = 30,
    max_length: int = DEFAULT_MAX_LENGTH,
    tokens: str | None = None,
) -> LinearModel:
    """Fit a bag-of-tokens multinomial logistic regression and export it as a linear model.

    ``tokens`` names a column of counted tokens to train on in place of ``text``.
    The token arrays are persisted once, so the vocabulary pass and the
    optimizer's passes do not recompute de-duplication and tokenising.
    """
    spark = train.sparkSession
    data = train.select((F.col(tokens) if tokens else counted_tokens(text, max_length)).alias("tokens"), F.col(label).cast("double").alias("y"))
    data = data.persist()
    cv = CountVectorizer(inputCol="tokens", outputCol="features", minDF=float(min_df), binary=binary,
                         vocabSize=(1 << 31) - 1)  # only min_df limits the vocabulary
    cv_model = cv.fit(data)
    feats = cv_model.transform(data)
    lr = LogisticRegression(
        featuresCol="features", labelCol="y", family="multinomial", regParam=reg_param,
        elasticNetParam=elastic_net, maxIter=max_iter,
    )
    lr_model = lr.fit(feats)
    data.unpersist()
    vocab = cv_model.vocabulary
    coef = lr_model.coefficientMatrix.toArray()
    bias = [float(b) for b in lr_model.interceptVector.toArray()]
    n_classes = coef.shape[0]
    rows = [
        (vocab[j], c, float(coef[c, j]))
        for c in range(n_classes) for j in range(len(vocab)) if coef[c, j] != 0.0
    ]
    names = list(classes)[:n_classes] if len(classes) >= n_classes else [str(c) for c in range(n_classes)]
    model = LinearModel(
        classes=names, bias=bias, weights=weights_frame(spark, rows), binary=binary, max_length=max_length,
        name="bag-of-tokens-logreg",
    )
    return model.materialise()


def fit_head(train: DataFrame, vector: str = "vector", label: str = "label", reg_param: float = 0.001, max_iter: int = 200):
    """Fit a multinomial logistic-regression head on frozen vectors; returns the MLlib model."""
    data = train.select(array_to_vector(F.col(vector)).alias("features"), F.col(label).cast("double").alias("y"))
    lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", regParam=reg_param, maxIter=max_iter)
    return lr.fit(data)


def head_scores(model, df: DataFrame, vector: str = "vector") -> DataFrame:
    """Add ``probs`` (class probabilities) and ``logits`` from a fitted head."""
    feats = df.withColumn("features", array_to_vector(F.col(vector)))
    out = model.transform(feats)
    return out.withColumn("probs", vector_to_array("probability")).withColumn(
        "logits", vector_to_array("rawPrediction")
    ).drop("features", "probability", "rawPrediction", "prediction")


def assign_batches(
    df: DataFrame, key: str = "review_id", batch_size: int = 16, shards: int = 4, epochs: int = 2, seed: int = 42
) -> DataFrame:
    """Assign every row to (epoch, shard, step): per-device mini-batches, reshuffled each epoch.

    Shard and order within a shard are hashes of (seed, epoch, key), so the
    assignment depends only on those values, not on row order or
    partitioning.  Steps number each shard's rows in hash order, 16 to a
    step, with exact distributed row numbers.
    """
    per_epoch = df.select(key, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.col("epoch"), F.col(key), F.lit("shard")), F.lit(shards)).cast("int")
    order = F.xxhash64(F.lit(seed), F.col("epoch"), F.col(key), F.lit("order"))
    tagged = per_epoch.withColumn("shard", shard).withColumn("_order", order)
    numbered = row_numbers(tagged, ["_order", key], groups=["epoch", "shard"], out="_rn")
    return numbered.select(
        key, F.col("epoch").cast("int"), "shard",
        F.floor((F.col("_rn") - 1) / batch_size).cast("int").alias("step"),
    )


def assign_length_batches(
    df: DataFrame, key: str = "review_id", length: str = "length", batch_size: int = 16, epochs: int = 2, seed: int = 42
) -> DataFrame:
    """Assign every row to (epoch, batch) with rows of similar length, so that little padding is needed.

    In every epoch, rows are sorted by their length plus a random part of up to
    a twentieth of it, at least one token, and cut into batches, which are then
    shuffled.  All that is random is a hash of (seed, epoch, key).  All batches
    but one are full.  ``padded_length`` is the greatest length in the batch.
    """
    share = F.pmod(F.xxhash64(F.lit(seed), "epoch", key), F.lit(1 << 20)) / float(1 << 20)
    per_epoch = df.select(key, length, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    sizes = per_epoch.withColumn("_size", F.col(length) + share * F.greatest(F.lit(1.0), F.col(length) / 20))
    numbered = row_numbers(sizes, ["_size", key], groups=["epoch"], out="_rn")
    cut = numbered.withColumn("_cut", F.floor((F.col("_rn") - 1) / batch_size))
    batches = cut.groupBy("epoch", "_cut").agg(F.max(length).alias("padded_length"))
    shuffled = row_numbers(batches.withColumn("_order", F.xxhash64(F.lit(seed), "epoch", "_cut")), ["_order", "_cut"], groups=["epoch"], out="_batch")
    return cut.join(shuffled, ["epoch", "_cut"]).select(key, "epoch", (F.col("_batch") - 1).cast("int").alias("batch"), length, "padded_length")


@dataclass
class AdamW:
    """AdamW state for a (tokens x classes) weight matrix and a bias vector."""

    lr: float
    weight_decay: float = 0.01
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    clip: float = 1.0
    t: int = 0
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    mb: np.ndarray | None = None
    vb: np.ndarray | None = None

    def step(self, w: np.ndarray, b: np.ndarray, gw: np.ndarray, gb: np.ndarray, lr: float) -> float:
        """Apply one update in place; returns the gradient norm before clipping."""
        if self.m is None:
            self.m, self.v = np.zeros_like(w), np.zeros_like(w)
            self.mb, self.vb = np.zeros_like(b), np.zeros_like(b)
        norm = float(math.sqrt(float((gw * gw).sum() + (gb * gb).sum())))
        if self.clip and norm > self.clip:
            gw, gb = gw * (self.clip / norm), gb * (self.clip / norm)
        self.t += 1
        c1, c2 = 1 - self.beta1 ** self.t, 1 - self.beta2 ** self.t
        for p, g, m, v, decay in ((w, gw, self.m, self.v, True), (b, gb, self.mb, self.vb, False)):
            m *= self.beta1
            m += (1 - self.beta1) * g
            v *= self.beta2
            v += (1 - self.beta2) * g * g
            if decay:
                p -= lr * self.weight_decay * p
            p -= lr * (m / c1) / (np.sqrt(v / c2) + self.eps)
        return norm


GRADIENT = ("id", "g0", "g1", "loss", "n")
BIAS_ID = -1


def token_ids(df: DataFrame, tokens: str, vocab: Sequence[str]) -> DataFrame:
    """Replace a token column by the tokens' places in ``vocab``; other tokens are left out."""
    shipped = df.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocab)})

    @F.pandas_udf("array<int>")
    def look_up(rows: pd.Series) -> pd.Series:
        known = shipped.value
        return pd.Series([[known[t] for t in row if t in known] for row in rows], dtype=object)

    return df.withColumn(tokens, look_up(tokens))


def step_gradient(batch: DataFrame, w: np.ndarray, b: np.ndarray) -> DataFrame:
    """Summed cross-entropy gradient of a batch with labels ``y`` and vocabulary ids ``tokens``.

    One row per token of the batch: ``id``, ``g0`` and ``g1``.  The row
    ``BIAS_ID`` has the gradient of the bias, the summed ``loss`` and the
    number ``n`` of reviews.  Tasks add up their own rows first.
    """
    spark = batch.sparkSession
    shipped = spark.sparkContext.broadcast(w)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shipped.value
        for part in parts:
            rows = np.arange(part.num_rows)
            y, ids = part.column("y").to_numpy(), part.column("tokens")
            owner = np.repeat(rows, pc.list_value_length(ids).to_numpy())
            flat = ids.flatten().to_numpy()
            z = np.tile(b, (len(rows), 1))
            np.add.at(z, owner, weights[flat])
            z -= z.max(axis=1, keepdims=True)
            log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
            residual = np.exp(log_p)
            residual[rows, y] -= 1
            tokens, place = np.unique(flat, return_inverse=True)
            grad = np.zeros((len(tokens) + 1, 2))
            grad[0] = residual.sum(axis=0)
            np.add.at(grad, place + 1, residual[owner])
            loss, n = np.zeros(len(grad)), np.zeros(len(grad), np.int64)
            loss[0], n[0] = -log_p[rows, y].sum(), len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[BIAS_ID, tokens].astype(np.int32)), *map(pa.array, (grad[:, 0], grad[:, 1], loss, n))],
                list(GRADIENT))

    parts = batch.select("y", "tokens").mapInArrow(run, "id int, g0 double, g1 double, loss double, n long")
    return parts.groupBy("id").agg(*[F.sum(c).alias(c) for c in GRADIENT[1:]])
