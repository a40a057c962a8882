"""Jobs that check, save and reload model bundles and the tokenizer vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators.linear import LinearModel
from moodline.session import run_dir
from moodline.sources import bundles
from moodline.sources.tables import read_table


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model with its class count, weight rows and a consistency flag.

    Scoring jobs refuse models that fail the same checks (see ``LinearModel.materialise``).
    """
    return bundles.model_checks(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_weights"))


def load_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, special-token ids and validity of the tokenizer vocabulary."""
    return bundles.vocabulary_checks(read_table(spark, data_dir, "vocab"))


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every model as a bundle folder with the vocabulary; return the weights read back.

    The loop runs once per model (the models table is small and fixed); each
    iteration writes with Spark and checks that bias and classes reload
    unchanged.
    """
    models = read_table(spark, data_dir, "models")
    weights = read_table(spark, data_dir, "model_weights")
    vocab = read_table(spark, data_dir, "vocab")
    root = run_dir(spark, "bundles")
    metas = models.collect()
    for m in metas:
        model = LinearModel(
            classes=list(m["classes"]), bias=list(m["bias"]),
            weights=weights.where(F.col("model_id") == m["model_id"]),
            binary=bool(m["binary"]), max_length=int(m["max_length"]), name=m["name"], model_id=m["model_id"],
        )
        path = f"{root}/model-{m['model_id']}"
        bundles.save_bundle(model, path, vocab=vocab)
        back = bundles.read_bundle_metadata(spark, path)
        if back["bias"] != list(m["bias"]) or back["classes"] != list(m["classes"]):
            raise bundles.InvalidModel(f"bundle {path} did not reload unchanged")
    parts = [
        spark.read.parquet(f"{root}/model-{m['model_id']}/weights").select(
            F.lit(m["model_id"]).cast("bigint").alias("model_id"), "token", "class_id", "weight"
        )
        for m in metas
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_MODEL_SQL = """
WITH w AS (
  SELECT model_id, count(*) AS weights, min(class_id) AS lo, max(class_id) AS hi,
         count(*) = count(DISTINCT (token, class_id)) AS uniq
  FROM model_weights GROUP BY model_id)
SELECT m.model_id, m.name, len(m.classes) AS n_classes, coalesce(w.weights, 0) AS weights,
       len(m.bias) = len(m.classes) AND (w.model_id IS NULL OR (w.lo >= 0 AND w.hi < len(m.classes) AND w.uniq)) AS valid
FROM models m LEFT JOIN w USING (model_id)
"""

LOAD_TOKENIZER_SQL = """
SELECT count(*) AS vocab_size,
       min(token_id) FILTER (WHERE token = '[PAD]') AS pad_id,
       min(token_id) FILTER (WHERE token = '[UNK]') AS unk_id,
       min(token_id) FILTER (WHERE token = '[CLS]') AS cls_id,
       min(token_id) FILTER (WHERE token = '[SEP]') AS sep_id,
       min(token_id) = 0 AND max(token_id) = count(*) - 1 AND count(DISTINCT token_id) = count(*)
         AND count(DISTINCT token) = count(*)
         AND count(*) FILTER (WHERE token IN ('[PAD]', '[UNK]', '[CLS]', '[SEP]')) >= 4 AS valid
FROM vocab
"""

SAVE_MODEL_SQL = "SELECT model_id, token, class_id, weight FROM model_weights"

TOP_WEIGHTED_TOKENS_SQL = """
SELECT model_id, class_id, rank, token, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, class_id ORDER BY weight DESC, token COLLATE "binary") AS rank
  FROM model_weights) WHERE rank <= 10
"""


def top_weighted_tokens(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each model's ``k`` most heavily weighted tokens per class (ties by token, code-point order).

    A rank filter over a window lets Spark keep only the top ``k`` rows per
    (model, class) in every task before the shuffle (a partial window group
    limit), so no task ever holds a whole model's weights.
    """
    from pyspark.sql import Window

    w = read_table(spark, data_dir, "model_weights")
    order = Window.partitionBy("model_id", "class_id").orderBy(F.col("weight").desc(), F.col("token").asc())
    ranked = w.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "model_id", "class_id", F.col("rank").cast("int"), "token", "weight"
    )
