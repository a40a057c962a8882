"""Jobs over per-step training logs.

A run resumed from its epoch-1 checkpoint logs later steps twice; the attempt
with the latest ``logged_at`` survives.  One aggregate keyed on
(run_id, global_step) resolves that before any summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.sources.tables import read_table

LOSS_WINDOW = 50


def surviving_steps(steps: DataFrame) -> DataFrame:
    """One row per (run_id, global_step): the attempt logged last."""
    rest = [c for c in steps.columns if c not in ("run_id", "global_step")]
    return steps.groupBy("run_id", "global_step").agg(
        F.max_by(F.struct(*rest), "logged_at").alias("_s")
    ).select("run_id", "global_step", "_s.*")


def loss_windows(steps: DataFrame, every: int = LOSS_WINDOW) -> DataFrame:
    """Mean loss over each complete window of ``every`` steps (steps 1..every, ...).

    A window is reported only when all its steps are present; NaN in any
    loss makes its mean NaN.
    """
    w = F.floor((F.col("global_step") - 1) / every)
    per = steps.groupBy("run_id", w.alias("_w")).agg(
        F.count_distinct("global_step").alias("_n"), F.avg("loss").alias("mean_loss")
    )
    return per.where(F.col("_n") == every).select(
        "run_id", ((F.col("_w") + 1) * every).cast("bigint").alias("step"), "mean_loss"
    )


def loss_log(spark: SparkSession, data_dir: str, every: int = LOSS_WINDOW) -> DataFrame:
    """Mean training loss of each complete 50-step window per run, after resolving resumed steps."""
    return loss_windows(surviving_steps(read_table(spark, data_dir, "train_steps")), every)


def epoch_loss(steps: DataFrame) -> DataFrame:
    """Per run and epoch: steps, NaN-loss steps, mean of the other losses, last learning rate."""
    nan = F.isnan("loss")
    return steps.groupBy("run_id", F.ceil("epoch").cast("int").alias("epoch")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(nan, 1)).alias("nan_steps"),
        F.avg(F.when(~nan, F.col("loss"))).alias("mean_loss"),
        F.max_by("learning_rate", "global_step").alias("last_learning_rate"),
    )


def epoch_train_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch loss summary of the training log, after resolving resumed steps."""
    return epoch_loss(surviving_steps(read_table(spark, data_dir, "train_steps")))


_SURVIVING_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, global_step ORDER BY logged_at DESC) AS rn
    FROM train_steps) WHERE rn = 1)
"""

LOSS_LOG_SQL = _SURVIVING_SQL + """
SELECT run_id, (w + 1) * 50 AS step, mean_loss FROM (
  SELECT run_id, (global_step - 1) // 50 AS w, count(*) AS n,
         CASE WHEN bool_or(isnan(loss)) THEN 'NaN'::double ELSE avg(loss) END AS mean_loss
  FROM s GROUP BY ALL) WHERE n = 50
"""

EPOCH_TRAIN_LOSS_SQL = _SURVIVING_SQL + """
SELECT run_id, ceil(epoch)::int AS epoch, count(*) AS steps,
       count(*) FILTER (WHERE isnan(loss)) AS nan_steps,
       avg(loss) FILTER (WHERE NOT isnan(loss)) AS mean_loss,
       arg_max(learning_rate, global_step) AS last_learning_rate
FROM s GROUP BY ALL
"""
