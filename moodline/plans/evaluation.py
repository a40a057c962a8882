"""Jobs over logged evaluation outputs and over labelled test reviews.

``eval_outputs`` rows equal in (run_id, epoch, review_id) are copies and count
once in every metric; they are removed with one de-duplicating aggregate
keyed on those columns.  Row-level jobs (probabilities, classes, names) keep
every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import scores
from moodline.functions.tokens import word_tokens
from moodline.operators import metrics
from moodline.operators.linear import linear_logits, models_from_tables
from moodline.plans.common import latest_by_review, reviews
from moodline.session import cut_lineage
from moodline.sources.tables import read_table

RUN_KEYS = ("run_id", "epoch")
EVAL_KEYS = ("run_id", "epoch", "review_id")


def eval_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_outputs")


def distinct_eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_outputs(spark, data_dir).dropDuplicates(list(EVAL_KEYS))


# DuckDB: predicted class of logged logits (null for null, NaN or infinite logits).
_PRED_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, epoch, review_id) * FROM eval_outputs),
p AS (
  SELECT *, CASE WHEN logits IS NULL OR len(list_filter(logits, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
                 THEN NULL ELSE list_position(logits, list_max(logits)) - 1 END AS prediction
  FROM e),
c AS (SELECT run_id, epoch, label, prediction, count(*) AS n FROM p GROUP BY ALL),
k AS (
  SELECT run_id, epoch, label AS class_id FROM c WHERE prediction IS NOT NULL
  UNION SELECT run_id, epoch, prediction FROM c WHERE prediction IS NOT NULL),
cm AS (
  SELECT k.run_id, k.epoch, k.class_id,
    coalesce(sum(n) FILTER (WHERE label = k.class_id AND prediction = k.class_id), 0) AS tp,
    coalesce(sum(n) FILTER (WHERE prediction = k.class_id AND label <> k.class_id), 0) AS fp,
    coalesce(sum(n) FILTER (WHERE label = k.class_id AND prediction <> k.class_id), 0) AS fn
  FROM k JOIN c ON c.run_id = k.run_id AND c.epoch = k.epoch AND c.prediction IS NOT NULL
  GROUP BY ALL)
"""

CONFUSION_COUNTS_SQL = _PRED_SQL + "SELECT run_id, epoch, label, prediction, n AS rows FROM c"

CLASS_METRICS_SQL = _PRED_SQL + """
SELECT run_id, epoch, class_id, tp, fp, fn, 2.0 * tp / (2 * tp + fp + fn) AS f1 FROM cm
"""

MACRO_F1_SQL = _PRED_SQL + """
SELECT run_id, epoch, avg(2.0 * tp / (2 * tp + fp + fn)) AS f1_macro FROM cm GROUP BY ALL
"""

ACCURACY_SQL = _PRED_SQL + """
SELECT run_id, epoch,
       sum(n) FILTER (WHERE label = prediction) / sum(n) FILTER (WHERE prediction IS NOT NULL) AS accuracy,
       sum(n) FILTER (WHERE prediction IS NOT NULL) AS counted
FROM c GROUP BY ALL
"""

COMPUTE_EVAL_METRICS_SQL = _PRED_SQL + """,
a AS (
  SELECT run_id, epoch,
       coalesce(sum(n) FILTER (WHERE label = prediction), 0) / sum(n) FILTER (WHERE prediction IS NOT NULL) AS accuracy,
       coalesce(sum(n) FILTER (WHERE prediction IS NOT NULL), 0) AS counted,
       coalesce(sum(n) FILTER (WHERE prediction IS NULL), 0) AS skipped
  FROM c GROUP BY ALL),
f AS (SELECT run_id, epoch, avg(2.0 * tp / (2 * tp + fp + fn)) AS f1_macro FROM cm GROUP BY ALL)
SELECT a.run_id, a.epoch, accuracy, f1_macro, counted, skipped FROM a LEFT JOIN f USING (run_id, epoch)
"""

COMPARE_RUNS_SQL = _PRED_SQL + """,
r AS (SELECT run_id, epoch, review_id, label = prediction AS good FROM p WHERE prediction IS NOT NULL),
paired AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, epoch,
         count(*) FILTER (WHERE a.good AND b.good) AS both_right, count(*) FILTER (WHERE a.good AND NOT b.good) AS only_a_right,
         count(*) FILTER (WHERE b.good AND NOT a.good) AS only_b_right, count(*) FILTER (WHERE NOT a.good AND NOT b.good) AS both_wrong
  FROM r a JOIN r b USING (epoch, review_id) WHERE a.run_id < b.run_id GROUP BY ALL),
tested AS (SELECT *, (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS chi_square FROM paired)
SELECT *, CASE WHEN chi_square > 3.841 THEN CASE WHEN only_a_right > only_b_right THEN run_a ELSE run_b END END AS better FROM tested
"""

CROSS_ENTROPY_SQL = """
WITH e AS (SELECT DISTINCT ON (run_id, epoch, review_id) * FROM eval_outputs),
k AS (SELECT * FROM e WHERE logits IS NOT NULL
        AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)
SELECT run_id, epoch,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
           - logits[label + 1]) AS cross_entropy,
       count(*) AS counted
FROM k GROUP BY ALL
"""

_ROW_PRED_SQL = """
WITH p AS (
  SELECT *, logits IS NOT NULL AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS ok
  FROM eval_outputs)
"""

ARGMAX_CLASS_SQL = _ROW_PRED_SQL + """
SELECT run_id, epoch, review_id,
       CASE WHEN ok THEN list_position(logits, list_max(logits)) - 1 END AS prediction FROM p
"""

DECODE_LABEL_SQL = _ROW_PRED_SQL + """
SELECT run_id, epoch, review_id,
       CASE WHEN ok THEN ['negative', 'positive'][list_position(logits, list_max(logits))] END AS label FROM p
"""

SOFTMAX_SCORES_SQL = _ROW_PRED_SQL + """
SELECT run_id, epoch, review_id,
       CASE WHEN ok THEN list_transform(logits, lambda x: exp(x - list_max(logits)) /
            list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) END AS probs FROM p
"""


#: Chi-square with one degree of freedom is larger than this by chance in 5% of all cases.
CHI_SQUARE_5_PERCENT = 3.841


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every two runs on the reviews that both predicted in an epoch, with McNemar's test.

    The outcomes of all runs on a review meet in one array, from which its
    pairs of runs are read; rows are shuffled once and never joined.
    """
    right = (F.col("label") == scores.argmax("logits")).alias("right")
    outcomes = eval_outputs(spark, data_dir).select("epoch", "review_id", "run_id", right).where("right is not null")
    by_review = outcomes.groupBy("epoch", "review_id").agg(F.collect_set(F.struct("run_id", "right")).alias("runs"))
    pairs = by_review.select("epoch", F.expr("""inline(flatten(transform(runs, a -> transform(
        filter(runs, b -> b.run_id > a.run_id),
        b -> struct(a.run_id as run_a, b.run_id as run_b, a.right as a, b.right as b)))))"""))
    counts = {"both_right": "a and b", "only_a_right": "a and not b", "only_b_right": "b and not a", "both_wrong": "not a and not b"}
    counted = pairs.groupBy("run_a", "run_b", "epoch").agg(*[F.count_if(F.expr(x)).alias(name) for name, x in counts.items()])
    apart = F.col("only_a_right") - F.col("only_b_right")
    tested = counted.withColumn("chi_square", F.try_divide(apart * apart, F.col("only_a_right") + F.col("only_b_right")))
    winner = F.when(apart > 0, F.col("run_a")).otherwise(F.col("run_b"))
    return tested.withColumn("better", F.when(F.col("chi_square") > CHI_SQUARE_5_PERCENT, winner))


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every logged evaluation row."""
    e = eval_outputs(spark, data_dir)
    return e.select("run_id", "epoch", "review_id", scores.softmax("logits").alias("probs"))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class index of every logged evaluation row (lowest index on a tie)."""
    e = eval_outputs(spark, data_dir)
    return e.select("run_id", "epoch", "review_id", scores.argmax("logits").alias("prediction"))


def decode_label(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = scores.DEFAULT_CLASSES
) -> DataFrame:
    """Class name of every logged evaluation row's largest logit."""
    e = eval_outputs(spark, data_dir)
    return e.select("run_id", "epoch", "review_id", scores.decode_label("logits", classes).alias("label"))


def score_map(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = scores.DEFAULT_CLASSES
) -> DataFrame:
    """Class name to probability for every logged evaluation row."""
    e = eval_outputs(spark, data_dir)
    return e.select("run_id", "epoch", "review_id", scores.score_map("logits", classes).alias("scores"))


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_eval_rows(spark, data_dir).withColumn("prediction", scores.argmax("logits"))
    return metrics.confusion_counts(rows, "label", "prediction", RUN_KEYS)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct evaluation rows per run, epoch, label and predicted class."""
    return _confusion(spark, data_dir).select(
        "run_id", "epoch", "label", "prediction", F.col("rows").cast("bigint")
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, FP, FN and F1 per run, epoch and class."""
    t = metrics.class_metrics(_confusion(spark, data_dir), RUN_KEYS)
    return t.select("run_id", "epoch", "class_id", "tp", "fp", "fn", "f1")


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-class F1 per run and epoch."""
    return metrics.macro_f1(metrics.class_metrics(_confusion(spark, data_dir), RUN_KEYS), RUN_KEYS)


def macro_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro-F1 per run and epoch with its 95% confidence interval, so that chance differences are not taken for progress."""
    return metrics.macro_f1_intervals(_confusion(spark, data_dir), RUN_KEYS)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per run and epoch, with the number of counted rows."""
    a = metrics.accuracy(_confusion(spark, data_dir), RUN_KEYS)
    return a.select("run_id", "epoch", "accuracy", "counted")


def compute_eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 per run and epoch, with counted and skipped rows."""
    rows = distinct_eval_rows(spark, data_dir).withColumn("prediction", scores.argmax("logits"))
    return metrics.evaluate_predictions(rows, "label", "prediction", RUN_KEYS).select(
        "run_id", "epoch", "accuracy", "f1_macro", "counted", "skipped"
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of logged logits against true labels per run and epoch."""
    return metrics.mean_cross_entropy(distinct_eval_rows(spark, data_dir), "logits", "label", RUN_KEYS)


# --- metrics of linear models on labelled test reviews -----------------------

def score_models(spark: SparkSession, data_dir: str, models: dict) -> DataFrame:
    """(model key, label, prediction, p) for every usable test review under every model.

    Every labelled row of the test split is tokenised once and scored by all
    models in one row-local projection;
    only then are rows reduced to keys, flags, labels and per-model results
    and the newest copy of each review chosen, so review text is never
    shuffled and the newest-copy step is a hash aggregate of fixed-width
    columns.  One explode turns the per-model results into rows, so all
    models are evaluated by a single aggregate keyed by model.
    """
    rows = reviews(spark, data_dir).select(
        "review_id", "crawled_at", "split", "label", "text",
        F.when((F.col("split") == "test") & F.col("label").isin(0, 1), word_tokens("text")).alias("_tokens"),
    )
    keys = sorted(models)
    for i, k in enumerate(keys):
        rows = linear_logits(rows, models[k], tokens="_tokens", key=("review_id", "crawled_at"), out=f"_z{i}")
    compact = rows.select(
        "review_id", "crawled_at", (F.col("split") == "test").alias("is_test"), "label",
        F.col("text").isNotNull().alias("has_text"),
        *[scores.argmax(f"_z{i}").alias(f"_pred{i}") for i in range(len(keys))],
        *[F.get(scores.softmax(f"_z{i}"), 1).alias(f"_p{i}") for i in range(len(keys))],
    )
    latest = latest_by_review(compact).where(F.col("is_test") & F.col("label").isin(0, 1) & F.col("has_text"))
    results = F.array(*[
        F.struct(F.lit(k).alias("model_key"), F.col(f"_pred{i}").alias("prediction"), F.col(f"_p{i}").alias("p"))
        for i, k in enumerate(keys)
    ])
    return latest.select("review_id", "label", F.inline(results))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 of every two-class model on the test reviews, side by side, in one pass."""
    models = read_table(spark, data_dir, "models")
    weights = read_table(spark, data_dir, "model_weights")
    ids = [r["model_id"] for r in models.where(F.size("classes") == 2).select("model_id").collect()]
    loaded = models_from_tables(models, weights, ids) if ids else {}
    m = metrics.evaluate_predictions(score_models(spark, data_dir, loaded), "label", "prediction", ["model_key"])
    names = spark.createDataFrame([(k, v.name) for k, v in loaded.items()], "model_key bigint, name string")
    return names.join(m, "model_key", "left").select(
        F.col("model_key").alias("model_id"), "name", "accuracy", "f1_macro",
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("test_rows"),
    )


def evaluate_run_checkpoints(spark: SparkSession, data_dir: str, run_id: int = 900) -> DataFrame:
    """Accuracy and macro-F1 on the test reviews for each saved epoch checkpoint of a run, in one pass."""
    models = read_table(spark, data_dir, "models")
    weights = read_table(spark, data_dir, "model_weights")
    ckpts = {r["model_id"]: r["epoch"] for r in models.where(F.col("run_id") == run_id).select("model_id", "epoch").collect()}
    loaded = models_from_tables(models, weights, list(ckpts)) if ckpts else {}
    by_epoch = {ckpts[k]: v for k, v in loaded.items()}
    m = metrics.evaluate_predictions(score_models(spark, data_dir, by_epoch), "label", "prediction", ["model_key"])
    saved = spark.createDataFrame([(epoch,) for epoch in by_epoch], "model_key bigint")
    return saved.join(m, "model_key", "left").select(
        F.col("model_key").cast("int").alias("epoch"), "accuracy", "f1_macro",
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("test_rows"),
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of always predicting the training split's most common label (0 on a tie).

    The majority is one number from a grouped count; it is brought to the
    driver and applied to the test rows as a constant.  The usable rows
    (flags and labels only) are checkpointed once, so both passes read them
    without recomputing the newest copies and nothing stays cached.
    """
    cols = [
        "review_id", "crawled_at", (F.col("split") == "train").alias("is_train"),
        (F.col("split") == "test").alias("is_test"), "label", F.col("text").isNotNull().alias("has_text"),
    ]
    latest = latest_by_review(reviews(spark, data_dir).select(*cols))
    usable = cut_lineage(
        latest.where(F.col("label").isin(0, 1) & F.col("has_text") & (F.col("is_train") | F.col("is_test")))
        .select("is_train", "is_test", "label")
    )
    counts = {r["label"]: r["n"] for r in usable.where(F.col("is_train")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    majority = max(sorted(counts), key=lambda k: (counts[k], -k)) if counts else 0
    test = usable.where(F.col("is_test")).select("label", F.lit(majority).alias("majority"))
    m = metrics.evaluate_predictions(test, "label", "majority")
    return m.select(
        F.lit(majority).cast("int").alias("majority"), "accuracy", "f1_macro",
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("test_rows"),
    )


MAJORITY_BASELINE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) AS rn FROM reviews)
  WHERE rn = 1 AND label IN (0, 1) AND text IS NOT NULL),
maj AS (
  SELECT coalesce((SELECT label FROM latest WHERE split = 'train' GROUP BY label
                   ORDER BY count(*) DESC, label LIMIT 1), 0) AS majority),
t AS (SELECT label, majority FROM latest, maj WHERE split = 'test'),
k AS (SELECT label AS c FROM t UNION SELECT majority FROM t),
f AS (
  SELECT c, 2.0 * count(*) FILTER (WHERE label = c AND majority = c) /
         (2 * count(*) FILTER (WHERE label = c AND majority = c)
          + count(*) FILTER (WHERE majority = c AND label <> c)
          + count(*) FILTER (WHERE label = c AND majority <> c)) AS f1
  FROM k, t GROUP BY c)
SELECT (SELECT majority FROM maj) AS majority,
       (SELECT avg(CASE WHEN label = majority THEN 1.0 ELSE 0.0 END) FROM t) AS accuracy,
       (SELECT avg(f1) FROM f) AS f1_macro,
       (SELECT count(*) FROM t) AS test_rows
"""

_TEST_SCORED_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) AS rn FROM reviews)
  WHERE rn = 1 AND split = 'test' AND label IN (0, 1) AND text IS NOT NULL),
m AS (SELECT * FROM models WHERE {model_filter}),
toks AS (
  SELECT review_id, label, regexp_extract_all(lower(text), '{pattern}')[1:254] AS t FROM latest),
pairs AS (
  SELECT m.model_id, toks.review_id, toks.label,
         unnest(CASE WHEN m."binary" THEN list_distinct(toks.t) ELSE toks.t END) AS token
  FROM m, toks),
s AS (
  SELECT p.model_id, p.review_id,
    sum(CASE WHEN w.class_id = 0 THEN w.weight END) AS s0,
    sum(CASE WHEN w.class_id = 1 THEN w.weight END) AS s1
  FROM pairs p JOIN model_weights w ON w.model_id = p.model_id AND w.token = p.token GROUP BY ALL),
z AS (
  SELECT m.model_id, m.name, m.epoch, toks.review_id, toks.label,
         m.bias[1] + coalesce(s.s0, 0) AS z0, m.bias[2] + coalesce(s.s1, 0) AS z1
  FROM m CROSS JOIN toks LEFT JOIN s ON s.model_id = m.model_id AND s.review_id = toks.review_id),
p AS (SELECT *, CASE WHEN z1 > z0 THEN 1 ELSE 0 END AS pred FROM z),
k AS (SELECT DISTINCT model_id, label AS c FROM p UNION SELECT DISTINCT model_id, pred FROM p),
f AS (
  SELECT k.model_id, k.c, 2.0 * count(*) FILTER (WHERE label = c AND pred = c) /
     (2 * count(*) FILTER (WHERE label = c AND pred = c) + count(*) FILTER (WHERE pred = c AND label <> c)
      + count(*) FILTER (WHERE label = c AND pred <> c)) AS f1
  FROM k JOIN p USING (model_id) GROUP BY ALL),
agg AS (
  SELECT model_id, any_value(name) AS name, any_value(epoch) AS epoch,
         avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS test_rows
  FROM p GROUP BY model_id)
"""


def _test_scored_sql(model_filter: str) -> str:
    from moodline.functions.tokens import WORD_TOKEN_PATTERN_RE2

    return _TEST_SCORED_SQL.format(model_filter=model_filter, pattern=WORD_TOKEN_PATTERN_RE2)


COMPARE_MODELS_SQL = _test_scored_sql("len(classes) = 2") + """
SELECT agg.model_id, name, accuracy, (SELECT avg(f1) FROM f WHERE f.model_id = agg.model_id) AS f1_macro, test_rows
FROM agg
"""

EVALUATE_RUN_CHECKPOINTS_SQL = _test_scored_sql("run_id = 900") + """
SELECT epoch, accuracy, (SELECT avg(f1) FROM f WHERE f.model_id = agg.model_id) AS f1_macro, test_rows
FROM agg
"""


CALIBRATION_REPORT_SQL = _test_scored_sql("len(classes) = 2") + """
SELECT model_id, least(floor(p * 10), 9)::int AS bin, count(*) AS reviews, avg(p) AS mean_score_positive,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM (SELECT model_id, label, exp(z1 - greatest(z0, z1)) / (exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1))) AS p FROM z)
GROUP BY ALL
"""
