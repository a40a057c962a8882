"""Jobs that score, tokenise and summarise the review corpus.

Scoring is row-local for lexicon models, so every job here scores rows
first and only then shuffles: de-duplication and grouping move a handful of
numbers per review, never its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions import text as textfn
from moodline.functions.tokens import WORD_TOKEN_PATTERN_RE2, content_limit, passages, word_tokens
from moodline.operators.linear import linear_logits as add_linear_logits
from moodline.operators.linear import predict, token_contributions, weighted_tokens
from moodline.plans.common import latest_by_review, load_linear_model, reviews
from moodline.sources.corpus import latest_copies, select_split as pick_split
from moodline.sources.corpus import store_corpus
from moodline.sources.tables import REVIEWS
from moodline.session import run_dir

_P = WORD_TOKEN_PATTERN_RE2

# DuckDB statement of model-1 scores for every reviews row (one row per row).
_SCORED_ROWS_SQL = f"""
WITH m AS (SELECT classes, bias, "binary" AS bin, max_length FROM models WHERE model_id = 1),
r AS (
  SELECT row_number() OVER () AS rid, reviews.*,
         regexp_extract_all(lower(text), '{_P}')[1:(SELECT max_length - 2 FROM m)] AS toks
  FROM reviews),
tk AS (
  SELECT rid, unnest(CASE WHEN (SELECT bin FROM m) THEN list_distinct(toks) ELSE toks END) AS token FROM r),
s AS (
  SELECT tk.rid,
         sum(CASE WHEN w.class_id = 0 THEN w.weight END) AS s0,
         sum(CASE WHEN w.class_id = 1 THEN w.weight END) AS s1
  FROM tk JOIN model_weights w ON w.model_id = 1 AND w.token = tk.token GROUP BY tk.rid),
z AS (
  SELECT r.*, m.bias[1] + coalesce(s.s0, 0) AS z0, m.bias[2] + coalesce(s.s1, 0) AS z1
  FROM r CROSS JOIN m LEFT JOIN s USING (rid)),
scored AS (
  SELECT z.*,
    CASE WHEN text IS NULL THEN NULL WHEN z1 > z0 THEN 1 ELSE 0 END AS prediction,
    CASE WHEN text IS NULL THEN NULL ELSE exp(z0 - greatest(z0, z1)) /
      (exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1))) END AS score_negative,
    CASE WHEN text IS NULL THEN NULL ELSE exp(z1 - greatest(z0, z1)) /
      (exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1))) END AS score_positive
  FROM z)
"""

PREDICT_REVIEWS_SQL = _SCORED_ROWS_SQL + """
SELECT review_id,
       CASE prediction WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' END AS label,
       score_negative, score_positive
FROM scored
"""

DISPLAY_LABEL_SQL = _SCORED_ROWS_SQL + """
SELECT review_id,
       CASE prediction WHEN 1 THEN '\U0001F60A POSITIVE' WHEN 0 THEN '\U0001F61E NEGATIVE' END AS display
FROM scored
"""

SCORES_LONG_SQL = _SCORED_ROWS_SQL + """
SELECT review_id, 'NEGATIVE' AS class, score_negative AS score FROM scored WHERE text IS NOT NULL
UNION ALL
SELECT review_id, 'POSITIVE' AS class, score_positive AS score FROM scored WHERE text IS NOT NULL
"""

# Latest copy per review, as DuckDB picks it.
_LATEST_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) AS rn FROM scored)
  WHERE rn = 1)
"""

MISCLASSIFIED_REVIEWS_SQL = _SCORED_ROWS_SQL + ", " + _LATEST_SQL + """
SELECT review_id, label, prediction, score_positive
FROM latest
WHERE split = 'test' AND label IN (0, 1) AND text IS NOT NULL AND prediction <> label
"""

MOVIE_SENTIMENT_SUMMARY_SQL = _SCORED_ROWS_SQL + ", " + _LATEST_SQL + """
SELECT movie_id,
       count(*) AS reviews,
       count(text) AS scored,
       count(*) FILTER (WHERE prediction = 1) AS predicted_positive,
       avg(score_positive) AS mean_score_positive
FROM latest GROUP BY movie_id
"""

TOKENIZE_WORDS_SQL = f"""
SELECT review_id, crawled_at, regexp_extract_all(lower(text), '{_P}') AS tokens FROM reviews
"""

LINEAR_LOGITS_SQL = _SCORED_ROWS_SQL + """
SELECT review_id, CASE WHEN text IS NULL THEN NULL ELSE [z0, z1] END AS logits FROM scored
"""

EXPLAIN_PREDICTIONS_SQL = _SCORED_ROWS_SQL + ", " + _LATEST_SQL + """,
apart AS (
  SELECT token, sum(CASE class_id WHEN 1 THEN weight WHEN 0 THEN -weight END) AS apart
  FROM model_weights WHERE model_id = 1 GROUP BY token)
SELECT review_id, token, count(*) AS occurrences, apart * CASE WHEN (SELECT bin FROM m) THEN 1 ELSE count(*) END AS contribution
FROM (SELECT review_id, unnest(toks) AS token FROM latest) JOIN apart USING (token)
WHERE apart <> 0 GROUP BY review_id, token, apart
"""

TRUNCATION_REPORT_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) AS rn FROM reviews)
  WHERE rn = 1 AND text IS NOT NULL),
n AS (SELECT split, len(regexp_extract_all(lower(text), '{_P}')) AS n FROM latest)
SELECT split, count(*) AS reviews, count(*) FILTER (WHERE n > 254) AS truncated,
       count(*) FILTER (WHERE n > 254) / count(*) AS share, max(n) AS max_tokens
FROM n GROUP BY split
"""

LABEL_BALANCE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) AS rn FROM reviews)
  WHERE rn = 1)
SELECT split, label, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM latest GROUP BY split, label
"""

SELECT_SPLIT_SQL = "SELECT * FROM reviews WHERE split = 'test'"

WRITE_PREDICTIONS_SQL = PREDICT_REVIEWS_SQL

REFRESH_REVIEW_PREDICTIONS_SQL = _SCORED_ROWS_SQL + ", " + _LATEST_SQL + """
SELECT review_id, crawled_at,
       CASE prediction WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' END AS label,
       score_negative, score_positive
FROM latest
"""

READ_CORPUS_SQL = """
SELECT * FROM reviews
WHERE text IS NOT NULL AND (
  (split IN ('train', 'test') AND label IN (0, 1)) OR (split = 'unsupervised' AND label = -1))
"""


def predict_reviews(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Label every review row with a linear model and give both class probabilities."""
    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "text")
    scored = predict(rows, model, key=("review_id", "crawled_at"))
    return scored.select(
        "review_id", "label",
        *[F.col(f"score_{c}") for c in model.classes],
    )


def linear_logits(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Every class's logit for each review row under model ``model_id``."""
    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "text")
    return add_linear_logits(rows, model, key=("review_id", "crawled_at")).select("review_id", "logits")


def explain_predictions(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Which tokens pushed the prediction of each review's newest copy towards positive or negative, and how far.

    Texts are cut to tokens that count before copies are compared, so no text is shuffled.
    """
    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", weighted_tokens(word_tokens("text"), model).alias("tokens"))
    return token_contributions(latest_by_review(rows), model, ["review_id"])


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word and punctuation tokens of every review row."""
    return reviews(spark, data_dir).select("review_id", "crawled_at", word_tokens("text").alias("tokens"))


def display_label(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """The result card's headline for each review row's predicted label."""
    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "text")
    scored = predict(rows, model, key=("review_id", "crawled_at"))
    return scored.select("review_id", textfn.display_label("label").alias("display"))


def _class_rows(spark: SparkSession, data_dir: str, model_id: int) -> DataFrame:
    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "text").where(F.col("text").isNotNull())
    scored = predict(rows, model, key=("review_id", "crawled_at"))
    names = F.array(*[F.lit(c) for c in model.classes])
    return scored.select(
        "review_id",
        F.inline(F.arrays_zip(F.transform(names, F.upper).alias("class"), F.col("probs").alias("score"))),
    )


def scores_long(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """One row per review row and class, with the upper-cased class name and its probability."""
    return _class_rows(spark, data_dir, model_id).select("review_id", "class", "score")


def score_percent(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Each class probability as a raw percentage and as text with one decimal."""
    rows = _class_rows(spark, data_dir, model_id)
    pct = F.col("score") * 100.0
    return rows.select("review_id", "class", pct.alias("pct"), textfn.percent_text(pct).alias("percent"))


def misclassified_reviews(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Labelled test reviews the model gets wrong, with its positive probability."""
    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select(
        "review_id", "crawled_at", "split", F.col("label").alias("true_label"), "text"
    )
    scored = predict(rows, model, key=("review_id", "crawled_at")).select(
        "review_id", "crawled_at", (F.col("split") == "test").alias("is_test"), "true_label",
        F.col("text").isNotNull().alias("has_text"), "prediction", "score_positive",
    )
    latest = latest_by_review(scored)
    return latest.where(
        F.col("is_test") & F.col("true_label").isin(0, 1) & F.col("has_text")
        & (F.col("prediction") != F.col("true_label"))
    ).select("review_id", F.col("true_label").alias("label"), "prediction", "score_positive")


def _scored_latest(spark: SparkSession, data_dir: str, model_id: int, extra=()) -> tuple[DataFrame, object]:
    """Newest copy of every review with its model scores; texts are scored before the shuffle."""
    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "text", *extra)
    scored = predict(rows, model, key=("review_id", "crawled_at")).select(
        "review_id", "crawled_at", *extra,
        F.col("text").isNotNull().alias("has_text"), "prediction",
        *[F.col(f"score_{c}") for c in model.classes],
    )
    return latest_by_review(scored), model


def movie_sentiment_summary(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Per title: distinct reviews, how many are scored and called positive, mean positive score.

    The aggregation is a hash aggregate with map-side partial sums, so a title
    holding a large share of all reviews costs no more than any other.
    """
    latest, model = _scored_latest(spark, data_dir, model_id, extra=("movie_id",))
    positive = model.classes.index("positive") if "positive" in model.classes else 1
    return latest.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("has_text"), 1)).alias("scored"),
        F.count(F.when(F.col("prediction") == positive, 1)).alias("predicted_positive"),
        F.avg(F.when(F.col("has_text"), F.col(f"score_{model.classes[positive]}"))).alias("mean_score_positive"),
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_score_quantiles(spark: SparkSession, data_dir: str, model_id: int = 1, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the positive probability per split (newest copy, text present).

    ``percentile_approx`` merges fixed-size sketches, so the cost per split
    does not depend on how many reviews it holds.
    """
    latest, model = _scored_latest(spark, data_dir, model_id, extra=("split",))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_split = latest.where(F.col("has_text")).groupBy("split").agg(
        F.percentile_approx("score_positive", qs, accuracy).alias("values")
    )
    return per_split.select(
        "split", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("score_positive")))
    )


def truncation_report(spark: SparkSession, data_dir: str, max_length: int = 256) -> DataFrame:
    """Per split: reviews, how many exceed the content-token limit, their share, the longest count."""
    limit = content_limit(max_length)
    counted = reviews(spark, data_dir).select(
        "review_id", "crawled_at", "split", F.size(word_tokens("text")).alias("n"),
        F.col("text").isNotNull().alias("has_text"),
    )
    latest = latest_by_review(counted).where(F.col("has_text"))
    return latest.groupBy("split").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("n") > limit, 1)).alias("truncated"),
        (F.count(F.when(F.col("n") > limit, 1)) / F.count(F.lit(1))).alias("share"),
        F.max("n").cast("bigint").alias("max_tokens"),
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per split and label (newest copy), with each label's share of its split."""
    from pyspark.sql import Window

    latest = latest_copies(reviews(spark, data_dir).select("review_id", "crawled_at", "split", "label"))
    counts = latest.groupBy("split", "label").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("reviews") / total)


def select_split(spark: SparkSession, data_dir: str, name: str = "test") -> DataFrame:
    """All rows of one named split, unchanged; the split filter reaches the Parquet scan."""
    return pick_split(reviews(spark, data_dir), name)


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with its declared schema, store valid rows by split, quarantine the rest.

    Returns the valid rows as read back from the stored, split-partitioned copy.
    """
    valid_path, _ = store_corpus(reviews(spark, data_dir), run_dir(spark, "corpus"))
    cols = ["review_id", "movie_id", "split", "label", "text", "crawled_at"]
    return spark.read.schema(REVIEWS).parquet(valid_path).select(*cols)


def write_predictions(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Write every review row's prediction as JSON lines and as Parquet; return the JSON read back.

    Both copies overwrite their folders on a rerun.  Reviews are scanned and
    scored once, into the Parquet copy; the JSON copy is written from the
    stored records, so the text is never read twice.  The Parquet copy is
    checked to read back identically in the tests.
    """
    from pyspark.sql import types as T

    from moodline.sources import sinks

    model = load_linear_model(spark, data_dir, model_id)
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", "text")
    scored = predict(rows, model, key=("review_id", "crawled_at"))
    records = sinks.prediction_records(scored, "review_id", model.classes)
    out = run_dir(spark, "predictions")
    sinks.write_predictions(records, f"{out}/parquet", "parquet")
    sinks.write_predictions(spark.read.parquet(f"{out}/parquet"), f"{out}/json", "json")
    back = sinks.read_predictions(spark, f"{out}/json", "review_id", T.LongType(), model.classes)
    return back.select("review_id", "label", *[f"score_{c}" for c in model.classes])


def refresh_predictions(table, batch: DataFrame, model, name: str) -> DataFrame:
    """Score the crawl batch ``name`` of reviews and merge it into a predictions table.

    Texts are scored row-locally before the merge, so the merge shuffles only
    keys, timestamps and scores.
    """
    scored = predict(batch.select("review_id", "crawled_at", "text"), model, key=("review_id", "crawled_at"))
    return table.merge(
        scored.select("review_id", "crawled_at", "label", *[F.col(f"score_{c}") for c in model.classes]), name
    )


def predict_whole_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review from its whole text: passages as long as the model reads are scored alone and averaged by their tokens.

    Passages are scored where the text lies.  Copies fall together when a
    passage is two numbers, and the newest row of a review is chosen last.
    """
    model = load_linear_model(spark, data_dir)
    key = ["review_id", "crawled_at", "passage"]
    cut = passages("tokens", content_limit(model.max_length))
    rows = reviews(spark, data_dir).select("review_id", "crawled_at", word_tokens("text").alias("tokens"))
    parts = rows.select("review_id", "crawled_at", F.posexplode_outer(cut).alias("passage", "part"))
    scored = predict(parts.withColumn("passage", F.coalesce("passage", F.lit(0))), model, key=key, tokens="part")
    distinct = scored.select(*key, F.get("probs", 1).alias("p"), F.greatest(F.size("part"), F.lit(1)).alias("n")).dropDuplicates(key)
    whole = distinct.groupBy("review_id", "crawled_at").agg(
        F.count(F.lit(1)).cast("int").alias("passages"), F.max(F.when(F.col("passage") == 0, F.col("p"))).alias("first_score_positive"),
        (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("score_positive"))
    latest = latest_by_review(whole).where("score_positive is not null")  # reviews without a text have no score
    label = F.when(F.col("score_positive") > 0.5, F.lit(model.classes[1])).otherwise(F.lit(model.classes[0]))
    return latest.select("review_id", "passages", "first_score_positive", "score_positive", label.alias("label"))


PREDICT_WHOLE_REVIEWS_SQL = f"""
WITH m AS (SELECT classes, bias, "binary" AS bin, max_length - 2 AS size FROM models WHERE model_id = 1),
r AS (
  SELECT review_id, regexp_extract_all(lower(text), '{_P}') AS toks
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) AS rn FROM reviews)
  WHERE rn = 1 AND text IS NOT NULL),
parts AS (
  SELECT review_id, i, toks[i * size + 1 : (i + 1) * size] AS part
  FROM (SELECT *, unnest(range(greatest((len(toks) - 1) // size, 0) + 1)) AS i FROM r CROSS JOIN m)),
tk AS (SELECT review_id, i, unnest(CASE WHEN (SELECT bin FROM m) THEN list_distinct(part) ELSE part END) AS token FROM parts),
s AS (
  SELECT review_id, i, sum(CASE w.class_id WHEN 1 THEN w.weight ELSE -w.weight END) AS d
  FROM tk JOIN model_weights w ON w.model_id = 1 AND w.token = tk.token GROUP BY ALL),
p AS (
  SELECT review_id, i, greatest(len(part), 1) AS n, 1 / (1 + exp(-(bias[2] - bias[1] + coalesce(d, 0)))) AS p
  FROM parts CROSS JOIN m LEFT JOIN s USING (review_id, i)),
w AS (
  SELECT review_id, count(*) AS passages, max(p) FILTER (WHERE i = 0) AS first_score_positive, sum(p * n) / sum(n) AS score_positive
  FROM p GROUP BY review_id)
SELECT *, (SELECT classes FROM m)[CASE WHEN score_positive > 0.5 THEN 2 ELSE 1 END] AS label FROM w
"""
