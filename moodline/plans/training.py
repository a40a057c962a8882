"""Jobs that train, checkpoint, save and evaluate classifiers on the review corpus.

Training and test examples are the newest copy of each review whose label is
0 or 1 and whose text is present, in split ``train`` or ``test``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.tokens import WORD_TOKEN_PATTERN_RE2, counted_tokens
from moodline.operators import epoch_training, metrics, training
from moodline.operators.linear import predict
from moodline.plans.common import latest_by_review, reviews
from moodline.plans.training_logs import loss_windows
from moodline.session import cut_lineage, run_dir
from moodline.sources import bundles
from moodline.sources.corpus import is_example, read_reviews
from moodline.sources.tables import read_table, table_path

MAX_LENGTH = 256


def labelled_examples(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test examples as counted tokens, to which texts are cut before the newest copies are chosen."""
    tokens = F.when(is_example(), counted_tokens("text", MAX_LENGTH)).alias("tokens")
    latest = latest_by_review(rows.select(
        "review_id", "crawled_at", "split", "label", F.col("text").isNotNull().alias("has_text"), tokens))
    usable = latest.where(is_example("has_text"))
    return tuple(usable.where(F.col("split") == s).select("review_id", "label", "tokens") for s in ("train", "test"))


def training_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 3) -> DataFrame:
    """Tokens found in at least ``min_df`` training reviews, with their document frequency."""
    train, _ = labelled_examples(reviews(spark, data_dir))
    return training.token_document_frequency(train, "tokens", min_df)


# DuckDB: document frequency of the counted tokens (first 254) over the newest
# copy of each usable training review, kept from three reviews on.
TRAINING_VOCABULARY_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) AS rn FROM reviews)
  WHERE rn = 1 AND label IN (0, 1) AND text IS NOT NULL AND split = 'train'),
docs AS (SELECT list_distinct(regexp_extract_all(lower(text), '{WORD_TOKEN_PATTERN_RE2}')[1:254]) AS toks FROM latest)
SELECT token, count(*) AS doc_freq FROM (SELECT unnest(toks) AS token FROM docs)
GROUP BY token HAVING count(*) >= 3
"""


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bag-of-tokens classifier on the training reviews and return its weight table.

    The bias, class names and binary flag are saved with the weights as a
    bundle in the shared folder.
    """
    train, _ = labelled_examples(reviews(spark, data_dir))
    model = training.fit_classifier(train, tokens="tokens")
    bundles.save_bundle(model, f"{run_dir(spark, 'fit-classifier')}/bundle")
    return model.weights.select("token", "class_id", "weight")


def fit_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-class head on frozen sentence vectors of training reviews; predict the test reviews."""
    cols = [
        "review_id", "crawled_at", (F.col("split") == "train").alias("is_train"),
        (F.col("split") == "test").alias("is_test"), "label", F.col("text").isNotNull().alias("has_text"),
    ]
    latest = latest_by_review(reviews(spark, data_dir).select(*cols))
    usable = latest.where(F.col("label").isin(0, 1) & F.col("has_text") & (F.col("is_train") | F.col("is_test")))
    vectors = read_table(spark, data_dir, "sentence_vectors").where(F.col("vector").isNotNull())
    joined = usable.join(vectors, "review_id")
    head = training.fit_head(joined.where(F.col("is_train")))
    test = training.head_scores(head, joined.where(F.col("is_test")))
    score = F.get(F.col("probs"), 1)
    return test.select(
        "review_id", F.col("label").cast("int"), score.alias("score_positive"),
        F.when(score > 0.5, 1).otherwise(0).alias("prediction"),
    )


def fit_save_load_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier, save it as a bundle, load it back, and predict the test reviews with the copy."""
    train, test = labelled_examples(reviews(spark, data_dir))
    model = training.fit_classifier(train, tokens="tokens")
    path = f"{run_dir(spark, 'fit-save-load')}/bundle"
    bundles.save_bundle(model, path, vocab=None)
    loaded = bundles.load_bundle(spark, path)
    scored = predict(test.withColumnRenamed("label", "true_label"), loaded, key=("review_id",), tokens="tokens")
    return scored.select(
        "review_id", F.col("true_label").alias("label"), "prediction", F.get(F.col("probs"), 1).alias("score_positive")
    )


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 16, shards: int = 4,
                   epochs: int = 2, seed: int = 42) -> DataFrame:
    """Per-device mini-batches of the training reviews for each epoch, reshuffled every epoch."""
    flags = reviews(spark, data_dir).select(
        "review_id", "crawled_at", is_example("text is not null").alias("usable"), (F.col("split") == "train").alias("is_train"))
    train = latest_by_review(flags).where("usable and is_train")
    return training.assign_batches(train.select("review_id"), "review_id", batch_size, shards, epochs, seed)


def _train_run(spark: SparkSession, data_dir: str, corpus_path: str | None = None):
    """Train for two epochs; evaluate, checkpoint and log after each; save the final bundle."""
    source = read_reviews(spark, corpus_path or table_path(data_dir, "reviews"))
    train, test = labelled_examples(source)
    # Every epoch scores the test split; checkpoint it once rather than pin it in executor memory.
    test = cut_lineage(test)
    vocab = read_table(spark, data_dir, "vocab")
    out = run_dir(spark, "train")
    results = []

    def after_epoch(epoch: int, model) -> None:
        scored = predict(test.withColumnRenamed("label", "true_label"), model, key=("review_id",), tokens="tokens")
        m = metrics.evaluate_predictions(scored, "true_label", "prediction").first()
        results.append((epoch, m["accuracy"], m["f1_macro"], m["counted"]))

    run = epoch_training.fit_epochs(train, out, vocab, after_epoch, tokens="tokens")
    _save_log(run)
    bundles.save_bundle(run.model, f"{out}/final", vocab=vocab)
    metrics_df = spark.createDataFrame(results, "epoch int, accuracy double, f1_macro double, test_rows bigint")
    return run, metrics_df, out


def _save_log(run: epoch_training.EpochRun) -> None:
    """Save the steps of a run and their mean loss per 50 steps beside its checkpoints."""
    run.steps.write.parquet(f"{run.path}/steps")
    loss_windows(run.steps.withColumn("run_id", F.lit(0).cast("bigint"))).write.parquet(f"{run.path}/loss_log")


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two epochs of mini-batches, evaluating the test split and checkpointing after each.

    Returns one row per epoch with accuracy, macro-F1 and the number of test reviews.
    """
    _, metrics_df, _ = _train_run(spark, data_dir)
    return metrics_df


def fit_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-step training log of an epoch trainer: step, fractional epoch, loss, rate, gradient norm."""
    train, _ = labelled_examples(reviews(spark, data_dir))
    return epoch_training.fit_epochs(train, tokens="tokens").steps


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for one epoch, stop, go on from the saved files, and report the loss of the whole run.

    One ``window`` row per complete 50 steps, counted across both epochs, and
    one ``run`` row for all steps.
    """
    train, _ = labelled_examples(reviews(spark, data_dir))
    path = run_dir(spark, "resumed")
    vocab = read_table(spark, data_dir, "vocab")
    epoch_training.start_run(train, path, tokens="tokens")
    epoch_training.continue_run(spark, path, until=1, vocab=vocab)
    run = epoch_training.continue_run(spark, path, vocab=vocab)
    _save_log(run)
    windows = spark.read.parquet(f"{path}/loss_log").select(F.lit("window").alias("kind"), "step", "mean_loss")
    whole = run.steps.agg(F.max("global_step").alias("step"), F.avg("loss").alias("mean_loss"))
    return windows.unionByName(whole.where("step is not null").select(F.lit("run").alias("kind"), "step", "mean_loss"))


def epoch_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two epochs, checkpoint each with its optimizer state, and list what was saved."""
    _, _, out = _train_run(spark, data_dir)
    saved = spark.read.schema(bundles.METADATA_SCHEMA).json(f"{out}/checkpoints/*/metadata")
    return saved.select(F.col("model_id").cast("int").alias("epoch"), "classes", "max_length")
