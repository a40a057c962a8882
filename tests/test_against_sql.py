"""Every job that has a SQL statement of its result must match DuckDB on the same tables."""

from __future__ import annotations

import pytest

from moodline.plans import evaluation, models, monitoring, reviews, training, training_logs
from tests.conftest import duck, rows_of, sql_rows

CASES = {
    "predict_reviews": (reviews.predict_reviews, reviews.PREDICT_REVIEWS_SQL),
    "linear_logits": (reviews.linear_logits, reviews.LINEAR_LOGITS_SQL),
    "tokenize_words": (reviews.tokenize_words, reviews.TOKENIZE_WORDS_SQL),
    "display_label": (reviews.display_label, reviews.DISPLAY_LABEL_SQL),
    "scores_long": (reviews.scores_long, reviews.SCORES_LONG_SQL),
    "misclassified_reviews": (reviews.misclassified_reviews, reviews.MISCLASSIFIED_REVIEWS_SQL),
    "movie_sentiment_summary": (reviews.movie_sentiment_summary, reviews.MOVIE_SENTIMENT_SUMMARY_SQL),
    "truncation_report": (reviews.truncation_report, reviews.TRUNCATION_REPORT_SQL),
    "label_balance": (reviews.label_balance, reviews.LABEL_BALANCE_SQL),
    "select_split": (reviews.select_split, reviews.SELECT_SPLIT_SQL),
    "read_corpus": (reviews.read_corpus, reviews.READ_CORPUS_SQL),
    "write_predictions": (reviews.write_predictions, reviews.WRITE_PREDICTIONS_SQL),
    "softmax_scores": (evaluation.softmax_scores, evaluation.SOFTMAX_SCORES_SQL),
    "argmax_class": (evaluation.argmax_class, evaluation.ARGMAX_CLASS_SQL),
    "decode_label": (evaluation.decode_label, evaluation.DECODE_LABEL_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "class_metrics": (evaluation.class_metrics, evaluation.CLASS_METRICS_SQL),
    "macro_f1": (evaluation.macro_f1, evaluation.MACRO_F1_SQL),
    "accuracy": (evaluation.accuracy, evaluation.ACCURACY_SQL),
    "compute_eval_metrics": (evaluation.compute_eval_metrics, evaluation.COMPUTE_EVAL_METRICS_SQL),
    "cross_entropy": (evaluation.cross_entropy, evaluation.CROSS_ENTROPY_SQL),
    "compare_models": (evaluation.compare_models, evaluation.COMPARE_MODELS_SQL),
    "evaluate_run_checkpoints": (evaluation.evaluate_run_checkpoints, evaluation.EVALUATE_RUN_CHECKPOINTS_SQL),
    "majority_baseline": (evaluation.majority_baseline, evaluation.MAJORITY_BASELINE_SQL),
    "compare_runs": (evaluation.compare_runs, evaluation.COMPARE_RUNS_SQL),
    "explain_predictions": (reviews.explain_predictions, reviews.EXPLAIN_PREDICTIONS_SQL),
    "predict_whole_reviews": (reviews.predict_whole_reviews, reviews.PREDICT_WHOLE_REVIEWS_SQL),
    "loss_log": (training_logs.loss_log, training_logs.LOSS_LOG_SQL),
    "epoch_train_loss": (training_logs.epoch_train_loss, training_logs.EPOCH_TRAIN_LOSS_SQL),
    "load_model": (models.load_model, models.LOAD_MODEL_SQL),
    "load_tokenizer": (models.load_tokenizer, models.LOAD_TOKENIZER_SQL),
    "save_model": (models.save_model, models.SAVE_MODEL_SQL),
    "top_weighted_tokens": (models.top_weighted_tokens, models.TOP_WEIGHTED_TOKENS_SQL),
    "calibration_report": (monitoring.calibration_report, evaluation.CALIBRATION_REPORT_SQL),
    "training_vocabulary": (training.training_vocabulary, training.TRAINING_VOCABULARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    job, sql = CASES[name]
    got = rows_of(job(spark, data_dir))
    expected = sql_rows(duck(data_dir), sql)
    assert len(got) == len(expected)
    assert got == expected
