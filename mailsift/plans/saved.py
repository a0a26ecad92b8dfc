"""All trained models in one folder, and scoring new mail with them alone.

The folder holds the stop words, the word log-odds, the vocabulary with its
IDF, naive Bayes, the logistic weights and the stacker's decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import features, logistic, naive_bayes, stacking
from mailsift.operators.logodds import load_log_odds, save_log_odds, score_log_odds
from mailsift.operators.terms import doc_term_counts, stopword_filter, with_words
from mailsift.plans import models
from mailsift.plans.archive import segment_corpus_job, segment_inbox_job, split_archive
from mailsift.session import run_dir
from mailsift.sources.files import committed_versions, stored, written
from mailsift.sources.stoplist import stop_list_load

TABLES = ("stop_words", "vocabulary", "naive_bayes", "logistic", "stacker")


def save_models(raw: DataFrame, lexicon: DataFrame, stop_words: DataFrame, model_dir: str) -> None:
    """Fit every model on the archive's train messages and save them to the new folder ``model_dir``."""
    work = run_dir(raw.sparkSession, "save_models")
    corpus = segment_corpus_job(split_archive(raw), lexicon, work)
    stops = stop_list_load(stop_words)
    f = models.build_tfidf(corpus, out_dir=work)
    bayes, weights = models.naive_bayes_model(f), models.logistic_model(f)
    stack = models.stack(corpus, models.naive_bayes_predictions(corpus, f, bayes), models.logistic_predictions(corpus, f, weights))
    for name, table in zip(TABLES, (stops, f.vocab, bayes, weights, stack.decisions)):
        table.write.mode("errorifexists").parquet(f"{model_dir}/{name}")
    save_log_odds(models.log_odds(corpus, stops)[0], f"{model_dir}/log_odds")
    for held in (stack.stacked, stack.cells, stack.decisions):
        held.unpersist()


def score_inbox(spark: SparkSession, inbox: DataFrame, lexicon: DataFrame, model_dir: str) -> DataFrame:
    """``mail_id, score, log_odds, bayes, logistic, stacked`` of each distinct inbox message; fits nothing."""
    missing = [name for name in TABLES if not written(spark, f"{model_dir}/{name}")]
    if not committed_versions(spark, f"{model_dir}/log_odds"):
        missing.append("log_odds")
    if missing:
        raise FileNotFoundError(f"{model_dir} lacks saved models: {', '.join(missing)}")
    stops, vocab, bayes, weights, decisions = (spark.read.parquet(f"{model_dir}/{name}") for name in TABLES)

    mail = segment_inbox_job(inbox, lexicon, run_dir(spark, "score_inbox"))
    words = stopword_filter(mail, stops, out="lo_words")
    log_odds = score_log_odds(words, load_log_odds(spark, f"{model_dir}/log_odds"), words="lo_words")
    rows = features.vectors(doc_term_counts(with_words(mail)), vocab).select("mail_id", "idx", F.col("tfidf").alias("value"))
    counts = vocab.select("idx", "n")
    thetas = stored(naive_bayes.class_weights(bayes), f"{run_dir(spark, 'score_inbox')}/naive_bayes")
    stacked = stacking.stack_predictions(
        ("bayes", naive_bayes.predict_naive_bayes(rows, mail, bayes, thetas, counts)),
        ("logistic", logistic.predict_logistic(rows, mail, weights, counts)))
    final = stacking.apply_stacker(stacked, decisions).withColumnRenamed("prediction", "stacked")
    return (log_odds.withColumnRenamed("prediction", "log_odds").join(final, "mail_id")
            .select("mail_id", "score", "log_odds", "bayes", "logistic", "stacked"))
