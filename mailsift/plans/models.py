"""Fitting and applying the text models over a tokenized, split corpus.

A corpus is one row per message: ``mail_id, split, label, tokens`` (label
null in 'test').  Every model is fitted on the 'train' rows only (or on a
given subset of them), so dev and test text never changes a fitted model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators import features as feat
from mailsift.operators import logistic, naive_bayes, stacking
from mailsift.operators.logodds import LogOddsModel, fit_log_odds, score_log_odds
from mailsift.operators.terms import stopword_filter, term_statistics, with_words, word_counts
from mailsift.session import run_dir
from mailsift.sources.files import stored

KEEP = ("split", "label")


def train_rows(corpus: DataFrame) -> DataFrame:
    return corpus.filter(F.col("split") == "train")


def log_odds(corpus: DataFrame, stop_list: DataFrame, fit: DataFrame | None = None,
             tf_weighted: bool = False) -> tuple[LogOddsModel, DataFrame]:
    """Fit the log-odds model on stop-filtered words, store its weights and score every message.

    Returns the model and ``mail_id, split, label, score, prediction``.
    """
    filtered = stopword_filter(corpus, stop_list, tokens="tokens", out="lo_words")
    base = filtered if fit is None else filtered.join(fit.select("mail_id"), "mail_id", "left_semi")
    model = fit_log_odds(train_rows(base), words="lo_words")
    model.weights = stored(model.weights, f"{run_dir(corpus.sparkSession, 'log_odds')}/weights")
    return model, score_log_odds(filtered, model, words="lo_words", keep=KEEP, tf_weighted=tf_weighted)


@dataclass
class TfidfFeatures:
    """Vocabulary with IDF, and the sparse rows of every message."""

    vocab: DataFrame      # term, idx, n, df, idf
    rows: DataFrame       # mail_id, split, label, idx, n (count), tfidf
    fit_ids: DataFrame    # mail_id, label of the messages that the vocabulary and the IDF were fitted on
    of_train: bool        # whether these are all train messages

    @property
    def idf(self) -> DataFrame:
        return self.vocab.select("idx", "term", "df", "idf")

    @property
    def counts(self) -> DataFrame:
        return self.rows.select("mail_id", "split", "idx", F.col("n").alias("value"))

    @property
    def tfidf(self) -> DataFrame:
        return self.rows.select("mail_id", "split", "idx", F.col("tfidf").alias("value"))


def build_tfidf(corpus: DataFrame, fit: DataFrame | None = None, min_count: int = 3,
                out_dir: str | None = None) -> TfidfFeatures:
    """Counts and TF-IDF of every message, vocabulary and IDF fitted on ``fit`` (default: train; a part of it).

    With ``out_dir`` both tables are written there, the rows by split, and
    read back: models that read them several times don't count words again.
    """
    fit_msgs = train_rows(corpus) if fit is None else fit
    fit_ids = fit_msgs.select("mail_id", "label")
    n_fit = fit_ids.count()
    if n_fit == 0:
        raise ValueError("no messages to fit the features on")
    vocab = feat.idf(feat.vocabulary(term_statistics(with_words(fit_msgs)), min_count), n_fit)
    if out_dir:
        vocab = stored(vocab, f"{out_dir}/vocabulary")
    counts = with_words(corpus).select("mail_id", *KEEP, F.inline(word_counts(F.col("words"))))
    rows = feat.vectors(counts, vocab, keep=KEEP)
    if out_dir:
        rows = stored(rows, f"{out_dir}/features", "split")
    return TfidfFeatures(vocab, rows, fit_ids, fit is None)


def naive_bayes_model(f: TfidfFeatures, fit: DataFrame | None = None) -> DataFrame:
    ids = f.fit_ids if fit is None else fit.select("mail_id", "label")
    # Only a part of train has to be looked up by id.
    label = ["label"] if fit is None and f.of_train else []
    return naive_bayes.fit_naive_bayes(train_rows(f.rows).select("mail_id", "idx", F.col("tfidf").alias("value"), *label), ids, f.vocab)


def naive_bayes_predictions(corpus: DataFrame, f: TfidfFeatures, model: DataFrame) -> DataFrame:
    weights = stored(naive_bayes.class_weights(model), f"{run_dir(corpus.sparkSession, 'naive_bayes')}/weights")
    return naive_bayes.predict_naive_bayes(f.tfidf, corpus, model, weights, f.vocab.select("idx", "n"), keep=KEEP)


def scale_of(vocab: DataFrame, size: int) -> np.ndarray:
    """The IDF of each of ``size`` features, 0 for those that ``vocab`` lacks."""
    table = vocab.select("idx", "idf").toArrow()
    scale = np.zeros(size)
    scale[table["idx"].to_numpy()] = table["idf"].to_numpy()
    return scale


def logistic_model(f: TfidfFeatures, fit: DataFrame | None = None) -> DataFrame:
    """Weights ``idx, term, weight, steps`` of the gradient recurrence, for the whole vocabulary."""
    ids = f.fit_ids if fit is None else fit.select("mail_id", "label")
    # Counts are shuffled and stored in less room than TF-IDF values, so the IDF is left to the fit.
    idf = scale_of(f.vocab, f.vocab.count())
    weights, steps = logistic.fit_logistic(train_rows(f.counts), ids, len(idf), scale=idf)
    table = f.vocab.select("idx", "term").join(weights, "idx").withColumn("steps", F.lit(steps))
    return stored(table, f"{run_dir(ids.sparkSession, 'logistic')}/weights")


def logistic_predictions(corpus: DataFrame, f: TfidfFeatures, weights: DataFrame) -> DataFrame:
    return logistic.predict_logistic(f.tfidf, corpus, weights, f.vocab.select("idx", "n"), keep=KEEP)


@dataclass
class Stack:
    stacked: DataFrame     # mail_id, split, label, bayes, logistic, features
    cells: DataFrame       # bayes, logistic, n_ham, n_spam
    decisions: DataFrame   # bayes, logistic, prediction (all four cells)
    final: DataFrame       # stacked plus prediction


def stack(corpus: DataFrame, nb_pred: DataFrame, lg_pred: DataFrame,
          stacker_fit: DataFrame | None = None) -> Stack:
    """Stack the two base verdicts and fit the boosted-tree stacker on ``stacker_fit`` (default train)."""
    stacked = stacking.stack_predictions(("bayes", nb_pred), ("logistic", lg_pred))
    # Narrow rows (ids, labels and two verdicts) read by the cell count and by
    # the final join: kept so the base models score each message only once.
    stacked = corpus.select("mail_id", *KEEP).join(stacked, "mail_id").persist()
    fit_ids = train_rows(corpus) if stacker_fit is None else stacker_fit
    cells = stacking.cell_counts(stacked.drop("label"), fit_ids.select("mail_id", "label")).persist()
    model = stacking.fit_stacker(cells)
    decisions = stacking.cell_decisions(corpus.sparkSession, model).persist()
    final = stacking.apply_stacker(stacked, decisions)
    return Stack(stacked, cells, decisions, final)
