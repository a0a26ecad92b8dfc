"""The three classifier jobs: log-odds, logistic regression and the stacked ensemble.

Each job fits on the archive's train split, scores train, dev and the inbox
(split 'test'), writes a report of train and dev accuracy, and writes the
inbox answers one per line in arrival order.  Outputs go under ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.hashing import seeded_md5
from mailsift.operators import evaluate
from mailsift.operators.ordering import with_position
from mailsift.operators.sampling import bernoulli_sample
from mailsift.operators.split import SPLIT_SEED, assign_split
from mailsift.plans import models
from mailsift.plans.archive import scoring_corpus, segment_corpus_job
from mailsift.plans.cross_fit import cross_fitted_verdicts
from mailsift.sources.files import read_labeled_csv, read_unlabeled_csv, stored, write_answers, write_error_logs
from mailsift.sources.labeled import labeled_mail_scan
from mailsift.sources.stoplist import stop_list_load

LABELED = ("train", "dev")
VERDICTS = ("bayes", "logistic", "prediction")


def _labeled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split").isin(*LABELED) & F.col("label").isNotNull())


def write_report(preds: DataFrame, path: str, model: str) -> DataFrame:
    """Per labeled split: n, correct, accuracy, false positives and negatives with rates."""
    rep = (_labeled(preds).groupBy("split")
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
                F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("false_pos"),
                F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("false_neg"))
           .select(F.lit(model).alias("model"), "split", "n", "correct",
                   (F.col("correct") / F.col("n")).alias("accuracy"), "false_pos", "false_neg",
                   (F.col("false_pos") / F.col("n")).alias("fp_rate"),
                   (F.col("false_neg") / F.col("n")).alias("fn_rate")))
    rep.coalesce(1).write.mode("append").json(path)
    return rep


def _answers(preds: DataFrame, box: DataFrame, path: str, column: str = "prediction") -> None:
    verdicts = (box.select("mail_id", "position")
                .join(preds.filter(F.col("split") == "test").select("mail_id", column), "mail_id"))
    write_answers(verdicts, path, answer=column)


def log_odds_job(raw: DataFrame, inbox: DataFrame, lexicon: DataFrame, stop_words: DataFrame,
                 out_dir: str) -> DataFrame:
    """Word log-odds: ``mail_id, split, score, prediction`` for train, dev and inbox messages.

    Also writes ``report/``, ``logs/`` (misclassified rows and close calls,
    one folder per split and kind) and ``answers/``.
    """
    spark = raw.sparkSession
    corpus, box = scoring_corpus(raw, inbox, lexicon, out_dir)
    _, scored = models.log_odds(corpus, stop_list_load(stop_words))
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    write_report(scored, f"{out_dir}/report", "log_odds")
    labeled = _labeled(scored)
    logs = (evaluate.misclassified(labeled)
            .unionByName(evaluate.close_calls(labeled).withColumn("kind", F.lit("close"))))
    write_error_logs(logs.select("mail_id", "label", "prediction", "score", "split", "kind"), f"{out_dir}/logs")
    _answers(scored, box, f"{out_dir}/answers")
    return scored.select("mail_id", "split", "score", "prediction")


def csv_files_job(spark: SparkSession, train: str, dev: str, test: str, stop_list: str, lexicon: DataFrame,
                  out_dir: str) -> DataFrame:
    """Word log-odds over plain files: ``split, line, label, score, prediction`` of every message.

    ``train`` and ``dev`` are CSV files of text and label without a header,
    ``test`` has a header line and the text first, ``stop_list`` one word a
    line.  Writes ``report/`` and, in the order of ``test``, ``answers/``.
    """
    parts = [read_labeled_csv(spark, train), read_labeled_csv(spark, dev),
             read_unlabeled_csv(spark, test).select(F.col("position").alias("line"), "text", F.lit(None).cast("int").alias("label"))]
    mail = None
    for i, (name, part) in enumerate(zip((*LABELED, "test"), parts)):
        part = part.select((F.col("line") * len(parts) + i).alias("mail_id"), F.lit(name).alias("split"), "label", "text")
        mail = part if mail is None else mail.unionByName(part)
    corpus = segment_corpus_job(mail, lexicon, out_dir, dealt=False)
    stops = stop_list_load(spark.read.option("lineSep", "\n").text(stop_list), "value")
    models.log_odds(corpus, stops)[1].write.mode("errorifexists").parquet(f"{out_dir}/scores")
    scored = (spark.read.parquet(f"{out_dir}/scores").withColumn("line", F.floor(F.col("mail_id") / len(parts)))
              .select("split", "line", "label", "score", "prediction"))
    write_report(scored, f"{out_dir}/report", "log_odds")
    write_answers(scored.filter(F.col("split") == "test"), f"{out_dir}/answers", position="line")
    return scored


def logistic_job(raw: DataFrame, inbox: DataFrame, lexicon: DataFrame, out_dir: str) -> DataFrame:
    """TF-IDF logistic regression: ``mail_id, split, margin, prediction``; writes report and answers."""
    spark = raw.sparkSession
    corpus, box = scoring_corpus(raw, inbox, lexicon, out_dir)
    f = models.build_tfidf(corpus, out_dir=out_dir)
    weights = models.logistic_model(f)
    weights.write.mode("errorifexists").parquet(f"{out_dir}/model/logistic")
    preds = models.logistic_predictions(corpus, f, spark.read.parquet(f"{out_dir}/model/logistic"))
    preds.write.mode("errorifexists").parquet(f"{out_dir}/scores")
    preds = spark.read.parquet(f"{out_dir}/scores")
    write_report(preds, f"{out_dir}/report", "logistic")
    _answers(preds, box, f"{out_dir}/answers")
    return preds.select("mail_id", "split", "margin", "prediction")


def _fail_if_unusable(sample: DataFrame, what: str) -> None:
    r = sample.agg(F.count_if(F.col("label") == 0).alias("h"), F.count_if(F.col("label") == 1).alias("s")).first()
    if not r["h"] or not r["s"]:
        raise ValueError(f"{what} is empty or lacks a class: {r['s']} spam, {r['h']} ham messages")


def stacked_job(raw: DataFrame, inbox: DataFrame, lexicon: DataFrame, out_dir: str,
                fraction: float = 1.0, base_fraction: float = 1.0,
                seeds: tuple[int, int] = (11, 12)) -> DataFrame:
    """Naive Bayes and logistic verdicts stacked by boosted trees.

    ``fraction`` samples the train messages that vocabulary, IDF and the
    stacker are fitted on (seed ``seeds[0]``); ``base_fraction`` samples,
    among those, the messages the two base models are fitted on (seed
    ``seeds[1]``).  Both default to 1.0, all of train.  The stacker learns from
    in-sample base predictions.  Returns ``mail_id, split, bayes, logistic,
    prediction``; writes a report for each model and the final answers.
    """
    spark = raw.sparkSession
    if fraction < 1.0 or base_fraction < 1.0:
        # Ids and labels tell whether the samples are usable, before any text is cut.
        labels = labeled_mail_scan(raw).select("mail_id", "label")
        sample = bernoulli_sample(assign_split(labels).filter(F.col("split") == "train"), fraction, seeds[0])
        _fail_if_unusable(sample, "the feature sample")
        _fail_if_unusable(bernoulli_sample(sample, base_fraction, seeds[1]), "the base-model sample")
    corpus, box = scoring_corpus(raw, inbox, lexicon, out_dir)
    train = corpus.filter(F.col("split") == "train")
    # None stands for all of train.
    fit = bernoulli_sample(train, fraction, seeds[0]) if fraction < 1.0 else None
    base = bernoulli_sample(fit or train, base_fraction, seeds[1]) if base_fraction < 1.0 else fit
    f = models.build_tfidf(corpus, fit=fit, out_dir=out_dir)
    nb = models.naive_bayes_predictions(corpus, f, models.naive_bayes_model(f, fit=base))
    lg = models.logistic_predictions(corpus, f, models.logistic_model(f, fit=base))
    st = models.stack(corpus, nb, lg, stacker_fit=fit)
    # Train accuracy is reported over the messages the features were fitted on.
    return _finish_stack(st.final.select("mail_id", "split", "label", *VERDICTS), fit or train, box, out_dir).select("mail_id", "split", *VERDICTS)


def _finish_stack(final: DataFrame, reported_train: DataFrame, box: DataFrame, out_dir: str) -> DataFrame:
    """Store the verdicts of a stack, report all three models and write the answers; returns the verdicts read back."""
    final = stored(final, f"{out_dir}/scores")
    in_fit = final.join(reported_train.select("mail_id"), "mail_id", "left_semi")
    reported = in_fit.unionByName(final.filter(F.col("split") == "dev"))
    for name in VERDICTS:
        label = {"prediction": "stacked"}.get(name, name)
        write_report(reported.select("mail_id", "split", "label", F.col(name).alias("prediction")),
                     f"{out_dir}/report", label)
    _answers(final, box, f"{out_dir}/answers")
    return final


def cross_fitted_stacked_job(raw: DataFrame, inbox: DataFrame, lexicon: DataFrame, out_dir: str, folds: int = 5) -> DataFrame:
    """``stacked_job`` whose trees learn from base verdicts on messages that the base models never saw.

    The train messages are dealt into ``folds`` in the order of the split.
    Vocabulary, IDF and both base models are fitted anew without each fold and
    judge it; dev and inbox are judged by models of all of train.  Returns
    ``mail_id, split, fold, bayes, logistic, prediction``, with no fold outside train.
    """
    corpus, box = scoring_corpus(raw, inbox, lexicon, out_dir)
    ids = models.train_rows(corpus).select("mail_id")
    placed = with_position(ids.withColumn("_h", seeded_md5(SPLIT_SEED, "mail_id")), [F.col("_h"), F.col("mail_id")])
    fold = stored(placed.select("mail_id", (F.col("position") % folds).cast("int").alias("fold")), f"{out_dir}/folds")
    bayes, logistic = cross_fitted_verdicts(corpus.join(fold, "mail_id", "left"), folds, f"{out_dir}/cross_fit")
    final = models.stack(corpus, bayes, logistic).final.join(fold, "mail_id", "left")
    done = _finish_stack(final.select("mail_id", "split", "label", "fold", *VERDICTS), ids, box, out_dir)
    return done.select("mail_id", "split", "fold", *VERDICTS)
