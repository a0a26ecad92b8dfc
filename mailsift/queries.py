"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``.  Queries that write
files (splits, logs, answers, models, streams) write into a new folder under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import backtest, calibration, evaluate, features as feat, logodds, refit, sketches, terms
from mailsift.operators import segment as segmentation
from mailsift.operators.cut_marks import fit_cut_marks
from mailsift.operators.ordering import with_position
from mailsift.operators.sampling import bernoulli_sample as _bernoulli
from mailsift.operators.segment_quality import compare_cuts
from mailsift.operators.split import assign_split
from mailsift.plans import models
from mailsift.sources.stoplist import stop_list_load as _stop_list_load
from mailsift.sources.tables import read_table
from mailsift.functions import rules as _rules
from mailsift.functions.text import han_only as _han_only
from mailsift.operators import profiles, reputation
from mailsift.plans import archive, jobs, saved, weekly
from mailsift.session import run_dir
from mailsift.sources import files, inbox as _inbox, labeled

# ---------------------------------------------------------------- segmented corpus


def _seg(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "seg_mail").select("mail_id", "split", "label", "tokens")


def _stops(spark: SparkSession, d: str) -> DataFrame:
    return _stop_list_load(read_table(spark, d, "stop_words"))


def _seg_train_words(spark, d):
    return terms.with_words(_seg(spark, d).filter(F.col("split") == "train"))


def stop_list_load(spark: SparkSession, d: str) -> DataFrame:
    """The stop list: distinct words, each line trimmed of Unicode white space, blank lines dropped."""
    return _stops(spark, d)


def stopword_filter(spark: SparkSession, d: str) -> DataFrame:
    """Each segmented message's tokens without blank tokens and stop words, order and repeats kept."""
    return terms.stopword_filter(_seg(spark, d), _stops(spark, d)).select("mail_id", "split", "tokens")


def doc_term_counts(spark: SparkSession, d: str) -> DataFrame:
    """Occurrences of each word in each segmented message (blank tokens dropped)."""
    return terms.doc_term_counts(terms.with_words(_seg(spark, d)))


def class_doc_counts(spark: SparkSession, d: str) -> DataFrame:
    """Spam and ham training messages, empty ones included."""
    return terms.class_doc_counts(_seg(spark, d).filter(F.col("split") == "train"))


def class_term_counts(spark: SparkSession, d: str) -> DataFrame:
    """Each training word's occurrences in spam and in ham messages."""
    return terms.class_term_counts(_seg_train_words(spark, d).filter(F.col("label").isNotNull()))


def corpus_term_counts(spark: SparkSession, d: str) -> DataFrame:
    """Each training word's total occurrences."""
    return terms.corpus_term_counts(_seg_train_words(spark, d))


def doc_frequency(spark: SparkSession, d: str) -> DataFrame:
    """Each training word's number of messages holding it."""
    return terms.doc_frequency(_seg_train_words(spark, d))


def merge_term_counts(spark: SparkSession, d: str) -> DataFrame:
    """Train and dev word counts added by word, plus a null-term row with the grand total."""
    words = terms.with_words(_seg(spark, d))
    train = terms.corpus_term_counts(words.filter(F.col("split") == "train"))
    dev = terms.corpus_term_counts(words.filter(F.col("split") == "dev"))
    return terms.merge_term_counts(train, dev)


def vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """Training words with at least three occurrences, numbered from 0 in code-point order."""
    return feat.vocabulary(terms.corpus_term_counts(_seg_train_words(spark, d)))


def _seg_features(spark, d):
    return models.build_tfidf(_seg(spark, d))


def _stored_features(spark, seg):
    """Features for models, which read them more than once."""
    return models.build_tfidf(seg, out_dir=run_dir(spark, "features"))


def count_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Vocabulary counts of every message, by vocabulary index."""
    return _seg_features(spark, d).counts.select("mail_id", "split", "idx", "value")


def tf_modes(spark: SparkSession, d: str) -> DataFrame:
    """Each message's vocabulary counts as count, rate and presence."""
    return feat.tf_modes(_seg_features(spark, d).counts)


def idf(spark: SparkSession, d: str) -> DataFrame:
    """Unsmoothed inverse document frequency of each vocabulary word over train."""
    return _seg_features(spark, d).vocab.select("idx", "term", "df", "idf")


def tfidf(spark: SparkSession, d: str) -> DataFrame:
    """Count times training IDF for every message and vocabulary word, unnormalized."""
    return _seg_features(spark, d).tfidf.select("mail_id", "split", "idx", "value")


def feature_bundle(spark: SparkSession, d: str) -> DataFrame:
    """One row per message: words, count map and TF-IDF map, fitted on train only."""
    seg = _seg(spark, d)

    def as_map(value: str):
        return F.map_from_entries(F.collect_list(F.struct("idx", value))).alias(value)

    maps = models.build_tfidf(seg).rows.groupBy("mail_id").agg(as_map("n"), as_map("tfidf"))
    return (terms.with_words(seg).join(maps, "mail_id", "left")
            .select("mail_id", "split", "label", "words",
                    F.coalesce("n", F.create_map().cast("map<int,bigint>")).alias("counts"),
                    F.coalesce("tfidf", F.create_map().cast("map<int,double>")).alias("tfidf")))


def bernoulli_sample(spark: SparkSession, d: str) -> DataFrame:
    """Training messages kept by the reproducible 1% hash sample (seed 11)."""
    train = _seg(spark, d).filter(F.col("split") == "train")
    return _bernoulli(train, 0.01, 11).select("mail_id")


def approx_distinct_terms(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct words per split."""
    return sketches.approx_distinct_terms(terms.with_words(_seg(spark, d)))


# ---------------------------------------------------------------- log-odds on the segmented corpus


def _seg_log_odds(spark, d, tf_weighted=False):
    return models.log_odds(_seg(spark, d), _stops(spark, d), tf_weighted=tf_weighted)


def word_log_odds(spark: SparkSession, d: str) -> DataFrame:
    """Each training word's spam evidence: log ratio of its per-message rates in spam and ham."""
    model, _ = _seg_log_odds(spark, d)
    return model.weights.select("term", "spam_n", "ham_n", "weight")


def log_odds_predict(spark: SparkSession, d: str) -> DataFrame:
    """Log-odds score and verdict of every segmented message."""
    _, scored = _seg_log_odds(spark, d)
    return scored.select("mail_id", "split", "label", "score", "prediction")


def log_odds_tf_weighted(spark: SparkSession, d: str) -> DataFrame:
    """Log-odds score with each word weighted by its count in the message."""
    _, scored = _seg_log_odds(spark, d, tf_weighted=True)
    return scored.select("mail_id", "split", "score", "prediction")


def top_spam_words(spark: SparkSession, d: str) -> DataFrame:
    """The 15 most spam-indicating words of each message, for review."""
    seg = _seg(spark, d)
    model, _ = models.log_odds(seg, _stops(spark, d))
    filtered = terms.stopword_filter(seg, _stops(spark, d), out="lo_words")
    return logodds.top_spam_words(filtered, model, words="lo_words")


def top_spam_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """The 50 training words with the strongest spam evidence."""
    model, _ = _seg_log_odds(spark, d)
    return logodds.top_spam_vocabulary(model)


def _is_labeled():
    return F.col("split").isin("train", "dev") & F.col("label").isNotNull()


def _labeled_scores(spark, d):
    _, scored = _seg_log_odds(spark, d)
    return scored.filter(_is_labeled())


def accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Share of correct log-odds verdicts per labeled split; a missing or extra verdict fails."""
    scored = _labeled_scores(spark, d)
    truth = _seg(spark, d).filter(_is_labeled())
    return evaluate.accuracy(scored, truth)


def error_rates(spark: SparkSession, d: str) -> DataFrame:
    """False positives and negatives of the log-odds model per split, rates over all rows."""
    _, scored = _seg_log_odds(spark, d)
    return evaluate.error_rates(scored.filter(F.col("split").isin("train", "dev")))


def misclassified(spark: SparkSession, d: str) -> DataFrame:
    """Every wrong log-odds verdict with its kind and score."""
    return evaluate.misclassified(_labeled_scores(spark, d)).select(
        "mail_id", "split", "label", "prediction", "score", "kind")


def close_calls(spark: SparkSession, d: str) -> DataFrame:
    """Messages whose log-odds score lies within 0.2 of zero, in every split."""
    _, scored = _seg_log_odds(spark, d)
    return evaluate.close_calls(scored).select("mail_id", "split", "label", "prediction", "score")


def spam_threshold_curve(spark: SparkSession, d: str) -> DataFrame:
    """For every score threshold: the dev spam that the log-odds filter catches and the ham it loses."""
    _, scored = _seg_log_odds(spark, d)
    return evaluate.threshold_curve(scored.filter(F.col("split") == "dev"))


def score_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate deciles of log-odds scores per split."""
    _, scored = _seg_log_odds(spark, d)
    return sketches.score_quantiles(scored)


# ---------------------------------------------------------------- naive Bayes, logistic, stacking


def naive_bayes_fit(spark: SparkSession, d: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on training TF-IDF: priors and the class x vocabulary grid."""
    return models.naive_bayes_model(_stored_features(spark, _seg(spark, d)))


def naive_bayes_predict(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes margin and verdict of every message."""
    seg = _seg(spark, d)
    f = _stored_features(spark, seg)
    return models.naive_bayes_predictions(seg, f, models.naive_bayes_model(f)).select(
        "mail_id", "split", "margin", "prediction")


def logistic_fit(spark: SparkSession, d: str) -> DataFrame:
    """Logistic regression weights from the early-stopping gradient recurrence, with its step count."""
    return models.logistic_model(_stored_features(spark, _seg(spark, d))).select("idx", "term", "weight", "steps")


def logistic_predict(spark: SparkSession, d: str) -> DataFrame:
    """Logistic margin and verdict of every message."""
    seg = _seg(spark, d)
    f = _stored_features(spark, seg)
    return models.logistic_predictions(seg, f, models.logistic_model(f)).select(
        "mail_id", "split", "margin", "prediction")


def _seg_base_predictions(spark, d):
    seg = _seg(spark, d)
    f = _stored_features(spark, seg)
    nb = models.naive_bayes_predictions(seg, f, models.naive_bayes_model(f))
    lg = models.logistic_predictions(seg, f, models.logistic_model(f))
    return seg, nb, lg


def stack_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes and logistic verdicts of every message as one stacked feature row."""
    seg, nb, lg = _seg_base_predictions(spark, d)
    from mailsift.operators.stacking import stack_predictions as _stack
    stacked = _stack(("bayes", nb), ("logistic", lg))
    return seg.select("mail_id", "split", "label").join(stacked, "mail_id").select(
        "mail_id", "split", "label", "features")


def gbt_stack_fit(spark: SparkSession, d: str) -> DataFrame:
    """The boosted-tree stacker's decision for each (bayes, logistic) cell seen in train."""
    seg, nb, lg = _seg_base_predictions(spark, d)
    st = models.stack(seg, nb, lg)
    return st.cells.join(st.decisions, ["bayes", "logistic"]).select(
        "bayes", "logistic", "n_ham", "n_spam", "prediction")


def gbt_stack_predict(spark: SparkSession, d: str) -> DataFrame:
    """The stacker's final verdict for every message."""
    seg, nb, lg = _seg_base_predictions(spark, d)
    return models.stack(seg, nb, lg).final.select("mail_id", "split", "prediction")


def _three_models(spark, d):
    seg = _seg(spark, d)
    _, lo = models.log_odds(seg, _stops(spark, d))
    f = _stored_features(spark, seg)
    nb = models.naive_bayes_predictions(seg, f, models.naive_bayes_model(f))
    lg = models.logistic_predictions(seg, f, models.logistic_model(f))
    cols = ["mail_id", "split", "label", "prediction"]
    out = (lo.select(F.lit("log_odds").alias("model"), *cols)
           .unionByName(nb.select(F.lit("naive_bayes").alias("model"), *cols))
           .unionByName(lg.select(F.lit("logistic").alias("model"), *cols)))
    return out.filter(F.col("split").isin("train", "dev"))


def model_comparison(spark: SparkSession, d: str) -> DataFrame:
    """Train and dev accuracy of the log-odds, naive Bayes and logistic models."""
    return (_three_models(spark, d).filter(_is_labeled()).groupBy("model", "split")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def confusion_counts(spark: SparkSession, d: str) -> DataFrame:
    """Label against verdict counts per model in train and dev; messages without a label count under null."""
    return evaluate.confusion_counts(_three_models(spark, d), group=("model", "split")).select(
        "model", "split", "label", "prediction", "n")



# ---------------------------------------------------------------- the labeled archive


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "raw_mail")


def _valid(spark, d):
    return labeled.labeled_mail_scan(_raw(spark, d))


def _split(spark, d):
    return archive.split_archive(_raw(spark, d))


def _with_rules(df):
    return (reputation.with_relay(df)
            .withColumn("qq_loose", _rules.qq_loose("text"))
            .withColumn("qq_strict", _rules.qq_strict("text")))


def _rule_valid(spark, d):
    raw = _with_rules(_raw(spark, d)).drop("text")
    return labeled.labeled_mail_scan(raw, extra=("ip", "qq_loose", "qq_strict"))


def _rule_split(spark, d):
    """Valid messages with split, relay and QQ flags, extracted before the copy collapse and the
    split so that those shuffles move narrow rows; persisted, as train and dev are both read."""
    return assign_split(_rule_valid(spark, d)).persist()


def _strict_ham_hits(spark, d, split):
    """Ham messages of ``split`` that the strict QQ pattern flags; only their texts are fetched."""
    hits = split.filter((F.col("label") == 0) & (F.col("qq_strict") == 1)).select("mail_id", "split")
    texts = _raw(spark, d).filter(_rules.qq_strict("text") == 1).select("mail_id", "text")
    return hits.join(texts, "mail_id").dropDuplicates(["mail_id"]).select("mail_id", "split", "text")


def labeled_mail_scan(spark: SparkSession, d: str) -> DataFrame:
    """Valid archive messages, one per id; refused rows go to a quarantine table with a reason."""
    return archive.labeled_scan_job(_raw(spark, d), run_dir(spark, "labeled_mail_scan"))


def label_quality_report(spark: SparkSession, d: str) -> DataFrame:
    """Raw label values with their row and message counts and whether they are accepted."""
    return labeled.label_quality_report(_raw(spark, d))


def daily_volume(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC day: archive rows, distinct, valid, spam and rejected messages."""
    return profiles.daily_volume(_raw(spark, d))


def text_label_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Identical message texts labeled both spam and ham."""
    return profiles.text_label_conflicts(_valid(spark, d))


def corpus_split(spark: SparkSession, d: str) -> DataFrame:
    """The exact 80/20 hash split of valid messages, written as train and dev outputs."""
    return archive.corpus_split_job(_raw(spark, d), run_dir(spark, "corpus_split"))


def han_filter(spark: SparkSession, d: str) -> DataFrame:
    """Each valid message reduced to its CJK characters U+4E00..U+9FA5."""
    return _valid(spark, d).select("mail_id", _han_only("text").alias("han_text"))


def qq_flag(spark: SparkSession, d: str) -> DataFrame:
    """Loose and strict QQ contact-number flags of each valid message."""
    return _rule_valid(spark, d).select("mail_id", "qq_loose", "qq_strict")


def ip_extract(spark: SparkSession, d: str) -> DataFrame:
    """The first bracketed relay address of each valid message."""
    return _rule_valid(spark, d).select("mail_id", "ip")


def relay_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per relay: messages, spam, ham and first and last arrival."""
    return profiles.relay_profile(_rule_valid(spark, d)).select(
        "ip", "messages", "spam", "ham", "first_seen", "last_seen")


def sender_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per sender: messages, spam share and distinct relays used."""
    return profiles.sender_profile(_rule_valid(spark, d))


def rule_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per split: messages each rule can speak about, and how many of those are spam."""
    m = _rule_split(spark, d)
    spam = F.col("label") == 1
    return m.groupBy("split").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ip").isNotNull()).alias("with_relay"),
        F.count_if(F.col("qq_loose") == 1).alias("qq_loose_hits"),
        F.count_if(F.col("qq_strict") == 1).alias("qq_strict_hits"),
        F.count_if(spam & F.col("ip").isNotNull()).alias("spam_with_relay"),
        F.count_if(spam & (F.col("qq_loose") == 1)).alias("spam_qq_loose"),
        F.count_if(spam & (F.col("qq_strict") == 1)).alias("spam_qq_strict"))


def qq_check_job(spark: SparkSession, d: str) -> DataFrame:
    """Loose QQ flag of every dev message."""
    dev = _rule_split(spark, d).filter(F.col("split") == "dev")
    return dev.select("mail_id", F.col("qq_loose").alias("qq"))


def qq_false_positives(spark: SparkSession, d: str) -> DataFrame:
    """Ham messages the strict QQ pattern flags, in every labeled split."""
    return _strict_ham_hits(spark, d, _rule_split(spark, d))


def qq_report_job(spark: SparkSession, d: str) -> DataFrame:
    """Precision of the strict QQ pattern on dev; the ham hits are written out for review."""
    dev = _rule_split(spark, d).filter(F.col("split") == "dev").withColumn("hit", F.col("qq_strict"))
    out = run_dir(spark, "qq_report_job")
    (_strict_ham_hits(spark, d, dev).select("mail_id", "text")
     .write.mode("errorifexists").parquet(f"{out}/ham_hits"))
    return (dev.agg(F.count_if(F.col("hit") == 1).alias("hits"),
                    F.count_if((F.col("hit") == 1) & (F.col("label") == 1)).alias("spam_hits"))
            .withColumn("precision", F.try_divide(F.col("spam_hits"), F.col("hits")).cast("double")))


def _reputation_from_train(spark, d):
    split = _rule_split(spark, d)
    rep = reputation.fit_reputation(split.filter(F.col("split") == "train"))
    return split, files.stored(rep, f"{run_dir(spark, 'relays')}/learned")


def ip_reputation_fit(spark: SparkSession, d: str) -> DataFrame:
    """Each relay's label from its latest training message, with label counts."""
    _, rep = _reputation_from_train(spark, d)
    return rep.select("ip", "label", "last_mail_id", "n_spam", "n_ham")


def ip_label_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Relays whose training messages carry both labels."""
    _, rep = _reputation_from_train(spark, d)
    return rep.filter((F.col("n_spam") >= 1) & (F.col("n_ham") >= 1)).select("ip", "n_spam", "n_ham", "label")


def ip_reputation_predict(spark: SparkSession, d: str) -> DataFrame:
    """Each dev message's relay verdict: 0 ham, 1 spam, -1 missing or unknown."""
    split, rep = _reputation_from_train(spark, d)
    dev = split.filter(F.col("split") == "dev")
    return reputation.reputation_verdict(dev, rep).select("mail_id", "verdict")


def ip_vote_job(spark: SparkSession, d: str) -> DataFrame:
    """Each dev message's signed relay vote: +1 ham, -1 spam, 0 unknown."""
    split, rep = _reputation_from_train(spark, d)
    dev = split.filter(F.col("split") == "dev")
    return reputation.reputation_vote(dev, rep).select("mail_id", "vote")


def ip_report_job(spark: SparkSession, d: str) -> DataFrame:
    """How often the train relay reputation names the right label on dev."""
    split, rep = _reputation_from_train(spark, d)
    dev = reputation.reputation_verdict(split.filter(F.col("split") == "dev"), rep)
    return reputation.rule_report(dev)


def _merged_reputation(spark, d):
    _, rep = _reputation_from_train(spark, d)
    stored = read_table(spark, d, "relay_reputation")
    return reputation.merge_reputation(stored, rep)


def reputation_update(spark: SparkSession, d: str) -> DataFrame:
    """Stored relay verdicts upserted with those learned from train, committed as one new version."""
    table = f"{run_dir(spark, 'reputation_update')}/relay_reputation"
    files.commit_version(read_table(spark, d, "relay_reputation"), table)
    stored = files.read_version(spark, table)
    _, rep = _reputation_from_train(spark, d)
    files.commit_version(reputation.merge_reputation(stored, rep), table)
    return files.read_version(spark, table).select("ip", "label", "updated_at", "source")


def inbox_scan(spark: SparkSession, d: str) -> DataFrame:
    """Distinct inbox messages from their first copy, with dense arrival positions."""
    return _inbox.inbox_scan(read_table(spark, d, "inbox_mail"))


def inbox_rule_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """QQ flag and updated relay verdict of every distinct inbox message."""
    box = (reputation.with_relay(_inbox.first_arrivals(read_table(spark, d, "inbox_mail")))
           .select("mail_id", "ip", _rules.qq_loose("text").alias("qq")))
    merged = files.stored(_merged_reputation(spark, d), f"{run_dir(spark, 'relays')}/merged")
    return reputation.reputation_verdict(box, merged, "relay_verdict").select("mail_id", "ip", "qq", "relay_verdict")


def csv_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Valid messages written as quoted CSV and read back losslessly with a fixed schema."""
    path = f"{run_dir(spark, 'csv_roundtrip')}/labeled_csv"
    valid = _valid(spark, d).select("mail_id", "text", "label")
    files.write_csv(valid, path)
    return files.read_csv(spark, path, files.LABELED_CSV_SCHEMA)


# ---------------------------------------------------------------- segmentation and the classifier jobs


def _lexicon(spark, d):
    return read_table(spark, d, "lexicon")


def segment_words(spark: SparkSession, d: str) -> DataFrame:
    """Each valid message's Han-only text cut into lexicon words along the most probable path."""
    han = _valid(spark, d).select("mail_id", _han_only("text").alias("han_text"))
    return segmentation.segment(han, _lexicon(spark, d), text="han_text").select("mail_id", "tokens")


def segment_unknown_words(spark: SparkSession, d: str) -> DataFrame:
    """Each valid message's Han-only text cut into words, those that the lexicon lacks found by given cut marks."""
    han = _valid(spark, d).select("mail_id", _han_only("text").alias("han_text"))
    return segmentation.segment(han, _lexicon(spark, d), text="han_text", marks=read_table(spark, d, "cut_marks")).select("mail_id", "tokens")


def cut_marks_fit(spark: SparkSession, d: str) -> DataFrame:
    """Chances of each character's place in a word, learned from the segmented corpus, for words the lexicon lacks."""
    return fit_cut_marks(_seg(spark, d).where("split = 'train'"))


def segmentation_quality(spark: SparkSession, d: str) -> DataFrame:
    """How many true words of held-out mail the segmenter finds: by lexicon alone, with given and with learned cut marks."""
    seg = _seg(spark, d)
    marks = {"lexicon": None, "given": read_table(spark, d, "cut_marks"), "learned": fit_cut_marks(seg.where("split = 'train'"))}
    return compare_cuts(seg.where("split <> 'train'"), _lexicon(spark, d), marks)


def lexicon_refit(spark: SparkSession, d: str) -> DataFrame:
    """The lexicon's frequencies refitted to the archive's own mail, weighing every cut of each message."""
    return refit.refit_lexicon(han_filter(spark, d), _lexicon(spark, d), run_dir(spark, "lexicon_refit"))


def segment_corpus(spark: SparkSession, d: str) -> DataFrame:
    """The tokenized archive corpus with label and split, written partitioned by split."""
    return archive.segment_corpus_job(_split(spark, d), _lexicon(spark, d), run_dir(spark, "segment_corpus"))


def log_odds_job(spark: SparkSession, d: str) -> DataFrame:
    """Log-odds model fitted on the archive's train split; verdicts for train, dev and inbox,
    with reports, error logs and answers."""
    return jobs.log_odds_job(_raw(spark, d), read_table(spark, d, "inbox_mail"), _lexicon(spark, d),
                             read_table(spark, d, "stop_words"), run_dir(spark, "log_odds_job"))


def logistic_job(spark: SparkSession, d: str) -> DataFrame:
    """TF-IDF logistic regression on the archive; verdicts for train, dev and inbox, with report and answers."""
    return jobs.logistic_job(_raw(spark, d), read_table(spark, d, "inbox_mail"), _lexicon(spark, d),
                             run_dir(spark, "logistic_job"))


def stacked_job(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes and logistic verdicts stacked by boosted trees; reports for all three and inbox answers."""
    return jobs.stacked_job(_raw(spark, d), read_table(spark, d, "inbox_mail"), _lexicon(spark, d),
                            run_dir(spark, "stacked_job"))


def cross_fitted_stacked_job(spark: SparkSession, d: str) -> DataFrame:
    """The stacked ensemble, its trees learning from verdicts of base models that never saw the message."""
    return jobs.cross_fitted_stacked_job(_raw(spark, d), read_table(spark, d, "inbox_mail"), _lexicon(spark, d),
                                         run_dir(spark, "cross_fitted_stacked_job"))


def sampled_stacked_job(spark: SparkSession, d: str) -> DataFrame:
    """The stacked ensemble fitted on 1% samples of train for features and base models."""
    return jobs.stacked_job(_raw(spark, d), read_table(spark, d, "inbox_mail"), _lexicon(spark, d),
                            run_dir(spark, "sampled_stacked_job"), fraction=0.01, base_fraction=0.01)


def answer_file(spark: SparkSession, d: str) -> DataFrame:
    """The inbox answer file (one verdict per line, arrival order) read back with line numbers."""
    out = run_dir(spark, "answer_file")
    jobs.log_odds_job(_raw(spark, d), read_table(spark, d, "inbox_mail"), _lexicon(spark, d),
                      read_table(spark, d, "stop_words"), out)
    return files.read_answers(spark, f"{out}/answers")


def rule_model_agreement(spark: SparkSession, d: str) -> DataFrame:
    """Dev messages crossed by loose QQ flag, log-odds verdict and label."""
    out = run_dir(spark, "rule_model_agreement")
    raw = _raw(spark, d)
    corpus = archive.segment_corpus_job(archive.split_archive(raw), _lexicon(spark, d), out)
    _, scored = models.log_odds(corpus, _stop_list_load(read_table(spark, d, "stop_words")))
    dev = _rule_split(spark, d).filter(F.col("split") == "dev").select("mail_id", "label", F.col("qq_loose").alias("qq"))
    return (dev.join(scored.select("mail_id", "prediction"), "mail_id")
            .groupBy("qq", "prediction", "label")
            .agg(F.count(F.lit(1)).alias("n")))


def error_logs(spark: SparkSession, d: str) -> DataFrame:
    """Error and close-call logs written per split and kind, read back."""
    _, scored = _seg_log_odds(spark, d)
    labeled_rows = scored.filter(F.col("split").isin("train", "dev"))
    logs = (evaluate.misclassified(labeled_rows)
            .unionByName(evaluate.close_calls(labeled_rows).withColumn("kind", F.lit("close"))))
    path = f"{run_dir(spark, 'error_logs')}/logs"
    files.write_error_logs(logs.select("mail_id", "label", "prediction", "score", "split", "kind"), path)
    return files.read_error_logs(spark, path)


def model_save_load(spark: SparkSession, d: str) -> DataFrame:
    """A naive Bayes model saved and loaded back in a new session."""
    path = f"{run_dir(spark, 'model_save_load')}/naive_bayes"
    naive_bayes_fit(spark, d).write.mode("errorifexists").parquet(path)
    later = spark.newSession()
    return later.read.parquet(path).select("label", "idx", "term", "pi", "theta")


def score_saved_models(spark: SparkSession, d: str) -> DataFrame:
    """Every model fitted and saved once, then the inbox scored in a new session from the saved folder alone."""
    folder = run_dir(spark, "saved_models")
    saved.save_models(_raw(spark, d), _lexicon(spark, d), read_table(spark, d, "stop_words"), folder)
    later = spark.newSession()
    return saved.score_inbox(later, read_table(later, d, "inbox_mail"), _lexicon(later, d), folder)


def floor_cross_validation(spark: SparkSession, d: str) -> DataFrame:
    """Errors of two floors for words missing from one class, in five folds of train, and the better one."""
    train = _seg(spark, d).where("split = 'train' and label is not null")
    shuffled = train.select("mail_id", F.md5(F.concat(F.lit("42:"), F.col("mail_id").cast("string"))).alias("draw"))
    folds = with_position(shuffled, [F.col("draw"), F.col("mail_id")]).select("mail_id", (F.col("position") % 5).alias("group"))
    return backtest.choose_floor(terms.stopword_filter(train, _stops(spark, d), out="words").join(folds, "mail_id"))


def weekly_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Each week of the archive judged by a log-odds model of all mail received before it."""
    mail = _valid(spark, d).withColumn("split", backtest.week_start("received_at"))
    corpus = archive.segment_corpus_job(mail, _lexicon(spark, d), run_dir(spark, "weekly_backtest"))
    words = terms.stopword_filter(corpus, _stops(spark, d), out="words")
    return backtest.weekly_backtest(words.withColumn("group", F.col("split").cast("date")))


def label_audit(spark: SparkSession, d: str) -> DataFrame:
    """Archive messages whose label contradicts a model that saw neither them nor their identical copies."""
    mail = _valid(spark, d).withColumn("split", backtest.text_fold("text"))
    corpus = archive.segment_corpus_job(mail, _lexicon(spark, d), run_dir(spark, "label_audit"))
    words = terms.stopword_filter(corpus, _stops(spark, d), out="words")
    return backtest.audit_labels(words.withColumn("group", F.col("split").cast("int")))


def weekly_inbox_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """Every inbox message judged by the log-odds model saved on the Monday before it arrived."""
    out, lexicon, stops = run_dir(spark, "weekly_models"), _lexicon(spark, d), _stops(spark, d)
    mail = archive.segment_corpus_job(_valid(spark, d).withColumn("split", backtest.week_start("received_at")), lexicon, out)
    box = archive.segment_inbox_job(read_table(spark, d, "inbox_mail"), lexicon, out)
    return weekly.judge_by_week(
        terms.stopword_filter(box, stops, out="words").withColumn("version", backtest.week_start("arrived_at")),
        terms.stopword_filter(mail, stops, out="words").withColumn("week", F.col("split").cast("date")), f"{out}/models")


def inbox_probabilities(spark: SparkSession, d: str) -> DataFrame:
    """The log-odds score of every inbox message and the probability of spam that such scores had on dev."""
    out = run_dir(spark, "inbox_probabilities")
    jobs.log_odds_job(_raw(spark, d), read_table(spark, d, "inbox_mail"), _lexicon(spark, d), read_table(spark, d, "stop_words"), out)
    scored = spark.read.parquet(f"{out}/scores").withColumn("score", F.round("score", 6) + F.lit(0.0))
    learned = calibration.fit_calibration(scored.where("split = 'dev'"))
    return learned.transform(scored.where("split = 'test'")).select("mail_id", "score", "probability")


# ---------------------------------------------------------------- streams


# Each takes ``out``, the folder of its output and checkpoint: run again with
# the same folder, a stream goes on where it stopped.  Without one it starts anew.


def _archive_log_odds_model(spark, d, out):
    """The log-odds model of the archive, fitted once and kept beside the checkpoint in ``out``."""
    table = f"{out}/model"
    if not files.committed_versions(spark, table):
        corpus = archive.segment_corpus_job(_split(spark, d), _lexicon(spark, d), run_dir(spark, "stream_model"))
        logodds.save_log_odds(models.log_odds(corpus, _stops(spark, d))[0], table)
    return logodds.load_log_odds(spark, table)


def inbox_dedupe_stream(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The inbox streamed once per message, re-deliveries dropped, restartable from its checkpoint."""
    from mailsift.streaming import inbox as stream
    return stream.dedupe_job(spark, f"{d.rstrip('/')}/inbox_mail.parquet", out or run_dir(spark, "inbox_dedupe_stream"))


def qq_stream_alerts(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """One alert per arriving inbox message carrying a QQ contact number."""
    from mailsift.streaming import inbox as stream
    return stream.qq_alerts_job(spark, f"{d.rstrip('/')}/inbox_mail.parquet", out or run_dir(spark, "qq_stream_alerts"))


def inbox_stream_score(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Arriving inbox mail scored once per message with the archive's fixed log-odds model."""
    from mailsift.streaming import inbox as stream
    out = out or run_dir(spark, "inbox_stream_score")
    model = _archive_log_odds_model(spark, d, out)
    return stream.score_job(spark, f"{d.rstrip('/')}/inbox_mail.parquet", out, model,
                            _lexicon(spark, d), _stops(spark, d))


def spam_hourly_stream(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Messages, predicted spam and QQ hits per hour of claimed send time, late arrivals included."""
    from mailsift.streaming import inbox as stream
    out = out or run_dir(spark, "spam_hourly_stream")
    model = _archive_log_odds_model(spark, d, out)
    return stream.hourly_job(spark, f"{d.rstrip('/')}/inbox_mail.parquet", out, model,
                             _lexicon(spark, d), _stops(spark, d))


def log_odds_stream_fit(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The word log-odds kept current as labeled mail streams in, each message counted once."""
    from mailsift.streaming.model import log_odds_stream_job
    return log_odds_stream_job(spark, f"{d.rstrip('/')}/raw_mail.parquet", out or run_dir(spark, "log_odds_stream_fit"),
                               _lexicon(spark, d), _stops(spark, d))


def reputation_stream_update(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The relay reputation kept current as training mail streams in, from the stored verdicts."""
    from mailsift.streaming.reputation import reputation_stream_job
    out = out or run_dir(spark, "reputation_stream_update")
    if not files.written(spark, f"{out}/split/mail"):
        archive.corpus_split_job(_raw(spark, d), f"{out}/split")
    return reputation_stream_job(spark, read_table(spark, d, "relay_reputation"), f"{out}/split/mail/split=train", out)


# ---------------------------------------------------------------- reviews supporting the design


def relay_drift(spark: SparkSession, d: str) -> DataFrame:
    """Relays whose stored verdict differs from the one learned from train."""
    _, rep = _reputation_from_train(spark, d)
    return reputation.reputation_drift(read_table(spark, d, "relay_reputation"), rep)


def inbox_lateness(spark: SparkSession, d: str) -> DataFrame:
    """Per day of claimed send time: inbox messages, late and early arrivals, largest delay."""
    return profiles.inbox_lateness(_inbox.first_arrivals(read_table(spark, d, "inbox_mail")))


def redelivery_report(spark: SparkSession, d: str) -> DataFrame:
    """Per day of first arrival: distinct inbox messages, re-deliveries and the largest gap."""
    return profiles.redelivery_report(read_table(spark, d, "inbox_mail"))


def sender_relay_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Senders whose mail comes through relays of both reputations."""
    split, rep = _reputation_from_train(spark, d)
    return profiles.sender_relay_conflicts(split, rep)
