"""Laws of the queries whose results SQL cannot pin down exactly."""

import math

import pytest
from pyspark.sql import functions as F

from mailsift import queries
from mailsift.operators import terms
from mailsift.operators.sampling import bernoulli_sample
from mailsift.plans import models


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    est = {r["split"]: r["distinct_words"] for r in queries.approx_distinct_terms(spark, sf001).collect()}
    words = terms.with_words(spark.read.parquet(f"{sf001}/seg_mail.parquet"))
    exact = {r[0]: r[1] for r in words.select("split", F.explode("words").alias("w"))
             .groupBy("split").agg(F.countDistinct("w")).collect()}
    assert est.keys() == exact.keys()
    for split, n in exact.items():
        assert abs(est[split] - n) <= 0.05 * n


def test_score_quantiles_bracket(spark, sf001):
    scores = queries.log_odds_predict(spark, sf001).select("split", "score").collect()
    by_split = {}
    for r in scores:
        by_split.setdefault(r["split"], []).append(r["score"])
    for r in queries.score_quantiles(spark, sf001).collect():
        s = by_split[r["split"]]
        n = len(s)
        below = sum(x < r["value"] for x in s)
        at_or_below = sum(x <= r["value"] for x in s)
        assert r["value"] in s
        assert below - 0.01 * n <= r["q"] * n <= at_or_below + 0.01 * n


def test_stacker_follows_decided_cells(spark, sf001):
    for r in queries.gbt_stack_fit(spark, sf001).collect():
        if r["n_spam"] > r["n_ham"]:
            assert r["prediction"] == 1
        elif r["n_ham"] > r["n_spam"]:
            assert r["prediction"] == 0


def test_bernoulli_sample_laws(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/seg_mail.parquet")
    small = {r[0] for r in bernoulli_sample(seg, 0.05, 11).select("mail_id").collect()}
    large = {r[0] for r in bernoulli_sample(seg, 0.2, 11).select("mail_id").collect()}
    again = {r[0] for r in bernoulli_sample(seg.repartition(5), 0.05, 11).select("mail_id").collect()}
    assert small <= large and small == again and small


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    seg = terms.with_words(spark.read.parquet(f"{sf001}/seg_mail.parquet"))
    a = sorted(tuple(r) for r in terms.doc_term_counts(seg.repartition(1)).collect())
    b = sorted(tuple(r) for r in terms.doc_term_counts(seg.repartition(7, "split")).collect())
    assert a == b
    total = seg.select(F.sum(F.size("words"))).first()[0]
    assert sum(r[2] for r in a) == total


def test_merge_is_commutative(spark, sf001):
    words = terms.with_words(spark.read.parquet(f"{sf001}/seg_mail.parquet"))
    tr = terms.corpus_term_counts(words.filter(F.col("split") == "train"))
    dv = terms.corpus_term_counts(words.filter(F.col("split") == "dev"))
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or ""))

    ab = rows(terms.merge_term_counts(tr, dv))
    assert ab == rows(terms.merge_term_counts(dv, tr))
    assert ab[-1][0] is None and ab[-1][1] == sum(n for _, n in ab[:-1])


def test_train_features_ignore_dev_and_test(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/seg_mail.parquet").select("mail_id", "split", "label", "tokens")
    full = models.build_tfidf(seg).tfidf.filter(F.col("split") == "train")
    alone = models.build_tfidf(seg.filter(F.col("split") == "train")).tfidf
    assert sorted(tuple(r) for r in full.collect()) == sorted(tuple(r) for r in alone.collect())


def test_inbox_positions_are_dense(spark, sf001):
    pos = sorted(r[0] for r in queries.inbox_scan(spark, sf001).select("position").collect())
    assert pos == list(range(len(pos)))


def test_tf_rates_sum_to_one(spark, sf001):
    sums = queries.tf_modes(spark, sf001).groupBy("mail_id").agg(F.sum("rate").alias("s")).collect()
    assert sums and all(r["s"] == pytest.approx(1.0) for r in sums)


def test_naive_bayes_priors_and_thetas_normalized(spark, sf001):
    m = queries.naive_bayes_fit(spark, sf001)
    per_class = m.groupBy("label").agg(F.sum(F.exp("theta")).alias("t"), F.first("pi").alias("pi")).collect()
    assert all(r["t"] == pytest.approx(1.0) for r in per_class)
    assert sum(math.exp(r["pi"]) for r in per_class) == pytest.approx(1.0)


def test_stream_scores_equal_batch_job(spark, sf001):
    batch = {r["mail_id"]: (r["score"], r["prediction"])
             for r in queries.log_odds_job(spark, sf001).filter(F.col("split") == "test").collect()}
    streamed = queries.inbox_stream_score(spark, sf001).collect()
    assert len(streamed) == len(batch)
    for r in streamed:
        score, pred = batch[r["mail_id"]]
        assert r["score"] == pytest.approx(score, rel=1e-9, abs=1e-6)
        assert r["prediction"] == pred


def test_hourly_stream_equals_counts_over_whole_inbox(spark, sf001):
    from mailsift.functions.rules import qq_loose
    from mailsift.sources.inbox import first_arrivals
    from mailsift.streaming.inbox import hour_start
    scored = queries.inbox_stream_score(spark, sf001).select("mail_id", "prediction")
    firsts = first_arrivals(spark.read.parquet(f"{sf001}/inbox_mail.parquet"))
    want = (firsts.join(scored, "mail_id").filter(F.col("sent_at").isNotNull())
            .groupBy(hour_start("sent_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == 1).alias("spam"),
                 F.count_if(qq_loose("text") == 1).alias("qq")))
    got = queries.spam_hourly_stream(spark, sf001)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_sampled_ensemble_fails_clearly_on_tiny_samples(spark, sf001):
    with pytest.raises(ValueError, match="sample is empty or lacks a class"):
        queries.sampled_stacked_job(spark, sf001)


def test_sampled_ensemble_with_larger_fractions(spark, sf001):
    from mailsift.plans import jobs
    from mailsift.session import run_dir

    raw = spark.read.parquet(f"{sf001}/raw_mail.parquet")
    inbox = spark.read.parquet(f"{sf001}/inbox_mail.parquet")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    out = run_dir(spark, "test_sampled_ensemble")
    final = jobs.stacked_job(raw, inbox, lexicon, out, fraction=0.5, base_fraction=0.5)
    split = queries.corpus_split(spark, sf001)
    n_inbox = inbox.select("mail_id").distinct().count()
    assert final.count() == split.count() + n_inbox
    assert {r[0] for r in final.select("prediction").distinct().collect()} <= {0, 1}
    reports = spark.read.json(f"{out}/report")
    assert {r["model"] for r in reports.collect()} == {"bayes", "logistic", "stacked"}
    train_n = {r["n"] for r in reports.filter(F.col("split") == "train").collect()}
    full_train = split.filter(F.col("split") == "train").count()
    assert len(train_n) == 1 and 0 < train_n.pop() < full_train


def test_split_is_exact_disjoint_and_complete(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from mailsift.operators.split import assign_split

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=0, max_size=60, unique=True),
           st.sampled_from([0.5, 0.8, 0.9]))
    def check(ids, share):
        df = spark.createDataFrame([(i,) for i in ids], "mail_id bigint")
        rows = assign_split(df, train_share=share).collect()
        assert sorted(r["mail_id"] for r in rows) == sorted(ids)
        assert sum(r["split"] == "train" for r in rows) == math.floor(share * len(ids))

    check()


def test_models_ignore_dev_and_test_rows(spark, sf001):
    seg = spark.read.parquet(f"{sf001}/seg_mail.parquet").select("mail_id", "split", "label", "tokens")
    stops = spark.createDataFrame([("的",)], "word string")
    # Made-up replacement text for every dev and test message.
    other = seg.withColumn("tokens", F.when(F.col("split") == "train", F.col("tokens"))
                           .otherwise(F.array(F.lit("免费"), F.lit("发票"))))
    a, _ = models.log_odds(seg, stops)
    b, _ = models.log_odds(other, stops)
    assert (a.spam_docs, a.ham_docs) == (b.spam_docs, b.ham_docs)
    # Equal up to the order of floating-point additions across partitions.
    def same_rows(x, y):
        assert len(x) == len(y)
        for r, q in zip(x, y):
            assert [v for v in r if not isinstance(v, float)] == [v for v in q if not isinstance(v, float)]
            assert [v for v in r if isinstance(v, float)] == pytest.approx(
                [v for v in q if isinstance(v, float)], rel=1e-12)

    same_rows(sorted(tuple(r) for r in a.weights.collect()), sorted(tuple(r) for r in b.weights.collect()))
    fa, fb = models.build_tfidf(seg), models.build_tfidf(other)
    same_rows(sorted(tuple(r) for r in models.naive_bayes_model(fa).collect()),
              sorted(tuple(r) for r in models.naive_bayes_model(fb).collect()))


def test_features_that_carry_labels_are_not_joined_for_naive_bayes(spark):
    from mailsift.operators.naive_bayes import fit_naive_bayes

    features = spark.createDataFrame([(1, 1, 0, 2.0), (1, 1, 1, 0.5), (2, 0, 1, 3.0), (4, None, 0, 9.0)], "mail_id long, label int, idx int, value double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, None)], "mail_id long, label int")
    vocab = spark.createDataFrame([(0, "甲"), (1, "乙")], "idx int, term string")
    got, want = (sorted(tuple(r) for r in fit_naive_bayes(f, labels, vocab).collect()) for f in (features, features.drop("label")))
    assert len(got) == 4
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3:] for r in got] == [pytest.approx(r[3:]) for r in want]
