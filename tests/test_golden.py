"""Small hand-checked cases: the golden corpus, rule edge cases, splits and labels."""

import math

import pytest
from pyspark.sql import functions as F

from mailsift.functions.rules import qq_loose, qq_strict, relay_ip
from mailsift.functions.text import han_only
from mailsift.operators import reputation
from mailsift.operators.split import assign_split
from mailsift.plans import models
from mailsift.sources.labeled import labeled_mail_scan

# A made-up, already tokenized corpus: docs 0-4 train, the rest only scored.
TRAIN = [
    (0, ["免费", "发票", "免费", "发票", "免费"], 1),
    (1, ["免费", "发票", "优惠"], 1),
    (2, ["会议", "明天", "会议"], 0),
    (3, ["会议", "发票", "明天"], 0),
    (4, ["明天", "报告"], 0),
]
SCORED = [  # tokens, log-odds score, log-odds verdict, naive Bayes verdict, logistic verdict
    ([], -0.405465, 0, 0, 0),
    (["发票"], 1.098612, 1, 0, 1),
    (["发票", "发票"], 1.098612, 1, 1, 1),
    (["免费"], 70.463847, 1, 1, 1),
    (["免费", "会议"], 0.693147, 1, 0, 1),
    (["天气"], 0.0, 0, 0, 0),
    (["天气", "你好"], 0.405465, 1, 0, 0),
    (["会议", "明天"], -139.946865, 0, 0, 0),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(i, "train", lab, toks) for i, toks, lab in TRAIN]
    rows += [(100 + k, "test", None, toks) for k, (toks, *_rest) in enumerate(SCORED)]
    return spark.createDataFrame(rows, "mail_id bigint, split string, label int, tokens array<string>")


@pytest.fixture(scope="module")
def features(golden):
    return models.build_tfidf(golden)


def test_vocabulary_idf(features):
    got = {r["term"]: (r["idx"], r["df"], r["idf"]) for r in features.idf.collect()}
    assert {t: v[0] for t, v in got.items()} == {"会议": 0, "免费": 1, "发票": 2, "明天": 3}
    assert got["会议"][1] == 2 and got["发票"][1] == 3
    assert got["会议"][2] == pytest.approx(0.916291, abs=1e-6)
    assert got["明天"][2] == pytest.approx(0.510826, abs=1e-6)


def test_naive_bayes_model(features):
    model = {(r["label"], r["term"]): (r["pi"], r["theta"]) for r in models.naive_bayes_model(features).collect()}
    assert model[(0, "会议")][1] == pytest.approx(-0.852407, abs=1e-6)
    assert model[(1, "免费")][1] == pytest.approx(-0.678824, abs=1e-6)
    assert model[(1, "明天")][1] == pytest.approx(-2.218947, abs=1e-6)
    assert model[(0, "发票")][0] == pytest.approx(-0.559616, abs=1e-6)
    assert model[(1, "发票")][0] == pytest.approx(-0.847298, abs=1e-6)
    for c in (0, 1):
        assert sum(math.exp(t) for (lab, _), (_, t) in model.items() if lab == c) == pytest.approx(1.0)


def test_logistic_weights(features):
    w = {r["term"]: (r["weight"], r["steps"]) for r in models.logistic_model(features).collect()}
    assert w["会议"][0] == pytest.approx(-0.005511, abs=1e-6)
    assert w["免费"][0] == pytest.approx(0.007334, abs=1e-6)
    assert w["发票"][0] == pytest.approx(0.002042, abs=1e-6)
    assert w["明天"][0] == pytest.approx(-0.003074, abs=1e-6)
    assert {s for _, s in w.values()} == {7}


def test_scores_and_verdicts(spark, golden, features):
    empty_stops = spark.createDataFrame([], "word string")
    _, lo = models.log_odds(golden, empty_stops)
    nb = models.naive_bayes_predictions(golden, features, models.naive_bayes_model(features))
    lg = models.logistic_predictions(golden, features, models.logistic_model(features))
    lo, nb, lg = ({r["mail_id"]: r for r in d.collect()} for d in (lo, nb, lg))
    for k, (_, score, v_lo, v_nb, v_lg) in enumerate(SCORED):
        i = 100 + k
        assert lo[i]["score"] == pytest.approx(score, abs=1e-6)
        assert (lo[i]["prediction"], nb[i]["prediction"], lg[i]["prediction"]) == (v_lo, v_nb, v_lg)


TEXTS = [  # text, loose, strict
    ("QQ:123", 1, 1), ("qq : 123", 1, 0), ("QQ：123", 0, 0), ("Qq:１２３", 1, 1),
    ("aqq:1", 1, 1), ("qq:", 0, 0), ("qQ:\t5", 1, 0), (None, 0, 0),
]


def test_qq_patterns(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TEXTS], "text string")
    got = [(r[0], r[1]) for r in df.select(qq_loose("text"), qq_strict("text")).collect()]
    assert got == [(lo, st) for _, lo, st in TEXTS]


def test_han_filter(spark):
    df = spark.createDataFrame([("免费abc，发票123龦㐀",), (None,), ("abc",)], "text string")
    assert [r[0] for r in df.select(han_only("text")).collect()] == ["免费发票", "", ""]


def test_relay_reputation_last_label_wins(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    # Made-up training messages with relay headers.
    train = spark.createDataFrame([
        (1, t, "x ([1.1.1.1])", 1), (2, t + dt.timedelta(hours=1), "([1.1.1.1]) y", 0),
        (3, t, "([999.2.2.2])", 1), (4, t, "no relay", 1)],
        "mail_id bigint, received_at timestamp, text string, label int")
    rep = reputation.fit_reputation(reputation.with_relay(train))
    probe = spark.createDataFrame([(10, "([1.1.1.1])"), (11, "([999.2.2.2]) ([1.1.1.1])"),
                                   (12, "([3.3.3.3])"), (13, "1.1.1.1")], "mail_id bigint, text string")
    probe = reputation.with_relay(probe)
    verdict = {r[0]: r[1] for r in reputation.reputation_verdict(probe, rep).select("mail_id", "verdict").collect()}
    vote = {r[0]: r[1] for r in reputation.reputation_vote(probe, rep).select("mail_id", "vote").collect()}
    assert verdict == {10: 0, 11: 1, 12: -1, 13: -1}
    assert vote == {10: 1, 11: -1, 12: 0, 13: 0}
    assert rep.filter(F.col("ip").isNull()).count() == 0


def test_relay_ip_first_match_only(spark):
    df = spark.createDataFrame([("a ([1.2.3.4]) b ([5.6.7.8])",), ("([1234.1.1.1])",)], "text string")
    assert [r[0] for r in df.select(relay_ip("text")).collect()] == ["([1.2.3.4])", None]


@pytest.mark.parametrize("n,train", [(5, 4), (1, 0), (10, 8), (0, 0)])
def test_split_is_exact(spark, n, train):
    df = spark.createDataFrame([(i,) for i in range(n)], "mail_id bigint")
    out = assign_split(df).collect()
    assert len(out) == n
    assert sum(r["split"] == "train" for r in out) == train


def test_label_validation(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    # Made-up archive rows with hand-typed labels, as an export can hold them.
    raw = [(1, " 1"), (2, "1\n"), (3, "\t0"), (4, "１"), (5, "spam"), (6, ""), (7, None), (8, "2"), (9, "0 "), (9, "0 ")]
    df = spark.createDataFrame([(i, t, "s", "text", lab) for i, lab in raw],
                               "mail_id bigint, received_at timestamp, sender string, text string, label string")
    got = {r["mail_id"]: r["label"] for r in labeled_mail_scan(df).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 9: 0}


def test_quarantine_once_per_id_with_reason(spark):
    import datetime as dt
    from mailsift.sources.labeled import quarantine
    t = dt.datetime(2026, 3, 1)
    raw = [(1, "spam"), (1, "spam"), (2, None), (3, "  "), (4, "1")]
    df = spark.createDataFrame([(i, t, "s", "x", lab) for i, lab in raw],
                               "mail_id bigint, received_at timestamp, sender string, text string, label string")
    got = {r["mail_id"]: (r["raw_label"], r["reason"]) for r in quarantine(df).collect()}
    assert got == {1: ("spam", "label is not 0 or 1"), 2: (None, "null label"), 3: ("  ", "blank label")}


def test_saved_naive_bayes_model_scores_the_same(spark, golden, features):
    from mailsift.session import run_dir
    model = models.naive_bayes_model(features)
    path = f"{run_dir(spark, 'test_nb_model')}/model"
    model.write.parquet(path)
    loaded = spark.newSession().read.parquet(path)
    a = models.naive_bayes_predictions(golden, features, model).orderBy("mail_id").collect()
    b = models.naive_bayes_predictions(golden, features, loaded).orderBy("mail_id").collect()
    assert [(r["mail_id"], r["prediction"]) for r in a] == [(r["mail_id"], r["prediction"]) for r in b]
