"""Label audits, weekly models and probabilities against separate fits in plain steps."""

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailsift import queries as q
from mailsift.operators.calibration import fit_calibration
from mailsift.operators.logodds import fit_log_odds, score_log_odds
from mailsift.operators.terms import count_each, stopword_filter
from mailsift.plans.archive import tokenize
from mailsift.sources.inbox import first_arrivals
from mailsift.sources.labeled import labeled_mail_scan
from mailsift.sources.stoplist import stop_list_load
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mail(spark):
    """The archive and the inbox of the small tables, cut into words."""
    folder = os.path.join(data_root(), "sf0.001")
    read = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("raw_mail", "inbox_mail", "lexicon", "stop_words")}
    stops = stop_list_load(read["stop_words"])
    cut = [stopword_filter(tokenize(t, read["lexicon"]), stops, out="words").persist()
           for t in (labeled_mail_scan(read["raw_mail"]), first_arrivals(read["inbox_mail"]))]
    return folder, *cut


def test_audited_labels_match_a_fit_for_each_fold(spark, mail):
    folder, archive, _ = mail
    folds = defaultdict(list)
    for r in archive.select("mail_id", "text").collect():
        folds[int(hashlib.md5(r.text.encode()).hexdigest()[:8], 16) % 5].append(r.mail_id)
    want = {}
    for fold, ids in folds.items():
        inside = F.col("mail_id").isin(ids)
        model = fit_log_odds(archive.where(~inside))
        for r in score_log_odds(archive.where(inside), model, keep=("label",)).collect():
            if r.prediction != r.label:
                want[r.mail_id] = (fold, r.label, pytest.approx(r.score, abs=2e-6))
    got = {r.mail_id: (r.fold, r.label, r.score) for r in q.label_audit(spark, folder).collect()}
    assert got == want and want


def test_each_message_is_judged_by_the_model_of_its_week(spark, mail):
    folder, archive, box = mail
    got = {r.mail_id: r for r in q.weekly_inbox_verdicts(spark, folder).collect()}
    weeks = defaultdict(list)
    for r in box.select("mail_id", F.unix_micros("arrived_at").alias("at")).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r["at"] // 86_400_000_000)
        weeks[day - dt.timedelta(days=day.weekday())].append(r.mail_id)
    assert sum(map(len, weeks.values())) == len(got)
    judged = 0
    for monday, ids in list(weeks.items())[::4] + [min(weeks.items())]:
        before = archive.where(F.unix_micros("received_at") < (monday - dt.date(1970, 1, 1)).days * 86_400_000_000)
        if before.select("label").distinct().count() < 2:
            assert all((got[i].version, got[i].score, got[i].prediction) == (None, None, None) for i in ids)
            continue
        for r in score_log_odds(box.where(F.col("mail_id").isin(ids)), fit_log_odds(before)).collect():
            own = got[r.mail_id]
            assert (own.version, own.prediction) == (monday, r.prediction) and own.score == pytest.approx(r.score, abs=2e-6)
            judged += 1
    assert judged


def test_probabilities_never_fall_and_average_to_the_share_of_spam(spark):
    scores = [(-3.0, 0), (-2.0, 1), (-2.0, 0), (-1.0, 0), (0.5, 1), (0.5, 0), (1.0, 0), (2.0, 1), (4.0, 1)]
    judged = spark.createDataFrame(scores, "score double, label int")
    blocks = []  # pool neighbours while a value falls: score range, sum of labels, messages
    for s in sorted({s for s, _ in scores}):
        own = [y for t, y in scores if t == s]
        blocks.append([[s], sum(own), len(own)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    want = {s: total / n for own, total, n in blocks for s in own}
    model = fit_calibration(judged)
    got = {r.score: r.probability for r in model.transform(judged).collect()}
    assert got == pytest.approx(want)
    between = spark.createDataFrame([(-9.0,), (3.0,), (9.0,), (-2.5,)], "score double")
    assert [r.probability for r in model.transform(between).collect()] == pytest.approx(
        [want[-3.0], (want[2.0] + want[4.0]) / 2, want[4.0], (want[-3.0] + want[-2.0]) / 2])
    with pytest.raises(ValueError, match="no judged"):
        fit_calibration(judged.limit(0))


def test_every_inbox_message_gets_a_probability(spark, mail):
    folder, _, box = mail
    rows = sorted((r.score, r.probability) for r in q.inbox_probabilities(spark, folder).collect())
    assert len(rows) == box.count() and all(0 <= p <= 1 for _, p in rows)
    assert [p for _, p in rows] == sorted(p for _, p in rows)


def test_words_are_counted_inside_their_message():
    lists = pa.array([["b", "a", "b"], [], None, ["a"], [""]], pa.list_(pa.string()))
    got = [{e["term"]: e["n"] for e in row} for row in count_each(lists.slice(0, 5)).to_pylist()]
    assert got == [{"a": 1, "b": 2}, {}, {}, {"a": 1}, {"": 1}]
    assert count_each(lists.slice(3, 1)).to_pylist() == [[{"term": "a", "n": 1}]]
