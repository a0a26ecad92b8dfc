"""Features, stacked models and whole classifier jobs against the same models in plain Python."""

import hashlib
import json
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from mailsift import queries as q
from mailsift.operators.split import SPLIT_SEED
from mailsift.plans import jobs, saved
from mailsift.plans.archive import tokenize
from mailsift.sources.inbox import first_arrivals
from mailsift.sources.labeled import labeled_mail_scan
from tests.conftest import data_root
from tests.test_logistic import dense_fit

FOLDER = os.path.join(data_root(), "sf0.001")
TABLES = ("raw_mail", "inbox_mail", "lexicon", "stop_words")


class Features:
    """Vocabulary and IDF of the given word lists."""

    def __init__(self, fit):
        counts = Counter(w for words in fit for w in words)
        self.index = {w: i for i, w in enumerate(sorted(w for w, n in counts.items() if n > 2))}
        df = Counter(w for words in fit for w in set(words))
        self.idf = np.array([np.log(len(fit) / df[w]) for w in self.index])

    def counts(self, words):
        return Counter(self.index[w] for w in words if w in self.index)

    def matrix(self, messages):
        x = np.zeros((len(messages), len(self.index)))
        for row, words in zip(x, messages):
            for i, n in self.counts(words).items():
                row[i] = n
        return x * self.idf


def base_verdicts(fit, judged):
    """(naive Bayes, logistic) for each of ``judged``, a dict of word lists, both fitted on the (words, label) pairs ``fit``."""
    f = Features([w for w, _ in fit])
    x, y, new = f.matrix([w for w, _ in fit]), np.array([y for _, y in fit]), f.matrix(list(judged.values()))
    sums = np.stack([x[y == c].sum(0) for c in (0, 1)])
    theta = np.log((sums + 1) / (sums.sum(1, keepdims=True) + len(f.index)))
    pi = np.log((np.bincount(y, minlength=2) + 1) / (len(y) + 2))
    bayes = (new @ (theta[1] - theta[0]) + pi[1] - pi[0]).round(9) > 0
    logistic = (new @ dense_fit(x, y, 0.005, 0.01, 100, 1e-3)[0]).round(9) > 0
    return {i: (int(a), int(b)) for i, a, b in zip(judged, bayes, logistic)}


def check_final(rows, labels):
    """Every final verdict is the majority label of its pair of base verdicts, where train has one."""
    cells = Counter(((r.bayes, r.logistic), labels[r.mail_id]) for r in rows if r.split == "train")
    decided = 0
    for r in rows:
        ham, spam = (cells[(r.bayes, r.logistic), c] for c in (0, 1))
        if ham != spam:
            assert r.prediction == int(spam > ham)
            decided += 1
    assert decided


@pytest.fixture(scope="module")
def mail(spark):
    """Tables, words and labels of the archive, its ids in the order of the split, and words of the inbox in arrival order."""
    tables = {t: spark.read.parquet(f"{FOLDER}/{t}.parquet") for t in TABLES}
    archive = {r.mail_id: r for r in tokenize(labeled_mail_scan(tables["raw_mail"]), tables["lexicon"]).collect()}
    order = sorted(archive, key=lambda i: (hashlib.md5(f"{SPLIT_SEED}:{i}".encode()).hexdigest(), i))
    box = sorted(tokenize(first_arrivals(tables["inbox_mail"]), tables["lexicon"]).collect(), key=lambda r: (r.arrived_at, r.mail_id))
    return tables, archive, order, {r.mail_id: r.tokens for r in box}


@pytest.fixture(scope="module")
def expected(mail):
    """Base verdicts of all messages by models of all of train."""
    _, archive, order, box = mail
    train = order[:len(order) * 4 // 5]
    fit = [(archive[i].tokens, archive[i].label) for i in train]
    return train, base_verdicts(fit, {i: r.tokens for i, r in archive.items()} | box)


def read_report(out):
    rows = [json.loads(line) for f in Path(out, "report").glob("*.json") for line in f.read_text().splitlines()]
    return {(r["model"], r["split"]): (r["n"], r["correct"]) for r in rows}


def read_answers(spark, out):
    return [int(line) for f in sorted(Path(out, "answers").glob("part-*")) for line in f.read_text().split()]


def check_report(report, model, column, rows, labels):
    for split in ("train", "dev"):
        own = [r for r in rows if r.split == split]
        assert report[model, split] == (len(own), sum(r[column] == labels[r.mail_id] for r in own))


def test_segmented_corpus_holds_every_message_in_its_split(spark, mail):
    _, archive, order, _ = mail
    train = set(order[:len(order) * 4 // 5])
    got = {r.mail_id: (r.split, r.label, r.tokens) for r in q.segment_corpus(spark, FOLDER).collect()}
    assert got == {i: ("train" if i in train else "dev", r.label, r.tokens) for i, r in archive.items()}


def test_feature_bundle(spark):
    seg = {r.mail_id: r for r in spark.read.parquet(f"{FOLDER}/seg_mail.parquet").collect()}
    words = {i: [t for t in r.tokens if t.strip()] for i, r in seg.items()}
    f = Features([words[i] for i, r in seg.items() if r.split == "train"])
    rows = q.feature_bundle(spark, FOLDER).collect()
    assert {r.mail_id for r in rows} == set(seg) and f.index
    for r in rows:
        counts = f.counts(words[r.mail_id])
        assert (r.split, r.label, r.words, r.counts) == (seg[r.mail_id].split, seg[r.mail_id].label, words[r.mail_id], counts)
        assert r.tfidf == pytest.approx({i: n * f.idf[i] for i, n in counts.items()})


def test_stacked_predictions_of_the_segmented_corpus(spark):
    seg = {r.mail_id: r for r in spark.read.parquet(f"{FOLDER}/seg_mail.parquet").collect()}
    words = {i: [t for t in r.tokens if t.strip()] for i, r in seg.items()}
    want = base_verdicts([(words[i], r.label) for i, r in seg.items() if r.split == "train"], words)
    got = {r.mail_id: tuple(r.features) for r in q.stack_predictions(spark, FOLDER).collect()}
    assert got == want
    cells = Counter((want[i], r.label) for i, r in seg.items() if r.split == "train")
    for r in q.gbt_stack_predict(spark, FOLDER).collect():
        ham, spam = (cells[want[r.mail_id], c] for c in (0, 1))
        assert ham == spam or r.prediction == int(spam > ham)


def test_logistic_job(spark, mail, expected, tmp_path):
    tables, archive, _, box = mail
    out = str(tmp_path / "out")
    rows = jobs.logistic_job(tables["raw_mail"], tables["inbox_mail"], tables["lexicon"], out).collect()
    assert {r.mail_id: r.prediction for r in rows} == {i: v[1] for i, v in expected[1].items()}
    assert read_answers(spark, out) == [expected[1][i][1] for i in box]
    check_report(read_report(out), "logistic", "prediction", rows, {i: r.label for i, r in archive.items()})


def test_stacked_job_and_its_saved_models(spark, mail, expected, tmp_path):
    tables, archive, _, box = mail
    out, labels = str(tmp_path / "out"), {i: r.label for i, r in archive.items()}
    rows = jobs.stacked_job(tables["raw_mail"], tables["inbox_mail"], tables["lexicon"], out).collect()
    assert {r.mail_id: (r.bayes, r.logistic) for r in rows} == expected[1]
    check_final(rows, labels)
    final = {r.mail_id: r.prediction for r in rows}
    assert read_answers(spark, out) == [final[i] for i in box]
    for model, column in (("bayes", "bayes"), ("logistic", "logistic"), ("stacked", "prediction")):
        check_report(read_report(out), model, column, rows, labels)

    saved.save_models(tables["raw_mail"], tables["lexicon"], tables["stop_words"], str(tmp_path / "models"))
    later = saved.score_inbox(spark.newSession(), tables["inbox_mail"], tables["lexicon"], str(tmp_path / "models")).collect()
    assert {r.mail_id: (r.bayes, r.logistic, r.stacked) for r in later} == {i: (*expected[1][i], final[i]) for i in box}
    scores = {r.mail_id: (pytest.approx(r.score), r.prediction) for r in q.log_odds_job(spark, FOLDER).where("split = 'test'").collect()}
    assert {r.mail_id: (r.score, r.log_odds) for r in later} == scores


def test_cross_fitted_job_judges_each_fold_by_the_others(spark, mail, expected, tmp_path):
    tables, archive, _, box = mail
    train, want = expected[0], dict(expected[1])
    fold = {i: n % 5 for n, i in enumerate(train)}
    for k in range(5):
        fit = [(archive[i].tokens, archive[i].label) for i in train if fold[i] != k]
        want |= base_verdicts(fit, {i: archive[i].tokens for i in train if fold[i] == k})
    out, labels = str(tmp_path / "out"), {i: r.label for i, r in archive.items()}
    rows = jobs.cross_fitted_stacked_job(tables["raw_mail"], tables["inbox_mail"], tables["lexicon"], out).collect()
    assert {r.mail_id: (r.fold, r.bayes, r.logistic) for r in rows} == {i: (fold.get(i), *v) for i, v in want.items()}
    check_final(rows, labels)
    check_report(read_report(out), "stacked", "prediction", rows, labels)
    assert read_answers(spark, out) == [{r.mail_id: r.prediction for r in rows}[i] for i in box]
