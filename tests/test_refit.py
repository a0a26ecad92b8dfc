"""Refitted lexicon frequencies against all cuts of short texts."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from mailsift import queries as q
from mailsift.operators.refit import refit_lexicon


def cuts(text, terms):
    """Every way to cut ``text`` into terms and single characters."""
    if not text:
        yield []
    for k in range(1, len(text) + 1):
        if k == 1 or text[:k] in terms:
            for rest in cuts(text[k:], terms):
                yield [text[:k], *rest]


def plain_refit(texts, freqs):
    weights = {c: 1 for t in texts for c in t} | freqs
    sums = []
    while len(sums) < 2 or sums[-1] - sums[-2] > 1e-4 * abs(sums[-1]):
        total, expected, likelihood = sum(weights.values()), Counter(), 0.0
        for text in texts:
            ways = [(math.prod(weights[p] / total for p in cut), cut) for cut in cuts(text, freqs)]
            chance = sum(c for c, _ in ways)
            likelihood += math.log(chance)
            for c, cut in ways:
                for piece in cut:
                    expected[piece] += c / chance
        weights = {p: expected[p] for p in weights}
        sums.append(likelihood)
    return weights, sums


def test_expected_counts_match_all_cuts(spark, tmp_path):
    rng = np.random.default_rng(9)
    freqs = {"甲": 4, "甲乙": 6, "乙丙": 3, "丙丁戊": 2, "丁": 1, "乙丙丁戊": 5, "mail": 7}
    texts = ["".join(rng.choice(list("甲乙丙丁戊己"), rng.integers(1, 10))) for _ in range(40)] + ["", "甲乙丙丁戊" * 2] * 3
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "mail_id long, han_text string")
    lexicon = spark.createDataFrame(list(freqs.items()), "term string, freq long")
    got = {r.term: r for r in refit_lexicon(df, lexicon, str(tmp_path)).collect()}
    want, sums = plain_refit([t for t in texts if t], freqs)
    assert {t: r.expected for t, r in got.items()} == pytest.approx(want, abs=2e-6)
    assert {t: r.freq for t, r in got.items()} == {t: freqs.get(t) for t in want}
    assert {r.rounds for r in got.values()} == {len(sums)} and len(sums) > 2
    report = [json.loads(line) for f in sorted((tmp_path / "report").glob("*.json")) for line in f.read_text().splitlines()]
    assert [r["log_likelihood"] for r in sorted(report, key=lambda r: r["round"])] == pytest.approx(sums)
    assert sums == sorted(sums)


def test_no_texts_leave_nothing_expected(spark, tmp_path):
    lexicon = spark.createDataFrame([("甲", 2)], "term string, freq long")
    texts = spark.createDataFrame([], "mail_id long, han_text string")
    assert [tuple(r) for r in refit_lexicon(texts, lexicon, str(tmp_path)).collect()] == [("甲", 2, 0.0, 2)]


def test_terms_keep_whole_frequencies_without_arrow_conversion(spark, tmp_path):
    later = spark.newSession()
    later.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    lexicon = later.createDataFrame([("甲乙", 50)], "term string, freq long")
    texts = later.createDataFrame([(1, "甲乙丙")], "mail_id long, han_text string")
    assert {r.term: r.freq for r in refit_lexicon(texts, lexicon, str(tmp_path)).collect()} == {"甲乙": 50, "甲": None, "乙": None, "丙": None}


def test_every_character_of_the_archive_is_explained(spark, sf0001):
    characters = sum(len(r.han_text) for r in q.han_filter(spark, sf0001).collect())
    assert sum(r.expected * len(r.term) for r in q.lexicon_refit(spark, sf0001).collect()) == pytest.approx(characters)
