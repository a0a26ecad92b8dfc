"""Words that the lexicon lacks: learned marks, the best path and what it finds in held-out mail."""

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailsift import queries as q
from mailsift.operators.cut_marks import FIRST, FOLLOWS, LAST, LOGS, MARKS, NEVER, fit_cut_marks, pack_cut_marks, word_starts
from mailsift.operators.segment import cut_texts, pack_lexicon, segment
from mailsift.operators import segment_quality
from mailsift.operators.segment_quality import compare_cuts, found_words
from tests.conftest import data_root


def is_word(token):
    return token and all("一" <= c <= "龥" for c in token)


def plain_marks(messages):
    """The table of marks counted in plain Python."""
    follow, hold = defaultdict(Counter), defaultdict(Counter)
    for tokens in messages:
        last = "^"
        for token in tokens:
            if not is_word(token):
                last = "^"
                continue
            marks = "S" if len(token) == 1 else "B" + "M" * (len(token) - 2) + "E"
            for character, mark in zip(token, marks):
                follow[last][mark] += 1
                hold[character][mark] += 1
                last = mark
    of_mark = sum(hold.values(), Counter())
    rows = {s: [follow[s][m] / follow[s].total() if follow[s][m] else None for m in MARKS] for s in "^" + MARKS}
    rows |= {c: [n[m] / of_mark[m] if n[m] else None for m in MARKS] for c, n in hold.items()}
    return {s: tuple(None if v is None else round(math.log(v), 6) + 0.0 for v in r) for s, r in rows.items()}


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_learned_marks_match_plain_python(spark, size):
    folder = os.path.join(data_root(), size)
    messages = [r.tokens for r in spark.read.parquet(f"{folder}/seg_mail.parquet").where("split = 'train'").collect()]
    got = {r.symbol: tuple(r[c] for c in LOGS) for r in q.cut_marks_fit(spark, folder).collect()}
    want = plain_marks(messages)
    assert got.keys() == want.keys()
    assert all(got[s] == pytest.approx(want[s], abs=2e-6) for s in want)


def test_nothing_to_learn_from_leaves_the_five_mark_rows(spark):
    rows = fit_cut_marks(spark.createDataFrame([(["a", ""],)], "tokens array<string>")).collect()
    assert {tuple(r) for r in rows} == {(s, None, None, None, None) for s in "^" + MARKS}


def test_the_best_marks_match_all_paths(spark):
    rng = np.random.default_rng(8)
    values = [(s, *(None if rng.random() < 0.15 else -float(rng.random() * 5) for _ in MARKS)) for s in "^" + MARKS + "甲乙丙丁"]
    marks = pack_cut_marks(spark.createDataFrame(values, "symbol string, log_b double, log_m double, log_e double, log_s double"))
    table = {s: dict(zip(MARKS, (NEVER if v is None else v for v in row))) for s, *row in values}
    runs = ["".join(rng.choice(list("甲乙丙丁戊"), rng.integers(1, 7))) for _ in range(120)]
    codes = np.array([ord(c) for c in "".join(runs)])
    sizes = np.array([len(r) for r in runs])
    starts = np.cumsum(sizes) - sizes
    got = set(word_starts(codes, starts, sizes, marks).tolist())

    def value(run, path):
        chances = [table["^"][path[0]], *(table[a][b] for a, b in itertools.pairwise(path))]
        return sum(chances) + sum(table[c][m] for c, m in zip(run, path) if c in table)

    for run, start in zip(runs, starts):
        valid = [p for p in itertools.product(MARKS, repeat=len(run))
                 if p[0] in FIRST and p[-1] in LAST and all(b in FOLLOWS[a] for a, b in itertools.pairwise(p))]
        best = max(valid, key=lambda p: value(run, p))
        own = {i for i in range(len(run)) if start + i in got}
        paths = [p for p in valid if {i for i, m in enumerate(p) if m in FIRST} == own]
        assert paths and value(run, paths[0]) == pytest.approx(value(run, best), abs=1e-6)


def test_only_neighbouring_single_characters_are_joined(spark):
    # Every two characters make a word, as far as these marks say.
    always = [("^", 0.0, None, None, -9.0), ("B", None, None, 0.0, None), ("M", None, None, 0.0, None), ("E", 0.0, None, None, -9.0), ("S", 0.0, None, None, -9.0)]
    marks = pack_cut_marks(spark.createDataFrame(always, "symbol string, log_b double, log_m double, log_e double, log_s double"))
    lexicon = pack_lexicon(["甲乙", "丙", "丁", "丙丁"], [50, 90, 90, 1])
    texts = pa.array(["戊己甲乙戊", "丙丁", "丙丁戊己", "甲乙", "", None, "戊", "戊己" * 3 + "庚"])
    assert cut_texts(texts, lexicon, marks).to_pylist() == [
        ["戊己", "甲乙", "戊"], ["丙", "丁"], ["丙丁", "戊己"], ["甲乙"], [], [], ["戊"], ["戊", "己戊", "己戊", "己庚"]]


def test_long_batches_are_compared_in_parts(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(segment_quality, "found_words", lambda words, pieces: sizes.append(len(words)) or found_words(words, pieces))
    words = pa.array([["甲乙", "丙"]] * 1200)
    assert segment_quality.found_in_parts(words, words).to_pylist() == [[True, True]] * 1200
    assert sum(sizes) == 1200 and max(sizes) <= 500


def test_found_words_have_the_same_start_and_end():
    words = pa.array([["甲乙", "丙"], [], ["丁", "戊己"]])
    pieces = pa.array([["甲", "乙", "丙"], [], ["丁", "戊己"]])
    assert found_words(words, pieces).to_pylist() == [[False, True], [], [True, True]]


def test_marks_find_new_words_of_held_out_mail(spark, sf001):
    rows = {r.method: r for r in q.segmentation_quality(spark, sf001).collect()}
    plain, given, learned = (rows[m] for m in ("lexicon", "given", "learned"))
    assert plain.words == given.words == learned.words > 0 and plain.new_words == learned.new_words > 0
    assert learned.new_found > plain.new_found and learned.recall > plain.recall and given.new_found > plain.new_found
    held = [[t for t in r.tokens if is_word(t)] for r in spark.read.parquet(f"{sf001}/seg_mail.parquet").where("split <> 'train'").collect()]
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    known = {r.term for r in lexicon.collect()}
    assert plain.words == sum(map(len, held)) and plain.new_words == sum(t not in known for m in held for t in m)
    cut = segment(spark.createDataFrame([(i, "".join(m)) for i, m in enumerate(held)], "mail_id long, han_text string"), lexicon)
    found = pieces = 0
    for r in cut.collect():
        spans = [set(itertools.pairwise(np.cumsum([0, *map(len, side)]).tolist())) for side in (r.tokens, held[r.mail_id])]
        found, pieces = found + len(spans[0] & spans[1]), pieces + len(r.tokens)
    assert (plain.found, plain.pieces) == (found, pieces)


def test_no_mail_to_judge_gives_zeros(spark, sf0001):
    lexicon = spark.read.parquet(f"{sf0001}/lexicon.parquet")
    mail = spark.createDataFrame([], "mail_id long, tokens array<string>")
    assert [tuple(r) for r in compare_cuts(mail, lexicon, {"lexicon": None}).collect()] == [("lexicon", 0, 0, 0, None, None, 0, 0)]


def test_cuts_with_marks_keep_every_character(spark):
    folder = os.path.join(data_root(), "odd")
    texts = q.han_filter(spark, folder)
    joined = q.segment_unknown_words(spark, folder).join(texts, "mail_id")
    assert joined.where(F.array_join("tokens", "") != F.col("han_text")).isEmpty() and joined.count() == texts.count()
