"""Operators on documents against plain Python over small tables, odd rows included."""

import hashlib
import itertools
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailsift.llm import decontamination, quality
from mailsift.llm.jaccard import near_duplicates
from mailsift.llm.language import best_path, identify, learn, training_texts
from mailsift.llm.packing import Plan, pack_documents, sequence_ids
from mailsift.llm.quality import quality_verdicts
from mailsift.llm.queries import tokenizer_file
from mailsift.llm.secrets import RULES, Rule, find_secrets, mask_secrets, trigram_queries
from mailsift.llm.sharding import permute, row_at, shard_rows
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up rows: nulls, repeats, empty and very long texts, and columns that clash with results.
ODD = [(1, "a b c d e f g h", "en"), (1, "a b c d e f g h", "en"), (2, None, None), (3, "", "en"), (None, "a b c", "en"),
       (4, "a B c", "de"), (5, "x " * 30_000, None), (6, " \n\t", "en"), (7, "a b c", "en")]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, r[2], 0, "x") for r in ODD], SCHEMA + ", source string, n_words int, spans string")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(data_root(), "odd", "documents.parquet"))


def shingles(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, s) for i, t in rows if (s := shingles(t))]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def test_near_duplicates_match_brute_force(documents):
    rows = documents.select("doc_id", "text").collect()
    found = near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {r.doc_id: len(shingles(r.text)) for r in rows}


def test_a_chain_of_copies_is_one_group(spark):
    # Each text changes one more word of the one before; the ends don't link by themselves.
    rows = [(i, " ".join(f"n{k}" if k < 12 * i and k % 12 == 0 else f"w{k}" for k in range(120))) for i in range(9, -1, -1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(rows)


def test_a_document_with_several_texts_joins_their_groups(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(1, a), (2, b), (3, a), (3, b), (4, b + " more"), (5, c), (6, c + " more"), (6, "alone"), (7, "alone"), (8, "other")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 5), (8, 8)}


def test_near_duplicates_of_odd_and_no_rows(odd):
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates(odd).collect())
    assert found == Counter([(1, 1), (1, 1), (2, 2), (3, 3), (None, None), (4, 4), (5, 5), (6, 6), (7, 4)])
    assert near_duplicates(odd.limit(0)).isEmpty()


def test_word_counts_match_plain_python(documents):
    found = {r.doc_id: r for r in quality_verdicts(documents).collect()}
    for d in documents.collect():
        text, r = d.text or "", found[d.doc_id]
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join("abcdefgh"[:k] for k in rng.integers(2, 8, 60)), "en", "s") for i in range(300)]
    # Made-up junk: symbols after every word.
    rows += [(300 + i, " ".join("abcdef"[:k] + "$#%&" for k in rng.integers(2, 6, 60)), "en", "s") for i in range(30)]
    found = quality_verdicts(spark.createDataFrame(rows, SCHEMA + ", source string")).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(300))


def test_the_smallest_determinant_is_found(spark, monkeypatch):
    # Eight ordinary points and four far ones, one group without typical documents to draw from.
    monkeypatch.setattr(quality, "PRIOR_DOCUMENTS", 0)
    monkeypatch.setattr(quality, "LEAST_SPREAD", (0.0,) * 4)
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(size=(9, 4)), rng.normal(size=(3, 4)) * 0.5 + 15])
    rows = spark.createDataFrame([(["=en", "=s"], *map(float, r)) for r in x], "_group array<string>, x0 double, x1 double, x2 double, x3 double")
    least = min(np.linalg.det(1.49 * np.cov(x[list(c)].T, bias=True)) for c in itertools.combinations(range(12), 9))
    found = {tuple(r._group): r.determinant for r in quality._robust_fit(rows).collect()}
    assert found == {g: pytest.approx(least) for g in [(), ("=en",), ("=en", "=s")]}


def test_small_groups_are_judged_by_their_own_language(spark):
    rng = np.random.default_rng(4)

    def text(longest, mark=""):
        return " ".join("abcdefgh"[k % 8] * k + mark for k in rng.integers(longest // 2, longest, 100))

    # Made-up documents: a common language, three small ones in scripts without spaces, and junk full of symbols.
    rows = [(text(9), "en", f"s{i % 3}") for i in range(400)] + [(text(9), "de", "s0") for _ in range(40)]
    rows += [(text(40), "th", "s0") for _ in range(60)] + [(text(60), "lo", f"s{i}") for i in range(5)] + [(text(30), "km", "s1")]
    clean = len(rows)
    rows += [(text(9, "$#%&"), "de", "s0"), (text(40, "$#%&"), "th", "s0"), (text(9, "$#%&"), "fr", "s1")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA + ", source string")
    assert {r.doc_id for r in quality_verdicts(docs).collect() if r.kept} == set(range(clean))


def test_quality_of_odd_and_no_rows(odd):
    assert not any(r.kept for r in quality_verdicts(odd).collect())
    assert quality_verdicts(odd.limit(0)).isEmpty()


@pytest.mark.parametrize("block", [5_000_000, 3_000])
def test_benchmark_words_match_plain_python(spark, documents, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    items = spark.read.parquet(os.path.join(data_root(), "odd", "benchmark.parquet"))
    windows = defaultdict(set)
    for r in items.collect():
        words = decontamination.words_of(r.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(r.item_id)
    for r in decontamination.mark_benchmark(documents, items).collect():
        words, hit, ids = decontamination.words_of(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    ids |= own
        assert (r.n_words, r.n_hit, r.items) == (len(words), len(hit), sorted(str(i) for i in ids if i is not None))
        marked = [w for s in r.spans for w in decontamination.words_of(r.text[s.start:s.end])]
        assert marked == [words[i] for i in sorted(hit)]


def test_secret_rules_and_masks(spark):
    # Made-up credentials.
    text = "é PASSWORD: 'hunter2hunter2' token=short " + "AKIA" + "B" * 12 + " " + "0a" * 16 + " akiab"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {1: [("assign", "PASSWORD: 'hunter2hunter2"), ("access", "AKIA" + "B" * 12), ("hex", "0a" * 16)], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked == {1: "é [assign]' token=short [access] [hex] akiab", 2: None, 3: ""}


def test_masking_keeps_pace_with_very_many_secrets(spark):
    # Made-up credentials, 100,000 in one text.
    text = " ".join(f"token={i:08d}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text, "own")], "doc_id long, text string, secrets string")
    began = time.monotonic()
    assert mask_secrets(docs).collect() == [(1, " ".join(["[assign]"] * 100_000), "own")]
    assert time.monotonic() - began < 20


def test_rules_beyond_ascii_and_with_folded_letters_are_found(spark):
    rules = tuple(Rule(str(i), p) for i, p in enumerate(["clé=[0-9]+", "(?i)kelvin=[0-9]+", "(?i)straße[0-9]+"]))
    texts = ["x clé=123", "\u212aelvin=5 KELVIN=6", "\u017fTRA\u1e9ee7 clé="]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_secrets(docs, rules).collect():
        want = sorted((m.start(), m.end()) for rule in rules for m in re.finditer(rule.pattern, r.text))
        assert want and [(s.start, s.end) for s in r.secrets] == want


def test_secrets_match_plain_python(documents):
    for r in find_secrets(documents).collect():
        want = [(m.start(), i, m.end()) for i, rule in enumerate(RULES) for m in re.finditer(rule.pattern, r.text or "")
                if len(m[rule.group]) >= rule.least]
        assert [(s.kind, s.start, s.end) for s in r.secrets] == [(RULES[i].kind, a, b) for a, i, b in sorted(want)]


def test_trigram_queries_hold_for_every_match():
    assert trigram_queries("[0-9a-f]{32,}") == []
    assert trigram_queries("ab(cd|ef)+x?") == [(frozenset({"abc", "bcd"}), frozenset({"abe", "bef"}))] or trigram_queries("AKIA[A-Z]+")
    for rule, text in zip(RULES, ["api_key = abcdefgh", "AKIA" + "Z" * 12]):
        assert re.search(rule.pattern, text)
        assert all(any(all(t in text.lower() for t in grams) for grams in q) for q in trigram_queries(rule.pattern))


def test_languages_of_held_out_texts(documents):
    known = documents.where("lang is not null and text is not null")
    model = learn(known.where("doc_id % 4 <> 2"))
    found = identify(known.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_mixed_text_gets_a_span_for_each_language(spark):
    latin, greek = "the cat sat on the mat and ate the fish ", "η γατα καθισε στο χαλι και εφαγε το ψαρι "
    docs = spark.createDataFrame([(latin * 5, "en"), (greek * 5, "el"), (latin * 3 + greek * 3, None), ("12 !", None), (None, "en")],
                                 "text string, lang string")
    found = identify(docs, learn(docs)).collect()
    assert [s.lang for s in found[2].lang_spans] == ["en", "el"]
    assert [r.lang_pred for r in found[3:]] == ["und", "und"]


def test_every_letter_counts_and_nothing_can_be_learned_from_nothing(spark):
    docs = spark.createDataFrame([("the cat sat", "en"), ("\U00010330\U00010331\U00010332", None), ("\U000E0041", None)], "text string, lang string")
    assert [r.lang_pred for r in identify(docs, learn(docs)).collect()] == ["en", "en", "und"]
    assert [r.lang_pred for r in identify(docs, learn(docs.limit(0))).collect()] == ["und"] * 3
    assert identify(docs.limit(0), learn(docs.limit(0))).isEmpty()


def test_rare_languages_are_learned_from_all_their_texts(spark):
    # Made-up texts: many in one language, one of them repeated very often, and three in another.
    rows = [(f"the cat number {i} sat on the mat", "en") for i in range(3000)] + [("the dog ate the fish", "en")] * 3000
    docs = spark.createDataFrame(rows + [(f"η γατα {i} καθισε στο χαλι", "el") for i in range(3)], "text string, lang string")
    drawn = training_texts(docs, 50).collect()
    assert Counter(r.lang for r in drawn) == {"en": 50, "el": 3} and len(set(drawn)) == 53
    model = learn(docs, per_language=50)
    assert [r.lang_pred for r in identify(docs.where("lang = 'el'"), model).collect()] == ["el"] * 3


def test_best_path_is_optimal():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.normal(size=(6, 3)) * 3
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        value = lambda p: scores[range(6), p].sum() - 4 * (np.diff(p) != 0).sum()
        assert value(best_path(scores, 4.0)) == pytest.approx(max(map(value, paths)))


def test_shards_are_even_gapless_and_computable(spark, odd):
    rows = shard_rows(spark.range(1001).withColumnRenamed("id", "doc_id"), 24, ["doc_id"], key=7).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) == 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert all(row_at(r.shard, r.slot, 24, 1001, key=7) == r.doc_id for r in rows)
    assert shard_rows(odd.select("doc_id"), 4, ["doc_id"]).count() == len(ODD)
    assert shard_rows(odd.select("doc_id").limit(0), 4, ["doc_id"]).isEmpty()
    for total in (1, 2, 3, 5, 64, 1000):
        assert sorted(permute(np.arange(total), total, 3)) == list(range(total))


def test_plans_fill_without_gaps():
    rng = np.random.default_rng(3)
    for capacity in (5, 30, 100) * 30:
        counts = Counter(rng.integers(1, capacity + 1, rng.integers(0, 80)).tolist())
        plan = Plan(counts, capacity)
        filled, lengths, runs = defaultdict(list), sorted(counts.elements()), sorted(plan.runs)
        for i, length in enumerate(lengths):
            first, sequence, each, offset, own = [r for r in runs if r[0] <= i][-1]
            assert own == length
            filled[sequence + (i - first) // each].append((offset + (i - first) % each * length, length))
        assert len(filled) == plan.sequences
        for parts in filled.values():
            ends = np.cumsum([n for _, n in sorted(parts)])
            assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity


def fewest_sequences(lengths, capacity):
    """The optimum, over all subsets: fewest sequences, then least filled in the last one."""
    best = [(0, capacity)]
    for held in range(1, 1 << len(lengths)):
        ways = []
        for i, length in enumerate(lengths):
            if held >> i & 1:
                n, filled = best[held ^ 1 << i]
                ways.append((n, filled + length) if filled + length <= capacity else (n + 1, length))
        best.append(min(ways))
    return best[-1][0]


def test_fixed_sequences_never_cost_one_more(monkeypatch):
    best_fit = Plan._best_fit
    rng = np.random.default_rng(5)
    fixed_threes = 0
    for _ in range(400):
        capacity = int(rng.integers(8, 40))
        lengths = rng.integers(max(1, capacity // 6), capacity + 1 - capacity // 3, rng.integers(1, 10)).tolist()
        fewest = fewest_sequences(lengths, capacity)
        monkeypatch.setattr(Plan, "_best_fit", lambda self: None)
        plan = Plan(Counter(lengths), capacity)
        rest = np.repeat(np.arange(capacity + 1), plan.left).tolist()
        fixed_threes += len(lengths) - len(rest) > 2 * plan.sequences
        assert plan.sequences + fewest_sequences(rest, capacity) == fewest, (lengths, capacity)
        monkeypatch.setattr(Plan, "_best_fit", best_fit)
        assert Plan(Counter(lengths), capacity).sequences <= (11 * fewest + 6) / 9
    assert fixed_threes


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["It's naïve — don't!", "ΑΣ ΣΑΣ <|endoftext|> x", None, "", "word " * 300, "日本 語"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = tokenizer_file("word_bpe_49k.json")
    placed = pack_documents(docs, path, capacity=64)
    tokenizer = Tokenizer.from_file(path)
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    sequences = {r.sequence_id: r.ids for r in sequence_ids(docs, placed, path, capacity=64).collect()}
    for r in placed.collect():
        own = want[r.doc_id][r.start:r.start + r.length]
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == own
        assert len(own) == r.length
    assert sum(map(len, sequences.values())) == sum(map(len, want))
