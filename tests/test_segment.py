"""Segmentation: the dynamic program against brute force, and its laws on real text."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mailsift.operators import segment
from mailsift.operators.segment import Segmenter, cut_texts, pack_lexicon
from mailsift.plans import archive


def brute_force(text, logp, unknown):
    """Best cut by enumerating every cut; ties within 1e-12 go to the longer first differing piece."""
    n = len(text)
    best = None
    for mask in range(1 << max(n - 1, 0)):
        cuts, start = [], 0
        for i in range(1, n):
            if mask >> (i - 1) & 1:
                cuts.append(text[start:i])
                start = i
        cuts.append(text[start:])
        if any(len(p) > 1 and p not in logp for p in cuts):
            continue
        score = sum(logp.get(p, unknown) for p in cuts)
        cand = (score, cuts)
        if best is None or score > best[0] + 1e-12:
            best = cand
        elif abs(score - best[0]) <= 1e-12:
            for a, b in zip(cuts, best[1]):
                if a != b:
                    if len(a) > len(b):
                        best = cand
                    break
    return best[1] if n else []


def test_matches_brute_force():
    rng = random.Random(7)
    alphabet = "甲乙丙丁"
    for _ in range(300):
        lex = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 3))): rng.randint(1, 9)
               for _ in range(rng.randint(1, 8))}
        total = float(sum(lex.values()))
        logp = {t: math.log(f / total) for t, f in lex.items()}
        texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(4)]
        want = [brute_force(text, logp, math.log(1 / total)) for text in texts]
        assert cut_texts(pa.array(texts), pack_lexicon(list(lex), list(lex.values()))).to_pylist() == want


def test_equal_totals_prefer_longer_first_piece():
    # Made-up lexicon where two cuts tie exactly: AB|C and A|BC.
    lexicon = pack_lexicon(["甲乙", "乙丙", "甲", "丙"], [5, 5, 3, 3])
    assert cut_texts(pa.array(["甲乙丙"]), lexicon).to_pylist() == [["甲乙", "丙"]]


def test_odd_texts():
    # Made-up texts: null, empty, zero bytes, several widths of UTF-8, and one that all terms reach across.
    lexicon = pack_lexicon(["aa", "é甲", "😀b"], [2, 2, 2])
    texts = [None, "", "\0a", "xé甲😀b", "", "a" * 5000]
    assert cut_texts(pa.array(texts), lexicon).to_pylist() == [
        [], [], ["\0", "a"], ["x", "é甲", "😀b"], [], ["aa"] * 2500]


def test_large_lexicon_stays_small():
    terms = [chr(0x4E00 + i % 20000) + chr(0x4E00 + i // 20000) + "甲" for i in range(400_000)]
    packed = pack_lexicon(terms, np.ones(len(terms)))
    assert sum(keys.nbytes + ends.nbytes for keys, ends in packed.depths) < 50 * len(terms)


def test_laws_on_archive_text(spark, sf0001):
    lexicon = spark.read.parquet(f"{sf0001}/lexicon.parquet")
    raw = spark.read.parquet(f"{sf0001}/raw_mail.parquet").select(
        "mail_id", F.regexp_replace(F.coalesce("text", F.lit("")), "[^一-龥]", "").alias("han_text"))
    rows = Segmenter(lexicon).apply(raw.dropDuplicates(["mail_id"])).collect()
    terms = {r[0] for r in lexicon.select("term").collect()}
    assert rows
    for r in rows:
        assert "".join(r["tokens"]) == r["han_text"]
        assert all(t in terms or len(t) == 1 for t in r["tokens"])


def test_text_is_not_shuffled_again_after_copies_are_dropped(spark, monkeypatch, tmp_path):
    calls = []
    monkeypatch.setattr(segment, "dealt_out", lambda df, key: calls.append(key) or df)
    lexicon = spark.createDataFrame([("甲乙", 3)], "term string, freq long")
    # Made-up mail; message 1 comes twice.
    mail = spark.sql("select id, timestamp'2024-01-01' at, text from values (1L, '甲乙丙'), (1L, '甲乙丙'), (2L, 'a乙') t(id, text)")
    raw = mail.selectExpr("id mail_id", "at received_at", "'x' sender", "text", "'1' label")
    inbox = mail.selectExpr("id mail_id", "at sent_at", "at arrived_at", "text")
    corpus, box = archive.scoring_corpus(raw, inbox, lexicon, str(tmp_path))
    want = [(1, ["甲乙", "丙"]), (2, ["乙"])]
    assert sorted((r.mail_id, r.tokens) for r in corpus.where("split <> 'test'").collect()) == want
    assert sorted((r.mail_id, r.tokens) for r in box.collect()) == want
    assert calls == []
