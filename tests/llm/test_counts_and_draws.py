"""Token counts, rearranged texts and drawn documents against plain Python, odd rows included."""

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailsift.llm import queries, resampling, token_counts
from mailsift.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored
from mailsift.llm.queries import tokenizer_file
from mailsift.llm.resampling import NgramTable, ngrams_of, resample
from mailsift.llm.token_counts import count_tokens, cut_pieces
from tests.conftest import data_root

# Made-up rows: nulls, repeats, a very long text, marks and special tokens inside texts, clashing columns.
TEXTS = ["", None, "It's  naïve —\n\n don't!\x1c x 　 日本 語 \U00010330\U0001F600", "a <M> b", "x<|endoftext|> y", "word " * 30_000,
         "the cat sat", "the cat sat", " \n\t", "<", "é", "<P", "a b\x85c   d", "# 12,5 ½ Ⅷ "]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, -1, "x") for i, t in enumerate(TEXTS)] + [(6, "the cat sat", -1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, form string")


def digits(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def test_token_counts_are_those_of_the_tokenizer(spark, odd, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    documents = spark.read.parquet(os.path.join(data_root(), "odd", "documents.parquet"))
    for docs in (odd, documents):
        found = count_tokens(docs.select("doc_id", "text", *docs.columns[2:]), path).collect()
        assert len(found) == docs.count()
        for r in found:
            assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False))
    monkeypatch.setattr(token_counts, "MOST_COUNTED", 3)
    assert count_tokens(odd.limit(0), path).isEmpty()


def test_pieces_are_encoded_alone_as_in_the_text():
    tokenizer, rng = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), np.random.default_rng(5)
    letters = list("  \n\t\r\x0b\x1c\x1f\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000ab1'!\u00e9\u65e5")
    for _ in range(5000):
        text = "".join(rng.choice(letters, rng.integers(1, 9)))
        pieces = cut_pieces(text)
        assert "".join(pieces) == text
        alone = [t for p in pieces for t in tokenizer.encode(p, add_special_tokens=False).ids]
        assert alone == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_kinds_of_tokenizer_are_refused(odd):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(odd, tokenizer_file("word_bpe_49k.json"))


def test_characters_and_bytes_lead_to_each_other():
    for text in ("", "plain", "é", "aé日\U0001F600b", "日" * 5 + "x" * 5):
        index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
        places = np.cumsum([0] + [len(c.encode()) for c in text])
        assert index.bytes_at(np.arange(len(text) + 1)).tolist() == places.tolist()
        assert index.characters_at(places).tolist() == list(range(len(text) + 1))


def rearranged(doc_id, text):
    text = text or ""
    h1, h2, h3, h4 = digits(1, doc_id)
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or h3 % 100 >= 90 or re.search("<[PSM]>", text):
        return "plain", len(text), None, None, text
    if h4 % 100 < 20:
        return "spm", len(text), a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", len(text), a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_texts_match_plain_python(spark, odd):
    documents = spark.read.parquet(os.path.join(data_root(), "odd", "documents.parquet"))
    many = spark.createDataFrame([(i, "a<é日<M\U0001F600>"[i % 5:] * (i % 7)) for i in range(300)], "doc_id long, text string")
    forms = set()
    for docs in (odd, documents, many):
        want = Counter((d.doc_id, d.text or "", *rearranged(d.doc_id, d.text)) for d in docs.collect())
        found = fill_in_middle(docs).withColumn("text", restored()).collect()
        assert want == Counter((r.doc_id, r.text, r.form, r.n, r.prefix_chars, r.middle_chars, r.output) for r in found)
        forms |= {r.form for r in found}
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(odd.limit(0)).isEmpty()


def test_ngrams_are_told_apart_by_their_bytes(monkeypatch):
    words = [b"a", b"b", b"a", b"c", b"b", b"a", "é".encode()]
    assert ngrams_of(words[:3], 3) == [b"a", b"b", b"a", b"a b", b"b a", b"a b a"]
    for digest in (resampling.xxh64_intdigest, len, lambda w: 2 ** 64 - 1):  # the last two give many words one hash
        monkeypatch.setattr(resampling, "xxh64_intdigest", digest)
        table = NgramTable(words, 10_000)
        assert len(set(table.slots)) == len(set(words))
        assert [table.bucket[s] for s in table.slots] == [crc32(w) % 10_000 for w in words]
        assert [table.count[s] for s in table.slots] == [words.count(w) for w in words]


@pytest.mark.parametrize("longest", [1, 2])
def test_drawn_documents_match_plain_python(spark, odd, longest, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", 50_000)
    folder = os.path.join(data_root(), "odd")
    documents, target = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))

    def grams(text):
        low = (text or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(words), [crc32(" ".join(words[i:i + k]).encode()) % 10_000
                            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    for docs in (documents.select("doc_id", "text"), odd.select("doc_id", "text")):
        rows = [(r.doc_id, *grams(r.text)) for r in docs.collect()]
        s, t = (Counter(b for own in side for b in own) for side in ([r[2] for r in rows], [grams(r.text)[1] for r in target.collect()]))
        gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
        want = []
        for doc_id, n, own in rows:
            weight = sum(gain[b] for b in own) // max(len(own), 1)
            noise = math.floor(-1000 * math.log(-math.log((digits(2024, doc_id)[0] + 0.5) / 4294967296)))
            want.append((doc_id, n, len(own), weight, weight + noise))
        order = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0] is None, w[0]))
        found = resample(docs, target, longest=longest).collect()
        assert Counter(want) == Counter(tuple(r)[:5] for r in found)
        assert [tuple(r)[:5] for r in sorted((r for r in found if r.rank), key=lambda r: r.rank)] == order[:len(order) // 10]
        assert sorted(r.rank for r in found if r.rank) == list(range(1, len(order) // 10 + 1))
    assert resample(odd.limit(0), target.limit(0)).isEmpty()


def test_queries_cover_every_document(spark):
    folder = os.path.join(data_root(), "odd")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    counted = queries.document_token_counts(spark, folder).collect()
    assert {r.doc_id: r.n_bytes for r in counted} == {i: len(t.encode()) for i, t in docs.items()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counted)
    restored_texts = {r.doc_id: r.restored_sha256 for r in queries.rearranged_documents(spark, folder).collect()}
    assert restored_texts == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in docs.items()}
    assert {r.doc_id for r in queries.documents_like_benchmark(spark, folder).collect()} == set(docs)
