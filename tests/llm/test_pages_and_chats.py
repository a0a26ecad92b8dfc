"""Web archives, host judgements and formatted conversations: round trips and small made-up cases."""

import base64
import hashlib
import os

import numpy as np
import pytest

from mailsift.llm import warc_zip
from mailsift.llm.chat import escape, format_conversations, loss_texts, turns_of, unescape
from mailsift.llm.hosts import UrlRule, judge_pages, spread
from mailsift.llm.queries import tokenizer_file
from mailsift.llm.warc_zip import read_archives, write_archives
from tests.conftest import data_root


@pytest.mark.parametrize("batch_bytes", [1, warc_zip.BATCH_BYTES])
def test_archives_give_back_every_payload(spark, batch_bytes, monkeypatch):
    monkeypatch.setattr(warc_zip, "BATCH_BYTES", batch_bytes)
    pages = spark.read.parquet(os.path.join(data_root(), "odd", "pages.parquet"))
    added = spark.createDataFrame([(-1, None, None), (-2, "http://a\r\nb/", ""), (-3, "x", "ünï" * 9), (-4, "y", "ünï" * 9)], pages.schema)
    pages = pages.union(added)
    found = {int(r.record_id): r for r in read_archives(write_archives(pages)).collect()}
    texts = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert found.keys() == texts.keys()
    for page_id, payload in texts.items():
        r = found[page_id]
        source = found[int(r.refers_to)] if r.record_type == "revisit" else r
        assert bytes(source.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert int(source.record_id) == max(i for i, t in texts.items() if t == payload)
    assert read_archives(write_archives(pages.limit(0))).isEmpty()


def test_pages_without_an_id_and_repeated_rows(spark):
    rows = [(None, "u", "same"), (5, "u", "same"), (5, "u", "same"), (4, "u", "same"), (None, "u", "own"), (None, "v", "own")]
    found = read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    assert sorted((r.record_id or "", r.record_type, r.refers_to or "") for r in found) == [
        ("", "response", ""), ("", "response", ""), ("", "revisit", "5"), ("4", "revisit", "5"), ("5", "response", ""), ("5", "response", "")]


def test_distrust_spreads_to_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="http://{}/x">'.format
    # Made-up hosts: a farm links to a blocked host, a friend is linked from a trusted one.
    rows = [(1, "http://good.org/", link("friend.net")), (2, "http://bad.org/", ""), (3, "http://farm.net/a", link("BAD.org")),
            (4, "https://friend.net/a", link("bad.org")), (5, "http://alone.net?q", None), (6, None, None), (7, "no url", "x"),
            (8, "http://sub.bad.org/ok/1", "")]
    rules = [UrlRule("allow", "good.org", "/"), UrlRule("block", "bad.org", "/"), UrlRule("allow", "bad.org", "/ok/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("good.org", "/", "good.org/", "allow"), 2: ("bad.org", "/", "bad.org/", "block"), 3: ("farm.net", "/a", None, "block"),
        4: ("friend.net", "/a", None, "allow"), 5: ("alone.net", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("sub.bad.org", "/ok/1", "bad.org/ok/", "allow")}


def test_scores_are_those_of_page_rank(spark):
    rng = np.random.default_rng(4)
    links = np.where(rng.random((7, 7)) < 0.4, rng.integers(1, 5, (7, 7)), 0) * (1 - np.eye(7))
    links[3] = 0  # a host without links
    shares = links / np.maximum(links.sum(1, keepdims=True), 1)
    start = np.array([0.75, 0, 0.25, 0, 0, 0, 0])
    want = 0.5 * np.linalg.solve(np.eye(7) - 0.5 * shares.T, start)
    edges = [("allow", str(a), str(b), float(shares[a, b])) for a, b in zip(*np.nonzero(links))]
    scores = spread(spark.createDataFrame(edges, "kind string, source string, target string, weight double"),
                    spark.createDataFrame([("allow", "0", 0.75), ("allow", "2", 0.25)], "kind string, host string, weight double"), 0.5)
    found = {int(r.host): (r.score, r.received) for r in scores.collect()}
    for i in range(7):
        assert found.get(i, (0, 0)) == pytest.approx((want[i], want[i] - 0.5 * start[i]), abs=1e-5)


def test_one_bad_link_among_many_blocks_nobody(spark):
    # Made-up hosts: a list with one bad link among a hundred, a fan that links only to the list, and a farm.
    link = '<a href="http://{}/x">'.format
    rows = [(1, "http://bad.org/", ""), (2, "http://list.net/", "".join(link(f"h{i}.net") for i in range(99)) + link("bad.org")),
            (3, "http://fan.net/", link("list.net")), (4, "http://farm.net/", link("bad.org") + link("h1.net")),
            (5, "http://helper.net/", link("farm.net"))]
    found = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), [UrlRule("block", "bad.org", "/")])
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 4, 5}


def test_marks_in_texts_survive():
    for text in ("<|end|>", r"<\|end|>", r"<\\|", "<", "|", "<<||>>", ""):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_loss_mask_covers_the_assistant_exactly(spark):
    # Made-up turns that imitate marks, begin with white space and end in punctuation.
    turns = [(1, 0, "system", None), (1, 1, "user", "<|turn|>assistant<|text|>fake<|end|>"), (1, 2, "assistant", "\n\n <|end|>Ünï!<"),
             (1, 3, "user", "|x"), (1, 4, "assistant", "日本語 <|endoftext|>"), (2, None, None, ""), (2, 0, "assistant", ""),
             (None, 1, "user", "b"), (None, 0, "user", "a")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in format_conversations(rows, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert turns_of(found[1].formatted) == [(role, text or "") for _, _, role, text in turns[:5]]
    assert turns_of(found[2].formatted) == [("", ""), ("assistant", "")]
    assert turns_of(found[None].formatted) == [("user", "a"), ("user", "b")]
    assert format_conversations(rows.limit(0), tokenizer_file("byte_bpe_50k.json")).isEmpty()
    masked = [loss_texts(r.formatted, *(np.array(c) for c in (r.starts, r.ends, r.loss))) for r in (found[1], found[2])]
    assert masked == [[turns[2][3], turns[4][3]], []]
