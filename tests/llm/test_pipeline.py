"""The whole pipeline and its stages on small made-up documents with planted cases and clashing columns."""

import zlib
from array import array
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from mailsift.llm.queries import tokenizer_file
from mailsift.session import shared_dir

EXTRA = ("secrets", "n_words", "kept", "n_hit", "component_id", "_id")


def prose(seed, words=120):
    """Made-up prose: words of a few letters that hardly ever repeat in a row."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijkl"), rng.integers(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    clean = [(i, prose(i)) for i in range(60)]
    leaked = prose(1000, 30)
    planted = [
        (100, clean[5][1]),  # an exact copy
        (101, clean[6][1] + " and three more words"),  # a near copy
        (102, prose(102) + " " + leaked + " " + prose(103)),  # a benchmark passage
        (103, prose(104) + " password = hunter2hunter2 " + prose(105)),  # a made-up credential
        (104, "too short"), (105, None), (106, ""), (107, "same words again and again here now " * 40)]
    rows = [(i, t, "en", "web", 0 if t is None else len(t), *["own"] * len(EXTRA)) for i, t in clean + planted]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id: r.text for r in docs.collect()}
    removed = [{104, 105, 106, 107}, {100, 101}, {102}, set()]
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], removed):
        schema, docs = docs.schema, stage(spark, docs, folder)
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == schema.names, name
        assert set(left) - set(rows) == gone, name
        assert all(r[c] == "own" for r in rows.values() for c in EXTRA), name
        left = {i: left[i] for i in rows}
    assert {i for i, r in rows.items() if r.text != left[i]} == {103}
    assert rows[103].text == left[103].replace("password = hunter2hunter2", "[assign]")
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_the_pipeline_packs_what_is_left(spark, folder):
    runs = Path(shared_dir(spark).removeprefix("file:")) / "mailsift-runs"
    before = set(runs.glob("*"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    # Only the results of the stages stay.
    assert sorted(p.name.rsplit("-", 1)[0] for p in set(runs.glob("*")) - before) == sorted(
        name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES)
    kept = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()
            if r.doc_id not in (100, 101, 102, 104, 105, 106, 107)}
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = {}
    for i, text in kept.items():
        text = text.replace("password = hunter2hunter2", "[assign]")
        ids = array("I", [*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        want[i] = (len(ids), zlib.crc32(ids.tobytes()))
    assert {r.doc_id: (r.length, r.ids_crc32) for r in pieces} == want and len(pieces) == len(want)
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)


def test_no_documents_give_no_sequences(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
