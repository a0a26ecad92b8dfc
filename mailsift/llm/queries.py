"""The operators of this package over whole tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document, page
or conversation with digests that make the results easy to compare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.chat import format_conversations, loss_texts, turns_of
from mailsift.llm.decontamination import mark_benchmark
from mailsift.llm.fill_in_middle import fill_in_middle, restored
from mailsift.llm.hosts import UrlRule, judge_pages
from mailsift.llm.jaccard import near_duplicates
from mailsift.llm.language import identify, learn
from mailsift.llm.packing import pack_documents
from mailsift.llm.quality import quality_verdicts
from mailsift.llm.resampling import resample
from mailsift.llm.secrets import find_secrets
from mailsift.llm.sharding import shard_rows
from mailsift.llm.token_counts import count_tokens
from mailsift.llm.warc_zip import read_archives, write_archives
from mailsift.sources.tables import read_table

#: Kinds of secret that the fixed rules define; others come from known token formats.
BASE_KINDS = ("assign", "access", "hex")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their words that lie in ten-word windows of the benchmark, and the items these come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = mark_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24, and slot there, in a reproducible shuffle with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, 24, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")


#: Rules for the hosts and paths of crawled pages.
PAGE_RULES = (
    UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rules and then by the links between hosts."""
    return judge_pages(read_table(spark, data_dir, "pages"), PAGE_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: the size, digest and kind of each record."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages")))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of ``conversations``, read back from their formatted text and loss mask."""
    formatted = format_conversations(conversations, tokenizer_file("byte_bpe_50k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, starts, ends, loss in zip(*(c for c in batch.columns)):
                text = text.as_py()
                turns = turns_of(text)
                masked = "".join(loss_texts(text, *(np.array(c.values) for c in (starts, ends, loss))))
                rows.append((conv_id.as_py(), len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(masked), hashlib.sha256(masked.encode()).hexdigest(), len(text)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "starts", "ends", "loss").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 1024."""
    counted = count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in the middle: its parts, and digests of the result and of the text restored from it."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents drawn by their likeness to the benchmark's texts, with the weights of all."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
