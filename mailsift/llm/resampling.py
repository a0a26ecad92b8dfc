"""Drawing documents that resemble a target collection.

Every text is a bag of word n-grams, hashed into buckets.  A bucket's gain is
the log ratio of its share in the target texts to its share in all documents,
and a document's weight is the mean gain of its n-grams.  Weights plus Gumbel
noise are ranked and the best are drawn, which samples without replacement in
proportion to the importance of each document.

N-grams are interned batch by batch in an open-addressed NumPy table.  Its
keys are 64-bit hashes and the bytes decide between n-grams of one hash, so
each distinct n-gram gets its bucket once and each occurrence only a slot
number, by which counts are added up and gains looked up.

Null text has no n-grams and weighs 0, as empty text does.  Repeated rows
count, and are drawn, each on their own.  All null ids share one draw of
noise and rank behind others that score the same.  Columns other than doc_id
and text are ignored.  An empty table gives no rows, and an empty target has
the same share in every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from mailsift.llm.storage import stored
from mailsift.operators.ordering import with_position

#: Texts are taken together up to so many bytes, which bounds the memory of a task.
CHUNK_BYTES = 4_000_000

# Bytes of words, upper-case letters as lower-case ones; every other ASCII character ends a word.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


class NgramTable:
    """The distinct n-grams of a batch: ``slots`` of all occurrences, and each slot's ``bucket`` and ``count``."""

    def __init__(self, ngrams: list[bytes], buckets: int):
        n = len(ngrams)
        texts = np.empty(n, object)
        texts[:] = ngrams
        keys = np.fromiter(map(xxh64_intdigest, ngrams), np.uint64, n)
        size = 1 << (2 * n).bit_length()
        taken = np.full(size, -1)  # the occurrence that a slot stands for
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(n)
        while len(left):
            at = self.slots[left]
            free = taken[at] < 0
            taken[at[free]] = left[free]
            held = taken[at]
            same = keys[held] == keys[left]
            same[same] = texts[held[same]] == texts[left[same]]
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        used = np.flatnonzero(taken >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [crc32(t) % buckets for t in texts[taken[used]]]
        self.count = np.bincount(self.slots, minlength=size)

    def bucket_counts(self, buckets: int) -> np.ndarray:
        return np.bincount(self.bucket, self.count, buckets).astype(np.int64)


def ngrams_of(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words, each joined by one space."""
    out = list(words)
    for length in range(2, longest + 1):
        out += map(b" ".join, zip(*(islice(words, k, None) for k in range(length))))
    return out


def _chunks(texts: pa.Array, longest: int) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """The n-grams of some texts end to end, how many each text has, and how many words."""
    ngrams, sizes, words, size = [], [], [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        own = data.translate(_WORDS).split()
        grams = ngrams_of(own, longest) if longest > 1 else own
        ngrams += grams
        sizes.append(len(grams))
        words.append(len(own))
        size += len(data)
        if size >= CHUNK_BYTES:
            yield ngrams, sizes, words
            ngrams, sizes, words, size = [], [], [], 0
    yield ngrams, sizes, words


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all ``texts`` (text) fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for ngrams, *_ in _chunks(batch.column(0), longest):
                total += NgramTable(ngrams, buckets).bucket_counts(buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of shares, in whole thousandths, with one more n-gram in every bucket."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features (n-grams) and weight, their mean gain rounded down, of ``docs`` (doc_id, text)."""
    result = StructType([docs.schema["doc_id"]] + StructType.fromDDL("n_words long, n_features long, weight long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [], [], []
            for ngrams, sizes, words in _chunks(batch.column(1), longest):
                table = NgramTable(ngrams, len(gains))
                reached = np.concatenate([[0], np.cumsum(gains[table.bucket[table.slots]])])
                ends = np.cumsum([0] + sizes)
                columns[0].extend(words)
                columns[1].extend(sizes)
                columns[2].extend(np.diff(reached[ends]) // np.maximum(sizes, 1))
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], names=result.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, result)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` per cent of the ``docs`` (doc_id, text) with ``least_words`` words or more, the likest to ``target`` (text) first.

    Returns doc_id, n_words, n_features, weight, score and rank (from 1; null
    if not drawn) of every row.  Equal scores rank by doc_id.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = stored(weigh(docs, gains, longest).withColumn("score", (F.col("weight") + noise).cast("long")), "resampling-scores")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = with_position(scored.where(F.col("n_words") >= least_words), order, "_position", total="_total")
    drawn = F.col("_position") < F.floor(percent * F.col("_total") / 100)
    ranked = placed.select(*scored.columns, F.when(drawn, F.col("_position") + 1).alias("rank"))
    return ranked.union(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
