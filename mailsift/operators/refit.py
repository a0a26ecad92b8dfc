"""Refitting a lexicon's frequencies to a corpus, by expectation maximisation.

A cut's chance is the product of its pieces' shares of all weight, and a text
may be cut in every way that the lexicon allows.  Each round replaces every
weight by the piece's expected occurrences over all cuts of all texts, which
never lowers the corpus's likelihood.

Places that no term reaches across divide a text into stretches whose cuts
don't depend on each other.  Mail repeats most of them, so the stretches are
counted once and every round reads each distinct one only once.  Weights are
kept by piece: one for each term and each other character, however much mail
there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.segment import CHUNK_CHARACTERS, GAP, Lexicon, cut_stretches, dealt_out, pack_terms, term_values
from mailsift.sources.files import stored


def expected_pieces(stretches: list[str], times: np.ndarray, pieces: Lexicon, logs: np.ndarray) -> tuple[np.ndarray, float]:
    """Expected occurrences of each piece, and the log-likelihood, of ``stretches`` that occur so many ``times``.

    ``pieces`` holds the pieces' numbers and ``logs`` their log shares.
    """
    sizes = np.array([len(s) for s in stretches], np.int64)
    order = np.argsort(-sizes, kind="stable")
    sizes, times = sizes[order], times[order]
    codes = np.frombuffer("".join(stretches[i] + "\0" for i in order).encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    codes[ends] = GAP
    numbers = term_values(codes, pieces)
    chances = []
    for number in numbers:
        chance = np.full(len(codes), -np.inf)
        at = np.flatnonzero(number >= 0)
        chance[at] = logs[number[at].astype(np.int64)]
        chances.append(chance)

    before, after = np.full(len(codes), -np.inf), np.full(len(codes), -np.inf)
    before[starts] = after[ends] = 0.0
    for i in range(1, int(sizes[0]) + 1):
        n = int(np.searchsorted(-sizes, -i, "right"))  # stretches with i characters or more
        at, back = starts[:n] + i, ends[:n] - i
        lengths = range(1, min(i, len(chances)) + 1)
        before[at] = np.logaddexp.reduce([before[at - k] + chances[k - 1][at - k] for k in lengths])
        after[back] = np.logaddexp.reduce([chances[k - 1][back] + after[back + k] for k in lengths])

    whole, weight = np.repeat(before[ends], sizes + 1), np.repeat(times, sizes + 1)
    expected = np.zeros(len(logs))
    for k, (number, chance) in enumerate(zip(numbers, chances), 1):
        at = np.flatnonzero(chance > -np.inf)
        share = np.exp(before[at] + chance[at] + after[at + k] - whole[at])
        expected += np.bincount(number[at].astype(np.int64), share * weight[at], len(logs))
    return expected, float((before[ends] * times).sum())


def _round(stretches: DataFrame, pieces, logs: np.ndarray) -> tuple[np.ndarray, float]:
    """``expected_pieces`` of all ``stretches`` (stretch, n); ``pieces`` is broadcast."""
    count = len(logs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, likelihood = np.zeros(count), 0.0

        def add(texts: list[str], times: list[int]) -> None:
            nonlocal total, likelihood
            if texts:
                own, more = expected_pieces(texts, np.array(times, np.float64), pieces.value, logs)
                total, likelihood = total + own, likelihood + more

        for batch in batches:
            texts, times, size = [], [], 0
            for text, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.append(text)
                times.append(n)
                size += len(text)
                if size >= CHUNK_CHARACTERS:
                    add(texts, times)
                    texts, times, size = [], [], 0
            add(texts, times)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(total[used], likelihood))], names=["piece", "x"])

    sums = stretches.mapInArrow(run, "piece long, x double").groupBy("piece").agg(F.sum("x").alias("x")).toPandas()
    expected = np.zeros(count)
    known = sums[sums["piece"] >= 0]
    expected[known["piece"].to_numpy()] = known["x"].to_numpy()
    return expected, float(sums.loc[sums["piece"] < 0, "x"].sum())


def refit_lexicon(texts: DataFrame, lexicon: DataFrame, out_dir: str, text: str = "han_text", key: str = "mail_id",
                  least_gain: float = 1e-4, most_rounds: int = 100) -> DataFrame:
    """``term, freq, expected, rounds`` for each term and each other character in ``texts``.

    Stops after the first round that raises the log-likelihood by at most
    ``least_gain`` of its size.  Writes the log-likelihood of every round to ``out_dir/report``.
    """
    spark = texts.sparkSession
    known = lexicon.select("term", F.col("freq").cast("long").alias("freq")).where("freq > 0").toPandas()
    terms = spark.sparkContext.broadcast(pack_terms(known["term"].tolist(), np.zeros(len(known)), -1.0))

    @F.arrow_udf("array<string>")
    def cut(column: pa.Array) -> pa.Array:
        return cut_stretches(column, terms.value)

    found = dealt_out(texts.select(key, text), key).select(F.explode(cut(F.col(text))).alias("stretch"))
    stretches = stored(found.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/stretches")
    characters = {r[0] for r in stretches.select(F.explode(F.split("stretch", "")).alias("c")).distinct().collect()}
    others = sorted(characters - {""} - set(known["term"]))
    names = known["term"].tolist() + others
    pieces = spark.sparkContext.broadcast(pack_terms(names, np.arange(len(names), dtype=np.float64), -1.0))

    weights, sums = np.concatenate([known["freq"].to_numpy(np.float64), np.ones(len(others))]), []
    while len(sums) < most_rounds:
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = np.log(weights / weights.sum())
        weights, likelihood = _round(stretches, pieces, logs)
        sums.append(likelihood)
        if len(sums) > 1 and sums[-1] - sums[-2] <= least_gain * abs(sums[-1]):
            break
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(sums)], "round int, log_likelihood double").coalesce(1).write.json(f"{out_dir}/report")
    freq = pa.array(known["freq"].tolist() + [None] * len(others), pa.int64())
    rows = pa.table({"term": pa.array(names, pa.string()), "freq": freq, "expected": weights.round(6) + 0.0})
    return spark.createDataFrame(rows).withColumn("rounds", F.lit(len(sums)))
