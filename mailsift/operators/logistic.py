"""L2 logistic regression by full-batch gradient descent.

Starting from ``w = 0``, for t = 1, 2, ... up to ``max_iter``::

    eta = step / sqrt(t)
    w'  = w * (1 - reg * eta) - eta * mean over all messages of (sigmoid(w . x) - y) * x
    stop after step t when t > 1 and |w' - w| < tol * max(|w'|, 1)

with no intercept.  The recurrence stops early, far from the optimum, so the
stopping rule is part of the result; ``pyspark.ml``'s LogisticRegression runs
to convergence and would give other weights.

The features of the training messages are stored once, packed by message.  A
step broadcasts the weights, and each task reads its messages and adds up
their share of the gradient.  Only these sums are shuffled, in blocks of
features: the messages stay where they are.  The driver and each task hold
a few numbers for each word of the vocabulary and a limited number of messages.

Several models can descend together over the same messages.  Each leaves out
one fold and has its own scale for each feature, so that cross-fitting reads
the messages once a step and not once for each fold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.lookup import lookup
from mailsift.session import run_dir
from mailsift.sources.files import stored

#: Features in a block of the gradient, and messages that a task handles at once.
FEATURES, MESSAGES = 16_384, 1_024

Batches = Iterator[pa.RecordBatch]


def training_messages(features: DataFrame, labels: DataFrame, path: str, key: str = "mail_id") -> DataFrame:
    """``label, fold, columns, values`` of each message with a label and features, stored under ``path``.

    ``features`` holds ``key, idx, value`` and ``labels`` one ``key, label,
    fold`` row a message.
    """
    known = labels.where(F.col("label").isNotNull()).select(key, F.col("label").cast("double").alias("label"), F.col("fold").cast("int").alias("fold"))
    whole = features.where("idx is not null and value is not null")
    # Two lists of plain numbers, in the same order, take a third of the room of one list of pairs.
    bags = whole.groupBy(key).agg(F.collect_list(F.col("idx").cast("int")).alias("columns"),
                                  F.collect_list(F.col("value").cast("double")).alias("values")).join(known, key)

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            columns, values = ([np.asarray(v.values).tobytes() for v in batch.column(c)] for c in ("columns", "values"))
            yield pa.record_batch([batch.column("label"), batch.column("fold"), pa.array(columns, pa.binary()), pa.array(values, pa.binary())],
                                  names=["label", "fold", "columns", "values"])

    return stored(bags.select("label", "fold", "columns", "values").mapInArrow(pack, "label double, fold int, columns binary, values binary"), path)


def _sigmoid(m: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(m))
    return np.where(m >= 0, 1.0, e) / (1.0 + e)


def _shares(weights, moving: list[int], messages: int, size: int) -> Callable[[Batches], Batches]:
    """The gradients' shares of a task's messages, for the ``moving`` models, in blocks of ``size`` features.

    ``weights``, broadcast, holds one row for each model, already scaled.
    """

    def run(batches: Batches) -> Batches:
        total = np.zeros_like(weights.value)
        for batch in batches:
            for start in range(0, batch.num_rows, messages):
                part = batch.slice(start, messages)
                packed, values = (b"".join(part.column(c).to_pylist()) for c in ("columns", "values"))
                columns, values = np.frombuffer(packed, np.int32).astype(np.intp), np.frombuffer(values)
                rows = np.repeat(np.arange(part.num_rows), [len(v.as_buffer()) // 8 for v in part.column("values")])
                label, fold = (part.column(c).to_numpy(zero_copy_only=False) for c in ("label", "fold"))
                for k in moving:
                    margin = np.bincount(rows, weights.value[k][columns] * values, part.num_rows)
                    residual = np.where(fold == k, 0.0, _sigmoid(margin) - label)
                    # Many times faster than np.add.at.
                    total[k] += np.bincount(columns, residual[rows] * values, total.shape[1])
        for k in moving:
            for first in range(0, total.shape[1], size):
                share = total[k, first:first + size]
                if share.any():
                    yield pa.record_batch([pa.array([k]), pa.array([first]), pa.array([share.tobytes()], pa.binary())], names=["model", "first", "vector"])

    return run


def _sums(batches: Batches) -> Batches:
    """The sum of the vectors of each block, from rows in the order of blocks."""

    def row(block: tuple[int, int], total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([block[0]]), pa.array([block[1]]), pa.array([total.tobytes()], pa.binary())], names=["model", "first", "vector"])

    block, total = None, np.zeros(0)
    for batch in batches:
        for model, first, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            share = np.frombuffer(vector.as_buffer())
            if (model, first) == block:
                total = total + share
                continue
            if block:
                yield row(block, total)
            block, total = (model, first), share
    if block:
        yield row(block, total)


def descend(messages: DataFrame, scales: np.ndarray, counts: Sequence[int], step: float = 0.005, reg: float = 0.01,
            max_iter: int = 100, tol: float = 1e-3) -> tuple[np.ndarray, list[int]]:
    """Run the recurrence for several models over ``training_messages``; returns their weights and steps.

    Model k learns from ``counts[k]`` messages, those outside fold k (without
    features, too), and multiplies feature j by ``scales[k, j]``.
    """
    context, schema = messages.sparkSession.sparkContext, "model long, first long, vector binary"
    weights, steps, moving = np.zeros(scales.shape), [0] * len(scales), list(range(len(scales)))
    for t in range(1, max_iter + 1):
        scaled = context.broadcast(weights * scales)
        shares = messages.mapInArrow(_shares(scaled, moving, MESSAGES, FEATURES), schema)
        gradient = np.zeros(scales.shape)
        for r in shares.repartition("model", "first").sortWithinPartitions("model", "first").mapInArrow(_sums, schema).collect():
            vector = np.frombuffer(r["vector"])
            gradient[r["model"], r["first"]:r["first"] + len(vector)] = vector
        scaled.destroy()
        eta = step / math.sqrt(t)
        for k in list(moving):
            new = weights[k] * (1.0 - reg * eta) - eta * (gradient[k] * scales[k] / counts[k])
            change, length = np.linalg.norm(new - weights[k]), np.linalg.norm(new)
            if not math.isfinite(length):
                raise ValueError(f"the gradient of step {t} is not finite; are all labels and features numbers?")
            weights[k], steps[k] = new, t
            if t > 1 and change < tol * max(length, 1.0):
                moving.remove(k)
        if not moving:
            break
    return weights, steps


def fit_logistic(features: DataFrame, labels: DataFrame, n_features: int, step: float = 0.005, reg: float = 0.01,
                 max_iter: int = 100, tol: float = 1e-3, key: str = "mail_id", scale: np.ndarray | None = None) -> tuple[DataFrame, int]:
    """Run the recurrence on training messages; returns the weights ``idx, weight`` and the steps taken.

    Messages without features count in the mean (they add no gradient).
    With ``scale``, feature j is ``scale[j]`` times its value.
    """
    spark = features.sparkSession
    n = labels.where(F.col("label").isNotNull()).count()
    if n == 0:
        raise ValueError("no training messages")
    messages = training_messages(features, labels.select(key, "label", F.lit(-1).alias("fold")), f"{run_dir(spark, 'logistic')}/messages", key)
    scales = np.ones((1, n_features)) if scale is None else scale[None, :]
    weights, steps = descend(messages, scales, [n], step, reg, max_iter, tol)
    return weight_table(spark, weights[0]), steps[0]


def weight_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """``idx, weight`` of every feature."""
    return spark.createDataFrame(pa.table({"idx": np.arange(len(weights), dtype=np.int32), "weight": weights}))


def predict_logistic(features: DataFrame, messages: DataFrame, weights: DataFrame, counts: DataFrame,
                     key: str = "mail_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, *keep, margin, prediction``: spam iff ``w . x > 0``; no features means margin 0, ham.

    ``weights`` are read from files; ``counts`` are the vocabulary's ``idx, n``.
    """
    sums = (lookup(features, weights.select("idx", "weight"), "idx", key, counts)
            .groupBy(key).agg(F.sum(F.col("value") * F.col("weight")).alias("_m")))
    margin = F.coalesce(F.col("_m"), F.lit(0.0))
    return (messages.select(key, *keep).join(sums, key, "left")
            .select(key, *keep, margin.alias("margin"), (margin > 0).cast("int").alias("prediction")))
