"""Relay reputation: the label of each relay's latest training message.

Relays are the first bracketed address of a message's headers.  Fitting is a
``groupBy(ip)`` whose ``max_by`` is partially aggregated on the map side, so
the bulk relay (a tenth of all mail) is reduced before the shuffle.  Verdicts
are looked up so that its mail stays spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.rules import relay_ip
from mailsift.operators.lookup import lookup


def with_relay(df: DataFrame, text: str = "text", out: str = "ip") -> DataFrame:
    """Add ``out``: the first bracketed relay address of the raw text, or null."""
    return df.withColumn(out, relay_ip(text))


def fit_reputation(train: DataFrame) -> DataFrame:
    """``ip, label, last_mail_id, updated_at, n_spam, n_ham`` from messages with ``ip, label, received_at, mail_id``.

    The latest message wins by ``received_at``, ties by the larger ``mail_id``;
    messages without a relay are ignored.
    """
    latest = F.max_by(F.struct("label", "mail_id", "received_at"), F.struct("received_at", "mail_id"))
    return (train.filter(F.col("ip").isNotNull())
            .groupBy("ip")
            .agg(latest.alias("_last"),
                 F.count_if(F.col("label") == 1).alias("n_spam"),
                 F.count_if(F.col("label") == 0).alias("n_ham"))
            .select("ip", F.col("_last.label").cast("int").alias("label"),
                    F.col("_last.mail_id").alias("last_mail_id"),
                    F.col("_last.received_at").alias("updated_at"), "n_spam", "n_ham"))


def reputation_verdict(messages: DataFrame, reputation: DataFrame, out: str = "verdict") -> DataFrame:
    """Add ``out``: the relay's stored label (0 ham, 1 spam), or -1 when missing or unknown.

    ``reputation`` is best read from files.
    """
    rep = reputation.select("ip", F.col("label").alias("_rep"))
    return (lookup(messages, rep, "ip", "mail_id")
            .withColumn(out, F.coalesce(F.col("_rep"), F.lit(-1)).cast("int")).drop("_rep"))


def reputation_vote(messages: DataFrame, reputation: DataFrame, out: str = "vote") -> DataFrame:
    """Add ``out``: +1 if the relay's reputation is ham, -1 if spam, 0 if there is none."""
    v = reputation_verdict(messages, reputation, "_v")
    return v.withColumn(out, F.when(F.col("_v") == 0, 1).when(F.col("_v") == 1, -1)
                        .otherwise(0).cast("int")).drop("_v")


def merge_reputation(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: relays with a new verdict take it (source 'train'); others keep theirs ('stored')."""
    s = stored.select("ip", F.col("label").alias("s_label"), F.col("updated_at").alias("s_at"))
    n = new.select("ip", F.col("label").alias("n_label"), F.col("updated_at").alias("n_at"))
    j = s.join(n, "ip", "full_outer")
    fresh = F.col("n_label").isNotNull()
    return j.select("ip",
                    F.when(fresh, F.col("n_label")).otherwise(F.col("s_label")).cast("int").alias("label"),
                    F.when(fresh, F.col("n_at")).otherwise(F.col("s_at")).alias("updated_at"),
                    F.when(fresh, F.lit("train")).otherwise(F.lit("stored")).alias("source"))


def rule_report(dev: DataFrame) -> DataFrame:
    """One row: ``correct``, ``found`` (relay known), ``total`` and ``precision`` over messages with ``verdict``."""
    found = F.col("verdict") >= 0
    return dev.agg(F.count_if(found & (F.col("verdict") == F.col("label"))).alias("correct"),
                   F.count_if(found).alias("found"),
                   F.count(F.lit(1)).alias("total")) \
        .withColumn("precision", F.try_divide(F.col("correct"), F.col("found")).cast("double"))


def reputation_drift(stored: DataFrame, learned: DataFrame) -> DataFrame:
    """Relays whose stored verdict differs from the one learned from training mail."""
    s = stored.select("ip", F.col("label").alias("stored_label"), F.col("updated_at").alias("stored_at"))
    n = learned.select("ip", F.col("label").alias("learned_label"), F.col("updated_at").alias("learned_at"),
                       "n_spam", "n_ham")
    return (s.join(n, "ip").filter(F.col("stored_label") != F.col("learned_label"))
            .select("ip", F.col("stored_label").cast("int").alias("stored_label"),
                    F.col("learned_label").cast("int").alias("learned_label"),
                    "stored_at", "learned_at", "n_spam", "n_ham"))
