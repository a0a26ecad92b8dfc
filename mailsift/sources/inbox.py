"""The inbox: mail as it arrives at the filter, re-deliveries included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.ordering import with_position


def first_arrivals(inbox: DataFrame, keep: Column | None = None) -> DataFrame:
    """One row per ``mail_id`` from its earliest copy; null text becomes ''.

    Re-deliveries repeat ``sent_at`` and ``text``; only ``arrived_at`` differs.
    ``keep``, an aggregate over a message's rows, says which messages stay (all by default).
    """
    first = F.min_by(F.struct("arrived_at", "sent_at", "text"), "arrived_at")
    return (inbox.groupBy("mail_id").agg(first.alias("_f"), (F.lit(True) if keep is None else keep).alias("_keep"))
            .where("_keep")
            .select("mail_id", F.col("_f.sent_at").alias("sent_at"),
                    F.col("_f.arrived_at").alias("arrived_at"),
                    F.coalesce(F.col("_f.text"), F.lit("")).alias("text")))


def inbox_scan(inbox: DataFrame) -> DataFrame:
    """Distinct inbox messages with their dense 0-based arrival ``position``.

    Ties in ``arrived_at`` go by ``mail_id``.  Positions are numbered on
    narrow ``(mail_id, arrived_at)`` rows and joined back on ``mail_id``, so
    message texts are never sorted; a burst of mail within one second still
    spreads over many tasks, since the sort samples the id as well.
    """
    firsts = first_arrivals(inbox)
    narrow = inbox.groupBy("mail_id").agg(F.min("arrived_at").alias("arrived_at"))
    pos = with_position(narrow, [F.col("arrived_at"), F.col("mail_id")])
    return (firsts.join(pos.select("mail_id", "position"), "mail_id")
            .select("mail_id", "position", "sent_at", "arrived_at", "text"))
