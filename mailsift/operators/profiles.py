"""Profiles of the labeled archive: relays, senders, days, duplicate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import unicode_trim
from mailsift.sources.labeled import parsed_label


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def relay_profile(valid: DataFrame) -> DataFrame:
    """Per relay: messages, spam, ham, first and last ``received_at`` (messages carry ``ip``)."""
    return (valid.filter(F.col("ip").isNotNull()).groupBy("ip")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("label") == 1).alias("spam"),
                 F.count_if(F.col("label") == 0).alias("ham"),
                 F.min("received_at").alias("first_seen"),
                 F.max("received_at").alias("last_seen")))


def sender_profile(valid: DataFrame) -> DataFrame:
    """Per sender (trimmed, lower-cased; blank left out): messages, spam, spam share, distinct relays."""
    key = F.lower(unicode_trim("sender"))
    return (valid.withColumn("_sender", key)
            .filter(F.col("_sender").isNotNull() & (F.col("_sender") != ""))
            .groupBy(F.col("_sender").alias("sender"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("label") == 1).alias("spam"),
                 F.countDistinct("ip").alias("relays"))
            .select("sender", "messages", "spam", (F.col("spam") / F.col("messages")).alias("spam_share"),
                    "relays"))


def daily_volume(raw: DataFrame) -> DataFrame:
    """Per UTC day of ``received_at``: rows, distinct messages, valid, spam and rejected messages.

    Copies share ``received_at``, so messages are first collapsed per
    ``(day, mail_id)``; the per-day totals are then partially aggregated.
    """
    per_msg = (raw.groupBy(utc_day("received_at").alias("day"), "mail_id")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.max(parsed_label("label")).alias("lab")))
    return (per_msg.groupBy("day")
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lab").isNotNull()).alias("valid"),
                 F.count_if(F.col("lab") == 1).alias("spam"),
                 F.count_if(F.col("lab").isNull()).alias("rejected")))


def text_label_conflicts(valid: DataFrame) -> DataFrame:
    """Identical texts held by at least one spam and one ham message.

    Grouped by SHA-256 of the text, so the shuffle moves one copy of each
    text per task instead of every copy of a long template.
    """
    return (valid.groupBy(F.sha2(F.col("text"), 256).alias("_h"))
            .agg(F.any_value("text").alias("text"), F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("label") == 1).alias("n_spam"),
                 F.count_if(F.col("label") == 0).alias("n_ham"))
            .filter((F.col("n_spam") > 0) & (F.col("n_ham") > 0))
            .select("text", "messages", "n_spam", "n_ham"))


def inbox_lateness(firsts: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of ``sent_at`` (first arrivals; null ``sent_at`` left out): messages, late ones
    (arrived more than ``late_seconds`` after ``sent_at``), early ones (claimed send time after
    arrival) and the largest delay in seconds."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return (firsts.filter(F.col("sent_at").isNotNull())
            .withColumn("_delay", delay)
            .groupBy(utc_day("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_delay") > late_seconds).alias("late"),
                 F.count_if(F.col("_delay") < 0).alias("early"),
                 F.max("_delay").alias("max_delay_seconds")))


def redelivery_report(inbox: DataFrame) -> DataFrame:
    """Per UTC day of first arrival: distinct messages, re-delivered ones, extra copies and the
    largest gap in seconds between a message's first and last copy."""
    per_msg = (inbox.groupBy("mail_id")
               .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"),
                    F.count(F.lit(1)).alias("copies")))
    gap = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(1_000_000.0)
    return (per_msg.groupBy(utc_day("first").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("copies") > 1).alias("redelivered"),
                 F.sum(F.col("copies") - 1).cast("long").alias("extra_copies"),
                 F.max(gap).alias("max_gap_seconds")))


def sender_relay_conflicts(valid: DataFrame, reputation: DataFrame) -> DataFrame:
    """Senders (trimmed, lower-cased) whose mail comes through relays of both reputations.

    ``valid`` carries ``sender, ip``; ``reputation`` one ``ip, label`` row per relay.  Relays
    are reduced to distinct ``(sender, ip)`` pairs before the join, so a bulk sender's
    volume never reaches it.
    """
    pairs = (valid.withColumn("sender", F.lower(unicode_trim("sender")))
             .filter(F.col("sender").isNotNull() & (F.col("sender") != "") & F.col("ip").isNotNull())
             .groupBy("sender", "ip").agg(F.count(F.lit(1)).alias("n")))
    rated = pairs.join(reputation.select("ip", "label"), "ip")
    return (rated.groupBy("sender")
            .agg(F.sum("n").cast("long").alias("messages"),
                 F.count_if(F.col("label") == 1).alias("spam_relays"),
                 F.count_if(F.col("label") == 0).alias("ham_relays"))
            .filter((F.col("spam_relays") > 0) & (F.col("ham_relays") > 0)))
