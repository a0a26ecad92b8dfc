"""The labeled archive: validation, copy collapsing and quarantine.

An archive export can hold the same message twice (an exact copy under the
same ``mail_id``) and labels typed by hand: padded, spelled out, empty,
full-width.  A label is accepted only if, trimmed of Unicode white space, it
is exactly the ASCII '0' (ham) or '1' (spam).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import unicode_trim

LABELED_COLUMNS = ["mail_id", "received_at", "sender", "text", "label"]


def parsed_label(raw) -> Column:
    """The int label of an accepted raw label, else null."""
    t = unicode_trim(raw)
    return F.when(t == "1", F.lit(1)).when(t == "0", F.lit(0)).cast("int")


def label_problem(raw) -> Column:
    """Why a raw label is refused, or null when it is accepted."""
    c = F.col(raw) if isinstance(raw, str) else raw
    t = unicode_trim(c)
    return (F.when(c.isNull(), F.lit("null label"))
            .when(t == "", F.lit("blank label"))
            .when(parsed_label(c).isNull(), F.lit("label is not 0 or 1")))


def labeled_mail_scan(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct ``mail_id`` with an accepted label.

    Columns ``mail_id, received_at, sender, text, label``; null text becomes ''
    and is otherwise left exactly as stored.  Rows without a ``text`` column
    (features already extracted into ``extra`` columns) stay without one.
    """
    cols = ["mail_id", "received_at", "sender"]
    if "text" in raw.columns:
        cols.append(F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return (raw.withColumn("label", parsed_label("label"))
            .filter(F.col("label").isNotNull())
            .dropDuplicates(["mail_id"])
            .select(*cols, "label", *extra))


def quarantine(raw: DataFrame) -> DataFrame:
    """Refused rows, one per ``mail_id``, with the raw label and the reason."""
    return (raw.withColumn("reason", label_problem("label"))
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["mail_id"])
            .select("mail_id", "received_at", "sender", "text",
                    F.col("label").alias("raw_label"), "reason"))


def label_quality_report(raw: DataFrame) -> DataFrame:
    """One row per raw label value as stored (null is its own group).

    ``n_rows`` counts copies, ``messages`` distinct ids; ``valid`` says whether
    the value is accepted and ``parsed`` is its 0/1 value.
    """
    return (raw.groupBy(F.col("label").alias("raw_label"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("mail_id").alias("messages"))
            .withColumn("parsed", parsed_label("raw_label"))
            .withColumn("valid", F.col("parsed").isNotNull())
            .select("raw_label", "n_rows", "messages", "valid", "parsed"))
