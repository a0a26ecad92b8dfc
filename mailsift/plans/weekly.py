"""A log-odds model for every week, and mail judged by the one in force when it arrived.

The version named by a Monday is fitted on all labeled mail received before
it.  Words are counted once by week; each version then adds up the weeks
before it.  All versions are saved to a versioned table, where runs that save
at the same time don't disturb each other, and mail is scored from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.logodds import DEFAULT_FLOOR, decide
from mailsift.operators.lookup import lookup
from mailsift.sources.files import commit_version, read_version


def _log_rate(n: Column, docs: Column) -> Column:
    return F.ln(F.when(n > 0, n.cast("double")).otherwise(F.lit(DEFAULT_FLOOR)) / docs)


def weekly_models(mail: DataFrame, weeks: DataFrame, words: str = "words") -> DataFrame:
    """``version, term, spam_n, ham_n, weight`` for each version in ``weeks``; the row without a term counts messages.

    ``mail`` holds ``week, label, words``.  A version whose mail lacks a class is left out.
    """
    bag = F.concat(F.array(F.lit(None).cast("string")), words)
    counts = (mail.select("week", "label", F.explode(bag).alias("term")).groupBy("week", "term")
              .agg(F.count_if(F.col("label") == 1).alias("spam_n"), F.count_if(F.col("label") == 0).alias("ham_n")))
    so_far = (counts.join(F.broadcast(weeks.select("version")), F.col("week") < F.col("version"))  # one row a week
              .groupBy("version", "term").agg(F.sum("spam_n").alias("spam_n"), F.sum("ham_n").alias("ham_n")))
    docs = (so_far.where("term is null and spam_n > 0 and ham_n > 0")
            .select("version", F.col("spam_n").alias("spam_docs"), F.col("ham_n").alias("ham_docs")))
    weight = _log_rate(F.col("spam_n"), F.col("spam_docs")) - _log_rate(F.col("ham_n"), F.col("ham_docs"))
    return so_far.join(F.broadcast(docs), "version").select("version", "term", "spam_n", "ham_n", weight.alias("weight"))


def judge_by_week(box: DataFrame, mail: DataFrame, table: str) -> DataFrame:
    """Save the models that ``box`` needs to ``table`` and score each of its messages from them.

    ``box`` holds ``mail_id, arrived_at, version, words``.  Returns ``mail_id,
    arrived_at, version, score, prediction``, the last three null where the week has no model.
    """
    number = commit_version(weekly_models(mail, box.select("version").distinct()), table)
    saved = read_version(box.sparkSession, table, number)
    weights = saved.where("term is not null").select(F.struct("version", "term").alias("word"), "weight", (F.col("spam_n") + F.col("ham_n")).alias("n"))
    docs = saved.where("term is null").select("version", F.ln(F.col("spam_n") / F.col("ham_n")).alias("prior"))
    rows = box.select("mail_id", "version", F.explode(F.array_distinct("words")).alias("term")).select("mail_id", F.struct("version", "term").alias("word"))
    # A word that the version never met weighs the prior's opposite.
    found = lookup(rows, weights.drop("n"), "word", "mail_id", weights.select("word", "n")).groupBy("mail_id").agg(
        F.sum("weight").alias("known"), F.count_if(F.col("weight").isNull()).alias("unknown"))
    score = F.col("prior") + F.coalesce("known", F.lit(0.0)) - F.coalesce("unknown", F.lit(0)) * F.col("prior")
    scored = (box.select("mail_id", "arrived_at", "version").join(F.broadcast(docs), "version", "left")
              .join(found, "mail_id", "left").withColumn("score", score))
    return scored.select("mail_id", "arrived_at", F.when(F.col("score").isNotNull(), F.col("version")).alias("version"),
                         (F.round("score", 6) + F.lit(0.0)).alias("score"), decide(F.col("score")).alias("prediction"))
