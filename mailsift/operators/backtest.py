"""Judging the word log-odds filter on groups of labeled mail that its model hasn't seen.

Groups are folds or periods.  The words of each group are counted once; the
counts that train a group's model are sums over the other groups' counts, so
no model is fitted from the mail again, however many groups there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.logodds import DEFAULT_FLOOR, decide
from mailsift.operators.lookup import lookup
from mailsift.session import run_dir
from mailsift.sources.files import stored


def _seen(column: str, earlier: bool, *by: str) -> Column:
    """Sum of ``column`` over the groups that train a row's group: all others, or only earlier ones."""
    rows = Window.partitionBy(*by)
    if earlier:
        rows = rows.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))
    return F.sum(column).over(rows) - F.col(column)


def class_sizes(mail: DataFrame, earlier: bool = False) -> DataFrame:
    """``group, spam_docs, ham_docs``: the messages of each class that train each group's model."""
    own = mail.groupBy("group").agg(F.count_if(F.col("label") == 1).alias("spam"), F.count_if(F.col("label") == 0).alias("ham"))
    return own.select("group", *[_seen(c, earlier).alias(f"{c}_docs") for c in ("spam", "ham")])


def held_out_predictions(mail: DataFrame, words: str = "words", earlier: bool = False,
                         floors: tuple[float, ...] = (DEFAULT_FLOOR,), key: str = "mail_id") -> DataFrame:
    """Verdicts of every message by the model of its group, one row for each of ``floors``.

    ``mail`` holds ``key, group, label, words`` with labels 0 and 1.  Returns
    ``key, group, label, spam_docs, ham_docs, floor, score, prediction``;
    groups whose training mail lacks a class are left out.
    """
    sizes = class_sizes(mail, earlier).where("spam_docs > 0 and ham_docs > 0")
    counts = (mail.select("group", "label", F.explode(words).alias("term")).groupBy("term", "group")
              .agg(F.count_if(F.col("label") == 1).alias("spam"), F.count_if(F.col("label") == 0).alias("ham"))
              .select(F.struct("term", "group").alias("word"), "group", (F.col("spam") + F.col("ham")).alias("n"), *[_seen(c, earlier, "term").alias(f"{c}_n") for c in ("spam", "ham")]))

    def rate(n: str, docs: str, floor: float) -> Column:
        return F.ln(F.when(F.col(n) > 0, F.col(n).cast("double")).otherwise(F.lit(floor)) / F.col(docs))

    weights = counts.join(F.broadcast(sizes), "group").select(
        "word", "n", *[(rate("spam_n", "spam_docs", f) - rate("ham_n", "ham_docs", f)).alias(f"w{i}")
                           for i, f in enumerate(floors)])
    weights = stored(weights, f"{run_dir(mail.sparkSession, 'held_out')}/weights")
    held = mail.select(key, "group", F.explode(F.array_distinct(words)).alias("term")).select(key, F.struct("term", "group").alias("word"))
    sums = (lookup(held, weights.drop("n"), "word", key, weights.select("word", "n")).groupBy(key).agg(*[F.sum(f"w{i}").alias(f"w{i}") for i in range(len(floors))]))
    prior = F.ln(F.col("spam_docs") / F.col("ham_docs"))
    scores = [prior + F.coalesce(f"w{i}", F.lit(0.0)) for i in range(len(floors))]
    verdicts = F.array(*[F.struct(F.lit(f).alias("floor"), s.alias("score"), decide(s).alias("prediction")) for f, s in zip(floors, scores)])
    return (mail.select(key, "group", "label").join(F.broadcast(sizes), "group").join(sums, key, "left")
            .select(key, "group", "label", "spam_docs", "ham_docs", F.inline(verdicts)))


def error_counts() -> list[Column]:
    """Aggregates ``n, false_pos, false_neg``."""
    return [F.count(F.lit(1)).alias("n"),
            F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("false_pos"),
            F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("false_neg")]


def _need_both_classes(mail: DataFrame) -> None:
    lacking = class_sizes(mail).where("spam_docs = 0 or ham_docs = 0").first()
    if lacking:
        raise ValueError(f"the messages outside fold {lacking['group']} lack a class")


def text_fold(text: str, folds: int = 5) -> Column:
    """The fold of a text, by its MD5: identical texts share a fold, whatever their ids and labels."""
    return (F.conv(F.substring(F.md5(F.col(text)), 1, 8), 16, 10).cast("long") % folds).cast("int")


def audit_labels(mail: DataFrame, words: str = "words", key: str = "mail_id") -> DataFrame:
    """``key, fold, label, score`` of the messages whose label a model of the other folds contradicts.

    ``mail`` holds ``key, group, label, words``, with the ``text_fold`` in ``group``.
    """
    _need_both_classes(mail)
    judged = held_out_predictions(mail, words, key=key).where("prediction <> label")
    return judged.select(key, F.col("group").cast("int").alias("fold"), "label", (F.round("score", 6) + F.lit(0.0)).alias("score"))


def choose_floor(mail: DataFrame, powers: tuple[int, ...] = (-30, -5), words: str = "words") -> DataFrame:
    """``floor_power, fold, n, false_pos, false_neg, chosen`` for each power of ten and each fold in ``group``.

    The floor with the fewest errors over all folds is chosen; of equals, the smallest.
    """
    _need_both_classes(mail)
    floors = {10.0 ** p: p for p in powers}
    judged = held_out_predictions(mail, words, floors=tuple(floors))
    power = F.create_map(*[F.lit(v) for pair in floors.items() for v in pair])[F.col("floor")]
    folds = judged.groupBy(power.alias("floor_power"), F.col("group").cast("int").alias("fold")).agg(*error_counts())
    errors = F.sum(F.col("false_pos") + F.col("false_neg")).over(Window.partitionBy("floor_power"))
    best = F.min(F.struct("errors", "floor_power")).over(Window.partitionBy())  # a row for each floor and fold
    return (folds.withColumn("errors", errors).withColumn("chosen", best["floor_power"] == F.col("floor_power"))
            .drop("errors"))


def week_start(moment: str) -> Column:
    """The Monday, in UTC, of the week that holds a timestamp."""
    day = F.floor(F.unix_micros(moment) / F.lit(86_400_000_000))
    monday = F.floor((day + 3) / 7) * 7 - 3  # day 0, 1970-01-01, was a Thursday
    return F.date_add(F.lit("1970-01-01").cast("date"), monday.cast("int"))


def weekly_backtest(mail: DataFrame, words: str = "words") -> DataFrame:
    """Errors of each week's mail, with the week's start in ``group``, under a model of all mail before it."""
    trained_on = (F.first("spam_docs") + F.first("ham_docs")).alias("trained_on")
    weeks = held_out_predictions(mail, words, earlier=True).groupBy(F.col("group").alias("week_start")).agg(trained_on, *error_counts())
    return weeks.withColumn("accuracy", (F.col("n") - F.col("false_pos") - F.col("false_neg")) / F.col("n"))
