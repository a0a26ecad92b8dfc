"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each text is counted with Spark's own functions.  Documents that pass the
fixed limits are judged against documents of their language and source: four
transformed statistics (word length, symbols, repeated lines, repeated words)
are compared with a centre and scatter fitted by minimum covariance
determinant.  Concentration steps refit both on the documents nearest so far,
so that bad documents don't stretch the measure that should reveal them.  They
run from two starts, robust and plain, until no determinant falls any more,
and the fit with the smallest one counts.  A document too far away, in
Mahalanobis distance, is rejected.

Every language and source has its own fit, whatever its size, as if some
typical documents of the language were among its own; languages are drawn
towards all documents in the same way.  Word length counts relative to the
median of the language, since scripts without spaces have far longer words.

Words end at ASCII white space, and texts are read whole.  Null text has no words and fails the fixed
limits, as empty text does.  A null language or source is a group of its own.
Repeated rows are judged alike.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import stored

STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")
#: Least spread of each statistic, so that one line or one sentence said twice stays normal in a group without any.
LEAST_SPREAD = (0.1, 0.25, 0.1, 0.12)
#: Words that a text must add before its own rates outweigh the usual ones.
PRIOR_WORDS = 100
#: Typical documents of the wider group that each group's own are joined by.
PRIOR_DOCUMENTS = 100
#: Share of the documents that each concentration step keeps.
CORE = 0.75
#: Steps end when none of the determinants falls below this share of the last, or after so many.
FALLING, MOST_STEPS = 0.98, 10
#: Names of the starts, the first keys of the groups while they are fitted.
STARTS = ("medians", "means")
#: Squared distance that one in 100,000 normal documents exceeds with four statistics (chi-squared).
FARTHEST = 28.5


def count_words(docs: DataFrame, window: int = 8) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to ``docs`` (text).

    n_repeat_words counts the words inside any run of ``window`` words that
    the text holds at least twice, its first occurrence included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
           .withColumn("_lines", lines)
           .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
           .withColumn("n_words", F.size("_words").cast("long"))
           .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
           .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    runs = F.when(F.col("n_words") > window, F.transform(
        F.sequence(F.lit(1), F.col("n_words").cast("int") - window + 1),
        lambda i: F.xxhash64(F.slice("_hashes", i, window)))).otherwise(F.array().cast("array<long>"))
    out = out.withColumn("_runs", runs)
    # Most texts repeat nothing; only the others are sorted to find where their repeated runs begin.
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    begins = F.array_sort(F.transform(
        F.filter("_sorted", lambda x, k: 
                 F.get("_sorted", k - 1)["h"].eqNullSafe(x["h"]) | F.get("_sorted", k + 1)["h"].eqNullSafe(x["h"])),
        lambda x: x["i"]))
    out = out.withColumn("_begins", begins)
    covered = F.aggregate(
        F.transform("_begins", lambda b, k: F.least(F.lit(window), F.coalesce(F.get("_begins", k + 1) - b, F.lit(window)))),
        F.lit(0), lambda a, b: a + b)
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_hashes", "_runs", "_sorted", "_begins")


def _with_statistics(counted: DataFrame) -> DataFrame:
    """Add _group and the transformed statistics x0 to x3, each rate drawn towards the usual one for short texts.

    _group holds the keys of language and source; its beginnings name the wider groups.
    """
    keys = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in ("lang", "source")]
    rows = counted.withColumn("_group", F.array(*keys))
    good = rows.where(~F.col("base_failed"))
    lengths = good.groupBy(F.col("_group")[0].alias("_language")).agg(
        F.percentile_approx(F.try_divide("word_chars", "n_words"), 0.5, 1000).alias("_length"))
    parts = ("n_symbols", "n_dup_lines", "n_repeat_words")
    # Medians, since a few texts full of symbols would make symbols usual in all short ones.
    rates = good.agg(*(F.percentile_approx(F.try_divide(c, "n_words"), 0.5, 1000).alias(f"_{c}") for c in parts))
    usual = stored(lengths.crossJoin(F.broadcast(rates)), "usual-rates")
    words = F.col("n_words") + PRIOR_WORDS
    rate = [(F.col(c) + PRIOR_WORDS * F.col(f"_{c}")) / words for c in parts]
    shaped = [F.log((F.col("word_chars") / F.col("_length") + PRIOR_WORDS) / words), F.log(rate[0] + 0.01), F.sqrt(rate[1]), F.sqrt(rate[2])]
    return rows.join(usual, F.col("_group")[0] == F.col("_language"), "left").select(
        *rows.columns, *(x.alias(f"x{i}") for i, x in enumerate(shaped)))


def _drawn(own: DataFrame) -> DataFrame:
    """Join each group's n documents, with centre m_i and covariances c_ij, by typical ones of the next wider group."""
    p = range(len(STATISTICS))
    names = [*(f"m{i}" for i in p), *(f"c{i}{j}" for i in p for j in p if i <= j)]
    wider = out = own.where(F.size("_group") == 1).select("_group", *names)
    share = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)

    def mixed(name: str) -> Column:
        return share * F.col(name) + (1 - share) * F.col(f"_{name}")

    for level in (2, 3):
        prior = wider.select(F.col("_group").alias("_wider"), *(F.col(c).alias(f"_{c}") for c in names))
        both = own.where(F.size("_group") == level).join(prior, F.slice("_group", 1, level - 1) == F.col("_wider"))
        apart = [F.col(f"m{i}") - F.col(f"_m{i}") for i in p]
        wider = both.select("_group", *(mixed(f"m{i}").alias(f"m{i}") for i in p), *(
            (mixed(f"c{i}{j}") + share * (1 - share) * apart[i] * apart[j]).alias(f"c{i}{j}") for i in p for j in p if i <= j))
        out = out.union(wider)
    return out


def _factor(fit: DataFrame) -> DataFrame:
    """Turn each group's covariances c_ij into the lower triangle l_ij whose square they are."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            fit = fit.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i] ** 2 / 4))) if i == j
                                 else rest / F.col(f"l{j}{j}"))
    determinant = F.exp(sum((2 * F.log(f"l{i}{i}") for i in range(1, len(STATISTICS))), 2 * F.log("l00")))
    return fit.select("_group", *(f"m{i}" for i in range(len(STATISTICS))),
                      *(f"l{i}{j}" for i in range(len(STATISTICS)) for j in range(i + 1)), determinant.alias("determinant"))


def _measured(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add distance, the squared Mahalanobis distance of each row from its group's centre."""
    out = rows.join(fit, "_group", "left")
    for i in range(len(STATISTICS)):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") ** 2 for i in range(1, len(STATISTICS))), F.col("z0") ** 2)
    return out.select(*rows.columns, distance.alias("distance"))


def _moments(rows: DataFrame, spread: float) -> DataFrame:
    """Number, centre m_i and covariances c_ij, times ``spread``, of the rows of each group."""
    p = range(len(STATISTICS))
    return rows.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), *(F.avg(f"x{i}").alias(f"m{i}") for i in p),
        *((spread * F.covar_pop(f"x{i}", f"x{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
          for i in p for j in p if i <= j))


def _robust_fit(rows: DataFrame) -> DataFrame:
    """Centre, factored scatter and determinant of each group: the fit with the smallest determinant that was found."""
    p = range(len(STATISTICS))
    # Each document counts among all, in its language, and in its language and source, once for each start.
    levels = F.explode(F.array(*(F.concat(F.array(F.lit(s)), F.slice("_group", 1, n)) for s in STARTS for n in range(3))))
    rows = rows.select(levels.alias("_group"), *(f"x{i}" for i in p))
    by_median = F.col("_group")[0] == STARTS[0]
    quartiles = rows.where(by_median).groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), *(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in p))
    own = quartiles.select(
        "_group", "n", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in p),
        *((((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349) ** 2 + LEAST_SPREAD[i] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}")
          for i in p for j in p if i <= j))
    own = own.union(_moments(rows.where(~by_median), 1.0))
    fit, fits = stored(_factor(_drawn(stored(own, "outlier-groups"))), "outlier-fit"), []
    while len(fits) < MOST_STEPS:
        measured = _measured(rows, fit)
        core = stored(measured.groupBy("_group").agg(F.percentile_approx("distance", CORE, 1000).alias("_cut")), "outlier-core")
        near = measured.join(core, "_group").where("distance <= _cut")
        # The nearest three quarters of normal documents spread 1.49 times less than all of them do.
        fit = stored(_factor(_drawn(stored(_moments(near, 1.49), "outlier-groups"))), "outlier-fit")
        fits.append(fit)
        if len(fits) > 1:
            last = fits[-2].select("_group", F.col("determinant").alias("_last"))
            if fit.join(last, "_group").where(F.col("determinant") < FALLING * F.col("_last")).isEmpty():
                break
    found = reduce(DataFrame.union, fits).withColumn("_group", F.slice("_group", 2, 2))
    best = found.groupBy("_group").agg(F.min_by(F.struct(*(c for c in fit.columns if c != "_group")), "determinant").alias("fit"))
    return stored(best.select("_group", "fit.*"), "outlier-fit")


def quality_verdicts(docs: DataFrame, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the counts of ``count_words``, base_failed (fewer than
    ``least_words`` words, or more than ``most_repeated`` per cent of them in
    repeated runs), distance (squared; null where no document of the language
    and source passes these limits) and kept.
    """
    counted = count_words(docs.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "word-counts")
    rows = stored(_with_statistics(counted), "quality-statistics")
    fit = _robust_fit(rows.where(~F.col("base_failed")))
    return _measured(rows, fit).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"))
