"""Stacking base-model verdicts with boosted trees.

Base verdicts are 0/1, so two models give at most four feature cells.  The
stacker is therefore fitted on the cell table (cell x label with counts as
instance weights, at most eight rows, whatever the corpus size) and applied
through a four-row table of cell decisions joined back to the messages.
The stacker's inputs are the base models' predictions on their own training
messages, not out-of-fold ones.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASES = ("bayes", "logistic")


def stack_predictions(*preds: tuple[str, DataFrame], key: str = "mail_id") -> DataFrame:
    """Join k >= 1 prediction tables ``(name, df with key, prediction)`` into one row per message.

    Each model's verdict becomes a column named after it, plus ``features``,
    the verdicts as an array in argument order.
    """
    if not preds:
        raise ValueError("stack_predictions needs at least one prediction table")
    name0, df0 = preds[0]
    out = df0.select(key, F.col("prediction").alias(name0))
    for name, df in preds[1:]:
        out = out.join(df.select(key, F.col("prediction").alias(name)), key)
    names = [p[0] for p in preds]
    return out.withColumn("features", F.array(*[F.col(n).cast("int") for n in names]))


def cell_counts(stacked: DataFrame, labels: DataFrame, key: str = "mail_id",
                bases: tuple[str, ...] = BASES) -> DataFrame:
    """Training rows per cell and label: ``*bases, n_ham, n_spam``."""
    return (stacked.join(labels.select(key, "label"), key)
            .groupBy(*bases)
            .agg(F.count_if(F.col("label") == 0).alias("n_ham"),
                 F.count_if(F.col("label") == 1).alias("n_spam")))


def fit_stacker(cells: DataFrame, bases: tuple[str, ...] = BASES, max_iter: int = 100,
                max_depth: int = 3, step: float = 0.1, seed: int = 7):
    """Boosted trees (log loss) over weighted cells; both inputs are continuous features.

    The cell table has at most 2^k rows, so it is brought to the driver and
    the trees are grown on a one-partition local copy: the many small jobs of
    tree growing never re-run the base models.
    """
    spark = cells.sparkSession
    local = []
    for r in cells.collect():
        for label, n in ((0.0, r["n_ham"]), (1.0, r["n_spam"])):
            if n:
                local.append(tuple(float(r[b]) for b in bases) + (label, float(n)))
    if len({row[-2] for row in local}) < 2:
        raise ValueError("stacker training cells lack a class")
    schema = ", ".join(f"{b} double" for b in bases) + ", label double, w double"
    rows = spark.createDataFrame(local, schema).coalesce(1)
    feats = VectorAssembler(inputCols=[c for c in bases], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="w", lossType="logistic",
                        maxIter=max_iter, maxDepth=max_depth, stepSize=step, maxBins=32,
                        subsamplingRate=1.0, seed=seed)
    return gbt.fit(feats.transform(rows.select(*[F.col(b).cast("double") for b in bases], "label", "w")))


def cell_decisions(spark, model, bases: tuple[str, ...] = BASES) -> DataFrame:
    """The stacker's output for every possible 0/1 cell: ``*bases, prediction`` (2^k rows)."""
    import itertools
    cells = [tuple(float(v) for v in c) for c in itertools.product((0, 1), repeat=len(bases))]
    df = spark.createDataFrame(cells, ", ".join(f"{b} double" for b in bases))
    feats = VectorAssembler(inputCols=list(bases), outputCol="features").transform(df)
    return (model.transform(feats)
            .select(*[F.col(b).cast("int").alias(b) for b in bases],
                    F.col("prediction").cast("int").alias("prediction")))


def apply_stacker(stacked: DataFrame, decisions: DataFrame, bases: tuple[str, ...] = BASES) -> DataFrame:
    """Attach the final ``prediction`` by cell; the decision table has 2^k rows, so it is broadcast."""
    return stacked.join(F.broadcast(decisions), list(bases))
