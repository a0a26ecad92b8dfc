"""Training messages without a label change no model, and models stay usable."""

import math
import os

import pytest
from pyspark.sql import functions as F

from mailsift import queries
from mailsift.plans import models
from mailsift.session import shared_dir
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_logistic_weights_are_finite_and_give_both_classes(spark, odd):
    weights = [r.weight for r in queries.logistic_fit(spark, odd).collect()]
    assert weights and all(math.isfinite(w) for w in weights)
    assert {r.prediction for r in queries.logistic_predict(spark, odd).select("prediction").distinct().collect()} == {0, 1}


def test_naive_bayes_priors_sum_to_one(spark, odd):
    priors = queries.naive_bayes_fit(spark, odd).groupBy("label").agg(F.first("pi").alias("pi")).collect()
    assert sum(math.exp(r.pi) for r in priors) == pytest.approx(1.0)


def test_no_word_without_a_labeled_message(spark, odd):
    assert queries.class_term_counts(spark, odd).where("spam_n = 0 and ham_n = 0").isEmpty()


def test_confusion_counts_cover_every_row(spark, odd):
    rows = spark.read.parquet(f"{odd}/seg_mail.parquet").groupBy("split").count().collect()
    size = {r["split"]: r["count"] for r in rows}
    for r in queries.confusion_counts(spark, odd).groupBy("model", "split").agg(F.sum("n").alias("n")).collect():
        assert r.n == size[r.split]


def test_sixty_thousand_stop_words(spark):
    # Made-up messages: the stop list is longer than any that people keep.
    stops = spark.range(60_000).selectExpr("concat('s', id) as word")
    rows = [(1, "train", 1, ["s1", "buy"]), (2, "train", 0, ["s59999", "meet"]), (3, "dev", None, ["buy", "s7"])]
    corpus = spark.createDataFrame(rows, "mail_id long, split string, label int, tokens array<string>")
    model, scored = models.log_odds(corpus, stops)
    assert {r.term for r in model.weights.collect()} == {"buy", "meet"}
    assert {r.mail_id: r.prediction for r in scored.collect()} == {1: 1, 2: 0, 3: 1}


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, *_):
            return None

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
