"""Looking up model rows for keys of which one holds most rows."""

import statistics

import pytest
from pyspark.sql import functions as F

from mailsift.operators.logodds import fit_log_odds, score_log_odds
from mailsift.operators.lookup import lookup
from mailsift.operators.reputation import reputation_verdict
from mailsift.sources.files import stored


@pytest.fixture
def no_broadcasts(spark):
    """Tables too big to broadcast, and every shuffle partition left as it is."""
    own = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in own}
    for k, v in own.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def rows_per_task(df):
    return sorted(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("counted", [True, False])
def test_a_frequent_key_is_spread_over_all_tasks(spark, tmp_path, no_broadcasts, counted):
    # Of 40,000 rows one key holds 80 per cent, and a tenth have none.
    i = F.col("id")
    rows = spark.range(40_000).select(i.alias("mail_id"), F.when(i % 10 < 8, "hot").when(i % 10 == 8, F.concat(F.lit("k"), i % 3000)).alias("term"))
    table = stored(spark.createDataFrame([("hot", 1.5)] + [(f"k{i}", float(i)) for i in range(0, 3000, 2)], "term string, weight double"), f"{tmp_path}/t")
    counts = rows.where("term is not null").groupBy("term").agg(F.count("*").alias("n")) if counted else None
    found = lookup(rows, table, "term", "mail_id", counts)
    sizes = rows_per_task(found)
    assert len(sizes) == 8 and sizes[-1] <= 2 * statistics.median(sizes)
    assert rows_per_task(rows.join(table, "term", "left"))[-1] >= 32_000
    plain = rows.join(table, "term", "left").select("mail_id", "term", "weight")
    assert found.exceptAll(plain).isEmpty() and found.count() == 40_000


def test_scores_and_verdicts_are_those_of_plain_joins(spark, no_broadcasts):
    # Made-up mail in which one word, and one relay, is nearly everywhere.
    mail = [(i, i % 2, ["the"] * 5 + [f"w{i % 40}", f"rare{i}"] if i % 9 else []) for i in range(400)]
    df = spark.createDataFrame(mail, "mail_id long, label int, words array<string>")
    model = fit_log_odds(df.where("mail_id < 300"))
    weights = {r.term: r.weight for r in model.weights.collect()}
    for r in score_log_odds(df, model).collect():
        want = model.prior + sum(weights.get(w, model.unseen) for w in set(mail[r.mail_id][2]))
        assert r.score == pytest.approx(want)
    relays = spark.createDataFrame([("a", 1), ("b", 0)], "ip string, label int")
    seen = df.select("mail_id", F.when(F.col("mail_id") % 20 > 1, "a").when(F.col("mail_id") % 20 == 1, "b").alias("ip"))
    assert {(r.ip, r.verdict) for r in reputation_verdict(seen, relays).collect()} == {("a", 1), ("b", 0), (None, -1)}


def test_nothing_to_look_up(spark):
    rows = spark.createDataFrame([(1, "a")], "mail_id long, term string")
    table = spark.createDataFrame([("a", 2.0)], "term string, weight double")
    assert lookup(rows.limit(0), table, "term", "mail_id").isEmpty()
    assert [r.weight for r in lookup(rows, table.limit(0), "term", "mail_id").collect()] == [None]
