"""Sinks round trip losslessly; streams survive a restart without losing or repeating rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from mailsift import queries
from mailsift.session import run_dir
from mailsift.sources import files
from mailsift.sources.inbox import inbox_scan
from mailsift.streaming import inbox as stream
from mailsift.streaming.reputation import reputation_stream_job

# Made-up messages with awkward CSV content.
AWKWARD = [
    (1, 'comma, "quotes" and \\ backslash', 1),
    (2, "line one\nline two\r\nline three", 0),
    (3, "  padded  ", 1),
    (4, "", 0),
    (5, '"', 1),
]


def test_csv_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, "mail_id bigint, text string, label int")
    path = f"{run_dir(spark, 'test_csv')}/csv"
    files.write_csv(df, path, partitions=3)
    back = {r["mail_id"]: (r["text"], r["label"]) for r in files.read_csv(spark, path, files.LABELED_CSV_SCHEMA).collect()}
    want = {i: (t.replace("\r\n", "\n"), lab) for i, t, lab in AWKWARD}
    assert {i: (t.replace("\r\n", "\n"), lab) for i, (t, lab) in back.items()} == want
    assert back[4][0] == ""


def test_answers_keep_order(spark):
    n = 2500
    verdicts = spark.createDataFrame([(i, (i * 7) % 3 % 2) for i in range(n)], "position bigint, prediction int")
    path = f"{run_dir(spark, 'test_answers')}/answers"
    files.write_answers(verdicts, path)
    back = [(r["line"], r["answer"]) for r in files.read_answers(spark, path).orderBy("line").collect()]
    assert back == [(i, (i * 7) % 3 % 2) for i in range(n)]


def _inbox_in_files(spark, sf_dir, parts):
    """Write the inbox as ``parts`` files in arrival order, to be streamed one file per batch."""
    inbox = spark.read.parquet(f"{sf_dir}/inbox_mail.parquet")
    src = f"{run_dir(spark, 'test_inbox_src')}"
    bounds = inbox.select(F.percentile_approx(F.unix_micros("arrived_at"), [k / parts for k in range(1, parts)])).first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for k in range(parts):
        part = inbox
        if edges[k] is not None:
            part = part.filter(F.unix_micros("arrived_at") > edges[k])
        if edges[k + 1] is not None:
            part = part.filter(F.unix_micros("arrived_at") <= edges[k + 1])
        p = f"{src}/part{k}"
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return inbox, paths


def _feed(spark, paths, folder):
    """Copy the written parts into one streaming source folder."""
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(folder)


def test_dedupe_stream_restart(spark, sf001):
    inbox, parts = _inbox_in_files(spark, sf001, 4)
    src = f"{run_dir(spark, 'test_dedupe_feed')}/inbox"
    out = run_dir(spark, "test_dedupe_out")
    _feed(spark, parts[:2], src)
    stream.dedupe_job(spark, src, out)
    _feed(spark, parts[2:], src)
    result = stream.dedupe_job(spark, src, out)
    got = sorted(tuple(r) for r in result.collect())
    want = sorted(tuple(r) for r in inbox_scan(inbox).select("mail_id", "sent_at", "arrived_at", "text").collect())
    assert got == want


def test_redelivery_in_same_batch_keeps_first_copy(spark):
    t = dt.datetime(2026, 3, 1, 12)
    rows = [(1, t, t + dt.timedelta(seconds=30), "b"), (1, t, t + dt.timedelta(seconds=5), "b"),
            (2, None, t, None)]
    src = f"{run_dir(spark, 'test_same_batch')}/inbox"
    spark.createDataFrame(rows, "mail_id bigint, sent_at timestamp, arrived_at timestamp, text string") \
        .coalesce(1).write.parquet(src)
    got = {r["mail_id"]: (r["arrived_at"], r["text"]) for r in stream.dedupe_job(spark, src, run_dir(spark, "o")).collect()}
    assert got == {1: (t + dt.timedelta(seconds=5), "b"), 2: (t, "")}


def test_late_redelivery_does_not_replace_the_first_copy(spark):
    # Made-up messages: the second file repeats message 1, even with an earlier time, beside a new one and its copy.
    t = dt.datetime(2026, 3, 1, 12)
    at = lambda s: t + dt.timedelta(seconds=s)
    src, out = f"{run_dir(spark, 'test_late')}/inbox", run_dir(spark, "test_late_out")
    for rows in ([(1, t, at(9), "a")], [(1, t, at(3), "a"), (3, t, at(40), "c"), (3, t, at(20), "c"), (1, t, at(70), "a")], [(3, t, at(80), "c")]):
        spark.createDataFrame(rows, "mail_id bigint, sent_at timestamp, arrived_at timestamp, text string") \
            .coalesce(1).write.mode("append").parquet(src)
        got = sorted((r["mail_id"], r["arrived_at"]) for r in stream.dedupe_job(spark, src, out, files_per_batch=1).collect())
    assert got == [(1, at(9)), (3, at(20))]


def test_streams_over_an_empty_folder_return_no_rows(spark):
    src = run_dir(spark, "test_nothing")
    spark.createDataFrame([], "mail_id bigint, sent_at timestamp, arrived_at timestamp, text string").write.parquet(f"{src}/inbox")
    for job in (stream.dedupe_job, stream.qq_alerts_job):
        assert job(spark, f"{src}/inbox", run_dir(spark, "test_nothing_out")).count() == 0


def test_reputation_stream_order_free(spark):
    t = dt.datetime(2026, 3, 1)
    stored = spark.createDataFrame([("([1.1.1.1])", 0, t - dt.timedelta(days=9)),
                                    ("([7.7.7.7])", 1, t - dt.timedelta(days=9))],
                                   "ip string, label int, updated_at timestamp")
    batches = [
        [(2, t + dt.timedelta(hours=2), "s", "([1.1.1.1])", 0)],
        [(1, t + dt.timedelta(hours=1), "s", "([1.1.1.1])", 1), (3, t, "s", "([2.2.2.2])", 1)],
    ]
    src = f"{run_dir(spark, 'test_rep_src')}/train"
    for b in batches:
        spark.createDataFrame(b, "mail_id bigint, received_at timestamp, sender string, text string, label int") \
            .coalesce(1).write.mode("append").parquet(src)
    out = run_dir(spark, f"test_rep_{uuid.uuid4().hex[:6]}")
    got = {r["ip"]: (r["label"], r["source"]) for r in reputation_stream_job(spark, stored, src, out, files_per_batch=1).collect()}
    assert got == {"([1.1.1.1])": (0, "train"), "([2.2.2.2])": (1, "train"), "([7.7.7.7])": (1, "stored")}


def test_hourly_sums_are_not_all_held_by_the_writing_task(spark, sf0001, monkeypatch):
    from mailsift.sources import files
    plans, commit = [], files.commit_version

    def noted(df, table, version=None):
        plans.append((table, df._jdf.queryExecution().executedPlan().toString()))
        return commit(df, table, version)

    monkeypatch.setattr(files, "commit_version", noted)
    queries.spam_hourly_stream(spark, sf0001)
    hourly = [plan for table, plan in plans if table.endswith("/hourly")]
    assert hourly and not any("Coalesce" in plan for plan in hourly)


def test_scoring_and_hourly_streams_restart(spark, sf001):
    from mailsift.functions.rules import qq_loose
    from mailsift.plans import archive, models
    from mailsift.sources.inbox import first_arrivals
    from mailsift.sources.stoplist import stop_list_load
    from mailsift.streaming.inbox import hour_start, hourly_job, score_job

    raw = spark.read.parquet(f"{sf001}/raw_mail.parquet")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    stops = stop_list_load(spark.read.parquet(f"{sf001}/stop_words.parquet"))
    work = run_dir(spark, "test_stream_restart")
    corpus = archive.segment_corpus_job(archive.split_archive(raw), lexicon, work)
    model, _ = models.log_odds(corpus, stops)

    inbox, parts = _inbox_in_files(spark, sf001, 3)
    src = f"{work}/inbox"
    _feed(spark, parts[:2], src)
    score_job(spark, src, f"{work}/score", model, lexicon, stops)
    hourly_job(spark, src, f"{work}/hourly", model, lexicon, stops)
    _feed(spark, parts[2:], src)
    verdicts = score_job(spark, src, f"{work}/score", model, lexicon, stops)
    hourly = hourly_job(spark, src, f"{work}/hourly", model, lexicon, stops)

    firsts = first_arrivals(inbox)
    assert verdicts.count() == firsts.count() == verdicts.select("mail_id").distinct().count()
    want = (firsts.join(verdicts.select("mail_id", "prediction"), "mail_id")
            .filter(F.col("sent_at").isNotNull())
            .groupBy(hour_start("sent_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == 1).alias("spam"),
                 F.count_if(qq_loose("text") == 1).alias("qq")))
    assert sorted(tuple(r) for r in hourly.collect()) == sorted(tuple(r) for r in want.collect())


def test_unlabeled_csv_keeps_file_order(spark):
    # Made-up messages to score, spread over two files with a header each.
    rows = [(f"message {i}, with a comma\nand a second line" if i % 3 == 0 else f"message {i}",) for i in range(7)]
    base = run_dir(spark, "test_unlabeled_csv")
    files.write_csv(spark.createDataFrame(rows[:4], "text string").coalesce(1), f"{base}/a")
    files.write_csv(spark.createDataFrame(rows[4:], "text string").coalesce(1), f"{base}/b")
    back = files.read_unlabeled_csv(spark, f"{base}/*/*.csv").orderBy("position").collect()
    assert [(r["position"], r["text"]) for r in back] == [(i, t) for i, (t,) in enumerate(rows)]


def test_split_job_writes_headerless_csv_copies(spark):
    import datetime as dt
    from mailsift.plans.archive import corpus_split_job
    t = dt.datetime(2026, 3, 1)
    # Made-up archive rows.
    raw = spark.createDataFrame([(i, t, "s", f"text {i}\nline two", "1" if i % 2 else "0") for i in range(10)],
                                "mail_id bigint, received_at timestamp, sender string, text string, label string")
    out = run_dir(spark, "test_split_csv")
    split = corpus_split_job(raw, out, csv_copy=True)
    assert split.filter(F.col("split") == "train").count() == 8
    back = files.read_csv(spark, f"{out}/train_csv", "text string, label int", header=False)
    assert sorted(r["text"] for r in back.collect()) == sorted(
        f"text {r['mail_id']}\nline two" for r in split.filter(F.col("split") == "train").collect())


def test_reputation_stream_restart_equals_batch(spark, sf001):
    from mailsift.operators import reputation
    from mailsift.plans.archive import corpus_split_job

    raw = spark.read.parquet(f"{sf001}/raw_mail.parquet")
    stored = spark.read.parquet(f"{sf001}/relay_reputation.parquet")
    work = run_dir(spark, "test_rep_restart")
    corpus_split_job(raw, f"{work}/split")
    train = spark.read.parquet(f"{work}/split/mail/split=train")
    src = f"{work}/train_stream"
    halves = train.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(src)
    reputation_stream_job(spark, stored, src, f"{work}/rep")
    halves[1].coalesce(1).write.mode("append").parquet(src)
    got = reputation_stream_job(spark, stored, src, f"{work}/rep")
    learned = reputation.fit_reputation(reputation.with_relay(train))
    want = reputation.merge_reputation(stored, learned)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_stream_queries_restart_in_their_folder(spark, sf0001):
    from mailsift import queries

    for name in ("inbox_dedupe_stream", "inbox_stream_score", "spam_hourly_stream", "reputation_stream_update"):
        out = run_dir(spark, f"test_{name}")
        first = sorted(map(str, getattr(queries, name)(spark, sf0001, out).collect()))
        again = sorted(map(str, getattr(queries, name)(spark, sf0001, out).collect()))
        assert first and again == first
        assert files.committed_versions(spark, f"{out}/model") in ([], [0])


def test_threshold_curve_by_hand(spark):
    from mailsift.operators.evaluate import threshold_curve

    # Made-up scores: two are equal once rounded, one row has no label.
    rows = [(2.5, 1), (2.50000001, 0), (1.25, 1), (-0.5, 0), (-3.0, 1), (9.0, None)]
    got = [tuple(r) for r in threshold_curve(spark.createDataFrame(rows, "score double, label int")).orderBy("flagged").collect()]
    assert got == [(2.5, 2, 1, 1, 1 / 2, 1 / 3, 1 / 2), (1.25, 3, 2, 1, 2 / 3, 2 / 3, 1 / 2),
                   (-0.5, 4, 2, 2, 2 / 4, 2 / 3, 1.0), (-3.0, 5, 3, 2, 3 / 5, 1.0, 1.0)]
