"""Models in use: saved and loaded, over plain files, on held-out groups, and kept current by a stream."""

import pytest
from pyspark.sql import functions as F

from mailsift import queries as q
from mailsift.operators import backtest
from mailsift.operators.logodds import fit_log_odds, score_log_odds
from mailsift.plans import jobs, saved
from mailsift.session import run_dir
from mailsift.sources.labeled import labeled_mail_scan
from mailsift.streaming.model import log_odds_stream_job

# Made-up mail: id, group, label, words.
MAIL = [(1, 0, 1, ["a", "a", "b"]), (2, 0, 0, ["b", "c"]), (3, 1, 1, ["a", "d"]), (4, 1, 0, ["c"]), (5, 2, 1, []),
        (6, 2, 0, ["a", "c", "e"]), (7, 2, 1, ["d", "b"]), (8, 3, 0, ["e", "e"])]


@pytest.mark.parametrize("earlier", [False, True])
def test_held_out_groups_match_a_fit_for_each_group(spark, earlier):
    mail = spark.createDataFrame(MAIL, "mail_id long, group int, label int, words array<string>")
    got = {(r["mail_id"], r["floor"]): (r["prediction"], r["spam_docs"] + r["ham_docs"])
           for r in backtest.held_out_predictions(mail, earlier=earlier, floors=(1e-30, 1e-5)).collect()}
    want = {}
    for group in range(1 if earlier else 0, 4):
        train = mail.where(F.col("group") < group if earlier else F.col("group") != group)
        for floor in (1e-30, 1e-5):
            model = fit_log_odds(train, floor=floor)
            for r in score_log_odds(mail.where(F.col("group") == group), model).collect():
                want[r["mail_id"], floor] = r["prediction"], model.spam_docs + model.ham_docs
    assert got == want


def test_folds_that_leave_one_class_fail(spark):
    mail = spark.createDataFrame([(1, 0, 1, ["a"]), (2, 1, 0, ["b"])], "mail_id long, group int, label int, words array<string>")
    with pytest.raises(ValueError, match="lack a class"):
        backtest.choose_floor(mail)


def test_weeks_begin_on_monday(spark):
    moments = ["1970-01-01 00:00:00", "2026-03-01 23:59:59", "2026-03-02 00:00:00", "1969-12-28 12:00:00"]
    df = spark.createDataFrame([(m,) for m in moments], "m string").select(F.col("m").cast("timestamp").alias("m"))
    assert [str(r[0]) for r in df.select(backtest.week_start("m")).collect()] == [
        "1969-12-29", "2026-02-23", "2026-03-02", "1969-12-22"]


def _csv_job(spark, tmp_path, sf0001, train):
    # Made-up mail with quotes, commas, CRLF line ends and an empty text.
    texts = {"train": train, "dev": '"",0\n', "test": 'text,more\n"甲乙, ""甲""\r\n乙",1\n"",2\n"",3\n', "stops": "的\n\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    lexicon = spark.createDataFrame([("甲乙", 5), ("丙丁", 5)], "term string, freq long")
    out = str(tmp_path / "out")
    return jobs.csv_files_job(spark, *[str(tmp_path / n) for n in texts], lexicon, out), out


def test_plain_files(spark, tmp_path, sf0001):
    got, out = _csv_job(spark, tmp_path, sf0001, '"甲乙\r\n甲乙",1\n丙丁,0\n丙丁,0\n')
    rows = {(r["split"], r["line"]): (r["label"], r["prediction"]) for r in got.collect()}
    assert rows == {("train", 0): (1, 1), ("train", 1): (0, 0), ("train", 2): (0, 0), ("dev", 0): (0, 0),
                    ("test", 0): (None, 1), ("test", 1): (None, 0), ("test", 2): (None, 0)}
    answers = spark.read.text(f"{out}/answers").select("value").collect()
    assert sorted(r[0] for r in answers) == ["0", "0", "1"]
    assert spark.read.json(f"{out}/report").count() == 2


@pytest.mark.parametrize("train", ['甲,1\n乙,2\n', '甲,1\n乙\n', '甲,1\n乙,0,0\n'])
def test_bad_records_fail(spark, tmp_path, sf0001, train):
    with pytest.raises(Exception, match="neither 0 nor 1|FAILFAST|[Mm]alformed|FAILED_READ_FILE"):
        _csv_job(spark, tmp_path, sf0001, train)[0].collect()


def test_streamed_model_equals_one_fit(spark, tmp_path, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_mail.parquet")
    lexicon, stops = spark.read.parquet(f"{sf0001}/lexicon.parquet"), q.stop_list_load(spark, sf0001)
    source, out = str(tmp_path / "mail"), str(tmp_path / "out")
    for half in range(2):  # the second run goes on from the first one's folder and meets copies again
        raw.where(F.col("mail_id") % 2 == half).union(raw.limit(20)).repartition(2).write.mode("append").parquet(source)
        got = log_odds_stream_job(spark, source, out, lexicon, stops, files_per_batch=1)
    from mailsift.operators.terms import stopword_filter
    from mailsift.plans.archive import tokenize
    model = fit_log_odds(stopword_filter(tokenize(labeled_mail_scan(raw), lexicon), stops, out="words"))
    want = {r["term"]: (r["spam_n"], r["ham_n"], model.spam_docs, model.ham_docs, round(r["weight"], 9)) for r in model.weights.collect()}
    assert {r["term"]: (r[1], r[2], r[3], r[4], round(r["weight"], 9)) for r in got.collect()} == want


def test_missing_models_are_an_error(spark, sf0001):
    inbox, lexicon = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("inbox_mail", "lexicon"))
    with pytest.raises(FileNotFoundError, match="naive_bayes"):
        saved.score_inbox(spark, inbox, lexicon, run_dir(spark, "no_models"))
