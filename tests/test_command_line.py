"""Jobs on a user's own files, started from the command line."""

import os

import pytest

from mailsift.__main__ import main
from tests.conftest import data_root


def test_plain_files_from_the_command_line(spark, tmp_path):
    # Made-up mail.
    for name, text in {"train": "甲乙甲乙,1\n丙丁,0\n", "dev": "甲乙,1\n丙丁,1\n", "test": "text\n丙丁\n甲乙\n丙丁\n", "stops": "的\n"}.items():
        (tmp_path / name).write_text(text)
    spark.createDataFrame([("甲乙", 5), ("丙丁", 5)], "term string, freq long").write.parquet(f"{tmp_path}/lexicon")
    paths = {"train": "train", "dev": "dev", "test": "test", "stop-list": "stops", "lexicon": "lexicon", "out": "out"}
    assert main(["filter-files", *(x for k, v in paths.items() for x in (f"--{k}", f"{tmp_path}/{v}"))]) == 0
    answers = "".join(f.read_text() for f in sorted((tmp_path / "out" / "answers").glob("part-*"))).split()
    assert answers == ["0", "1", "0"]
    assert {(r.split, r.correct) for r in spark.read.json(f"{tmp_path}/out/report").collect()} == {("train", 2), ("dev", 1)}


def test_models_are_saved_and_used_from_the_command_line(spark, tmp_path):
    folder, models = os.path.join(data_root(), "sf0.001"), f"{tmp_path}/models"
    lexicon = ["--lexicon", f"{folder}/lexicon.parquet", "--models", models]
    main(["save-models", "--mail", f"{folder}/raw_mail.parquet", "--stop-words", f"{folder}/stop_words.parquet", *lexicon])
    main(["score-inbox", "--inbox", f"{folder}/inbox_mail.parquet", *lexicon, "--out", f"{tmp_path}/scores"])
    ids = spark.read.parquet(f"{folder}/inbox_mail.parquet").select("mail_id").distinct()
    assert spark.read.parquet(f"{tmp_path}/scores").select("mail_id").exceptAll(ids).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/scores").count() == ids.count()


def test_a_missing_path_is_named(capsys):
    with pytest.raises(SystemExit):
        main(["score-inbox", "--inbox", "x"])
    assert "--models" in capsys.readouterr().err
