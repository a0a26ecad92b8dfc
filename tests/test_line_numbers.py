"""Numbering the rows of files without sorting them."""

from mailsift.sources.files import read_labeled_csv, read_lines, read_unlabeled_csv, with_line


def write(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_lines_are_numbered_over_split_and_empty_files(spark, tmp_path):
    files = {f"part-{i}": "".join(f"{i}-{k}\n" for k in range(n)) for i, n in enumerate([3000, 0, 1, 4000, 2])}
    path = write(tmp_path / "lines", files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        df = read_lines(spark, path)
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        got = {r.line: r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == dict(enumerate("".join(files[n] for n in sorted(files)).splitlines()))


def test_records_of_several_lines_count_once(spark, tmp_path):
    # Made-up mail with line breaks, quotes and empty texts.
    path = write(tmp_path / "csv", {"b.csv": '"x\r\ny",1\n"",0\n', "a.csv": '"1 ""q"", 2",0\n'})
    assert sorted(map(tuple, read_labeled_csv(spark, path).collect())) == [(0, '1 "q", 2', 0), (1, "x\r\ny", 1), (2, "", 0)]
    path = write(tmp_path / "test", {"a.csv": 'text,more\n"p\nq",1\n"",2\n', "b.csv": "text,more\nr,3\n"})
    assert sorted(map(tuple, read_unlabeled_csv(spark, path).collect())) == [(0, "p\nq"), (1, ""), (2, "r")]


def test_texts_are_not_shuffled(spark, tmp_path):
    path = write(tmp_path / "plan", {"a.csv": "甲,1\n"})
    plan = with_line(spark.read.schema("text string, label string").csv(path))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert exchanges and not any("text" in line for line in exchanges)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
