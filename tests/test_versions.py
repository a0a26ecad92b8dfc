"""Versioned tables: writers at work together, and what readers see."""

from concurrent.futures import ThreadPoolExecutor

from mailsift.sources import files


def test_writers_at_work_together_each_get_a_version(spark, tmp_path):
    table = str(tmp_path / "table")

    def write(i):
        return files.commit_version(spark.range(i, i + 1), table), i

    with ThreadPoolExecutor(6) as pool:
        numbers = dict(pool.map(write, range(12)))
    assert sorted(numbers) == files.committed_versions(spark, table) == list(range(12))
    assert {v: files.read_version(spark, table, v).first()[0] for v in numbers} == numbers


def test_a_taken_number_is_left_alone(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    files.commit_version(spark.range(1), table)
    monkeypatch.setattr(files, "committed_versions", lambda *_: [])  # as seen before the other writer was done
    assert files.commit_version(spark.range(5), table) == 1
    assert [files.read_version(spark, table, v).count() for v in (0, 1)] == [1, 5]


def test_a_given_version_is_replaced(spark, tmp_path):
    table = str(tmp_path / "table")
    for n in (2, 3):
        assert files.commit_version(spark.range(n), table, 7) == 7
    assert files.committed_versions(spark, table) == [7] and files.read_version(spark, table).count() == 3
