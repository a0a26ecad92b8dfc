"""Run a named query, or a job on your own files, from the command line.

    python -m mailsift log_odds_predict /data/mail --show 20
    python -m mailsift corpus_split /data/mail --out /shared/out/split
    python -m mailsift --list

    python -m mailsift filter-files --train train.csv --dev dev.csv --test test.csv \\
        --stop-list stops.txt --lexicon lexicon.parquet --out /shared/out/filter
    python -m mailsift save-models --mail archive.parquet --stop-words stops.parquet \\
        --lexicon lexicon.parquet --models /shared/models/june
    python -m mailsift score-inbox --inbox inbox.parquet --lexicon lexicon.parquet \\
        --models /shared/models/june --out /shared/out/scores
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mailsift import queries


def query_names() -> list[str]:
    return sorted(name for name, f in vars(queries).items()
                  if inspect.isfunction(f) and f.__module__ == queries.__name__ and not name.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "d"])


def _filter_files(spark, a) -> None:
    from mailsift.plans.jobs import csv_files_job

    csv_files_job(spark, a.train, a.dev, a.test, a.stop_list, spark.read.parquet(a.lexicon), a.out)
    print(f"Reports, answers and scores are in {a.out}")


def _save_models(spark, a) -> None:
    from mailsift.plans.saved import save_models

    save_models(*(spark.read.parquet(p) for p in (a.mail, a.lexicon, a.stop_words)), a.models)
    print(f"The models are in {a.models}")


def _score_inbox(spark, a) -> None:
    from mailsift.plans.saved import score_inbox

    score_inbox(spark, spark.read.parquet(a.inbox), spark.read.parquet(a.lexicon), a.models).write.parquet(a.out)
    print(f"The scores are in {a.out}")


#: Jobs on the user's own paths: what runs them, and the paths they take.
FILE_JOBS = {
    "filter-files": (_filter_files, ("train", "dev", "test", "stop-list", "lexicon", "out")),
    "save-models": (_save_models, ("mail", "stop-words", "lexicon", "models")),
    "score-inbox": (_score_inbox, ("inbox", "lexicon", "models", "out")),
}


def _run_file_job(name: str, argv: list[str]) -> int:
    from mailsift.session import make_session

    run, paths = FILE_JOBS[name]
    parser = argparse.ArgumentParser(prog=f"python -m mailsift {name}")
    for path in paths:
        parser.add_argument(f"--{path}", required=True)
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    run(make_session(args.master), args)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in FILE_JOBS:
        return _run_file_job(argv[0], argv[1:])
    parser = argparse.ArgumentParser(prog="python -m mailsift", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the query names")
    parser.add_argument("--resume", help="folder in which a stream query keeps its output and checkpoint between runs")
    args = parser.parse_args(argv)
    names = query_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.query not in names or not args.data_dir:
        parser.error(f"give a query name and a data folder; queries: {', '.join(names)}")
    kept = {"out": args.resume} if args.resume else {}
    if kept and "out" not in inspect.signature(getattr(queries, args.query)).parameters:
        parser.error("--resume is for stream queries")
    from mailsift.session import make_session

    spark = make_session(args.master)
    df = getattr(queries, args.query)(spark, args.data_dir, **kept)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
