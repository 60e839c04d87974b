"""Run one job from the command line.

    python -m encore knn_recommend_job /data/tables --out /data/out/recs --master local[8]
    python -m encore knn_entry_for_user --ratings-csv /data/ratings.csv --user-id 10
    python -m encore prepare_ratings_file --log-tsv /data/logs --out /data/out/ratings
    python -m encore --list

A job reads a folder of tables, or one made from ratings CSV or log files.
Without ``--out`` the first rows are printed.  The job is looked up by name
in the ``encore.plans`` modules.
"""

from __future__ import annotations

import argparse
import inspect

from encore.plans import als, approximate, backtest, discovery, files, incremental, knn, preparation, serving
from encore.session import build_session

MODULES = (preparation, knn, als, discovery, backtest, serving, approximate, incremental)


def jobs() -> dict:
    """Every public ``(spark, tables_dir, ...)`` job of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example knn_recommend_job")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--ratings-csv", help="a ratings CSV file or folder to run the job on")
    parser.add_argument("--log-tsv", help="a tab-separated log file or folder to run the job on")
    parser.add_argument("--user-id", type=int, help="the user to answer, for jobs that take one")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or sum(map(bool, (args.tables_dir, args.ratings_csv, args.log_tsv))) != 1:
        parser.error(f"unknown job {args.job!r}, or not exactly one input; see --list")
    job, options = available[args.job], {}
    if args.user_id is not None:
        if "user_id" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no user id")
        options["user_id"] = args.user_id
    spark = build_session(master=args.master, app_name=f"encore-{args.job}")
    tables = (files.ratings_tables(spark, args.ratings_csv) if args.ratings_csv
              else files.log_tables(spark, args.log_tsv) if args.log_tsv else args.tables_dir)
    result = job(spark, tables, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
