"""Run one ready-made job over a folder of raw tables.

    python -m stratus.jobs daily_air_means /data/tables            # show the first rows
    python -m stratus.jobs daily_air_means /data/tables --out /data/out/daily_air_means
    python -m stratus.jobs --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stratus.jobs import air, warehouse, weather


def available_jobs() -> dict:
    """Every public job function of the job modules, by name."""
    jobs = {}
    for module in (weather, air, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main() -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m stratus.jobs", description="Run one job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = SparkSession.builder.appName(f"stratus-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
