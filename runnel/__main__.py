"""Run one job from the command line or ``spark-submit``.

    spark-submit --py-files runnel.zip runnel/__main__.py word_count /data/tables /data/out/wc
    python -m runnel --list

A job is any function in ``runnel.plans`` taking ``(spark, tables_dir)``. Its result is
written to the output folder (Parquet by default), which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import runnel.plans


def available_jobs() -> dict[str, object]:
    """Job name -> function, over every module of ``runnel.plans``."""
    found: dict[str, object] = {}
    for info in pkgutil.iter_modules(runnel.plans.__path__):
        module = importlib.import_module(f"runnel.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runnel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"runnel {args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
