"""Run one job and write its result as Parquet.

    python -m staylens --list
    python -m staylens stay_features /data/warehouse /data/out/stay_features

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
are taken from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("features", "prepare", "reports", "ingest", "modeling", "model_selection", "streams")


def _is_job(fn, module) -> bool:
    """A documented public function of (spark, base_dir) returning a DataFrame;
    any further parameters must have defaults."""
    if fn.__module__ != module.__name__ or fn.__name__.startswith("_") or not fn.__doc__:
        return False
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    if [p.name for p in params[:2]] != ["spark", "base_dir"]:
        return False
    if any(p.default is inspect.Parameter.empty for p in params[2:]):
        return False
    return sig.return_annotation in ("DataFrame", "DataFrame | None") or getattr(
        sig.return_annotation, "__name__", ""
    ) == "DataFrame"


def available_jobs() -> dict:
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"staylens.jobs.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if _is_job(fn, module):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="staylens", description="Run a staylens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding one Parquet table per warehouse table")
    parser.add_argument("output", nargs="?", help="new Parquet folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.base_dir or not args.output:
        parser.error("give a known job, a table folder and an output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"staylens-{args.job}").getOrCreate()
    jobs[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
