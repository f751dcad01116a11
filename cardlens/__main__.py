"""Run one cardlens job and write its result.

    python -m cardlens JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--show N]

JOB is the name of a job in ``cardlens.plans`` (for example
``default_rate_reports`` or ``current_accounts``); TABLES_DIR holds the input
``<name>.parquet`` tables.  The session comes from ``SparkSession.builder``,
so ``spark-submit`` settings (master, memory, checkpoint directory) apply.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ["accounts", "reports", "models", "segments", "feed", "outcomes"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"cardlens.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r} in cardlens.plans")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cardlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows instead of writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"cardlens-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
