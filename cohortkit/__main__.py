"""Run one job over a folder of tables and store its result.

    python -m cohortkit <job> <tables-folder> <output-path> [--format parquet|csv|json]
    python -m cohortkit --list

Jobs that write intermediate tables put them under ``spark.checkpoint.dir``,
which must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import (
    activity, churn, datasets, export, history, labels, metrics, monitoring, profile, retirement, scoring, steps, tables, tags,
    tenants, training,
)

MODULES = (
    profile, labels, activity, history, metrics, monitoring, datasets, tables, tags, training, scoring, tenants, export, steps,
    churn, retirement,
)


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the plan modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "root")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run one job and store its result."""
    ap = argparse.ArgumentParser(prog="cohortkit", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    ap.add_argument("job", nargs="?")
    ap.add_argument("root", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    ap.add_argument("--list", action="store_true", help="list the job names")
    args = ap.parse_args(argv)
    table = jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if not (args.job and args.root and args.output) or args.job not in table:
        ap.error("give a job name (see --list), a tables folder and an output path")
    spark = SparkSession.builder.appName(f"cohortkit-{args.job}").getOrCreate()
    df = table[args.job](spark, args.root)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
