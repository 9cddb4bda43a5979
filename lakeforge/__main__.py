"""Run one job from the command line and write its result.

    python -m lakeforge transactions.txn_state_category_totals --data hdfs:///landing/retail \\
        --out hdfs:///marts/state_category --format parquet

The job is named as ``<module>.<function>`` inside ``lakeforge.plans``; it is
called with the session and the folder of raw tables, and its result is
written to ``--out`` (or to the ``noop`` sink to only compute it).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, not {job!r}")
    fn = getattr(importlib.import_module(f"lakeforge.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {name!r} in lakeforge.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in lakeforge.plans")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--out", help="where to write the result; omit to only compute it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, orc, json, csv)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    args = parser.parse_args(argv)

    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"lakeforge {args.job}").getOrCreate()
    result = fn(spark, args.data)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
