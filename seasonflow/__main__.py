"""Run one job and write its result.

    python -m seasonflow JOB DATA_DIR OUTPUT [--format parquet|csv|json]
    python -m seasonflow --list

Under spark-submit, ship the package with ``--py-files`` and call
``seasonflow.__main__.main([...])`` from the submitted script.

JOB is the name of a job function in ``seasonflow.plans`` (one that takes
``(spark, data_dir)``); DATA_DIR holds one ``<table>.parquet`` per input table;
OUTPUT is replaced by the job's result.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seasonflow.plans import (
    accounts, assortment, catalog, channel, extracts, feed, forecast, hierarchy, history, levels, outlook, prices, ratios,
    reports, seasonality, stream, weekly,
)

MODULES = (
    weekly, seasonality, ratios, channel, feed, catalog, extracts, forecast, outlook, levels, hierarchy, prices, assortment,
    accounts, reports, history, stream,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "data_dir")
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seasonflow", description="Run one sell-out analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per input table")
    parser.add_argument("output", nargs="?", help="folder the result is written to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    own = spark is None
    session = spark or SparkSession.builder.appName(f"seasonflow-{args.job}").getOrCreate()
    try:
        result = available[args.job](session, args.data_dir)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    finally:
        if own:
            session.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
