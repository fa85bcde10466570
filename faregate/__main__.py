"""Run one folder job from the command line.

    python -m faregate daily_refresh /data/deliveries/2023-04
    spark-submit --py-files faregate.zip faregate/__main__.py busiest_stops_both /data/deliveries/2023-04
    python -m faregate stage_trips /data/deliveries/2023-04 --output /data/silver/2023-04
    python -m faregate incremental_refresh /data/deliveries --store /warehouse/star

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
checkpoint folder and warehouse are whatever the submitting environment sets.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from faregate.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) in (["spark", "folder"], ["spark", "folder", "store"])
        and not name.startswith(("read_", "staging"))
    }


def main(argv: list[str] | None = None) -> None:
    choices = available_jobs()
    parser = argparse.ArgumentParser(prog="faregate", description="Run a faregate job over a delivery folder.")
    parser.add_argument("job", choices=sorted(choices))
    parser.add_argument("folder", help="folder holding the delivery's tables, such as taps.parquet")
    parser.add_argument("--store", help="folder of tables that a job keeps from run to run, to go on where the last one stopped")
    parser.add_argument("--output", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    args = parser.parse_args(argv)

    if args.store and "store" not in inspect.signature(choices[args.job]).parameters:
        parser.error(f"{args.job} keeps no tables from run to run")

    spark = SparkSession.builder.appName(f"faregate {args.job}").getOrCreate()
    result = choices[args.job](spark, args.folder, *([args.store] if args.store else []))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
