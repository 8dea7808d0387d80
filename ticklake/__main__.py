"""Run one named report or job from the command line.

    python -m ticklake hourly_vwap /data/ticks --output /data/out/hourly_vwap
    python -m ticklake ticker_latest_vwap /data/ticks --show 20

NAME is a report or job of ``ticklake.plans`` or ``ticklake.streaming.runs``
without its ``_report``/``_run`` suffix; FOLDER holds the tables as
``<table>.parquet``. The result is written as Parquet to ``--output`` or its
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = (
    "ticklake.plans.tick_reports",
    "ticklake.plans.metric_reports",
    "ticklake.plans.topic_reports",
    "ticklake.plans.producer_reports",
    "ticklake.plans.runs",
    "ticklake.plans.forecast",
    "ticklake.streaming.runs",
)


def find(name: str):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for candidate in (name, f"{name}_report", f"{name}_run"):
            fn = getattr(module, candidate, None)
            if callable(fn) and candidate.endswith(("_report", "_run")):
                return fn
    raise SystemExit(f"no report or job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ticklake", description=__doc__.split("\n\n")[0])
    parser.add_argument("name")
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from ticklake.session import configure

    spark = configure(SparkSession.builder.appName(f"ticklake-{args.name}").getOrCreate())
    result = find(args.name)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
