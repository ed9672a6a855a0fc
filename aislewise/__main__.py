"""Run one job from the command line.

    python -m aislewise <job> <data_dir> [--store PATH] [--model PATH] [--out PATH] [--show N]

``job`` is a function name in ``aislewise.jobs`` (for example ``inventory_gap``,
``reorder_forecast`` or ``churn_workflow``). With ``--out`` the result is written as Parquet
to a new folder at PATH; otherwise its row count and first rows are printed. ``--store``
names the folder for stored tables and models, so that new inputs can be scored with a model
trained on others; ``--model`` names a stored model for jobs that take one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from aislewise import jobs
from aislewise.sources.stage import StageStore


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
        if (not name.startswith("_") and fn.__module__ == jobs.__name__ and returns_frame
                and list(sig.parameters)[:2] == ["spark", "data_dir"]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aislewise", description="Run an aislewise job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--store", help="folder for stored tables and models (default: one per input folder)")
    parser.add_argument("--model", help="path of a stored model, for jobs that take one")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    for option in ("store", "model"):
        if getattr(args, option) and option not in accepted:
            parser.error(f"{args.job} takes no --{option}")
        if option in accepted and accepted[option].default is inspect.Parameter.empty and not getattr(args, option):
            parser.error(f"{args.job} needs --{option}")
    spark = (SparkSession.builder.appName(f"aislewise-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    options = {"store": StageStore(spark, args.store.rstrip("/"))} if args.store else {}
    if args.model:
        options["model"] = args.model
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
