"""Run one job from the command line and write its result as Parquet.

    python -m eventpulse country_summary_daily /data/events /out/summary_daily
    spark-submit --py-files eventpulse.zip eventpulse/__main__.py JOB DATA_DIR OUTPUT

The job is looked up by name among the job modules; the output path must not
exist yet (results are never written over an existing folder).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventpulse.plans import actor, country, export, ingest, quality, serving, stats, steps
from eventpulse.session import build_session
from eventpulse.streaming import jobs as streaming

JOB_MODULES = (country, actor, ingest, serving, export, quality, stats, steps, streaming)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The public job function called ``name``: one whose first two
    parameters are the session and the data folder."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is None or name.startswith("_") or not callable(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. country_summary_daily")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"eventpulse-{args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
