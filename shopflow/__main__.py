"""Run one job over a folder of input tables.

    python -m shopflow JOB DATA_ROOT [--output PATH] [--show N]
    python -m shopflow --list

Jobs are the ``<name>_job(spark, data_root)`` functions of the batch and stream modules.
With ``--output`` the result is written as Parquet to a new path (an existing path is an
error, never replaced); otherwise its first rows are printed. The same file can be given
to ``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import (
    actions, ads, attribution, audience, categories, click_times, conversion, dimensions, pageflow, products, searches, sequences, spans,
    visits)
from shopflow.session import build_session
from shopflow.streaming import followups, jobs as stream_jobs

JOB_MODULES = (actions, categories, pageflow, sequences, conversion, searches, visits, ads, attribution, click_times, audience, spans, dimensions,
               products, stream_jobs, followups)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job`` function of the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and not name.startswith("_") and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.data_root:
        parser.error(f"give a job ({', '.join(jobs)}) and a data root")
    spark = SparkSession.getActiveSession() or build_session(f"shopflow-{args.job}")
    result = jobs[args.job](spark, args.data_root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
