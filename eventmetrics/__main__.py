"""Command-line runner: ``python -m eventmetrics <job> <tables_dir> [--output PATH]``.

Runs one job from ``eventmetrics.jobs`` on a session built here (or reused via
``spark-submit``), then shows the result or writes it as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from eventmetrics.jobs import experiments, investigate, loading, monitoring, plans, quality, streaming, warehouse
from eventmetrics.runtime import build_session

JOB_MODULES = (warehouse, experiments, monitoring, quality, investigate, loading, plans, streaming)


def available_jobs() -> dict:
    """Public functions of the job modules whose first two parameters are (spark, tables_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="eventmetrics", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet (a new path) instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    parser.add_argument("--state-dir", help="shared folder where loads, builds and alerts stay for later jobs")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.state_dir:
        spark.conf.set("eventmetrics.state.dir", args.state_dir)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
