"""Run one job from the command line.

    python -m tidemark revenue_by_state /data/exports --show 20
    python -m tidemark refresh_warehouse /data/exports
    python -m tidemark customer_ltv /data/exports --output /data/out/customer_ltv

Under ``spark-submit`` the cluster's session is used; otherwise a local one
is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import assistant_jobs, incremental_jobs, load_jobs, ml_jobs, quality_jobs, warehouse_jobs
from tidemark.session import local_session

JOB_MODULES = (warehouse_jobs, ml_jobs, quality_jobs, load_jobs, incremental_jobs, assistant_jobs)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run one tidemark job.")
    parser.add_argument("job", help="job name, for example revenue_by_state")
    parser.add_argument("data_dir", help="folder holding the raw exports")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result as Parquet to this folder, replacing it")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.getActiveSession() or local_session(app=f"tidemark-{args.job}")
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
