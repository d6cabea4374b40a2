"""Command-line runner: ``spark-submit tidewire/cli.py JOB --tables DIR --out PATH``.

Runs one batch job over tables landed as ``<DIR>/<name>.parquet`` and writes
its result as Parquet to ``PATH`` (which must not exist yet), or prints the first rows
with ``--show N``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewire.plans import batches, behavior, campaign, clicks, delivery, documents, news, topics, warehouse
from tidewire.session import build_session


def _jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plan modules that takes (spark, tables_dir) and returns a DataFrame."""
    modules = (batches, behavior, campaign, clicks, delivery, documents, news, topics, warehouse)
    return {name: job for module in modules for name, job in vars(module).items()
            if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]
            and job.__annotations__.get("return") == "DataFrame"}


JOBS = _jobs()


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs the job and writes or shows its result."""
    parser = argparse.ArgumentParser(description="Run one tidewire batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder of the landed <name>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (the path must not exist yet)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    args = parser.parse_args(argv)
    spark = build_session(f"tidewire-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
