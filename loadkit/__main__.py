"""Run one named job over a folder of Parquet tables and write its result as Parquet.

Usage (with ``spark-submit`` or plain ``python``)::

    python -m loadkit landings.upsert_hires_from_landings /data/tables /data/out/current_hires

The job is ``<module>.<function>`` in ``loadkit.plans``. The result replaces the
output folder. The session comes from the environment (``spark-submit`` settings or
a local default); the job changes no session setting.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"job must be <module>.<function>, got {job!r}")
    func = getattr(importlib.import_module(f"loadkit.plans.{module}"), name, None)
    if not callable(func):
        raise SystemExit(f"no job {job!r} in loadkit.plans")
    return func


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loadkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in loadkit.plans")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loadkit {args.job}").getOrCreate()
    resolve(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
