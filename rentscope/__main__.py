"""Run one job from the command line.

    spark-submit --py-files rentscope.zip rentscope/__main__.py <job> <tables_dir> [<output_dir>]
    python -m rentscope <job> <tables_dir> [<output_dir>]

``<job>`` is a function of :mod:`rentscope.plans.jobs` or :mod:`rentscope.streaming.jobs`
(for example ``district_overview`` or ``incremental_upsert``). The result is written
as Parquet to ``<output_dir>`` when given, else its first rows are printed. The
session comes from the submitting environment; a bare ``python -m rentscope`` starts
a local one.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from rentscope.plans import jobs
from rentscope.streaming import jobs as stream_jobs


def job_names() -> list[str]:
    names = []
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                names.append(name)
    return sorted(set(names) - {"read_listings"})


def run(spark: SparkSession, name: str, tables_dir: str, output_dir: str | None = None):
    fn = getattr(jobs, name, None) or getattr(stream_jobs, name, None)
    if fn is None or name not in job_names():
        raise SystemExit(f"unknown job {name!r}; one of: {', '.join(job_names())}")
    result = fn(spark, tables_dir)
    if output_dir:
        result.write.parquet(output_dir)
    return result


def main(argv: list[str]) -> None:
    if len(argv) < 2:
        raise SystemExit(__doc__)
    spark = SparkSession.builder.appName(f"rentscope-{argv[0]}").getOrCreate()
    result = run(spark, argv[0], argv[1], argv[2] if len(argv) > 2 else None)
    if len(argv) <= 2:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main(sys.argv[1:])
