"""Captured pages: successful fetches, HTTP errors and one capture per run and URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPTURE_COLUMNS = ["capture_id", "run_id", "url", "status", "fetched_at", "html"]


def split_by_status(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successful fetches with status < 400, HTTP errors). Repeated fetches are kept.

    A capture without a status counts as an error.
    """
    ok = captures.where(F.col("status") < 400)
    errors = captures.where(~F.coalesce(F.col("status") < 400, F.lit(False)))
    return ok.select(*CAPTURE_COLUMNS), errors.select(*CAPTURE_COLUMNS)


def latest_capture_per_url(captures: DataFrame) -> DataFrame:
    """One successful capture per (run_id, url): latest fetched_at, then highest capture_id.

    The winners are found from metadata alone, in an aggregation that combines retried
    fetches map-side; page bodies only take part in the semi join that keeps them.
    """
    cols = [c for c in CAPTURE_COLUMNS if c in captures.columns]
    ok = captures.where(F.col("status") < 400).select(*cols)
    best = ok.groupBy("run_id", "url").agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    return ok.join(best.select("capture_id"), "capture_id", "left_semi").select(*cols)


def status_summary(captures: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Fetch health per crawl run: fetched, ok, client and server errors, repeats.

    Every run of ``crawl_runs`` appears, with zeros when it has no captures.
    """
    per_run = captures.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("status") < 400).alias("ok"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status") >= 500).alias("server_errors"),
        F.count_distinct("url").alias("distinct_urls"),
    )
    runs = crawl_runs.select("run_id").distinct()
    return (runs.join(per_run, "run_id", "left")
            .select("run_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["fetched", "ok", "client_errors", "server_errors"]],
                    (F.coalesce(F.col("fetched"), F.lit(0))
                     - F.coalesce(F.col("distinct_urls"), F.lit(0))).cast("bigint").alias("repeats")))
