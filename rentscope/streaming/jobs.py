"""Streaming jobs over a folder of landed tables: each runs its stream until everything
that has landed is processed (``availableNow``) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.plans.jobs import read_listings
from rentscope.schema import TABLE_OUTPUT_COLUMNS
from rentscope.sources.tables import read_table, stream_table
from rentscope.storage import job_dir
from rentscope.streaming import captures as capture_stream
from rentscope.streaming import upserts


def _run_batches_stream(spark: SparkSession, root: str, name: str, overview: bool) -> str:
    out = job_dir(spark, name)
    upserts.bootstrap(read_listings(spark, root), out)
    query = upserts.start_incremental_upsert(
        stream_table(spark, root, "listing_batches"), out,
        f"{out}/checkpoint", overview_root=f"{out}/overview" if overview else None)
    query.awaitTermination()
    return out


def incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert landed listing batches as a stream; returns the final table."""
    out = _run_batches_stream(spark, root, "incremental_upsert", overview=False)
    return upserts.current_table(spark, out).select(*TABLE_OUTPUT_COLUMNS)


def streaming_district_overview(spark: SparkSession, root: str) -> DataFrame:
    """District overview refreshed after every micro-batch; returns the last one."""
    out = _run_batches_stream(spark, root, "streaming_overview", overview=True)
    return upserts.latest_overview(spark, f"{out}/overview")


def streaming_ingest_captures(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed captures as a stream; returns the final table."""
    out = job_dir(spark, "capture_stream")
    query = capture_stream.start_capture_ingest(
        stream_table(spark, root, "captures"), out, f"{out}/checkpoint",
        read_listings(spark, root), read_table(spark, root, "crawl_runs"),
        read_table(spark, root, "categories"))
    query.awaitTermination()
    capture_stream.store_finished_runs(out, read_listings(spark, root), read_table(spark, root, "crawl_runs"),
                                       read_table(spark, root, "categories"))
    return capture_stream.captured_table(spark, out).select(*TABLE_OUTPUT_COLUMNS)
