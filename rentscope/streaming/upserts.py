"""Keeping the listings table current as listing batches or captured pages land.

The table itself is the state, stored in buckets of ids: every micro-batch reads and
rewrites only the buckets that its ids belong to and publishes the next version, named
after the micro-batch id. A replayed micro-batch finds its version already complete and does nothing, and the
merge is idempotent and order-free (see :func:`rentscope.operators.listings.merge_runs`),
so a run that lands late never overwrites a later run. Progress is kept in the
stream's checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentscope.operators.listings import STATE_SCHEMA, as_state, merge_runs
from rentscope.operators.reports import district_overview
from rentscope.schema import DATA_COLUMNS, TABLE_COLUMNS
from rentscope.sources import buckets
from rentscope.sources import listings as listings_src
from rentscope.storage import list_children, path_exists


def state_root(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/state"


def bootstrap(current: DataFrame, table_root: str) -> None:
    """Write version 0 (the stored table with merge bookkeeping) unless one exists."""
    buckets.create(as_state(current), state_root(table_root))


def apply_micro_batch(batch: DataFrame, epoch_id: int, table_root: str,
                      overview_root: str | None = None) -> None:
    """Merge one micro-batch of landed listing rows into the table.

    Publishes version ``epoch_id + 1`` of the state, the insert and update counts of
    every run landed so far and, when asked, a refreshed district overview.

    Counts stay exact when runs land out of order: a run's inserts are the ids whose
    first run it is (kept in the state), and its rows are summed over the micro-batches
    that carried it, so a late earlier run moves inserts away from later runs.
    """
    spark = batch.sparkSession
    root = state_root(table_root)
    version = epoch_id + 1
    if buckets.latest_version(spark, root) >= version:
        return
    rows = batch.select(*DATA_COLUMNS, "run_id", "page_no", "card_pos", "as_of")
    run_rows = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.max("as_of").alias("as_of"))
    listings_src.write_snapshot(run_rows, _counts_root(table_root, "rows"), version)
    touched = buckets.touched(spark, root, rows)
    buckets.replace(merge_runs(buckets.read(spark, root, STATE_SCHEMA, touched), rows), root, touched, version)
    state = buckets.read(spark, root, STATE_SCHEMA)
    landed = listings_src.read_all_versions(spark, _counts_root(table_root, "rows"), run_rows.schema) \
        .groupBy("run_id").agg(F.sum("rows").alias("rows"), F.max("as_of").alias("as_of"))
    firsts = (state.where(~F.col("_in_rows") & F.col("_first_run").isNotNull())
              .groupBy(F.col("_first_run").alias("run_id")).agg(F.count(F.lit(1)).alias("inserted")))
    counts = landed.join(firsts, "run_id", "left").select(
        "run_id", "as_of", F.col("rows").cast("bigint").alias("rows"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        (F.col("rows") - F.coalesce("inserted", F.lit(0))).cast("bigint").alias("updated"))
    listings_src.write_snapshot(counts, _counts_root(table_root, "runs"), version)
    if overview_root:
        overview = district_overview(state)
        overview.write.parquet(f"{overview_root.rstrip('/')}/epoch={version:012d}.{uuid.uuid4().hex}")


def _counts_root(table_root: str, name: str) -> str:
    return f"{table_root.rstrip('/')}/counts/{name}"


def run_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Inserted and updated rows per landed run, as of the newest micro-batch."""
    root = _counts_root(table_root, "runs")
    return listings_src.read_snapshot(spark, root) if listings_src.latest_version(spark, root) is not None \
        else spark.createDataFrame([], "run_id bigint, as_of timestamp_ntz, rows bigint, inserted bigint, "
                                        "updated bigint")


def current_state(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete table with its merge bookkeeping; empty before any write."""
    return buckets.read(spark, state_root(table_root), STATE_SCHEMA)


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete table: 59 data columns plus created_at and updated_at."""
    return current_state(spark, table_root).select(*TABLE_COLUMNS)


def start_incremental_upsert(batches: DataFrame, table_root: str, checkpoint: str,
                             overview_root: str | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that upserts landed listing batches into the table.

    ``batches`` is a streaming DataFrame of listing batch rows; the table must have
    been bootstrapped. With ``available_now`` the query processes what has landed
    and stops; otherwise it keeps running.
    """
    writer = (batches.writeStream
              .foreachBatch(lambda df, epoch: apply_micro_batch(df, epoch, table_root, overview_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_overview(spark: SparkSession, overview_root: str) -> DataFrame:
    """The most recent district overview written by the stream."""
    epochs = sorted(n for n in list_children(spark, overview_root)
                    if n.startswith("epoch=") and path_exists(spark, f"{overview_root}/{n}/_SUCCESS"))
    return spark.read.parquet(f"{overview_root.rstrip('/')}/{epochs[-1]}")

