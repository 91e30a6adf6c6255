"""The listings table as a sink: upsert a batch and publish the table's next version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.schema import TABLE_SCHEMA
from rentscope.sources import buckets
from rentscope.streaming import upserts


def write_listings(batch: DataFrame, table_root: str, current: DataFrame | None = None) -> int:
    """Upsert landed listing rows into the table below ``table_root`` and publish the
    result as the next version, whose number is returned.

    ``batch`` holds the 59 data columns plus run_id, page_no, card_pos and as_of (the
    run's time). The first write starts from ``current`` (typed rows of the stored
    table), or from an empty table. Only buckets with ids of the batch are written anew.
    Readers of the previous version are never disturbed, and the new one becomes visible
    only once complete.
    """
    spark = batch.sparkSession
    root = upserts.state_root(table_root)
    latest = buckets.latest_version(spark, root)
    if latest is None:
        start = current if current is not None else spark.createDataFrame([], TABLE_SCHEMA)
        upserts.bootstrap(start, table_root)
        latest = 0
    upserts.apply_micro_batch(batch, latest, table_root)
    return latest + 1


def read_listings_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete table (59 data columns and times); empty before any write."""
    return upserts.current_table(spark, table_root)


def stored_per_run(spark: SparkSession, table_root: str) -> DataFrame:
    """(run_id, stored): how many rows of the newest table each run wrote last."""
    state = upserts.current_state(spark, table_root)
    return state.where("_src is not null").groupBy(F.col("_src.run_id").alias("run_id")).agg(F.count("*").alias("stored"))
