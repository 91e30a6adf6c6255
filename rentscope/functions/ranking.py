"""Positions 1..n over a whole DataFrame without funnelling it into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. Instead the rows are range-partitioned on the sort key and sorted inside
each partition; ``monotonically_increasing_id`` then encodes each row's partition and
its index inside the partition, and every row is shifted by the number of rows in
all earlier partitions (a table with one row per partition, so its size is bounded by
the partition count). One shuffle, like a plain global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.storage import shared_dir

_LOW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ties must be broken by
    the caller so that the order is total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    # Range bounds are sampled anew whenever the plan runs, so rows are placed once, kept, and
    # both numbered and counted from there.
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    split = tagged.select("*", F.shiftright("_mid", _LOW_BITS).alias("_part"),
                          (F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1)).alias("_local"))
    sizes = split.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    return (split.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_off"))
