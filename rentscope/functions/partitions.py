"""Parallelism for inputs that arrive as very few file splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame whose scan yields fewer partitions than the cluster has
    cores, so a costly per-row stage is not left to one task.

    Large inputs are split by the scan already and pass through untouched (no shuffle);
    only inputs smaller than one split per core are moved, which is cheap by definition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
