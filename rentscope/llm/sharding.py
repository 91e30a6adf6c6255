"""Uniform shuffling of a table into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of `drawn` items, taken without replacement, are among the `good` ones.

    Inverts the distribution over 40 standard deviations, so populations may be of any size.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    mean = drawn * good / max(1, good + bad)
    reach = 40 * (mean * (1 - good / max(1, good + bad))) ** 0.5 + 40
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def communication_matrix(held: list[int], sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each part of a uniformly permuted table sends to each shard.

    Row sums equal `held`, column sums equal `sizes`.
    """
    rng, room, matrix = np.random.default_rng(seed), list(sizes), []
    for rows in held:
        sent, beyond = [], sum(room)
        for size in room:
            beyond -= size
            sent.append(draw_hypergeometric(rng, size, beyond, rows - sum(sent)))
        room = [size - n for size, n in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, part_rows: int = 20_000) -> DataFrame:
    """Deal all rows into `shards` shards in uniformly random order; add shard and slot.

    Shard sizes differ by one row at most; slots count from 0 in each shard without gaps. The
    table is split into parts of about `part_rows` rows by hash. For every part the number of
    rows each shard gets is drawn first; a random order within the part then says which rows
    those are, and after the exchange each shard is put in random order again, in pieces of
    about `part_rows` rows. Chance comes from hashes of the rows, so lost tasks repeat it;
    rows equal in all columns are interchangeable and stay together. Columns named shard or
    slot are replaced. An empty table gives an empty result.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = df.select(F.struct(*kept).alias("row"))
    total = df.count()
    parts, pieces = max(1, -(-total // part_rows)), max(1, -(-total // (part_rows * shards)))

    def chance(use: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(use), *(f"row.{c}" for c in kept))

    part = F.pmod(chance(0), F.lit(parts))
    held = dict(rows.groupBy(part.alias("part")).count().collect())
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([held.get(i, 0) for i in range(parts)], sizes, seed)
    ends = df.sparkSession.createDataFrame(
        [(i, np.cumsum(sent).tolist()) for i, sent in enumerate(matrix)], "part long, ends array<long>"
    )

    in_part = F.row_number().over(Window.partitionBy("part").orderBy("turn"))
    sent = rows.withColumns({"part": part, "turn": chance(1)}).withColumn("place", in_part).join(ends, "part")
    sent = sent.select("row", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("to"), chance(2).alias("turn"))
    sent = sent.withColumn("piece", F.pmod("turn", F.lit(pieces)))

    before = Window.partitionBy("to").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = sent.groupBy("to", "piece").count().withColumn("begin", F.coalesce(F.sum("count").over(before), F.lit(0)))
    in_piece = F.row_number().over(Window.partitionBy("to", "piece").orderBy("turn"))
    placed = sent.withColumn("place", in_piece).join(begins.drop("count"), ["to", "piece"])
    return placed.select("row.*", F.col("to").alias("shard"), (F.col("begin") + F.col("place") - 1).alias("slot"))
