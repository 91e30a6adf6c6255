"""Exact search for the vectors with the greatest inner products, by histograms of scores.

Every query is scored against every vector. A first histogram of all scores shows in which
bin the last wanted score of a query lies; that bin is divided again until few vectors besides the wanted
ones reach its lower bound. Only those are passed on and ranked.

Queries are read from shared storage in blocks, and each task holds one block of vectors at a
time, so neither side has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.files import store, stored_batches
from rentscope.storage import job_dir

BIN_BITS = 10
BINS = 1 << BIN_BITS
#: Vectors that a task holds, and the part of them that is scored at once with a block of queries.
HELD, TILE, QUERIES = 200_000, 16_384, 128
#: A query is not refined further when at most this many times the wanted scores are left.
SPARE = 4


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times `scale`, rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, dims: int, kind: type) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), dims), kind)
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _held(batches: Iterator[pa.RecordBatch], dims: int, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of up to HELD rows at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), dims, kind)))
        if sum(len(ids) for ids, _ in held) >= HELD:
            yield np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held])
            held = []
    if held:
        yield np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held])


class _Block:
    """Queries with the lower bound of their scores and the width of a bin, in bits."""

    def __init__(self, batch: pa.RecordBatch, dims: int, kind: type):
        self.query, self.vec_id, self.low, self.bits = (batch.column(c).to_numpy() for c in ("query", "vec_id", "low", "bits"))
        self.vectors = _matrix(batch.column("vector"), dims, kind)

    def tiles(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, scores, and which of them are of other vectors than the query's own."""
        for at in range(0, len(ids), TILE):
            part = ids[at : at + TILE]
            yield part, (self.vectors @ vectors[at : at + TILE].T).astype(np.int64), part != self.vec_id[:, None]


def _count(wanted: int) -> Callable[[_Block, np.ndarray, np.ndarray], dict[str, np.ndarray]]:
    """Scores in each bin from the top one, which also has all above it, to the one that completes the wanted number."""

    def count(block: _Block, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        counts = np.zeros(len(block.query) * BINS, np.int64)
        first = np.arange(len(block.query))[:, None] * BINS
        for _, scores, other in block.tiles(ids, vectors):
            number = np.minimum((scores - block.low[:, None]) >> block.bits[:, None], BINS - 1)
            counts += np.bincount((first + number)[other & (number >= 0)], minlength=len(counts))
        counts = counts.reshape(-1, BINS)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        row, number = np.nonzero((counts > 0) & (above < wanted))
        return {"query": block.query[row], "bin": number, "scores": counts[row, number]}

    return count


def _best(wanted: int) -> Callable[[_Block, np.ndarray, np.ndarray], dict[str, np.ndarray]]:
    """The scores from the lower bound on; of more than `wanted` in a block of vectors the first ones."""

    def best(block: _Block, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        row, vec_id, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part, scores, other in block.tiles(ids, vectors):
            hit, at = np.nonzero(other & (scores >= block.low[:, None]))
            row, vec_id, score = np.concatenate((row, hit)), np.concatenate((vec_id, part[at])), np.concatenate((score, scores[hit, at]))
            order = np.lexsort((vec_id, -score, row))
            row, vec_id, score = row[order], vec_id[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < wanted
            row, vec_id, score = row[kept], vec_id[kept], score[kept]
        return {"query": block.query[row], "vec_id": vec_id, "score": score}

    return best


def _score(vectors: DataFrame, queries: str, dims: int, kind: type, work: Callable, schema: str) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held in _held(batches, dims, kind):
            for batch in stored_batches(queries, QUERIES):
                yield pa.RecordBatch.from_pydict(work(_Block(batch, dims, kind), ids, held))

    return vectors.mapInArrow(score, schema)


def _refined(found: DataFrame, wanted: int) -> DataFrame:
    """Move each open query's lower bound to its `last` bin; if many scores reach it, divide the bin next."""
    bins = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits").cast("int")) * F.col("last.bin")
    few = F.col("last").isNull() | (F.col("bits") == 0) | (F.col("last.reached") <= SPARE * wanted)
    changed = {
        "low": F.col("low") + F.coalesce(bins, F.lit(0)),
        "bits": F.greatest(F.col("bits") - BIN_BITS, F.lit(0)),
        "open": ~few,
    }
    return found.withColumns({name: F.when(F.col("open"), value).otherwise(F.col(name)) for name, value in changed.items()})


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int, scale: int = 1024) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `count` best vectors for every query.

    `vectors` has vec_id and embedding; other columns play no part. The score is the exact inner
    product of the components times `scale`, rounded down. Ties go to the smaller vec_id. A query never
    finds rows with its own vec_id; rows that share a vec_id are each a query and a candidate. Rows
    without vec_id or vector, with null or non-finite components, or too long for scores of 64 bits
    (over 2**31 after scaling) take no part. Shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), scale).alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = store(usable.where("vec_id is not null and vector is not null").withColumn("length", length).where(F.col("length") < 2.0**62), "vectors")
    dims, longest = usable.agg(F.max(F.size("vector")), F.max("length")).first()
    # No partial sum of a score passes the longest squared length, so these types hold all of them exactly.
    most = int(longest or 0) + 1
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    usable = usable.drop("length")

    start = {"low": F.lit(-most).cast("long"), "bits": F.lit(max(0, (2 * most).bit_length() - BIN_BITS)).cast("long"), "open": F.lit(True)}
    state = usable.where(is_query).withColumn("query", F.monotonically_increasing_id()).withColumns(start)
    while True:
        path = job_dir(spark, "queries")
        state.write.partitionBy("open").parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        if not state.where("open").take(1):
            break
        bins = _score(usable, f"{path}/open=true", dims, kind, _count(count), "query long, bin long, scores long").groupBy("query", "bin").agg(F.sum("scores").alias("scores"))
        reached = F.sum("scores").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        # The least bin with fewer than the wanted scores above it holds the last wanted one.
        last = bins.withColumn("reached", reached).where(F.col("reached") - F.col("scores") < count)
        last = last.groupBy("query").agg(F.min(F.struct("bin", "reached")).alias("last"))
        state = _refined(state.join(last, "query", "left"), count).select(state.columns)
    hits = _score(usable, path, dims, kind, _best(count), "query long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    ranked = hits.withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.join(state.select("query", F.col("vec_id").alias("query_id")), "query").select("query_id", "rank", "vec_id", "score")
