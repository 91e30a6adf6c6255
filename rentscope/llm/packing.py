"""Packing of token runs into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.spans import slices
from rentscope.llm.tokens import with_end_id, word_tokenizer

TEXT_SLICE = 1 << 22


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode `text` and cut documents of more than `capacity` ids into pieces of that length.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and the
    crc32 of its ids as little-endian unsigned 32-bit integers. Missing texts count as empty
    and still hold the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, size=TEXT_SLICE):
                ids, starts = with_end_id(*encoder.encode(part.column("text")), end_id)
                lengths = np.diff(starts)
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                data = memoryview(ids.astype("<u4").tobytes())
                spans = zip((4 * (starts[row] + start)).tolist(), (4 * (starts[row] + start + length)).tolist(), strict=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id").take(pa.array(row)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": start,
                        "length": length,
                        "ids_crc32": pa.array([zlib.crc32(data[i:j]) for i, j in spans], pa.int64()),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """A fixed number of part-filled bins, found by free space in the bits of one integer."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.held, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        bin_id = self.bins[free].pop()
        if not self.bins[free]:
            self.free &= ~(1 << free)
        self.held -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for a run: the fullest open bin with room, else a new one."""
        if fitting := self.free >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            bin_id = self._take(free)
        else:
            free, bin_id = self.capacity, self.made
            self.made += 1
        if left := free - length:
            if self.held == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(bin_id)
            self.free |= 1 << left
            self.held += 1
        return bin_id, self.capacity - free


def pack(pieces: DataFrame, capacity: int, open_bins: int = 1024) -> DataFrame:
    """Place runs of 1 to `capacity` tokens (column `length`) into sequences of that length.

    Adds sequence_id and offset. Each partition packs its own rows in one pass, in an order
    set by the rows themselves, so a repeated task places them alike. A run goes to the
    fullest open sequence with room for it; once `open_bins` are open, the fullest closes.
    A missing or impossible length is an error.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(columns).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            if any(n is None or not 0 < n <= capacity for n in lengths):
                raise ValueError(f"lengths must be from 1 to {capacity}")
            placed = [bins.place(n) for n in lengths]
            added = [pa.array([base + b for b, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*columns, "sequence_id", "offset"])

    order = F.xxhash64(*columns)
    dealt = pieces.select(columns).repartition(order).sortWithinPartitions(order, *columns)
    return dealt.mapInArrow(fill, schema)
