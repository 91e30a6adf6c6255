"""Corpora as compact files of token ids.

A file holds blocks of whole documents. In each block ids are replaced by their frequency
rank in that block, so common ids take one byte and most others two. Two control bits per id
give its width and stand apart from the id bytes, so both are decoded by table lookup without
a loop over ids. Blocks carry their own rank table and can be read alone.

    file   "TOKRANK1", then blocks
    block  documents, ids, ranks, id bytes (4 x uint64) | document ids (int64) | ids per
           document (uint32) | id of each rank (uint32) | control bytes | id bytes
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.files import new_file, open_file, store
from rentscope.llm.spans import slices
from rentscope.llm.tokens import with_end_id, word_tokenizer

MAGIC = b"TOKRANK1"
BLOCK_IDS = 2_000_000
TEXT_SLICE = 1 << 22

#: Widths of the four ids that a control byte describes, and the bits that each width keeps.
WIDTHS = np.array([[(byte >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)
KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
#: Stands for a missing document id.
NO_ID = np.iinfo(np.int64).min


def compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    control[: len(values)] = extra
    control = control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    kept = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return np.bitwise_or.reduce(control, axis=1), values.view(np.uint8).reshape(-1, 4)[kept]


def expand(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The values that `compress` was given."""
    widths = WIDTHS[control].ravel()[:count]
    ends = np.cumsum(widths, dtype=np.int64)
    if count and ends[-1] != len(data):
        raise ValueError("id bytes do not match their control bytes")
    padded = np.concatenate((data, np.zeros(4, np.uint8)))
    at_any_byte = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    return at_any_byte[ends - widths] & KEEP[widths]


def write_block(out: BinaryIO, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = compress(rank[ids])
    head = np.array([len(doc_ids), len(ids), len(by_rank), len(data)], "<u8")
    for part in (head, doc_ids.astype("<i8"), lengths.astype("<u4"), by_rank, control, data):
        out.write(part.tobytes())


def read_blocks(file: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, ids per document and all ids of each block."""

    def take(count: int, kind: str) -> np.ndarray:
        size = int(count) * np.dtype(kind).itemsize
        if len(data := file.read(size)) != size:
            raise ValueError("token file ends within a block")
        return np.frombuffer(data, kind)

    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    while head := file.read(32):
        docs, count, ranks, size = np.frombuffer(head, "<u8").tolist()
        doc_ids, lengths, by_rank = take(docs, "<i8"), take(docs, "<u4"), take(ranks, "<u4")
        control, data = take(-(-count // 4), "u1"), take(size, "u1")
        yield doc_ids, lengths, by_rank[expand(control, data, count)] if count else by_rank


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode `text` and write files in ascending `doc_id` order; return one row per file.

    The rows (path, first_id, n_docs, n_tokens, start) list the files of finished tasks, where
    start counts the ids in the files before. Missing texts have only the end id; rows that
    share a doc_id stay apart, next to each other; missing ids come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, first, docs, total = word_tokenizer(tokenizer), [], None, 0, 0
        with new_file(folder, ".tok") as (path, out):
            out.write(MAGIC)

            def flush() -> None:
                write_block(out, *(np.concatenate(x) for x in zip(*held, strict=True)))
                held.clear()

            for batch in batches:
                for part in slices(batch, size=TEXT_SLICE):
                    ids, starts = with_end_id(*encoder.encode(part.column("text")), end_id)
                    keys = part.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
                    held.append((keys, np.diff(starts), ids))
                    first, docs, total = keys[0] if first is None else first, docs + len(keys), total + len(ids)
                    if sum(len(x[2]) for x in held) >= BLOCK_IDS:
                        flush()
            if held:
                flush()
        if docs:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([first], pa.int64()), "n_docs": [docs], "n_tokens": [total]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = store(rows.mapInArrow(write, "path string, first_id long, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids before it), n_tokens, ids.

    `ids` are little-endian unsigned 32-bit integers: np.frombuffer(ids, "<u4").
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with open_file(row["path"]) as file:
                    for doc_ids, lengths, ids in read_blocks(file):
                        ends = np.cumsum(lengths, dtype=np.int64)
                        data = pa.py_buffer(ids.astype("<u4"))
                        offsets = pa.py_buffer((np.concatenate(([0], ends)) * 4).astype(np.int32))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids, mask=doc_ids == NO_ID),
                                pa.array(start + ends - lengths),
                                pa.array(lengths.astype(np.int64)),
                                pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data]),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )
                        start += int(ends[-1])

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
