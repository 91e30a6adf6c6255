"""Texts of an Arrow batch as one flat byte array, with hashes of any span of it.

The hash of a span depends on its bytes alone, so equal words, lines or windows hash alike
wherever they stand. It is a polynomial over random byte codes modulo 2**64, read off two
prefix sums, and finished with a bit mixer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text is worked through in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


def _power(kind: str, n: int) -> np.ndarray:
    """The first `n` powers; workers keep as many as a slice needs."""
    if kind in _powers and n <= len(_powers[kind]):
        return _powers[kind][:n]
    steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
    steps[0] = 1
    powers = np.cumprod(steps, out=steps)
    if len(powers) == SLICE_BYTES + 1:
        _powers[kind] = powers
    return powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", len(data)), out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    down = _power("down", len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_all(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the span of `length` bytes at every position that has one."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[length:] - sums[:n]) * _power("down", n))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def give_back_memory() -> None:
    """Return freed memory to the system: Spark keeps Python workers, with all they hold, for later stages."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)  # opened here, as a library handle in the module could not be pickled with its functions
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about `size` bytes of text each; a longer text stands alone."""
    give_back_memory()
    lengths = np.diff(text_bytes(batch.column(column))[1])
    begin, held = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if row > begin and held + length > size:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += length
    if begin < len(lengths):
        yield batch.slice(begin)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes marked `inside`, and the index of its text.

    Runs never cross texts.
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every run without white space."""
    return runs(~BLANK[data], offsets)


def shingles(word_hashes: np.ndarray, texts: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and the index of their text, in text order.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.bincount(texts, minlength=n_texts)
    first = np.concatenate(([0], np.cumsum(counts)))
    kept = np.maximum(counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(n_texts), kept)
    at = first[owner] + np.arange(len(owner)) - np.concatenate(([0], np.cumsum(kept)))[owner]
    out, last = np.full(len(at), size, np.uint64), first[owner + 1]
    for step in range(size):
        inside = at + step < last
        following = np.where(inside, word_hashes[np.minimum(at + step, len(word_hashes) - 1)], np.uint64(0)) if len(at) else out
        out = mix(out * np.uint64(_BASE) + following)
    return out, owner
