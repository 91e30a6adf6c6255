"""SimHash fingerprints of texts, and search for fingerprints that differ in few bits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentscope.llm.files import store
from rentscope.llm.spans import SLICE_BYTES, hash_spans, mix, prefix_sums, shingles, text_bytes, words

#: Bits of a fingerprint, written as hexadecimal digits of four bits each.
BITS = 128
DIGITS = BITS // 4
SHINGLE = 5

_SUMMED = 60_000
_COUNTERS = np.uint64(0x0001000100010001)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of BITS / 8 bytes per text.

    The terms are runs of five words (a shorter text is one term). Each adds its weight, the
    number of times it occurs, to the bits set in its hash and takes it from the others; bits
    with a positive sum are set. Texts without words have no bit set.
    """
    data, offsets = text_bytes(texts)
    starts, ends, text = words(data, offsets)
    terms, owner = shingles(hash_spans(prefix_sums(data), starts, ends), text, len(texts), SHINGLE)
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    filled, first = np.unique(owner, return_index=True)
    if not len(filled):
        return out
    # Four 16-bit counters share each 64-bit sum, so a sum takes at most _SUMMED terms.
    cuts = np.union1d(first, np.arange(0, len(owner), _SUMMED))
    counts = np.diff(np.append(first, len(owner)))
    for half in range(BITS // 64):
        hashes = mix(terms + np.uint64(half))
        votes = [np.add.reduceat(hashes >> np.uint64(bit) & _COUNTERS, cuts).view(np.uint16).reshape(-1, 4) for bit in range(16)]
        sums = np.add.reduceat(np.concatenate(votes, axis=1), np.searchsorted(cuts, first), axis=0, dtype=np.int64)
        out[filled, 8 * half : 8 * half + 8] = np.packbits(2 * sums > counts[:, None], axis=1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the two texts' term weights as their fingerprints show it, from 0 to 1."""
    apart = np.bitwise_count(a ^ b).sum(axis=1)
    return np.clip(np.cos(np.pi * apart / BITS), 0, 1)


COMPARED = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_chars": pa.int64(),
        "edited_sha256": pa.string(),
        "fingerprint": pa.string(),
        "edited_fingerprint": pa.string(),
        "near_edited": pa.float64(),
        "near_next": pa.float64(),
    }
)
#: Rows at the edges of a partition, which wait for the next one, have their text besides.
WAITING = pa.schema([*COMPARED, pa.field("kind", pa.string()), pa.field("part", pa.int32()), pa.field("text", pa.string())])


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(doc_ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Results for texts in a row; all but the last are followed by the text after them."""
    edited = [_edited(a, b) for a, b in zip(texts, following, strict=True)]
    in_turn, changed = (fingerprints(pa.array(x, pa.large_string())) for x in ([*texts, *following[-1:]], edited))
    own, other = in_turn[: len(texts)], in_turn[1:]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": doc_ids,
            "n_chars": list(map(len, texts)),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [f.tobytes().hex() for f in own],
            "edited_fingerprint": [f.tobytes().hex() for f in changed],
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, other),
        },
        COMPARED,
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, next to an edited version of it and to the next document.

    The next document is the one with the next smaller doc_id, and the first after the last.
    The edited text has its last floor(n / 2) characters replaced by the first as many of the
    next text. Missing texts count as empty, missing ids come last; rows that share a doc_id
    follow each other in an order set by their texts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def edge(kind: str, doc_id: int | None, text: str) -> pa.RecordBatch:
            row = {"kind": kind, "part": part, "text": text, "doc_id": doc_id}
            return pa.RecordBatch.from_pylist([{n: row.get(n) for n in WAITING.names}], WAITING)

        def pairs() -> pa.RecordBatch:
            done = _compare(held_ids[:-1], held_texts[:-1], held_texts[1:])
            return pa.RecordBatch.from_arrays([*done.columns, *(pa.nulls(len(done), f.type) for f in list(WAITING)[len(COMPARED) :])], schema=WAITING)

        held_ids, held_texts, size, first = [], [], 0, True
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if first:
                    yield edge("first", doc_id, text)
                    first = False
                held_ids.append(doc_id)
                held_texts.append(text)
                size += len(text)
                if size > SLICE_BYTES and len(held_ids) > 1:
                    yield pairs()
                    held_ids, held_texts, size = held_ids[-1:], held_texts[-1:], len(text)
        if len(held_ids) > 1:
            yield pairs()
        if held_ids:
            yield edge("last", held_ids[-1], held_texts[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranged = rows.repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), F.xxhash64("text"))
    found = store(ranged.mapInArrow(compare, from_arrow_schema(WAITING)), "fingerprints")

    # The last document of each partition continues with the first of the next one.
    firsts = found.where("kind = 'first'")
    turn = Window.orderBy("part")
    following = firsts.select("part", F.coalesce(F.lead("part").over(turn), F.min("part").over(Window.partitionBy())).alias("next_part"))
    lasts = found.where("kind = 'last'").select("doc_id", "text", "part").join(following, "part")
    pairs = lasts.join(firsts.select(F.col("part").alias("next_part"), F.col("text").alias("following")), "next_part")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _compare([row["doc_id"]], [row["text"]], [row["following"]])

    return found.where("kind is null").select(COMPARED.names).unionByName(pairs.select("doc_id", "text", "following").mapInArrow(finish, from_arrow_schema(COMPARED)))


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int = 8, joined: int | None = None) -> DataFrame:
    """All pairs of different fingerprints at most `radius` bits apart, as (left, right, apart).

    The digits are cut into `blocks` blocks. Two fingerprints within the radius agree on at least
    `blocks - radius` whole blocks, so there is one table for each choice of that many blocks,
    keyed by their digits, and each pair meets in at least one. Equal fingerprints are taken
    together first; missing ones are left out.
    """
    alike = blocks - radius if joined is None else joined
    if not 0 < alike <= blocks - radius or DIGITS % blocks:
        raise ValueError("blocks must divide the digits and outnumber the radius")
    width = DIGITS // blocks

    def block(i: int) -> Column:
        return F.substring("fingerprint", i * width + 1, width)

    tables = [F.concat(F.lit(f"{n}:"), *(block(i) for i in chosen)) for n, chosen in enumerate(combinations(range(blocks), alike))]
    keyed = prints.where("fingerprint is not null").select("fingerprint").distinct().withColumn("key", F.explode(F.array(*tables)))
    left, right = (keyed.withColumnRenamed("fingerprint", side) for side in ("left", "right"))

    def part(side: str, at: int) -> Column:
        return F.conv(F.substring(side, at, 8), 16, 10).cast("long")

    apart = reduce(Column.__add__, (F.bit_count(part("left", at).bitwiseXOR(part("right", at))) for at in range(1, DIGITS, 8)))
    pairs = left.join(right, "key").where(F.col("left") < F.col("right")).select("left", "right", apart.alias("apart"))
    return pairs.where(F.col("apart") <= radius).distinct()
