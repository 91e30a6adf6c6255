"""Removal of text that an earlier part of the corpus already holds.

Any 100 bytes that also start earlier are removed, wherever they stand. Each 100-byte window
is known by the least hash among its 20-byte pieces, so equal windows have equal keys, and
runs of neighbouring windows with one key travel as one stretch of text. Only stretches whose
key occurs again are sent to the task of that key. There all their windows are put in suffix
order, which brings equal ones together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from rentscope.llm.spans import hash_all, hash_spans, prefix_sums, slices, text_bytes

LENGTH = 100
PIECE = 20
#: Bytes of text that one group of documents has, about; a group is held in memory.
PART_BYTES = 1 << 23
#: Groups of stretches for each group of documents. A window takes about 100 bytes while it is sorted.
BUCKETS = 8
#: Windows whose key stands in more places than this are dealt one by one, by their own hash.
#: That many places have about a million windows, which one task sorts in some 100 MB.
CROWDED = 20_000
#: Suffixes are told apart by whole words of eight bytes up to this depth, then by tries.
SHALLOW = 16
#: Row order among equal doc_ids is kept above the bits of a position in a text.
_START_BITS = 40
#: The low bits of a piece's hash give way to its position, modulo 4096.
_SPOT = np.uint64(0xFFF)


def _common_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, of which `known` bytes are sure."""
    length, left = known.copy(), np.arange(len(a))
    while len(left):
        differ = (words[a[left] + length[left]] ^ words[b[left] + length[left]]).astype(np.uint64)
        equal = differ == 0
        for shift in (1, 2, 4, 8, 16, 32):
            differ |= differ >> np.uint64(shift)
        length[left] += (64 - np.bitwise_count(differ).astype(np.int64)) // 8
        left = left[equal & (length[left] < most)]
    return np.minimum(length, most)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at `starts` by their first `depth` bytes, and which equal the one before.

    All groups of suffixes with a common prefix advance together. To the shallow depth they
    are split by the next eight bytes at a time. The groups left have long common prefixes and
    grow blind tries: each suffix is compared with its group's first one and branches off where
    they differ; those that take the same branch form the next group.
    """
    padded = np.concatenate((data, np.zeros(depth + 16, np.uint8)))
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))

    def regroup(key: np.ndarray) -> np.ndarray:
        """Split groups where the sorted key changes; return whether members still have company."""
        old = group[active]
        new = np.concatenate(([True], (old[1:] != old[:-1]) | (key[1:] != key[:-1]), [True]))
        group[active] = active[np.maximum.accumulate(np.where(new[:-1], np.arange(len(active)), 0))]
        return ~(new[:-1] & new[1:])

    for at in range(0, SHALLOW, 8):
        if not len(active):
            break
        key = words[starts[order[active]] + at].astype(np.uint64)
        by = np.lexsort((key, group[active]))
        order[active] = order[active][by]
        active = active[regroup(key[by])]
    known = np.full(len(active), SHALLOW)
    while len(active):
        _, first, which = np.unique(group[active], return_index=True, return_inverse=True)
        own = starts[order[active]]
        leader = own[first][which]
        common = _common_bytes(words, own, leader, known, depth)
        ended = common == depth
        byte, other = padded[own + common].astype(np.int64), padded[leader + common]
        below = ~ended & (byte < other)
        branch = np.where(ended, 1 << 16, np.where(below, common << 8 | byte, (2 << 16) + ((depth - common) << 8) + byte))
        by = np.argsort(which << 20 | branch, kind="stable")
        order[active] = order[active][by]
        more = regroup(branch[by]) & ~ended[by]
        active, known = active[more], common[by][more] + 1
    return order, np.concatenate(([False], group[1:] == group[:-1]))[: len(starts)]


def _least(values: np.ndarray) -> np.ndarray:
    """The smallest value among the pieces of each window."""
    width, wanted = 1, LENGTH - PIECE + 1
    while width < wanted:
        step = min(width, wanted - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _windows(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: first window, number of windows, key, places.

    Places is 1 if one piece gives all the windows their key, and 2 if equal pieces do, as in
    text that repeats itself at once.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pieces = hash_all(sums, PIECE)
    spot = np.arange(len(pieces), dtype=np.uint64) & _SPOT
    leftmost = _least(pieces & ~_SPOT | spot)
    twice = leftmost & _SPOT != ~_least(pieces & ~_SPOT | ~spot & _SPOT) & _SPOT
    key = leftmost & ~_SPOT
    whole = np.ones(len(key), bool)
    for end in offsets[1:]:
        whole[max(0, end - LENGTH + 1) : end] = False
    edges = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (whole[1:] != whole[:-1]), [True])))
    first, count = edges[:-1], np.diff(edges)
    moved = np.concatenate(([False], leftmost[1:] != leftmost[:-1]))
    moved[first] = False
    several = np.logical_or.reduceat(twice | moved, first)
    inside = whole[first]
    return first[inside], count[inside], key[first[inside]], 1 + several[inside]


def _in_order(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The documents of a group by doc_id, with their ids and their rank among rows that share one.

    The order depends on the rows alone, so positions mean the same in every pass.
    """
    by = pc.sort_indices(table.select(["doc_id", "text"]), [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
    batch = table.take(by).combine_chunks().to_batches(max_chunksize=None)
    ids, rank = None, 0
    for whole in batch:
        for part in slices(whole):
            keys = part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            ranks = np.zeros(len(keys), np.int64)
            for row, key in enumerate(keys.tolist()):
                rank = rank + 1 if key == ids else 0
                ids, ranks[row] = key, rank
            yield part, keys, ranks


ANCHORS = "part long, key long, places long"
STRETCHES = pa.schema({"key": pa.int64(), "part": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "windows": pa.int64(), "body": pa.binary()})
REMOVED = "part long, doc_id long, start long, bytes long"
#: Columns that the result has besides those of the documents.
FOUND = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}


def _anchors(table: pa.Table) -> pa.Table:
    """Keys of a group's windows, and in how many stretches each occurs."""
    found = [_windows(*(text := text_bytes(part.column("text"))), prefix_sums(text[0]))[2:] for part, _, _ in _in_order(table)]
    every, places = (np.concatenate(x) for x in zip(*found, strict=True))
    keys, which = np.unique(every, return_inverse=True)
    places = np.bincount(which, places, len(keys)).astype(np.int64)
    part = np.full(len(keys), table.column("part")[0].as_py())
    return pa.table({"part": part, "key": keys.view(np.int64), "places": places})


def _stretches(table: pa.Table, repeated: pa.Table) -> pa.Table:
    """The stretches of text whose key occurs elsewhere.

    Of equal ones in the group only the first keeps its text; the others are known to repeat it.
    """
    if not len(table) or not len(repeated):
        return STRETCHES.empty_table()
    by = np.argsort(keys := repeated.column("key").to_numpy().view(np.uint64))
    keys, places = keys[by], repeated.column("places").to_numpy()[by]
    out: dict[str, list] = {name: [] for name in ("key", "doc_id", "start", "windows")}
    bodies: list[pa.Array] = []
    seen = np.zeros(0, np.uint64)
    for part, doc_ids, ranks in _in_order(table):
        data, offsets = text_bytes(part.column("text"))
        sums = prefix_sums(data)
        first, count, key, _ = _windows(data, offsets, sums)
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found = keys[at] == key
        first, count, key, crowded = first[found], count[found], key[found], places[at[found]] > CROWDED
        times = np.where(crowded, count, 1)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        first, crowded = np.repeat(first, times) + step, np.repeat(crowded, times)
        count, key = np.where(crowded, 1, np.repeat(count, times)), np.repeat(key, times)
        same = hash_spans(sums, first, first + count + LENGTH - 1)
        row = np.searchsorted(offsets, first, side="right") - 1
        distinct, earliest = np.unique(same, return_index=True)
        new = np.zeros(len(same), bool)
        new[earliest] = ~np.isin(distinct, seen)
        seen = np.union1d(seen, distinct)
        raw = data.tobytes()
        spans = zip(first.tolist(), (first + count + LENGTH - 1).tolist(), new.tolist(), strict=True)
        bodies.append(pa.array([raw[i:j] if fresh else None for i, j, fresh in spans], pa.binary()))
        for name, values in (("key", np.where(crowded, same, key)), ("doc_id", doc_ids[row]), ("start", ranks[row] << _START_BITS | first - offsets[row]), ("windows", count)):
            out[name].append(values)
    values = {name: np.concatenate(parts) for name, parts in out.items()}
    return pa.table(
        {
            "key": values["key"].view(np.int64),
            "part": np.full(len(values["key"]), table.column("part")[0].as_py()),
            **{name: values[name] for name in ("doc_id", "start", "windows")},
            "body": pa.chunked_array(bodies, pa.binary()),
        }
    )


def _repeats(table: pa.Table) -> pa.Table:
    """Bytes of each stretch that windows with an earlier equal cover."""
    part, doc_id, start, windows = (table.column(c).to_numpy() for c in ("part", "doc_id", "start", "windows"))
    body = table.column("body").combine_chunks()
    kept = np.flatnonzero(body.is_valid().to_numpy(zero_copy_only=False))
    again = np.setdiff1d(np.arange(len(part)), kept)
    kept = kept[np.lexsort((start[kept], doc_id[kept]))]
    body = body.take(pa.array(kept))
    data, offsets = text_bytes(body)
    _, earliest = np.unique(body.dictionary_encode().indices.to_numpy(), return_index=True)
    single = np.zeros(len(kept), bool)
    single[earliest] = True
    again = np.concatenate((again, kept[~single]))

    # Stretches are in corpus order, so a window's number tells which of two is earlier.
    begins, kept = offsets[:-1][single], kept[single]
    owner = np.repeat(np.arange(len(kept)), windows[kept])
    step = np.arange(len(owner)) - np.repeat(np.cumsum(windows[kept]) - windows[kept], windows[kept])
    order, same = sort_suffixes(data, begins[owner] + step)
    group = np.cumsum(~same)
    place = np.lexsort((start[kept][owner[order]] + step[order], doc_id[kept][owner[order]], group))
    repeated = np.zeros(len(order), bool)
    repeated[order[place]] = same
    edge = np.concatenate(([True], (owner[1:] != owner[:-1]) | (repeated[1:] != repeated[:-1]), [True])) if len(owner) else np.zeros(1, bool)
    runs = np.flatnonzero(edge)
    first, count = runs[:-1], np.diff(runs)
    first, count = first[repeated[first]], count[repeated[first]]
    source = np.concatenate((again, kept[owner[first]]))
    begin = np.concatenate((start[again], start[kept[owner[first]]] + step[first]))
    return pa.table({"part": part[source], "doc_id": doc_id[source], "start": begin, "bytes": np.concatenate((windows[again], count)) + LENGTH - 1})


def _split_characters(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """The removed bytes, with the rest of each UTF-8 character that lost some of its bytes."""
    if not gone.any():
        return gone
    opens = data & 0xC0 != 0x80
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    first = np.flatnonzero(opens)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))


def _cut(table: pa.Table, removed: pa.Table, layout: pa.Schema, whole_characters: bool) -> pa.Table:
    """The group's documents without the removed bytes."""
    doc_id, start, size = (removed.column(c).to_numpy() for c in ("doc_id", "start", "bytes"))
    rank, start = start >> _START_BITS, start & ((1 << _START_BITS) - 1)
    by = np.lexsort((rank, doc_id))
    doc_id, rank, start, size = doc_id[by], rank[by], start[by], size[by]
    out = []
    for part, keys, ranks in _in_order(table) if len(table) else ():
        data, offsets = text_bytes(part.column("text"))
        begin, end = np.searchsorted(doc_id, keys[0]), np.searchsorted(doc_id, keys[-1], side="right")
        row_of = {key: row for row, key in enumerate(zip(keys.tolist(), ranks.tolist(), strict=True))}
        row = np.array([row_of.get(key, -1) for key in zip(doc_id[begin:end].tolist(), rank[begin:end].tolist(), strict=True)], np.int64)
        here = row >= 0
        at = offsets[row[here]] + start[begin:end][here]
        depth = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + size[begin:end][here], minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
        removed_bytes, spans = (np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets]) for flags in (gone, opens))
        if whole_characters:
            gone = _split_characters(data, offsets, gone)
        left = np.concatenate(([0], np.cumsum(~gone)))[offsets].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
        rest = [part.column(c) for c in layout.names[:-4]]
        out.append(pa.RecordBatch.from_arrays([*rest, kept, pa.array(np.diff(offsets)), pa.array(removed_bytes), pa.array(spans)], layout.names))
    return pa.Table.from_batches(out, layout)


def _bucket(buckets: int) -> Column:
    """Where a stretch is compared: with all others of its key, unless it is known to repeat one."""
    with_its_key = F.xxhash64("key")
    return F.pmod(F.when(F.col("body").isNull(), F.xxhash64("part", "doc_id", "start")).otherwise(with_its_key), F.lit(buckets))


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove each byte that a LENGTH-byte string covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one; rows
    that share a doc_id follow each other in the order of their texts, missing ids come first.
    Strings never cross documents and are judged on the input. Returns the other columns of
    `docs` with kept (the remaining UTF-8 bytes, which may start or end within a character),
    n_bytes, n_removed and n_spans (unbroken removed runs). Missing texts count as empty.
    With `whole_characters`, kept also lacks what a cut left of a character; the counts stay.
    """
    names = [c for c in docs.columns if c != "text" and c not in FOUND]
    columns = {f"column_{i}": F.col(f"`{name}`") for i, name in enumerate(names)}
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = size // PART_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *(c.alias(n) for n, c in columns.items()))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    layout = pa.schema([*to_arrow_schema(rows.select(*columns).schema), *(pa.field(n, kind) for n, kind in FOUND.items())])

    # The three steps on whole texts use the same exchange of documents.
    anchors = rows.groupBy("part").applyInArrow(_anchors, ANCHORS)
    everywhere = F.sum("places").over(Window.partitionBy("key"))
    repeated = anchors.withColumn("places", everywhere).where("places > 1")
    stretches = rows.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(_stretches, from_arrow_schema(STRETCHES))
    dealt = stretches.withColumn("bucket", _bucket(parts * BUCKETS))
    removed = dealt.groupBy("bucket").applyInArrow(_repeats, REMOVED)
    cut = rows.groupBy("part").cogroup(removed.groupBy("part")).applyInArrow(lambda texts, gone: _cut(texts, gone, layout, whole_characters), from_arrow_schema(layout))
    return cut.select(*(F.col(n).alias(name) for n, name in zip(columns, names, strict=True)), *FOUND)
