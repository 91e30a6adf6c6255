"""Similarity join of texts by their word runs, by way of chosen paths.

Every text is a set of five-word runs and has a MinHash signature of it. In each of several
runs a text follows paths: at every node one or more positions of the signature are drawn, and
the text goes down one branch per drawn position, named by its value there. Texts as similar as
the threshold share one branch on average, unlike texts hardly any. Small nodes are searched
by comparing all their texts, large ones are split again. The likely links form loose groups,
inside which the exact sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.files import store
from rentscope.llm.spans import hash_spans, mix, prefix_sums, shingles, slices, text_bytes, words
from rentscope.operators.components import connected_components

SHINGLE = 5
SIMILAR = 0.8
SIGNATURE = 64
#: Chance that a pair right at the threshold is missed, even if all nodes it shares are large.
MISSED = 1e-5
#: Texts that one task compares with each other; a larger node that won't split is cut into blocks.
COMPARED = 500
LEVELS = 3

_FACTORS = np.random.default_rng(11).integers(1, 1 << 31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of each text, and the index of their text."""
    data, offsets = text_bytes(texts)
    starts, ends, text = words(data, offsets)
    return shingles(hash_spans(prefix_sums(data), starts, ends), text, len(texts), SHINGLE)


def signatures(texts: pa.Array) -> list[bytes | None]:
    """MinHash signature of each text as 32-bit integers; None for texts without words."""
    terms, owner = term_sets(texts)
    filled, first = np.unique(owner, return_index=True)
    out: list[bytes | None] = [None] * len(texts)
    if len(filled):
        low = (terms >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat((low ^ (low >> np.uint32(15))) * factor, first) for factor in _FACTORS], axis=1)
        for row, signature in zip(filled.tolist(), least, strict=True):
            out[row] = signature.tobytes()
    return out


def search_effort(similar: float, missed: float) -> tuple[int, int]:
    """Number of runs, and of positions that must agree, with which few enough pairs are missed.

    A pair right at the threshold is missed if its signatures agree in too few positions, or if
    in no run it stays together through all levels. Each may happen in half of the `missed` pairs.
    """
    agree = np.arange(SIGNATURE + 1)
    chance = np.array([comb(SIGNATURE, n) * similar**n * (1 - similar) ** (SIGNATURE - n) for n in agree.tolist()])
    least = int(np.searchsorted(np.cumsum(chance), missed / 2, side="right"))
    always, more = divmod(1 / similar, 1)
    parted = np.zeros(SIGNATURE + 1)
    for _ in range(LEVELS):
        fails = 1 - agree / SIGNATURE * (1 - parted)
        parted = fails**always * (1 - more + more * fails)
    runs = 1
    while chance[least:] @ parted[least:] ** runs > missed / 2:
        runs += 1
    return runs, least


def _branches(paths: np.ndarray, values: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and names of the branches that texts take from the nodes they are at.

    1 / similar positions are drawn on average: the whole part always, one more by chance. So no
    node is left without a branch.
    """
    positions = np.arange(SIGNATURE, dtype=np.uint64)
    draws = mix(paths[:, None] + positions * np.uint64(0x9E3779B97F4A7C15))
    always, more = divmod(1 / similar, 1)
    drawn = np.argpartition(draws, int(always), axis=1)[:, : int(always) + 1]
    taken = np.ones(drawn.shape, bool)
    taken[:, -1] = mix(~paths) < np.uint64(2**64 * more)
    row, nth = np.nonzero(taken)
    position = drawn[row, nth]
    return row, mix(draws[row, position] ^ values[row, position].astype(np.uint64))


def _follow(nodes: DataFrame, similar: float) -> DataFrame:
    """Send (text, signature, path) one level down; return (text, path)."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                part = batch.slice(at, 20_000)
                values = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint32).reshape(-1, SIGNATURE)
                row, path = _branches(part.column("path").to_numpy().view(np.uint64), values, similar)
                yield pa.RecordBatch.from_arrays([part.column("text").take(pa.array(row)), pa.array(path.view(np.int64))], ["text", "path"])

    return nodes.select("text", "signature", "path").mapInArrow(follow, "text long, path long")


def _dealt(rows: DataFrame, group: str, size: Column) -> DataFrame:
    """Give each row the keys (group, a, b) under which it is compared.

    Groups of up to COMPARED rows have one key. Larger ones are cut into blocks, and every two
    blocks meet under a key of their own.
    """
    blocks = F.ceil(size / COMPARED).cast("int")
    own = F.pmod(F.xxhash64("text"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    return rows.withColumns({"own": own, "pair": F.explode(pairs)}).select(group, "pair.a", "pair.b", "own", *(c for c in rows.columns if c != group))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal keys, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        for begin, end in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)], strict=True):
            key = tuple(c[begin] for c in columns)
            if key != last and held:
                yield pa.concat_batches(held)
                held = []
            last = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.concat_batches(held)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def likely_links(signed: DataFrame, similar: float = SIMILAR, missed: float = MISSED) -> DataFrame:
    """Links (left, right) that connect all texts which may reach the threshold, with few others.

    `signed` has one row per different text: text (its hash) and signature.
    """
    runs, least = search_effort(similar, missed)
    start = F.explode(F.array(*(F.xxhash64(F.lit(run)) for run in range(runs)))).alias("path")
    nodes, leaves = signed.select("text", "signature", start), []
    for level in range(1, LEVELS + 1):
        reached = store(_follow(nodes, similar), "paths")
        sizes = reached.groupBy("path").count().where("count > 1")
        shared = reached.join(sizes, "path").join(signed, "text")
        ended = shared if level == LEVELS else shared.where(F.col("count") <= COMPARED)
        leaves.append(_dealt(ended.select("path", "text", "signature", "count"), "path", F.col("count")))
        nodes = shared.where(F.col("count") > COMPARED)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for group in _groups(batches, ["path", "a", "b"]):
            text = group.column("text").to_numpy()
            values = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint32).reshape(-1, SIGNATURE)
            alike = np.zeros((len(text), len(text)), np.uint8)
            for position in values.T:
                alike += position[:, None] == position
            root = _roots(alike >= least)
            moved = np.flatnonzero(root != np.arange(len(root)))
            left.append(text[moved])
            right.append(text[root[moved]])
            if len(left) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["left", "right"])
                left, right = [], []
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["left", "right"])

    found = leaves[0]
    for more in leaves[1:]:
        found = found.unionByName(more)
    keys = ["path", "a", "b"]
    return found.select(*keys, "text", "signature").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "left long, right long").distinct()


def _count_shared(terms: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """How many terms each two rows share; the pairs (owner, term) are distinct."""
    _, column, held = np.unique(terms, return_inverse=True, return_counts=True)
    column, owner = column[held[column] > 1], owner[held[column] > 1]
    order = np.argsort(column, kind="stable")
    column, owner = np.unique(column, return_inverse=True)[1][order], owner[order]
    shared = np.zeros((rows, rows), np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        there = np.zeros((rows, width), np.float32)
        there[owner[part], column[part] - begin] = 1
        shared += there @ there.T
    return shared


def exact_links(members: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Compare the exact sets of texts within loose groups.

    `members` has component, size, text, copies and body (the text itself), one row per
    different text. Returns text, root (a text it is connected with, or itself) and links
    (documents at or above the threshold), in one or more rows per text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["component", "a", "b"]):
            text, first = np.unique(group.column("text").to_numpy(), return_index=True)
            group = group.take(pa.array(first))
            sets = [term_sets(part.column("body")) for part in slices(group, "body")]
            sizes = [len(part) for part in slices(group, "body")]
            begins = np.cumsum([0, *sizes[:-1]])
            pairs = np.unique(np.stack([np.concatenate([o + b for (_, o), b in zip(sets, begins, strict=True)]).astype(np.uint64), np.concatenate([t for t, _ in sets])]), axis=1)
            owner, terms = pairs[0].astype(int), pairs[1]
            shared, held = _count_shared(terms, owner, len(text)), np.bincount(owner, minlength=len(text))
            linked = shared >= similar * (held[:, None] + held - shared) - 1e-6
            own = group.column("own").to_numpy()
            across = group.column("a")[0] != group.column("b")[0]
            linked &= own[:, None] != own if across else ~np.eye(len(text), dtype=bool)
            links = linked @ group.column("copies").to_numpy()
            yield pa.RecordBatch.from_pydict({"text": text, "root": text[_roots(linked)], "links": links.astype(np.int64)})

    keys = ["component", "a", "b"]
    dealt = _dealt(members, "component", F.col("size")).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(compare, "text long, root long, links long")


def similar_documents(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    n_links counts the other documents whose sets of word runs have a Jaccard similarity of
    `similar` or more, copies included. Documents connected by links share a class, named by its
    smallest doc_id. Texts without words, missing ones too, have no links and are a class of
    their own document. Copies are taken together before any comparison.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "body"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), pa.array(signatures(part.column("body")), pa.binary())], ["doc_id", "text", "signature"])

    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(body).alias("text"), body.alias("body"))
    signed = store(rows.mapInArrow(sign, "doc_id long, text long, signature binary"), "signatures")
    texts = signed.where("signature is not null").groupBy("text")
    texts = store(texts.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("signature").alias("signature")), "texts")

    loose = connected_components(likely_links(texts.select("text", "signature"), similar))
    loose = loose.join(loose.groupBy("component").agg(F.count("*").alias("size")), "component")
    chosen = loose.withColumnRenamed("node", "text").join(texts.drop("signature"), "text")
    first = (rows["text"] == chosen["text"]) & rows["doc_id"].eqNullSafe(chosen["first_id"])
    members = rows.join(chosen, first).select("component", "size", chosen["text"], "copies", "body")
    exact = store(exact_links(members, similar), "links")

    classes = connected_components(exact.where("text != root").select(F.col("text").alias("left"), F.col("root").alias("right")))
    counted = exact.groupBy("text").agg(F.sum("links").alias("links"))
    described = texts.select("text", "first_id", "copies").join(counted, "text", "left").join(classes.withColumnRenamed("node", "text"), "text", "left")
    described = described.withColumn("component", F.coalesce("component", "text"))
    named = described.groupBy("component").agg(F.min("first_id").alias("class_id"))
    described = described.join(named, "component").select("text", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.join(described, "text", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
