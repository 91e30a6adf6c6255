"""How the tokens of two tokenizers lie over the same text, with counts over the whole corpus.

A byte-level BPE (A) and a sentence-piece model (B) both start a new token wherever a space
follows a visible character. So texts are cut there into stretches, and each different stretch
of a part of the corpus is encoded and aligned once.

Most tokens match one token of the other side byte for byte. For these, a table made in advance
leads from A's ids to B's ids with the same bytes, and each task counts their links in one vector
as long as the vocabulary. Only other pairs of ids are shuffled, added up within each part before.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from rentscope.llm.files import store
from rentscope.llm.sentencepieces import SPACE, piece_encoder
from rentscope.llm.spans import give_back_memory, slices, text_bytes

#: Bytes of text in one part of the corpus, about.
PART_BYTES = 1 << 22
#: Stretches that are encoded at once, which bounds the memory for tokens.
TOGETHER = 5_000

_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
#: Rows of three kinds. Documents: doc_id, sizes, groups and the numbers of their stretches. Tables of a
#: part: all links of its stretches, and the pairs of ids that links refer to. Links between equal
#: tokens: A's ids (pairs) and how often each was linked (times), without a part.
_ENCODED = pa.schema({
    "part": pa.int64(), "doc_id": pa.int64(), "stretches": pa.binary(), "groups": pa.string(),
    "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "links_of": _INTS, "links": _INTS, "pairs": _LONGS, "times": _LONGS,
})
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_ALIGNED = pa.schema({"doc_id": pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "groups": pa.string()})


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves, the others have the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return {chr(byte if byte in plain else next(other)): byte for byte in range(256)}


class Aligner:
    """Both tokenizers with the bytes of their tokens, and B's id for each of A's with the same bytes (or -1)."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a, self.b = Tokenizer.from_file(byte_bpe), piece_encoder(pieces)
        self.a.encode_special_tokens = True
        byte_of, lib = _byte_characters(), self.b.library
        bytes_a = [bytes(map(byte_of.get, self.a.id_to_token(i))) if set(self.a.id_to_token(i)) <= byte_of.keys() else b"" for i in range(self.a.get_vocab_size())]
        single = {int(i): bytes([byte]) for byte, i in enumerate(self.b.bytes)}
        bytes_b = [single.get(i, b"" if lib.is_control(i) or lib.is_unknown(i) else lib.id_to_piece(i).replace(SPACE, " ").encode()) for i in range(lib.get_piece_size())]
        # Where a byte is also a piece, the model uses the piece.
        known = {bytes_b[i]: i for i in sorted(range(len(bytes_b)), key=lambda i: i not in single)}
        self.same = np.array([known.get(token, -1) if token else -1 for token in bytes_a])
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary())
        #: Each id as groups write it: before another id of its side, as A's last and as B's last.
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(bytes_a), len(bytes_b))) for mark in ",|;"], pa.large_string())

    def align(self, stretches: pa.LargeStringArray) -> dict[str, np.ndarray | pa.Array]:
        """Groups (each with a semicolon after it) and sizes of each stretch, and the links (a, b, stretch) between overlapping tokens.

        `lost` marks stretches whose bytes one side doesn't give back; they have no tokens.
        """
        found = [self._align(stretches.slice(at, TOGETHER)) for at in range(0, max(len(stretches), 1), TOGETHER)]
        for number, part in enumerate(found):
            part["stretch"] += np.int32(number * TOGETHER)
        groups = pa.concat_arrays([part.pop("groups") for part in found])
        return {"groups": groups, **{name: np.concatenate([part[name] for part in found]) for name in found[0]}}

    def _encode_a(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A's ids of all stretches, and where each stretch's begin.

        Stretches are encoded as one text up to the next that ends in white space, which could join the space after it.
        """

        def encode(edges: np.ndarray) -> list[list[int]]:
            texts = [data[i:j].tobytes().decode() for i, j in zip(edges.tolist(), edges[1:].tolist(), strict=False)]
            return [code.ids for code in self.a.encode_batch_fast(texts, add_special_tokens=False)]

        cut = ~_after_visible(data)[offsets]
        cut[[0, -1]] = True
        ids = np.fromiter(chain.from_iterable(encode(offsets[cut])), np.int64)
        given, ends = text_bytes(self.bytes_a.take(pa.array(ids)))
        if np.array_equal(given, data):
            return ids, np.searchsorted(ends, offsets)
        alone = encode(offsets)
        return np.fromiter(chain.from_iterable(alone), np.int64), np.cumsum([0, *map(len, alone)])

    def _align(self, stretches: pa.LargeStringArray) -> dict[str, np.ndarray | pa.Array]:
        data, offsets = text_bytes(stretches)
        (a, starts_a), (b, starts_b) = self._encode_a(data, offsets), self.b.encode_words(stretches.to_pylist())
        lost = _differ(data, offsets, self.bytes_a.take(pa.array(a)), starts_a) | _differ(data, offsets, self.bytes_b.take(pa.array(b)), starts_b)
        if lost.any():
            (a, starts_a), (b, starts_b) = _without(lost, a, starts_a), _without(lost, b, starts_b)

        # Where tokens end in the joined text. The tokens of B that overlap one of A follow each other.
        ends_a, ends_b = (text_bytes(known.take(pa.array(ids)))[1][1:] for known, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        last = np.searchsorted(ends_b, ends_a)
        closes_a, closes_b = ends_b[last] == ends_a, np.zeros(len(b), bool)
        closes_b[last[closes_a]] = True
        first = np.concatenate(([0], last + closes_a))[:-1]
        times = last + 1 - first
        link_a = np.repeat(np.arange(len(a)), times)
        link_b = np.arange(len(link_a)) + np.repeat(first - np.cumsum(times) + times, times)

        # A group's tokens of A stand before those of B.
        until_a, until_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate(([0], until_b))[np.cumsum(closes_a) - closes_a]] = 3 * a + closes_a
        order[np.arange(len(b)) + until_a[np.cumsum(closes_b) - closes_b]] = 3 * b + 2 * closes_b
        text, places = text_bytes(self.written.take(pa.array(order)))
        groups = pa.LargeStringArray.from_buffers(len(stretches), pa.py_buffer(places[starts_a + starts_b]), pa.py_buffer(text))

        sizes = {"n_a": np.diff(starts_a), "n_b": np.diff(starts_b), "n_groups": _per_text(closes_a, starts_a), "n_links": _per_text(times, starts_a)}
        owner = np.repeat(np.arange(len(stretches), dtype=np.int32), sizes["n_links"])
        return {"lost": lost, "groups": groups, **sizes, "a": a[link_a].astype(np.int32), "b": b[link_b].astype(np.int32), "stretch": owner}


def _differ(data: np.ndarray, offsets: np.ndarray, tokens: pa.Array, starts: np.ndarray) -> np.ndarray:
    """Which stretches of the data aren't what their tokens give together."""
    given, ends = text_bytes(tokens)
    sizes, own = np.diff(offsets), np.diff(ends[starts])
    differ = sizes != own
    if differ.any():
        data, given = data[np.repeat(~differ, sizes)], given[np.repeat(~differ, own)]
    if not np.array_equal(data, given):
        differ[np.repeat(np.arange(len(sizes)), np.where(differ, 0, sizes))[data != given]] = True
    return differ


def _without(lost: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(starts)
    return ids[np.repeat(~lost, sizes)], np.concatenate(([0], np.cumsum(sizes * ~lost)))


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, pieces: str) -> Aligner:
    """The worker's own tokenizers, on the one core that Spark gives each task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(byte_bpe, pieces)


def _after_visible(data: np.ndarray) -> np.ndarray:
    """Whether a visible character ends before each byte, and at the end of the data."""
    padded = np.concatenate((np.zeros(3, np.uint8), data))
    third, second, before = padded[:-2], padded[1:-1], padded[2:]
    wide = (second == 0xC2) & ((before == 0x85) | (before == 0xA0)) | (third == 0xE1) & (second == 0x9A) | (third == 0xE2) & (second & 0xFE == 0x80) | (third == 0xE3) & (second == 0x80)
    return (before > 32) & (before != 127) & ~wide


def _cut(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """Different stretches of the texts, the number of each stretch in order, and where each text's begin.

    A space leads every text that isn't empty. After rare kinds of white space no cut is made.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    blank = pa.scalar("", pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.if_else(pc.equal(texts, blank), blank, pa.scalar(" ", pa.large_string())), texts, blank))
    edge = np.append(data == 32, False) & _after_visible(data)
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    found = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.searchsorted(edges, offsets)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of PART_BYTES at a time, or a single row that is longer."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slices(batch, size=PART_BYTES):
            if held and sum(p.nbytes for p in held) + part.nbytes > PART_BYTES:
                yield pa.concat_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_batches(held)


def _rows(count: int, **columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in _ENCODED], schema=_ENCODED)


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all first bytes before all second ones, which leaves long runs of zeros to compress."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values between each two starts."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[starts])


def _encode(batches: Iterator[pa.RecordBatch], aligner: Aligner, digests: bool) -> Iterator[pa.RecordBatch]:
    """Rows of _ENCODED for the documents of one task."""
    equal = np.zeros(len(aligner.same), np.int64)
    for number, docs in enumerate(_parts(batches)):
        part = TaskContext.get().partitionId() << 32 | number
        stretches, which, starts = _cut(docs.column("text"))
        found = aligner.align(stretches)
        usable = np.ones(len(docs), bool)
        usable[np.searchsorted(starts, np.flatnonzero(found["lost"][which]), side="right") - 1] = False
        which = which[np.repeat(usable, np.diff(starts))]
        starts = np.concatenate(([0], np.cumsum(np.diff(starts) * usable)))
        used = np.bincount(which, minlength=len(stretches))

        a, b, weight = found["a"], found["b"], used[found["stretch"]]
        direct = aligner.same[a] == b
        equal += np.bincount(a[direct], weight[direct], len(equal)).astype(np.int64)
        pairs, place = np.unique(a[~direct].astype(np.int64) << 32 | b[~direct], return_inverse=True)
        links = -1 - a
        links[~direct] = place
        times = np.bincount(place, weight[~direct], len(pairs)).astype(np.int64)

        text, places = text_bytes(found["groups"].take(pa.array(which)))
        ends = places[starts].tolist()
        written = (text[i : max(i, j - 1)].tobytes() for i, j in zip(ends, ends[1:], strict=False))
        groups = [hashlib.sha256(one).hexdigest() if digests and one else one.decode() for one in written]
        numbers = [_packed(which[i:j]) for i, j in zip(starts.tolist(), starts[1:].tolist(), strict=False)]
        sizes = {name: _per_text(found[name][which], starts) for name in COUNTS[:4]}
        yield _rows(len(docs), part=np.full(len(docs), part), doc_id=docs.column("doc_id"), stretches=numbers, groups=groups, **sizes)
        yield _rows(1, part=[part], links_of=[found["n_links"]], links=[links], pairs=[pairs], times=[times])
        del found, groups, numbers, stretches, text
        give_back_memory()
    yield _rows(1, pairs=[np.flatnonzero(equal)], times=[equal[equal > 0]])


def _describe(rows: pa.Table, totals: pa.Table, equal: np.ndarray, best: np.ndarray, same: np.ndarray) -> pa.Table:
    """Counts and groups of a part's documents, once the counts of all its pairs are known."""
    docs = rows.filter(pc.is_valid(rows.column("stretches"))).combine_chunks()
    table = rows.filter(pc.is_valid(rows.column("links")))
    links_of, links, pairs = (table.column(name).combine_chunks().flatten().to_numpy() for name in ("links_of", "links", "pairs"))
    total = np.zeros(len(pairs), np.int64)
    total[totals.column("place").to_numpy()] = totals.column("total").to_numpy()

    direct = links < 0
    count, b = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
    count[direct], b[direct] = equal[-1 - links[direct]], same[-1 - links[direct]]
    count[~direct], b[~direct] = total[links[~direct]], pairs[links[~direct]] & 0xFFFFFFFF
    ends = np.concatenate(([0], np.cumsum(links_of)))
    which = [_unpacked(data) for data in docs.column("stretches").to_pylist()]
    starts = np.concatenate(([0], np.cumsum(list(map(len, which))))).astype(np.int64)
    which = np.concatenate(which)
    sums = [_per_text(_per_text(values, ends)[which], starts) for values in (count == best[b], count)]
    return pa.table([docs.column("doc_id"), *(docs.column(c) for c in COUNTS[:4]), *sums, docs.column("groups")], schema=_ALIGNED)


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, digests: bool = False) -> DataFrame:
    """doc_id, COUNTS and groups of every text under the tokenizers in the files `byte_bpe` (A) and `pieces` (B).

    A encodes the text after a space; B adds that space itself. Groups are the smallest runs of
    tokens that end at the same byte in both, written like `a1,a2|b1;a3|b2,b3`. Tokens are linked
    where their bytes overlap, and a pair of ids counts how many links of the corpus have it.
    n_best tells how many of a text's links have the greatest count of their B id, count_sum adds up
    the counts of all its links. Texts that are missing, empty, or not given back byte for byte have no
    tokens: zeros and an empty string. Repeated rows are texts of their own. With `digests`, groups has
    the SHA-256 of each written form instead, which takes far less room.
    """
    same = _aligner(byte_bpe, pieces).same
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = store(rows.mapInArrow(lambda batches: _encode(batches, _aligner(byte_bpe, pieces), digests), from_arrow_schema(_ENCODED)), "aligned-parts")

    # Both results have at most one row for each id of a vocabulary.
    counted = encoded.select("part", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair")).select("part", "place", "pair.*")
    equal, best = np.zeros(len(same), np.int64), np.zeros(len(_aligner(byte_bpe, pieces).bytes_b), np.int64)
    found = counted.where("part is null").groupBy("pairs").agg(F.sum("times")).toArrow()
    equal[found.column(0).to_numpy()] = found.column(1).to_numpy()
    np.maximum.at(best, same[equal > 0], equal[equal > 0])
    others = counted.where("part is not null")
    greatest = others.groupBy("pairs").agg(F.sum("times").alias("total")).groupBy(F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("total")).toArrow()
    np.maximum.at(best, greatest.column(0).to_numpy(), greatest.column(1).to_numpy())

    totals = others.select("part", "place", F.sum("times").over(Window.partitionBy("pairs")).alias("total"))
    parts = encoded.where("part is not null").drop("times").groupBy("part").cogroup(totals.groupBy("part"))
    return parts.applyInArrow(lambda part, total: _describe(part, total, equal, best, same), from_arrow_schema(_ALIGNED))
