"""SentencePiece BPE encoding of many words at once with flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentscope.llm.spans import slices, text_bytes
from rentscope.llm.tokens import WordMemory

SPACE = "▁"
TEXT_SLICE = 1 << 22
_NEVER = np.iinfo(np.int32).max
_OTHER = 1 << 24


class PieceEncoder(WordMemory):
    """Encodes like the library for BPE models with identity normalisation and byte fallback.

    Symbols are piece ids; characters without a piece get numbers from _OTHER on. A pair of
    symbols may merge if their text together is a piece, and a better score merges first.
    """

    def __init__(self, path: str):
        super().__init__()
        self.library = lib = SentencePieceProcessor(model_file=path)
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)
        pieces = {lib.id_to_piece(i): i for i in range(lib.get_piece_size()) if not special(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or lib.normalize("Ａ  a ") != f"{SPACE}Ａ{SPACE * 2}a{SPACE}" or lib.piece_to_id("<0x00>") == lib.unk_id():
            raise ValueError("the model must keep text as it is, split it before spaces and fall back to bytes")
        self.bytes = np.array([lib.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.uint32)
        self.symbols = np.arange(0x110000, dtype=np.int64) + _OTHER
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        best = sorted(pieces.values(), key=lambda i: (-lib.get_score(i), i))
        scores = np.array([lib.get_score(i) for i in best])
        rank = dict(zip(best, np.concatenate(([0], np.cumsum(scores[1:] != scores[:-1]))).tolist(), strict=True))

        def symbol(text: str) -> int | None:
            return int(self.symbols[ord(text)]) if len(text) == 1 else pieces.get(text)

        pairs = sorted(
            ((left << 32) | right, rank[i], i)
            for piece, i in pieces.items()
            for cut in range(1, len(piece))
            if (left := symbol(piece[:cut])) is not None and (right := symbol(piece[cut:])) is not None
        )
        self.pairs, ranks, made = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.ranks, self.made = ranks.astype(np.int32), made
        # A new symbol may offer a merge as good as the one that made it. That merge comes before
        # equal pairs further right, so such pairs are merged one at a time.
        own = np.full(lib.get_piece_size(), -1, np.int32)
        own[list(rank)] = list(rank.values())
        parts = np.concatenate((self.pairs >> 32, self.pairs & 0xFFFFFFFF))
        known = parts < _OTHER
        eager = np.unique(own[parts[known]][np.tile(self.ranks, 2)[known] <= own[parts[known]]])
        self.alone = np.zeros(len(rank) + 1, bool)
        self.alone[eager] = True

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NEVER), self.made[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words to the end; `word` numbers the word of each symbol.

        In each round every word merges its best-ranked pair, wherever it stands, from left to
        right. Words without a pair left are set aside, so that rounds get shorter.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, made = np.full(len(symbols), _NEVER, np.int32), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], made[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            if (ended := least == _NEVER).any():
                out = np.repeat(ended, sizes)
                done.append((symbols[out], word[out]))
                symbols, word, rank, made = symbols[~out], word[~out], rank[~out], made[~out]
                least, sizes = least[~ended], sizes[~ended]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(least, sizes))
            follows = np.concatenate(([False], hits[1:] == hits[:-1] + 1))
            run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(hits))))
            again = np.concatenate(([False], word[hits[1:]] == word[hits[:-1]]))
            hits = hits[((np.arange(len(hits)) - run) % 2 == 0) & ~(again & self.alone[rank[hits]])]
            symbols[hits] = made[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            merged = hits - np.arange(len(hits))
            symbols, word, rank, made = symbols[keep], word[keep], rank[keep], made[keep]
            rank[merged] = _NEVER
            near = np.zeros(len(word), bool)
            near[merged] = near[merged[merged > 0] - 1] = True
            touched = np.flatnonzero(near[:-1])
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched], made[touched] = self._look_up(symbols[touched], symbols[touched + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each word's begin (with the total at the end)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols, word = self.merge(self.symbols[points], np.repeat(np.arange(len(words)), sizes))
        if (other := symbols >= _OTHER).any():
            spelled = [list(chr(s - _OTHER).encode()) for s in symbols[other].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[other] = list(map(len, spelled))
            fallback = np.repeat(other, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[fallback] = self.bytes[[byte for character in spelled for byte in character]]
        return symbols, np.searchsorted(word, np.arange(len(words) + 1))

    def learn(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        symbols, starts = self.encode_words(words)
        data, ends = symbols.astype("<u4").tobytes(), (4 * starts).tolist()
        return zip(words, (data[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)), strict=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, without begin and end ids, and where each text's begin."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        blank = pa.scalar("", pa.large_string())
        lead = pc.if_else(pc.equal(texts, blank), blank, pa.scalar(" ", pa.large_string()))
        data, offsets = text_bytes(pc.binary_join_element_wise(lead, texts, blank))
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        edge[offsets] = True
        return self.assemble(data, np.flatnonzero(edge), offsets)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Ids of every whole text with begin and end ids, and the text they decode to.

    Returns doc_id, ids (little-endian unsigned 32-bit integers) and decoded. A missing text
    counts as empty and has only the begin and end ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch in batches:
            for part in slices(batch, size=TEXT_SLICE):
                ids, starts = encoder.encode(part.column("text"))
                data, ends = ids.tobytes(), (4 * starts).tolist()
                decoded = [encoder.library.decode(ids[i:j].tolist()) for i, j in zip(starts[:-1], starts[1:], strict=True)]
                whole = [begin + data[i:j] + end for i, j in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(whole, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")
