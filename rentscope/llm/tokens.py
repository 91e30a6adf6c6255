"""Token ids of whole texts for tokenizers that drop white space and mark word ends.

Such a tokenizer encodes each white-space-separated word by itself, and each run of letters
within it. So every worker sends the library only words it has not met lately and puts the
texts' ids together from them; the ids are those the library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentscope.llm.spans import BLANK, text_bytes

#: Distinct words a worker remembers (about 200 bytes each).
REMEMBERED = 1_000_000

#: Texts of other characters, or with special tokens, are only split at white space.
_OTHER = r"[^\t\n\x0b\f\r -~À-ÖØ-öø-ÿ]|<\|"
#: Pieces that get exactly one word-end mark.
_SINGLE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+|'(?:s|t|re|ve|m|ll|d)")
#: After an apostrophe that stands alone, these letters go with it.
_CONTRACTED = {1: b"stmd", 2: (b"re", b"ve", b"ll")}

#: Kinds of bytes in lower-case text: white space 0, letters 1, digits 2, others 3.
_KIND = np.full(256, 3, np.uint8)
_KIND[BLANK] = 0
_KIND[97:123] = _KIND[128:] = 1
_KIND[48:58] = 2


def _pieces(data: np.ndarray, offsets: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Where the tokenizer's split pattern starts a new piece, white space being pieces too."""
    kind = _KIND[data]
    if not plain.all():
        kind = np.where(np.repeat(plain, np.diff(offsets)), kind, np.minimum(kind, 1))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    edge[offsets] = True
    quote = np.flatnonzero((data[:-3] == 39) & (kind[:-3] == 3) & edge[:-4] & edge[1:-3] & (kind[1:-2] == 1))
    quote = quote[~np.isin(quote + 1, offsets)]
    short = quote[np.isin(data[quote + 1], list(_CONTRACTED[1]))]
    pairs = np.frombuffer(b"".join(_CONTRACTED[2]), "<u2")
    long = quote[np.isin(data[quote + 1] + data[quote + 2].astype(np.uint16) * 256, pairs) & ~edge[quote + 2]]
    for found, width in ((short, 2), (long, 3)):
        edge[found + 1] = False
        edge[found + width] = True
    return np.flatnonzero(edge)


class WordMemory:
    """Puts texts' ids together from those of their distinct words, and remembers the words."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Each word with its ids as bytes of 32-bit integers."""
        raise NotImplementedError

    def _word_ids(self, words: list[str]) -> list[bytes]:
        ids = list(map(self.known.get, words))
        if None in ids:
            new = [i for i, found in enumerate(ids) if found is None]
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
            self.known.update(learned := dict(self.learn([words[i] for i in new])))
            for i in new:
                ids[i] = learned[words[i]]
        return ids

    def assemble(self, data: np.ndarray, edges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts cut at `edges`, and where each text's begin (with the total at the end)."""
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, begins = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        word = coded.indices.to_numpy()
        word, at = word[sizes[word] > 0], np.concatenate(([0], np.cumsum(sizes[word])))
        length = sizes[word]
        out = flat[np.repeat(begins[word] - np.cumsum(length) + length, length) + np.arange(at[-1])]
        return out, at[np.searchsorted(edges, offsets)]


class WordTokenizer(WordMemory):
    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        mark = model.get("end_of_word_suffix")
        if not mark:
            raise ValueError("the tokenizer must mark word ends and drop white space")
        self.library = Tokenizer.from_file(path)
        self.ends = np.zeros(self.library.get_vocab_size(), bool)
        self.ends[[i for word, i in model["vocab"].items() if word.endswith(mark)]] = True

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        single = [word for word in words if _SINGLE.fullmatch(word)]
        groups = [single[i : i + 500] for i in range(0, len(single), 500)]
        for group, ids in zip(groups, self._library_ids([" ".join(g) for g in groups]), strict=True):
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            yield from zip(group, (data[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=True)), strict=True)
        rest = [word for word in words if not _SINGLE.fullmatch(word)]
        yield from zip(rest, (ids.tobytes() for ids in self._library_ids(rest)), strict=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's begin (with the total at the end)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        other = pc.match_substring_regex(texts, _OTHER)
        # The pad lets contractions be looked up at the very end of the data.
        data, offsets = text_bytes(pc.if_else(other, texts, pc.utf8_lower(texts)))
        data = np.concatenate((data, np.full(4, 32, np.uint8)))
        edges = _pieces(data, np.append(offsets, len(data)), np.append(~other.to_numpy(zero_copy_only=False), True))
        return self.assemble(data, edges, offsets)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's own encoder, on the one core that Spark gives each task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def with_end_id(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with `end_id` after each text's."""
    return np.insert(ids, starts[1:], np.uint32(end_id)), starts + np.arange(len(starts))
