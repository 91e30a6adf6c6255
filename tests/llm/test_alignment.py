"""Token alignment on small texts made for the tests, against the libraries and a comparison of all tokens."""

import hashlib
import json
import os
import random
import sys
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rentscope.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokens(texts):
    """For each text, (id, begin, end) of A's and B's tokens by whole-text encoding."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    shown = {c: bytes([i]) for c, i in alignment._byte_characters().items()}
    for text in texts:
        sides = []
        for ids, known in (
            (a.encode(f" {text}", add_special_tokens=False).ids if text else [], lambda i: b"".join(shown[c] for c in a.id_to_token(i))),
            (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
        ):
            at, side = 0, []
            for i in ids:
                side.append((i, at, at + len(known(i))))
                at = side[-1][2]
            sides.append((side, b"".join(map(known, ids))))
        yield ([], []) if not text or any(data != f" {text}".encode() for _, data in sides) else (sides[0][0], sides[1][0])


def plain(texts):
    found = list(tokens(texts))
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in found]
    count = Counter(pair for some in links for pair in some)
    best = Counter()
    for (_, b), times in count.items():
        best[b] = max(best[b], times)
    for (a, b), some in zip(found, links, strict=True):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(i) for i, _, e in a if s < e <= cut) + "|" + ",".join(str(i) for i, _, e in b if s < e <= cut) for s, cut in zip([0, *cuts], cuts, strict=False)]
        yield len(a), len(b), len(groups), len(some), sum(count[p] == best[p[1]] for p in some), sum(count[p] for p in some), ";".join(groups)


@pytest.mark.parametrize("part_bytes", [300, 1 << 20])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(alignment, "PART_BYTES", part_bytes)
    rng = random.Random(3)
    texts = ["".join(rng.choice(["the ", "a", "aa", " ", "\n", "Überzug ", "grobnik", "'s ", "12", ".", " ", "　", "。", "漢", "\x1c", "\t", "— "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "  two", "end ", "<|endoftext|> <s> </s>", "a ▁ mark that is lost", "\x00 zero", "🙂 face", texts[0], texts[0]]
    docs = spark.createDataFrame([(i if i else None, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, part int, groups string")
    got = alignment.align_tokens(docs.repartition(3), A, B).collect()
    want = [(i, *row) for i, row in enumerate(plain(texts))]
    assert sorted(((r["doc_id"] or 0), *tuple(r)[1:]) for r in got) == want
    short = alignment.align_tokens(docs, A, B, digests=True).collect()
    assert sorted(r["groups"] for r in short) == sorted(hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "" for w in want)


def test_an_empty_table_has_no_tokens(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0


def test_stretches_reach_the_tokenizer_as_few_long_texts():
    aligner = alignment.Aligner(A, B)

    class Counted:
        library, texts = aligner.a, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.library.encode_batch_fast(texts, **options)

    aligner.a = Counted()
    stretches = alignment._cut(pa.array([" ".join(f"word{i}" for i in range(1_000)), "ends in space ", "last one"]))[0]
    found = aligner.align(stretches)
    assert len(stretches) == len(found["n_a"]) > 1_000 and not found["lost"].any()
    assert aligner.a.texts <= 3


def test_only_texts_that_the_tokenizer_changes_have_no_tokens(spark, monkeypatch, tmp_path):
    with open(A, encoding="utf-8") as file:
        model = json.load(file) | {"normalizer": {"type": "Lowercase"}}
    path = tmp_path / "lower.json"
    path.write_text(json.dumps(model), encoding="utf-8")
    monkeypatch.setattr(sys.modules[__name__], "A", str(path))
    texts = ["all in lower case", "One capital", "İ grows by a byte", "more lower case"]
    got = alignment.align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), A, B).collect()
    want = [(i, *row) for i, row in enumerate(plain(texts))]
    assert sorted(map(tuple, got)) == want
    assert [row[1] > 0 for row in want] == [True, False, False, True]
