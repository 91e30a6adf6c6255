"""The corpus operators on small rows made for the tests, against plain versions of the same work."""

import collections
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentscope.functions.html import ship_by_value
from rentscope.llm import jaccard_join, quality_rules, sentencepieces, simhash, suffix_dedup, token_files, toxicity, warc
from rentscope.llm.files import store
from rentscope.llm.packing import OpenBins, pack, token_pieces
from rentscope.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from rentscope.llm.tokens import WordTokenizer

DOCS = "doc_id long, text string, lang string, part int, shard string, kept string"
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(rng, count):
    return " ".join("".join(rng.choice("aeioustrnlm") for _ in range(rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared passages, odd characters and gaps."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(30, 300)) for _ in range(25)]
    near = [t.rsplit(" ", 2)[0] + " changed end" for t in base[:8]]
    shared = [base[9][:150] + prose(rng, 40) + base[10][-150:] for _ in range(4)]
    odd = [None, "", " \n\t", "one", "ha " * 400, "é漢🙂 it's 'sand <|endoftext|> İ \x00 ▁▁x", "Ünï\ncode\r\n" * 30]
    return [*base, *base[:5], *near, *shared, *odd, base[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Clashing column names, a missing doc_id and a doc_id that is there twice come with the texts."""
    rows = [(i, t, "en", 7, "x", "y") for i, t in enumerate(texts[:-2])]
    return spark.createDataFrame([*rows, (None, texts[-2], None, None, None, None), (0, texts[-1], "en", 7, "x", "y")], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_token_files_round_trip(spark, docs, nothing, texts, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path / "a"), WORD_BPE, 1)
    rows = token_files.read_token_files(files).orderBy("start").collect()
    library = Tokenizer.from_file(WORD_BPE)
    want = sorted(np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for t in texts)
    assert sorted(bytes(r["ids"]) for r in rows) == want
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(nothing, str(tmp_path / "b"), WORD_BPE, 1)).count() == 0


def test_texts_are_counted_after_page_functions_were_shipped(docs, texts):
    ship_by_value()
    rows = quality_rules.text_statistics(docs).collect()
    assert sum(r["n_words"] for r in rows) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts)


def test_compressed_ids_of_every_width():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1] * 3, np.uint32)
    control, data = token_files.compress(values)
    assert token_files.expand(control, data, len(values)).tolist() == values.tolist()
    with pytest.raises(ValueError):
        token_files.expand(control, data[:-1], len(values))


def test_packing_places_every_piece_once(docs, nothing):
    pieces = store(token_pieces(docs, WORD_BPE, 1, 64), "pieces")
    rows = pack(pieces, 64, open_bins=8).collect()
    assert len(rows) == pieces.count() and all(r["length"] == 64 or r["length"] < 64 for r in rows)
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack(token_pieces(nothing, WORD_BPE, 1, 64), 64).count() == 0


def test_the_tightest_bin_is_filled_and_the_fullest_closes():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (4, 7, 3, 5)] == [(0, 0), (1, 0), (1, 7), (0, 4)]
    assert [bins.place(n) for n in (6, 8, 2)] == [(2, 0), (3, 0), (3, 8)]


def test_archives_keep_pages_and_refer_to_copies(spark, tmp_path):
    copy = "<p>made up for the test</p>" * 9
    pages = [(1, "u", "small"), (2, "u", "small"), (3, None, copy), (4, "a b\r\nX: y", copy), (5, "u", None), (None, "u", copy), (5, "u", "é" * 70)]
    read = warc.read_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path)))
    got = sorted(((r["page_id"] or 0, r["payload_digest"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in read.collect()), key=repr)
    want = []
    for page, _, html in pages:
        payload = (html or "").encode()
        first = html == copy and page != 3
        want.append((page or 0, hashlib.sha256(payload).hexdigest(), len(payload), "revisit" if first else "response", 3 if first else None))
    assert got == sorted(want, key=repr)
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))).count() == 0


def test_damaged_archives_are_refused():
    page = {"page_id": 1, "url": "u", "payload": b"x" * 50, "payload_bytes": 50, "payload_digest": hashlib.sha256(b"x" * 50).hexdigest(), "refers_to": None}
    record, out = warc.make_record(page, "2024-01-01T00:00:00Z"), io.BytesIO()
    warc.write_archive(out, iter([record] * 3), 3)
    assert list(warc.read_frames(io.BytesIO(out.getvalue()))) == [record] * 3
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.read_frames(io.BytesIO(out.getvalue()[:-4])))
    for broken in (record[:-1], record.replace(b"xx", b"xy", 1), record.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            warc.parse_record(broken)


def test_statistics_and_learned_rules(spark, docs, texts):
    def count(text):
        words = [w for w in (text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
        runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)

    got = quality_rules.text_statistics(docs).collect()
    assert sorted((r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in got) == sorted(map(count, texts))
    rng = np.random.default_rng(1)
    table = {"symbol_share": rng.random(3000), "mark_share": rng.random(3000)}
    bad = (table["symbol_share"] > 0.8) & (table["mark_share"] < 0.5)
    rules = quality_rules.learn_rules(table, bad)
    caught = np.logical_or.reduce([quality_rules._covers(rule, table) for rule in rules])
    assert (caught == bad).mean() > 0.98
    judged = quality_rules.judge_documents(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert judged.where("kept = base_failed").count() == 0


def test_fingerprints_and_their_neighbours(spark, docs, texts):
    rows = simhash.compare_with_next(docs).collect()
    order = sorted(((i if i is not None else -1, t or "") for i, t in zip([*range(len(texts) - 2), None, 0], texts, strict=True)), key=lambda r: -r[0])
    unique = [n for n, r in enumerate(order[:-3])]
    edited = {simhash._edited(order[n][1], order[n + 1][1]) for n in unique}
    assert {hashlib.sha256(t.encode()).hexdigest() for t in edited} <= {r["edited_sha256"] for r in rows}
    assert len(rows) == len(texts) and len({r["fingerprint"] for r in rows if r["doc_id"] in (1, 26)}) == 1
    rng = random.Random(3)
    prints = [rng.getrandbits(128) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), k)) for k, p in enumerate(prints[:6])]
    near = {(f"{min(a, b):032x}", f"{max(a, b):032x}") for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}
    found = simhash.near_fingerprints(spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string"))
    assert {(r["left"], r["right"]) for r in found.collect()} == near


def test_sentence_pieces_equal_the_library(docs, texts):
    library = SentencePieceProcessor(model_file=PIECE_BPE)
    want = sorted((np.array([1, *library.encode(t or ""), 2], "<u4").tobytes(), library.decode(library.encode(t or ""))) for t in texts)
    assert sorted((bytes(r["ids"]), r["decoded"]) for r in sentencepieces.encode_and_decode(docs, PIECE_BPE).collect()) == want
    rng = random.Random(9)
    hard = ["".join(rng.choice("aab  ct\n.,=-0é한") for _ in range(rng.randint(0, 90))) for _ in range(1500)]
    ids, starts = sentencepieces.piece_encoder(PIECE_BPE).encode(pa.array(hard))
    assert [ids[i:j].tolist() for i, j in zip(starts[:-1], starts[1:], strict=True)] == library.encode(hard)


@pytest.mark.parametrize("crowded", [1, 5000])
def test_repeated_passages_equal_a_plain_scan(spark, docs, nothing, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 5000)
    rows = sorted(((-1 if r["doc_id"] is None else r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()))
    seen, want = set(), []
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want.append((doc_id, bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone)))
    cut = suffix_dedup.remove_repeats(docs)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], bytes(r["kept"]), r["n_removed"]) for r in cut.collect()) == sorted(want)
    assert "part" in cut.columns and suffix_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("buckets", [16, 272])
def test_stretches_spread_over_all_buckets(spark, buckets):
    # Keys have no low bits; every second stretch is a known repeat of one common line.
    keys = spark.range(20_000).select((F.col("id") * 4096).alias("key"), F.lit(1).alias("part"), "id", F.lit(b"x").alias("body"))
    known = keys.select(F.lit(0).alias("key"), "part", "id", F.lit(None).cast("binary").alias("body"))
    rows = keys.union(known).select("key", "part", F.col("id").alias("doc_id"), F.lit(0).alias("start"), "body")
    sizes = sorted(r["count"] for r in rows.groupBy(suffix_dedup._bucket(buckets).alias("bucket")).count().collect())
    assert len(sizes) == buckets and sizes[-1] < 2 * sizes[buckets // 2]


def test_cuts_drop_split_characters_only(spark):
    import corpus_pipeline

    # Invented texts: the passage ends within a character, and the mark U+FFFD was there before.
    passage = "\ufffd" + prose(random.Random(6), 40)
    rows = [(1, passage + "é"), (2, "a\ufffdb" + passage + "è\ufffd"), (3, "left \ufffd alone")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: (rows[0][1], len(rows[0][1])), 2: ("a\ufffdb\ufffd", 4), 3: (rows[2][1], 12)}


def test_suffixes_come_in_order():
    rng = random.Random(2)
    for letters, size in (("a", 200), ("ab", 900), ("abcdef", 900)):
        data = "".join(rng.choice(letters) for _ in range(size)).encode() * 2 + b"z" * 40
        order, same = suffix_dedup.sort_suffixes(np.frombuffer(data, np.uint8), np.arange(2 * size), 40)
        found = [data[i : i + 40] for i in order]
        assert found == sorted(found) and same.tolist() == [False, *(a == b for a, b in zip(found, found[1:], strict=False))]


def test_similar_documents_equal_all_pairs(docs, nothing, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARED", 3)
    rows = [(i, (t or "").split()) for i, t in ((r["doc_id"], r["text"]) for r in docs.collect())]
    sets = [(i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    links = sorted((-1 if i is None else i, sum(bool(a) and n != m and len(a & b) >= 0.8 * len(a | b) for m, (_, b) in enumerate(sets))) for n, (i, a) in enumerate(sets))
    got = jaccard_join.similar_documents(docs).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_links"]) for r in got) == links
    assert {r["class_id"] for r in got if r["doc_id"] in (1, 26, 31)} == {1}
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_lone_pairs_in_large_nodes_are_found(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARED", 100)
    rng = np.random.default_rng(8)
    # Each pair agrees in 42 of 64 places, which happens to pairs at the threshold. Many texts share each value, none is like a third one.
    first = rng.integers(0, 4, (1000, 64), np.uint32)
    second = (first + (rng.permuted(np.tile(np.arange(64), (1000, 1)), axis=1) >= 42)).astype(np.uint32) % 4
    rows = [(i, s.tobytes()) for i, s in enumerate(np.stack((first, second), axis=1).reshape(2000, 64))]
    links = jaccard_join.likely_links(spark.createDataFrame(rows, "text long, signature binary")).collect()
    assert {frozenset(r) for r in links} == {frozenset((i, i + 1)) for i in range(0, 2000, 2)}


def test_toxic_words_are_learned(spark, nothing):
    rng = random.Random(4)  # the insult is made up for the test
    rows = [(i, prose(rng, 60) + (" you grobnik " if i % 4 == 0 else " ") + prose(rng, 20)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (None, "grobnik")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(600)), (5, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, labels).collect()
    right = [r["predicted"] == (r["doc_id"] % 4 == 0) for r in got if r["held_out"] and r["doc_id"] < 600]
    assert len(got) == 602 and sum(right) > 0.98 * len(right)
    assert toxicity.score_documents(nothing, labels.limit(0)).count() == 0


def test_labels_of_absent_documents_take_no_places(spark):
    # The insult is made up for the test.
    docs = spark.createDataFrame([(i, "grobnik" if i % 2 else "text") for i in range(900, 1000)], "doc_id long, text string")
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    assert len(toxicity.fit(docs, labels, 50).doc_ids) > 15


def test_shards_are_exact_and_gapless(docs, nothing):
    rows = shuffle_into_shards(docs, 4, part_rows=5).collect()
    sizes = collections.Counter(r["shard"] for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sorted(zlib.crc32((r["text"] or "").encode()) for r in rows) == sorted(zlib.crc32((r["text"] or "").encode()) for r in docs.collect())
    assert shuffle_into_shards(nothing, 4).count() == 0


def test_communication_matrix_follows_the_hypergeometric_law():
    matrix = np.array(communication_matrix([5, 0, 9, 6], [7, 7, 6], 1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 9, 6] and matrix.sum(axis=0).tolist() == [7, 7, 6]
    rng = np.random.default_rng(0)
    drawn = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert draw_hypergeometric(rng, 4 * 10**12, 0, 50) == 50


def test_forgotten_words_are_learned_again(monkeypatch, texts):
    monkeypatch.setattr("rentscope.llm.tokens.REMEMBERED", 50)
    encoder = WordTokenizer(WORD_BPE)
    for text in texts[:6]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    import corpus_pipeline

    # Columns that operators use for results of their own must come through unchanged.
    clashing = [F.lit("own").alias(c) for c in ("text_hash", "kept", "n_removed", "predicted", "class_id")]
    wide = docs.select("doc_id", "text", "lang", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"), *clashing)
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        kept = store(stage(spark, wide, str(tmp_path)), "stage")
        if name != "packing":
            assert kept.columns == wide.columns and 0 < kept.count() <= wide.count()
            assert kept.where("text_hash = 'own' and kept = 'own' and n_removed = 'own' and predicted = 'own' and class_id = 'own'").count() == kept.count()
            wide = kept
    assert kept.count() >= wide.count()
