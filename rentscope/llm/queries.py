"""The corpus operators on the corpus tables, with the settings meant for production.

Each query takes (spark, tables_dir), reads whole tables and returns one row per input row
(or per piece of a document) with digests that let the result be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.alignment import COUNTS, align_tokens
from rentscope.llm.jaccard_join import similar_documents
from rentscope.llm.manifest import digest, folded, prove_rows, siblings
from rentscope.llm.packing import pack, token_pieces
from rentscope.llm.quality_rules import judge_documents
from rentscope.llm.sentencepieces import encode_and_decode
from rentscope.llm.sharding import shuffle_into_shards
from rentscope.llm.simhash import compare_with_next
from rentscope.llm.suffix_dedup import remove_repeats
from rentscope.llm.token_files import read_token_files, write_token_files
from rentscope.llm.toxicity import score_documents
from rentscope.llm.vector_search import nearest_vectors
from rentscope.llm.warc import read_archives, write_archives
from rentscope.storage import job_dir

#: Id that ends each document in token files and packed sequences.
END_ID = 1
#: Tokens of a training sequence.
SEQUENCE = 4096
#: Shards that documents are dealt into.
SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _word_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents and number of links of every document."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    archives = write_archives(_table(spark, tables_dir, "pages"), job_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    docs = _table(spark, tables_dir, "documents")
    files = write_token_files(docs, job_dir(spark, "tokens"), _word_bpe(), END_ID)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's tokens in as few training sequences as possible."""
    pieces = token_pieces(_table(spark, tables_dir, "documents"), _word_bpe(), END_ID, SEQUENCE)
    return pack(pieces, SEQUENCE)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into shards with equal numbers of rows and describe each one's place."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length("text") + F.lit(1).cast("long")).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, with how near each is to an edited and to the next text."""
    return compare_with_next(_table(spark, tables_dir, "documents"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents as sentence pieces, decode them again and describe both results."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_and_decode(_table(spark, tables_dir, "documents"), model)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled documents that it rests on."""
    return score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus and describe what is left of each document."""
    cut = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the root of the table, and find those whose text lost its line breaks.

    Documents with an even checksum of their doc_id are checked in a form without line breaks.
    """
    docs = _table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    seen = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest(*fields, F.col("text")).alias("leaf"), digest(*fields, seen).alias("seen"))
    proved = prove_rows(leaves, F.col("leaf"), "source", "doc_id")
    proved = proved.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"), folded(F.col("row.seen"), F.col("steps")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the greatest inner product for every hundredth one."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the matching groups."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(_table(spark, tables_dir, "documents"), *files, digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
