"""Turns crawled documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents the one before kept. All
but the last return the columns of documents. Between stages the documents are written as
Parquet below the session's checkpoint folder, so a lost executor costs one stage at most.

Rows that share a doc_id are judged alike: if one is rejected, all go. Rows without a doc_id
can't be told apart by a judgement and stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.files import store
from rentscope.llm.jaccard_join import similar_documents
from rentscope.llm.packing import pack, token_pieces
from rentscope.llm.quality_rules import judge_documents
from rentscope.llm.suffix_dedup import remove_repeats
from rentscope.llm.toxicity import score_documents

#: Id that ends each document, and tokens of a training sequence.
END_ID, SEQUENCE = 1, 4096


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = judge_documents(docs, _labels(spark, tables_dir)).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't resemble toxic examples."""
    rejected = score_documents(docs, _labels(spark, tables_dir)).where("predicted = 1").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest doc_id; of repeated rows, one."""
    copies = similar_documents(docs).where("doc_id != class_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    rows = kept.select("doc_id", F.xxhash64("text").alias("text"), F.struct("*").alias("row"))
    return rows.dropDuplicates(["doc_id", "text"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages that stand earlier in the corpus.

    A character that a cut splits goes too; n_chars is counted anew.
    """
    # Names of their own keep the documents' columns apart from the results of the step.
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    cut = remove_repeats(docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(name) for c, name in own.items())), whole_characters=True)
    text = F.col("kept").cast("string")
    anew = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*((anew[c] if c in anew else F.col(own[c])).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, END_ID, SEQUENCE), SEQUENCE)


STAGES = [
    ("quality rules", drop_poor_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
