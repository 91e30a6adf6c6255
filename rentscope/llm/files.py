"""Working folders and binary files that executors write to shared storage."""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.storage import job_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder below the session's checkpoint folder and read them back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_rows(rows: DataFrame, most: int) -> DataFrame:
    """Up to `most` rows, those whose doc_ids have the least hashes.

    Rows beyond a bound that leaves slightly more than wanted are dropped where they are, so that tasks
    together send on about `most` rows, however many tasks there are.
    """
    total, order = rows.count(), F.xxhash64("doc_id")
    if total > most:
        share = min(1.0, (most + 10 * most**0.5) / total)
        rows = rows.where(order <= int((share - 0.5) * (2**64 - 2**11)))
    return rows.orderBy(order, *rows.columns).limit(most)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


@contextlib.contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """A file with a name of its own, so that a repeated task never touches an earlier one's.

    Readers learn the names from the rows that finished tasks return; what a failed task
    has left is never read.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, inner = _open(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        yield path, out


def open_file(path: str) -> BinaryIO:
    system, inner = _open(path)
    return system.open_input_file(inner)


def stored_batches(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a stored table, at most `rows` at a time."""
    system, inner = _open(folder)
    yield from dataset.dataset(inner, format="parquet", filesystem=system).to_batches(batch_size=rows, batch_readahead=1, fragment_readahead=1)
