"""Typed reads of the project's tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.schema import TABLE_SCHEMAS
from rentscope.storage import is_dir, path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Columns missing from the files read as null; a table that was never written reads
    as empty.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """Read ``<root>/<name>.parquet`` as a stream of landed files, declared schema.

    The table may be a folder that files land in, or a single file (then the stream
    watches ``root`` for files of that name).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
