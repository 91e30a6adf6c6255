"""A table stored in buckets of ids, so that an update rewrites only the buckets it touches.

``<root>/data/<token>/bucket=<n>`` holds the rows of one bucket as one write left them.
``<root>/manifest`` holds one small table per version that names the current folder of
every bucket. A version becomes visible with its manifest, so readers see the old or the
new table and never a part, and folders that no manifest in use names can be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentscope.sources import listings as snapshots
from rentscope.storage import list_children

#: Rows of a bucket that a new table aims at.
BUCKET_ROWS = 1_000_000
FEWEST = 16


def _manifest(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Newest complete version of the table below ``root``, or None."""
    return snapshots.latest_version(spark, _manifest(root))


def _folders(spark: SparkSession, root: str, version: int | None = None) -> dict[int, str]:
    """The folder of each bucket, relative to ``root``; at most one entry per bucket."""
    return {r["bucket"]: r["folder"] for r in snapshots.read_snapshot(spark, _manifest(root), version).collect()}


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")


def touched(spark: SparkSession, root: str, ids: DataFrame) -> list[int]:
    """Buckets that hold, or would hold, the given ids."""
    count = len(_folders(spark, root))
    return sorted(r[0] for r in ids.select(_bucket(count)).distinct().collect())


def read(spark: SparkSession, root: str, schema: StructType, only: list[int] | None = None,
         version: int | None = None) -> DataFrame:
    """The table, or only some of its buckets; empty before any write."""
    if latest_version(spark, root) is None:
        return spark.createDataFrame([], schema)
    folders = _folders(spark, root, version)
    paths = [f"{root.rstrip('/')}/{folder}" for bucket, folder in folders.items()
             if folder and (only is None or bucket in only)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(rows: DataFrame, root: str, count: int, buckets: list[int]) -> dict[int, str | None]:
    """Write the rows into a new folder; return where each of ``buckets`` lies now (None when it is empty)."""
    data = f"data/{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/{data}"
    rows.withColumn("bucket", _bucket(count)).repartition("bucket").write.partitionBy("bucket").parquet(path)
    written = set(list_children(rows.sparkSession, path))
    return {b: f"{data}/bucket={b}" if f"bucket={b}" in written else None for b in buckets}


def _publish(spark: SparkSession, root: str, folders: dict[int, str | None], version: int) -> None:
    manifest = spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
    snapshots.write_snapshot(manifest, _manifest(root), version)


def create(table: DataFrame, root: str, version: int = 0) -> None:
    """Write a whole table as ``version``, unless some version exists already."""
    spark = table.sparkSession
    if latest_version(spark, root) is None:
        count = max(FEWEST, table.count() // BUCKET_ROWS)
        _publish(spark, root, _write(table, root, count, list(range(count))), version)


def replace(rows: DataFrame, root: str, buckets: list[int], version: int) -> None:
    """Publish ``version``, in which ``rows`` are all that the given buckets hold.

    All other buckets keep their files. A version that is complete already stays as it is.
    """
    spark = rows.sparkSession
    if latest_version(spark, root) < version:
        folders = _folders(spark, root)
        _publish(spark, root, folders | (_write(rows, root, len(folders), buckets) if buckets else {}), version)


def unused_folders(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Data folders that none of the newest ``keep`` versions names.

    Nothing reads them once readers of older versions are done, so their owner may delete
    them. Don't ask while a write is under way: its folder isn't named by any version yet.
    """
    used = set()
    for version in snapshots.versions(spark, _manifest(root))[-keep:]:
        used |= {folder for folder in _folders(spark, root, version).values() if folder}
    data = f"{root.rstrip('/')}/data"
    written = [f"data/{token}/{bucket}" for token in list_children(spark, data)
               for bucket in list_children(spark, f"{data}/{token}") if bucket.startswith("bucket=")]
    return sorted(f"{root.rstrip('/')}/{folder}" for folder in written if folder not in used)
