"""The stored listings table: interchange rows, typed rows, nesting and snapshots.

The stored table is exported as *interchange rows*: 0/1 integers for the 30 yes/no
columns, JSON text for the two list columns and ``YYYY-MM-DD HH:MM:SS`` text for the
audit times. Jobs work on *typed rows* (booleans, ``array<string>``, timestamps).

Writes go to a new snapshot folder ``<root>/v=<version>.<token>``; Spark's ``_SUCCESS``
marker makes a snapshot visible, so readers never see a partial write and the folder
being read is never overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.json import array_to_json_or_null, is_string_array_json, string_array_or_empty
from rentscope.schema import (
    ARRAY_COLUMNS, BOOL_COLUMNS, DATA_COLUMNS, NESTED_GROUPS, NESTED_TOP, TABLE_COLUMNS,
    TABLE_SCHEMA, TYPES,
)
from rentscope.storage import list_children, path_exists

_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _read_time(col: str):
    c = F.col(col)
    return F.when(c.rlike(_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def import_rows(rows: DataFrame) -> DataFrame:
    """Interchange rows to typed rows: all 59 data columns plus created_at, updated_at.

    Flags: null stays null, 0 is false, any other integer true. Lists: a JSON array
    becomes an array in order; null, empty, malformed or non-array text becomes ``[]``.
    Times: the exact ``YYYY-MM-DD HH:MM:SS`` shape, else null. Everything else is
    copied unchanged; columns absent from the input read as null.
    """
    present = set(rows.columns)
    out = []
    for name in TABLE_COLUMNS:
        src = F.col(name) if name in present else F.lit(None)
        if name in BOOL_COLUMNS:
            out.append((src.cast("int") != 0).alias(name))
        elif name in ARRAY_COLUMNS:
            out.append(string_array_or_empty(src.cast("string")).alias(name))
        elif name in ("created_at", "updated_at"):
            out.append(_read_time(name).alias(name) if name in present
                       else F.lit(None).cast("timestamp_ntz").alias(name))
        else:
            out.append(src.cast(TYPES[name]).alias(name))
    return rows.select(*out)


def export_rows(typed: DataFrame) -> DataFrame:
    """Typed rows to interchange rows (the 59 data columns).

    Booleans become 1/0/null; arrays become JSON text and an empty array becomes null.
    """
    out = []
    for name in DATA_COLUMNS:
        c = F.col(name)
        if name in BOOL_COLUMNS:
            out.append(c.cast("int").alias(name))
        elif name in ARRAY_COLUMNS:
            out.append(array_to_json_or_null(c).alias(name))
        else:
            out.append(c.alias(name))
    return typed.select(*out)


def bad_json_rows(rows: DataFrame) -> DataFrame:
    """Stored rows whose photos or price_history text is not a JSON array of strings."""
    parts = [
        rows.where(F.col(col).isNotNull() & ~is_string_array_json(F.col(col)))
        .select("id", F.lit(col).alias("column"), F.col(col).alias("value"))
        for col in ARRAY_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def nest(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flat data columns to the nested record: 8 top-level fields and 7 sub-records."""
    keep = keep or []
    groups = [F.struct(*[F.col(c) for c in cols]).alias(name) for name, cols in NESTED_GROUPS.items()]
    return flat.select(*NESTED_TOP, *groups, *keep)


def flatten(nested: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested records back to the 59 flat data columns, taken out by name."""
    keep = keep or []
    cols = []
    owner = {c: g for g, members in NESTED_GROUPS.items() for c in members}
    for name in DATA_COLUMNS:
        cols.append(F.col(f"{owner[name]}.{name}").alias(name) if name in owner else F.col(name))
    return nested.select(*cols, *keep)


def _complete_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    found = []
    for name in list_children(spark, root):
        head = name.split(".", 1)[0]
        if head.startswith("v=") and head[2:].isdigit():
            if path_exists(spark, f"{root}/{name}/_SUCCESS"):
                found.append((int(head[2:]), name))
    return sorted(found)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the complete snapshots below ``root``, oldest first."""
    return sorted({version for version, _ in _complete_snapshots(spark, root)})


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Newest complete snapshot version below ``root``, or None."""
    found = _complete_snapshots(spark, root)
    return found[-1][0] if found else None


def _complete_path(spark: SparkSession, root: str, version: int) -> str | None:
    names = [n for v, n in _complete_snapshots(spark, root) if v == version]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The typed table at ``version`` (default: newest complete); empty when none."""
    if version is None:
        version = latest_version(spark, root)
    path = None if version is None else _complete_path(spark, root, version)
    if path is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.parquet(path)


def write_snapshot(table: DataFrame, root: str, version: int) -> str:
    """Write a complete snapshot of ``version`` into a new folder and return its path.

    If a complete snapshot of that version already exists it is returned instead, so
    writing a version twice (a replayed stream batch) is idempotent. A folder left
    by a failed attempt is never reused or overwritten.
    """
    spark = table.sparkSession
    done = _complete_path(spark, root, version)
    if done is not None:
        return done
    path = f"{root.rstrip('/')}/v={version:012d}.{uuid.uuid4().hex}"
    table.write.mode("errorifexists").parquet(path)
    return path


def read_all_versions(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every complete version below ``root`` (one per version); empty when none."""
    latest: dict[int, str] = {}
    for version, name in _complete_snapshots(spark, root):
        latest[version] = name
    paths = [f"{root.rstrip('/')}/{name}" for _, name in sorted(latest.items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
