"""Ingesting captured pages as they land.

Each micro-batch tokenizes only the captures that just arrived and stages the compact
results (capture metadata without HTML, raw cards, detail records) in folders by
run, keyed by the micro-batch id so a replay rewrites nothing. Only the runs touched
by the micro-batch are then re-derived from their staged data: which capture counts
for a page, where the run stops and which detail page enriches a card can all change
when a late capture lands. Each re-derived run replaces that run's earlier cards;
only the ids those runs carried before or carry now are recomputed (from the stored
listings and every run's latest cards, in run_id order), and only the buckets of the
table that hold such ids are written anew. Runs without
``finished_at`` store nothing until it is set; then the next micro-batch, or
:func:`store_finished_runs`, derives them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentscope.marketplace import DEFAULT_PROFILE, SiteProfile
from rentscope.operators.listings import apply_runs
from rentscope.plans.ingest import frames_from_parsed, parse_captures, stored_runs_batch
from rentscope.schema import CAPTURES_SCHEMA, TABLE_SCHEMA
from rentscope.sources import buckets
from rentscope.storage import list_children, path_exists, shared_dir

#: Table versions between two micro-batches, for runs stored without new captures: more than any stream uses.
VERSIONS_PER_EPOCH = 1 << 32
#: Folders that the runs of a micro-batch are dealt to, so that the number of files doesn't grow with the number of runs.
RUN_PARTS = 64
MARKS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("finished", T.BooleanType())])


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _complete_attempts(spark, root: str) -> dict[int, str]:
    """epoch -> attempt folder of one complete write per epoch below ``root``."""
    done = {}
    for epoch_dir in list_children(spark, root):
        if not epoch_dir.startswith("epoch=") or not epoch_dir[6:].isdigit():
            continue
        for attempt in sorted(list_children(spark, f"{root}/{epoch_dir}")):
            if attempt.startswith("attempt=") and path_exists(spark, f"{root}/{epoch_dir}/{attempt}/_SUCCESS"):
                done[int(epoch_dir[6:])] = attempt[8:]
                break
    return done


def _run_part() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_PARTS)).cast("int")


def _write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write ``df`` for one micro-batch as ``epoch=<e>/attempt=<token>/run_part=<n>``;
    nothing is written when a complete attempt of that epoch exists, and a failed
    attempt is left aside, never reused."""
    if epoch in _complete_attempts(df.sparkSession, root):
        return
    parts = df.withColumn("run_part", _run_part()).hint("rebalance", "run_part")
    parts.write.partitionBy("run_part").parquet(f"{root.rstrip('/')}/epoch={epoch}/attempt={uuid.uuid4().hex}")


def _read_epochs(spark, root: str, schema: T.StructType, runs: DataFrame | None = None) -> DataFrame:
    """Every complete epoch below ``root`` as one table (with ``epoch``), optionally only
    the given runs; epoch, attempt and run_part are folder partitions, so Spark reads
    only the folders that pass."""
    done = _complete_attempts(spark, root)
    full = T.StructType([f for f in schema.fields if f.name != "epoch"]
                        + [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType()),
                           T.StructField("run_part", T.IntegerType())])
    if not done:
        return spark.createDataFrame([], full).drop("attempt", "run_part")
    df = spark.read.schema(full).parquet(root)
    df = df.where(F.concat_ws(":", F.col("epoch").cast("string"), F.col("attempt"))
                  .isin([f"{e}:{a}" for e, a in done.items()])).drop("attempt")
    if runs is not None:
        parts = [r[0] for r in runs.select(_run_part()).distinct().collect()]
        df = df.where(F.col("run_part").isin(parts)).join(F.broadcast(runs), "run_id", "left_semi")
    return df.drop("run_part")


def apply_capture_batch(batch: DataFrame, epoch_id: int, root: str, current: DataFrame,
                        crawl_runs: DataFrame, categories: DataFrame,
                        profile: SiteProfile = DEFAULT_PROFILE) -> None:
    """Stage one micro-batch of captures, re-derive the runs it touches and write the
    table's next version."""
    _apply(batch, (epoch_id + 1) * VERSIONS_PER_EPOCH, root, current, crawl_runs, categories, profile)


def store_finished_runs(root: str, current: DataFrame, crawl_runs: DataFrame, categories: DataFrame,
                        profile: SiteProfile = DEFAULT_PROFILE) -> None:
    """Store runs that have finished since their last capture landed, as a version of its own."""
    spark = current.sparkSession
    latest = buckets.latest_version(spark, _path(root, "table"))
    if latest is not None and not _finished_since(spark, root, crawl_runs).isEmpty():
        nothing = spark.createDataFrame([], CAPTURES_SCHEMA)
        _apply(nothing, latest + 1, root, current, crawl_runs, categories, profile)


def _finished_since(spark, root: str, crawl_runs: DataFrame) -> DataFrame:
    """Runs that had not finished when they were last derived, but have by now."""
    marks = _read_epochs(spark, _path(root, "run_versions"), MARKS)
    last = marks.groupBy("run_id").agg(F.max_by("finished", "epoch").alias("finished"))
    return last.where("not finished").join(crawl_runs.where("finished_at is not null"), "run_id", "left_semi").select("run_id")


def _apply(batch: DataFrame, version: int, root: str, current: DataFrame, crawl_runs: DataFrame,
           categories: DataFrame, profile: SiteProfile) -> None:
    spark = batch.sparkSession
    shared_dir(spark)
    table_root = _path(root, "table")
    latest = buckets.latest_version(spark, table_root)
    if latest is not None and latest >= version:
        return
    raw_cards, details = parse_captures(batch, profile)
    meta = batch.select("capture_id", "run_id", "url", "status", "fetched_at")
    staged = {"meta": meta, "cards": raw_cards, "details": details}
    for name, df in staged.items():
        _write_epoch(df, _path(root, "staging", name), version)
    # The runs of one micro-batch: a handful of ids, broadcast to prune the staged folders.
    touched = meta.select("run_id").union(_finished_since(spark, root, crawl_runs)).distinct().checkpoint()
    touched_runs = F.broadcast(touched)
    parts = {name: _read_epochs(spark, _path(root, "staging", name), df.schema, touched_runs).drop("epoch")
             for name, df in staged.items()}
    frames = frames_from_parsed(parts["meta"], parts["cards"], parts["details"], crawl_runs, categories, profile)
    # HTTP errors of this micro-batch and the rejected cards of the re-derived runs.
    errors = meta.where(~F.coalesce(F.col("status") < 400, F.lit(False)))
    _write_epoch(errors, _path(root, "http_errors"), version)
    _write_epoch(frames.rejects, _path(root, "rejects"), version)
    run_cards = stored_runs_batch(frames.enriched, crawl_runs)
    _write_epoch(run_cards, _path(root, "run_cards"), version)
    finished = crawl_runs.where("finished_at is not null").select("run_id", F.lit(True).alias("finished"))
    marks = touched.join(finished, "run_id", "left").select("run_id", F.coalesce("finished", F.lit(False)).alias("finished"))
    _write_epoch(marks, _path(root, "run_versions"), version)
    versions = _read_epochs(spark, _path(root, "run_versions"), MARKS) \
        .groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    cards_root = _path(root, "run_cards")
    latest_cards = _read_epochs(spark, cards_root, run_cards.schema).join(versions, ["run_id", "epoch"])
    if latest is None:
        buckets.create(apply_runs(current, latest_cards.drop("epoch")), table_root, version)
    else:
        # Only ids carried by the touched runs, before or after this micro-batch, can
        # change: they are recomputed from every run's latest cards.
        touched_cards = _read_epochs(spark, cards_root, run_cards.schema, touched_runs)
        earlier = touched_cards.where(F.col("epoch") < version)
        before = earlier.join(earlier.groupBy("run_id").agg(F.max("epoch").alias("epoch")), ["run_id", "epoch"])
        after = touched_cards.where(F.col("epoch") == version)
        affected = before.select("id").union(after.select("id")).distinct()
        redone = apply_runs(current.join(affected, "id", "left_semi"),
                            latest_cards.join(affected, "id", "left_semi").drop("epoch"))
        affected_buckets = buckets.touched(spark, table_root, affected)
        previous = buckets.read(spark, table_root, TABLE_SCHEMA, affected_buckets)
        kept = previous.join(affected, "id", "left_anti")
        buckets.replace(kept.unionByName(redone), table_root, affected_buckets, version)


def start_capture_ingest(captures: DataFrame, root: str, checkpoint: str, current: DataFrame,
                         crawl_runs: DataFrame, categories: DataFrame,
                         profile: SiteProfile = DEFAULT_PROFILE, available_now: bool = True) -> StreamingQuery:
    """Start the stream over landed captures (a streaming DataFrame with a declared schema)."""
    writer = (captures.writeStream
              .foreachBatch(lambda df, epoch: apply_capture_batch(df, epoch, root, current, crawl_runs,
                                                                  categories, profile))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def captured_table(spark, root: str) -> DataFrame:
    """The newest complete table written by the capture stream."""
    return buckets.read(spark, _path(root, "table"), TABLE_SCHEMA)
