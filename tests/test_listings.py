"""Stored table and landed batches: round trips, upserts (batch and stream), history."""

import datetime
import json
import os
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from rentscope.operators import history, listings
from rentscope.schema import ARRAY_COLUMNS, BOOL_COLUMNS, DATA_COLUMNS, TABLE_COLUMNS
from rentscope.sources import buckets
from rentscope.sources import listings as listings_src
from rentscope.sources.tables import read_table, stream_table
from rentscope.streaming import upserts

from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _root(scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip("no tables")
    return root


@pytest.mark.parametrize("scale", SCALES)
def test_export_then_import_restores_flags_and_arrays(spark, scale):
    batches = read_table(spark, _root(scale), "listing_batches")
    back = listings_src.import_rows(listings_src.export_rows(batches))
    cols = ["id", "url", "price", *BOOL_COLUMNS, *ARRAY_COLUMNS]
    left = sorted(batches.select(*cols).collect(), key=repr)
    right = sorted(back.select(*cols).collect(), key=repr)
    assert left == right


def test_import_decodes_odd_text(spark):
    rows = spark.createDataFrame(
        [("a", 1, 0, '["x","▼"]', "not json", "2024-01-02 03:04:05"),
         ("b", 5, None, "[]", None, "2024-13-02 03:04:05"),
         ("c", 0, 1, '{"a":1}', "", "2024-01-02")],
        "id string, is_dealer int, has_tv int, photos string, price_history string, created_at string")
    got = {r["id"]: r for r in listings_src.import_rows(rows).collect()}
    assert got["a"]["is_dealer"] is True and got["a"]["has_tv"] is False
    assert got["a"]["photos"] == ["x", "▼"] and got["a"]["price_history"] == []
    assert got["a"]["created_at"] == datetime.datetime(2024, 1, 2, 3, 4, 5)
    assert got["b"]["has_tv"] is None and got["b"]["created_at"] is None and got["b"]["photos"] == []
    assert got["c"]["is_dealer"] is False and got["c"]["photos"] == [] and got["c"]["created_at"] is None
    assert got["c"]["url"] is None


@pytest.mark.parametrize("scale", SCALES)
def test_nest_then_flatten_is_identity(spark, scale):
    batches = read_table(spark, _root(scale), "listing_batches")
    keep = ["run_id", "page_no", "card_pos"]
    back = listings_src.flatten(listings_src.nest(batches, keep), keep)
    assert back.select(*DATA_COLUMNS, *keep).exceptAll(batches.select(*DATA_COLUMNS, *keep)).count() == 0
    assert back.count() == batches.count()


def _sequential_upsert(root):
    """Apply runs one after another with plain Python dicts."""
    con = duckdb.connect()
    cur = {r[0]: {"created_at": r[1], "updated_at": r[2], "price": r[3], "description": r[4]}
           for r in con.execute(f"SELECT id, TRY_CAST(created_at AS TIMESTAMP), TRY_CAST(updated_at AS TIMESTAMP), "
                                f"price, description FROM read_parquet('{root}/listing_rows.parquet')").fetchall()}
    rows = con.execute(f"SELECT run_id, page_no, card_pos, id, price, description, as_of "
                       f"FROM read_parquet('{root}/listing_batches.parquet')").fetchall()
    for run in sorted({r[0] for r in rows}):
        last = {}
        for run_id, page_no, card_pos, id_, price, desc, as_of in sorted(r for r in rows if r[0] == run):
            last[id_] = (price, desc, as_of)
        for id_, (price, desc, as_of) in last.items():
            created = cur[id_]["created_at"] if id_ in cur else as_of
            cur[id_] = {"created_at": created, "updated_at": as_of, "price": price, "description": desc}
    return cur


@pytest.mark.parametrize("scale", SCALES)
def test_apply_runs_equals_sequential_upserts(spark, scale):
    root = _root(scale)
    current = listings_src.import_rows(read_table(spark, root, "listing_rows"))
    table = listings.apply_runs(current, read_table(spark, root, "listing_batches"))
    got = {r["id"]: r.asDict() for r in table.select("id", "created_at", "updated_at", "price",
                                                     "description").collect()}
    want = _sequential_upsert(root)
    assert set(got) == set(want)
    for id_, w in want.items():
        for k, v in w.items():
            assert got[id_][k] == v, (id_, k)


def test_upsert_golden(spark):
    t0, t1 = datetime.datetime(2024, 1, 1), datetime.datetime(2025, 1, 1)
    current = listings_src.import_rows(spark.createDataFrame(
        [("a", "u", "t", "old text", "2024-01-01 00:00:00", "2024-01-01 00:00:00")],
        "id string, url string, title string, description string, created_at string, updated_at string"))
    batch = spark.createDataFrame(
        [("a", 1, 0, 0, None, t1), ("b", 1, 0, 1, "x", t1), ("b", 1, 1, 0, "y", t1)],
        "id string, run_id bigint, page_no int, card_pos int, description string, as_of timestamp_ntz")
    full = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).alias(c) for c in DATA_COLUMNS],
                        "run_id", "page_no", "card_pos", "as_of")
    table = {r["id"]: r for r in listings.apply_runs(current, full).collect()}
    assert table["a"]["description"] is None
    assert table["a"]["created_at"] == t0 and table["a"]["updated_at"] == t1
    assert table["b"]["description"] == "y" and table["b"]["created_at"] == t1
    counts = listings.upsert_counts(current.select("id"), full.withColumn("category", F.lit(1))).first()
    assert (counts["rows"], counts["inserted"], counts["updated"]) == (3, 1, 2)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_with_late_runs_and_restart_equals_batch(spark, scale):
    root = _root(scale)
    batches = read_table(spark, root, "listing_batches")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = os.path.join(landing, "listing_batches.parquet")
    runs = [r[0] for r in batches.select("run_id").distinct().collect()]
    random.Random(7).shuffle(runs)
    groups = [runs[i::4] for i in range(4)]
    work = os.path.join(landing, "table")
    current = listings_src.import_rows(read_table(spark, root, "listing_rows"))
    upserts.bootstrap(current, work)
    for i, group in enumerate(groups):
        batches.where(F.col("run_id").isin(group)).write.mode("append").parquet(land)
        if i in (1, 3):
            q = upserts.start_incremental_upsert(
                stream_table(spark, landing, "listing_batches", max_files_per_trigger=1),
                work, os.path.join(landing, "checkpoint"))
            q.awaitTermination()
    got = upserts.current_table(spark, work)
    want = listings.apply_runs(current, batches).select(*TABLE_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    counts = upserts.run_counts(spark, work)
    exact = listings.upsert_counts(read_table(spark, root, "listing_rows").select("id"), batches)
    assert counts.exceptAll(exact).count() == 0 and exact.exceptAll(counts).count() == 0


def test_replayed_micro_batch_changes_nothing(spark):
    root = _root("sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current = listings_src.import_rows(read_table(spark, root, "listing_rows"))
    upserts.bootstrap(current, work)
    batch = read_table(spark, root, "listing_batches")
    upserts.apply_micro_batch(batch, 0, work)
    first = upserts.current_table(spark, work).collect()
    upserts.apply_micro_batch(batch, 0, work)
    assert buckets.latest_version(spark, f"{work}/state") == 1
    merged_twice = listings.merge_runs(
        upserts.current_state(spark, work),
        batch.select(*DATA_COLUMNS, "run_id", "page_no", "card_pos", "as_of")).select(*TABLE_COLUMNS)
    assert sorted(first, key=repr) == sorted(merged_twice.collect(), key=repr)


def test_an_upsert_writes_only_the_buckets_it_touches(spark, tmp_path):
    from rentscope.plans import store

    table = str(tmp_path)
    current = listings_src.import_rows(read_table(spark, _root("sf0.01"), "listing_rows"))
    batch = read_table(spark, _root("sf0.01"), "listing_batches")
    store.write_listings(batch.limit(0), table, current)
    start = buckets._folders(spark, f"{table}/state")
    assert buckets.unused_folders(spark, f"{table}/state") == []

    one = batch.where("id != '7000001'").limit(1)
    for _ in range(2):
        store.write_listings(one, table)
    after = buckets._folders(spark, f"{table}/state")
    changed = [b for b in start if start[b] != after[b]]
    assert changed == buckets.touched(spark, f"{table}/state", one) and len(changed) == 1
    want = listings.apply_runs(current, one)
    got = store.read_listings_table(spark, table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # The folder of the second version is still named by one of the newest two.
    assert buckets.unused_folders(spark, f"{table}/state") == [f"{table}/state/{start[changed[0]]}"]


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


@pytest.mark.parametrize("scale", SCALES)
def test_repost_clusters_match_union_find(spark, scale):
    root = _root(scale)
    rows = duckdb.sql(f"SELECT id, photos FROM read_parquet('{root}/listing_rows.parquet')").fetchall()
    by_file, ids = {}, []
    for id_, photos in rows:
        ids.append(id_)
        try:
            links = json.loads(photos) if photos else []
        except ValueError:
            links = []
        if not isinstance(links, list):
            links = []
        for link in links:
            tail = str(link).rsplit("/", 1)[-1].split(".", 1)
            if len(tail) == 2 and tail[0].isdigit() and "/" in str(link):
                by_file.setdefault(tail[0], []).append(id_)
    pairs = [(members[0], m) for members in by_file.values() for m in members[1:]]
    find = _components(pairs)
    for id_ in ids:
        find(id_)
    sizes = {}
    for id_ in ids:
        sizes[find(id_)] = sizes.get(find(id_), 0) + 1
    got = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in history.repost_clusters(listings_src.import_rows(read_table(spark, root, "listing_rows"))).collect()}
    want = {id_: (find(id_), sizes[find(id_)]) for id_ in ids}
    assert got == want


def test_streaming_jobs_equal_batch_jobs(spark):
    from rentscope.plans import jobs
    from rentscope.streaming import jobs as stream_jobs

    root = _root("sf0.01")
    a = stream_jobs.streaming_ingest_captures(spark, root)
    b = jobs.ingest_captures(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    overview = stream_jobs.streaming_district_overview(spark, root)
    final = listings.apply_runs(jobs.read_listings(spark, root), read_table(spark, root, "listing_batches"))
    from rentscope.operators.reports import district_overview
    want = district_overview(final)
    assert overview.exceptAll(want).count() == 0 and want.exceptAll(overview).count() == 0


def test_write_listings_publishes_snapshots(spark):
    from rentscope.plans.store import read_listings_table, write_listings

    root = _root("sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current = listings_src.import_rows(read_table(spark, root, "listing_rows"))
    batches = read_table(spark, root, "listing_batches")
    runs = sorted(r[0] for r in batches.select("run_id").distinct().collect())
    assert read_listings_table(spark, work).count() == 0
    first = write_listings(batches.where(F.col("run_id").isin(runs[::2])), work, current)
    second = write_listings(batches.where(~F.col("run_id").isin(runs[::2])), work)
    assert (first, second) == (1, 2)
    want = listings.apply_runs(current, batches).select(*TABLE_COLUMNS)
    got = read_listings_table(spark, work)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_union_batches_keeps_every_row(spark):
    a = spark.createDataFrame([("x", 1, 0, 0), ("x", 1, 0, 0)], "id string, run_id bigint, page_no int, card_pos int")
    b = spark.createDataFrame([("y", 1, 1, 0, "t")], "id string, run_id bigint, page_no int, card_pos int, title string")
    out = listings.union_batches(a, b).collect()
    assert len(out) == 3 and sum(1 for r in out if r["title"] is None) == 2


def test_malformed_arrays_are_reported_and_read_as_empty(spark):
    from pyspark.sql import functions as F

    from rentscope.functions.json import is_string_array_json, string_array_or_empty

    rows = spark.createDataFrame([("['a']",), ('["a"] junk',), ('["a"]',), ("[]",), (None,)], "t string")
    got = [tuple(r) for r in rows.select(is_string_array_json(F.col("t")), string_array_or_empty(F.col("t"))).collect()]
    assert got == [(False, []), (False, []), (True, ["a"]), (True, []), (False, [])]


def test_one_write_of_all_runs_reports_each(spark):
    from rentscope.plans import jobs

    root = data_dir("sf0.01")
    got = {r["run_id"]: r.asDict() for r in jobs.write_listings(spark, root).collect()}
    ids = read_table(spark, root, "listing_batches").select("id").distinct().count()
    assert sum(r["stored"] for r in got.values()) == ids
    counts = {r["run_id"]: (r["inserted"], r["updated"]) for r in jobs.upsert_counts(spark, root).collect()}
    assert {k: (r["inserted"], r["updated"]) for k, r in got.items()} == counts


def test_only_arrays_of_strings_are_good_json(spark):
    from rentscope.functions.json import is_string_array_json

    good, bad = ["[]", '["a"]', '["a", ""]'], ['["a", null]', "[null]", "[1]", '["a", 1]', "{}", "x", "", '["a"']
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    assert [r[0] for r in rows.select(is_string_array_json(F.col("text"))).collect()] == [True] * len(good) + [False] * len(bad)
