"""Captured pages to the listings table, checked against a plain-Python walk of the runs."""

import datetime
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from rentscope.operators import cards, crawl, details
from rentscope.plans import jobs
from rentscope.sources.tables import read_table

from .conftest import data_dir

BASE = "https://rentals.example"
CHECKED = ["url", "title", "price", "currency", "price_period", "image_url", "is_dealer", "district",
           "rooms", "floor_area", "floor", "total_floors", "address", "description", "has_tv", "elevator",
           "balcony", "max_guests", "seller_name", "seller_rating", "photos", "price_history",
           "posted_date", "renewed_date", "created_at", "updated_at"]


def _fetch(root, sql):
    return duckdb.sql(sql.replace("{root}", root)).fetchall()


def extracted(spark, root):
    """Cards by run and page and details by run and page, as the extraction finds them."""
    captures = read_table(spark, root, "captures")
    by_page = {}
    for row in cards.card_fields(crawl.category_page_cards(captures)).collect():
        by_page.setdefault((row["run_id"], row["page_url"]), []).append(row.asDict())
    found = details.parse_details(crawl.detail_page_fragments(captures)).collect()
    return by_page, {(row["run_id"], row["url"]): row.asDict() for row in found}


def walk_runs(root, cards_by_page, details_by_page):
    """Every step from extracted pages to the table in plain Python: (table by id, summary by run)."""
    caps = _fetch(root, "SELECT capture_id, run_id, url, status, fetched_at, html FROM '{root}/captures.parquet'")
    runs = _fetch(root, "SELECT run_id, category, finished_at, max_pages, fetch_details FROM '{root}/crawl_runs.parquet'")
    cats = {c: (p, d) for c, p, d in _fetch(root, "SELECT category, path, district_codes FROM '{root}/categories.parquet'")}
    latest = {}
    for cid, run, url, status, fetched, html in caps:
        if status is not None and status < 400:
            if (run, url) not in latest or (fetched, cid) > latest[(run, url)][:2]:
                latest[(run, url)] = (fetched, cid, html)
    summary, stored = {}, []
    for run, category, finished, max_pages, fetch_details in sorted(runs):
        if max_pages is None:
            pns = [int(m.group(1)) if (m := re.search(r"[?&]pn=(\d+)", u)) else 0
                   for _, r, u, _, _, _ in caps if r == run and "/en/category/" in u]
            last = max(pns) if pns else 0
        else:
            last = max_pages - 1
        path, codes = cats.get(category, (None, None))
        run_cards, pages_kept = [], 0
        for page in range(0, last + 1):
            url = None if path is None else f"{BASE}{path}?n={codes}" + (f"&pn={page}" if page > 0 else "")
            got = latest.get((run, url))
            found = sorted(cards_by_page.get((run, url), []), key=lambda r: r["card_pos"]) if got else []
            if not found:
                break
            pages_kept += 1
            for card in found:
                rec = {**card, "title": card["title"] or "", "page_no": page, "photos": [], "price_history": []}
                if rec["id"] is not None and rec["url"] is not None:
                    run_cards.append(rec)
        enriched = 0
        for rec in run_cards:
            det = latest.get((run, rec["url"])) if fetch_details else None
            if det is not None and "/en/item/" in rec["url"]:
                enriched += 1
                for k, v in details_by_page[(run, rec["url"])].items():
                    if k in ("run_id", "url"):
                        continue
                    if k in ("photos", "price_history"):
                        rec[k] = v
                    elif v is not None:
                        rec[k] = v
        summary[run] = {"pages_kept": pages_kept, "cards": len(run_cards), "enriched": enriched}
        if finished is not None:
            stored.append((run, finished, run_cards))
    table = {}
    for id_, created, updated in _fetch(root, "SELECT id, created_at, updated_at FROM '{root}/listing_rows.parquet'"):
        def when(t):
            ok = t is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t)
            try:
                return datetime.datetime.fromisoformat(t) if ok else None
            except ValueError:
                return None
        table[id_] = {"created_at": when(created), "updated_at": when(updated), "_stored": True}
    for run, finished, run_cards in stored:
        last = {}
        for rec in sorted(run_cards, key=lambda r: (r["page_no"], r["card_pos"])):
            last[rec["id"]] = rec
        inserted = 0
        for id_, rec in last.items():
            old = table.get(id_)
            if old is None:
                inserted += 1
            row = {k: rec.get(k) for k in CHECKED}
            row["created_at"] = old["created_at"] if old else finished
            row["updated_at"] = finished
            table[id_] = row
        summary[run]["inserted"] = inserted
        summary[run]["updated"] = len(run_cards) - inserted
    return table, summary


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_ingest_matches_plain_python(spark, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip("no tables")
    want, want_summary = walk_runs(root, *extracted(spark, root))
    got = {r["id"]: r.asDict() for r in jobs.ingest_captures(spark, root).collect()}
    assert set(got) == set(want)
    for id_, w in want.items():
        if w.get("_stored"):
            assert got[id_]["created_at"] == w["created_at"]
            continue
        for k in CHECKED:
            assert got[id_][k] == w[k], (id_, k)
    summary = {r["run_id"]: r.asDict() for r in jobs.crawl_run_summary(spark, root).collect()}
    for run, s in want_summary.items():
        for k, v in s.items():
            assert summary[run][k] == v, (run, k)
        if "inserted" not in s:
            assert summary[run]["inserted"] == 0 and summary[run]["updated"] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_capture_stream_with_late_pages_and_restart_equals_batch(spark, scale):
    import tempfile

    from pyspark.sql import functions as F

    from rentscope.sources.tables import stream_table
    from rentscope.streaming import captures as capture_stream

    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip("no tables")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = os.path.join(landing, "captures.parquet")
    captures = read_table(spark, root, "captures")
    # Pages land in an order unrelated to their runs: detail pages before or after
    # their category pages, retried fetches in later files.
    groups = [captures.where(F.pmod(F.xxhash64("capture_id"), F.lit(5)) == g) for g in (3, 0, 4, 1, 2)]
    current = jobs.read_listings(spark, root)
    args = (current, read_table(spark, root, "crawl_runs"), read_table(spark, root, "categories"))
    work = os.path.join(landing, "work")
    for i, group in enumerate(groups):
        group.write.mode("append").parquet(land)
        if i in (1, 4):
            q = capture_stream.start_capture_ingest(stream_table(spark, landing, "captures", 1), work,
                                                    os.path.join(landing, "checkpoint"), *args)
            q.awaitTermination()
    got = capture_stream.captured_table(spark, work).select(*[c for c in jobs.TABLE_OUTPUT_COLUMNS])
    want = jobs.ingest_captures(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_stores_runs_that_finish_after_their_last_page(spark):
    import tempfile

    from pyspark.sql import functions as F

    from rentscope.sources.tables import stream_table
    from rentscope.streaming import captures as capture_stream

    root = data_dir("sf0.001")
    work = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "work")
    current, runs, categories = jobs.read_listings(spark, root), read_table(spark, root, "crawl_runs"), read_table(spark, root, "categories")
    open_runs = runs.withColumn("finished_at", F.lit(None).cast("timestamp_ntz"))
    query = capture_stream.start_capture_ingest(stream_table(spark, root, "captures"), work, f"{work}-checkpoint", current, open_runs, categories)
    query.awaitTermination()
    before = capture_stream.captured_table(spark, work)
    assert before.exceptAll(current.select(before.columns)).count() == 0
    capture_stream.store_finished_runs(work, current, runs, categories)
    got = capture_stream.captured_table(spark, work).select(*jobs.TABLE_OUTPUT_COLUMNS)
    want = jobs.ingest_captures(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_micro_batch_after_many_stored_versions_is_not_lost(spark, tmp_path):
    from rentscope.sources import buckets
    from rentscope.streaming import captures as capture_stream

    root, work = data_dir("sf0.001"), str(tmp_path / "work")
    current, captures = jobs.read_listings(spark, root), read_table(spark, root, "captures")
    args = (work, current, read_table(spark, root, "crawl_runs"), read_table(spark, root, "categories"))
    early = F.pmod(F.xxhash64("capture_id"), F.lit(2)) == 0
    capture_stream.apply_capture_batch(captures.where(early), 0, *args)
    first = buckets.latest_version(spark, f"{work}/table")
    buckets.replace(current.limit(0), f"{work}/table", [], first + 5000)
    capture_stream.apply_capture_batch(captures.where(~early), 1, *args)
    got = capture_stream.captured_table(spark, work).select(*jobs.TABLE_OUTPUT_COLUMNS)
    want = jobs.ingest_captures(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_staged_files_do_not_grow_with_the_number_of_runs(spark, tmp_path):
    from rentscope.streaming import captures as capture_stream

    rows = spark.range(3000, numPartitions=6).select((F.col("id") % 1000).alias("run_id"), F.col("id").alias("capture_id"))
    capture_stream._write_epoch(rows, str(tmp_path), 1)
    assert len(list(tmp_path.rglob("part-*.parquet"))) <= 2 * capture_stream.RUN_PARTS
    assert capture_stream._read_epochs(spark, str(tmp_path), rows.schema).count() == 3000
    some = capture_stream._read_epochs(spark, str(tmp_path), rows.schema, rows.where("run_id in (7, 8)").select("run_id").distinct())
    assert sorted(r["capture_id"] for r in some.collect()) == [7, 8, 1007, 1008, 2007, 2008]
