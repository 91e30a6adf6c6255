"""Feeds merged into one table, restored details, missing pages and gone listings, against plain one-by-one versions."""

import datetime

from rentscope.operators import crawl, feeds
from rentscope.plans import jobs
from rentscope.schema import ARRAY_COLUMNS, DATA_COLUMNS, TABLE_COLUMNS
from rentscope.sources.tables import read_table

from .conftest import data_dir


def _tables(spark):
    root = data_dir("odd")
    return jobs.read_listings(spark, root).dropDuplicates(["id"]), read_table(spark, root, "listing_batches").dropDuplicates(
        ["run_id", "page_no", "card_pos"]).where("id is not null")


def _plain_merge(current, runs):
    """Apply (time, feed place, run_id, feed name, cards) one run after another."""
    table = {row["id"]: {**row, "feed": "stored", "run_id": None} for row in current}
    for time, _, run_id, name, cards in sorted(runs, key=lambda run: run[:3]):
        for card in sorted(cards, key=lambda c: (c["page_no"], c["card_pos"])):
            created = table[card["id"]]["created_at"] if card["id"] in table else time
            table[card["id"]] = {**{c: card[c] for c in DATA_COLUMNS}, "created_at": created, "updated_at": time,
                                 "feed": name, "run_id": run_id}
    return table


def _by_id(frame):
    rows = [row.asDict(recursive=True) for row in frame.collect()]
    assert len({row["id"] for row in rows}) == len(rows)
    return {row["id"]: row for row in rows}


def test_newest_sighting_wins_across_feeds(spark):
    current, batch = _tables(spark)
    current, batch = current.checkpoint(), batch.checkpoint()
    # The second feed has the same run ids and positions, some of the times, and other prices.
    other = batch.selectExpr("* except (as_of, price)", "price + 1 as price",
                             "case when run_id % 2 = 0 then as_of else as_of - interval 40 days end as as_of")
    got = _by_id(feeds.merge_feeds(current, {"batch": batch, "crawl": other}))
    runs = {}
    for place, (name, frame) in enumerate({"batch": batch, "crawl": other}.items()):
        for card in (row.asDict(recursive=True) for row in frame.collect()):
            runs.setdefault((card["as_of"], place, card["run_id"], name), []).append(card)
    want = _plain_merge([r.asDict(recursive=True) for r in current.collect()], [(*run, cards) for run, cards in runs.items()])
    assert {row["feed"] for row in want.values()} >= {"batch", "crawl"}
    assert got == want


def test_details_come_from_the_last_version_that_has_any(spark):
    current, batch = _tables(spark)
    # Every third run lost its detail pages.
    lost = [f"case when run_id % 3 = 0 then {'array()' if c in ARRAY_COLUMNS else 'null'} else {c} end as {c}"
            if c in feeds.DETAIL_COLUMNS else c for c in batch.columns]
    current, batch = current.checkpoint(), batch.selectExpr(*lost).checkpoint()
    got = _by_id(feeds.restore_details(current, batch))
    stored = _by_id(current)
    versions = {}
    for card in (row.asDict(recursive=True) for row in batch.collect()):
        versions.setdefault(card["id"], []).append(card)
    assert got.keys() == stored.keys() | versions.keys()
    restored = 0
    for key, row in got.items():
        cards = sorted(versions.get(key, []), key=lambda c: (c["run_id"], c["page_no"], c["card_pos"]), reverse=True)
        every = cards + ([{**stored[key], "run_id": None}] if key in stored else [])
        source = next((v for v in every if any(v[c] is not None and v[c] != [] for c in feeds.DETAIL_COLUMNS)), None)
        restored += source is not None and source is not every[0]
        assert row["details_run_id"] == (source and source["run_id"])
        for c in DATA_COLUMNS:
            assert row[c] == ((source or every[0])[c] if c in feeds.DETAIL_COLUMNS else every[0][c])
    assert restored
    assert set(TABLE_COLUMNS) < set(next(iter(got.values())))


def test_missing_detail_pages(spark):
    day = [datetime.datetime(2024, 1, n) for n in range(1, 9)]
    cards = spark.createDataFrame(
        [(1, "a", "/a"), (1, "a", "/a"), (1, "b", "/b"), (1, "c", "/c"), (1, "", "/d"), (2, "a", "/a"), (3, "b", "/b")],
        "run_id long, id string, url string")
    captures = spark.createDataFrame(
        [(1, 1, "/a", 500, day[0]), (2, 1, "/a", 404, day[1]), (3, 1, "/b", 500, day[2]), (4, 1, "/b", 200, day[1]),
         (5, 2, "/a", 200, day[4]), (6, 3, "/a", 200, day[5]), (7, 1, "/a", 503, day[1])],
        "capture_id long, run_id long, url string, status int, fetched_at timestamp_ntz")
    runs = spark.createDataFrame([(1, True), (2, True), (3, False)], "run_id long, fetch_details boolean")
    got = sorted(map(tuple, crawl.missing_detail_pages(cards, captures, runs).collect()))
    assert got == [(1, "/a", 3, 503, day[5]), (1, "/c", 0, None, None)]


def test_gone_listings(spark):
    day = [datetime.datetime(2024, 1, n) for n in range(1, 9)]
    stored = spark.createDataFrame([(c, f"/{c}") for c in "abcdef"] + [("g", None)], "id string, url string")
    cards = spark.createDataFrame([(1, "/list", "/a"), (2, "/list", "/b"), (1, "/list", "/d"), (2, "/lost", "/a")],
                                  "run_id long, page_url string, url string")
    captures = spark.createDataFrame(
        [(1, "/list", 200, day[2]), (2, "/list", 200, day[5]),
         (1, "/a", 404, day[1]), (1, "/a", 410, day[4]), (2, "/a", 404, day[6]),  # shown on day 3, gone since day 5
         (1, "/b", 404, day[3]),  # shown again later
         (1, "/c", 404, day[3]), (2, "/c", 404, day[1]),  # never seen
         (1, "/d", 404, day[2]),  # at the same time as its card
         (1, "/e", 200, day[0]), (2, "/e", 500, day[6]),  # another error
         (1, "/f", 404, day[1]), (2, "/f", 200, day[2]), (None, None, 404, day[2])],
        "run_id long, url string, status int, fetched_at timestamp_ntz")
    got = sorted(map(tuple, crawl.gone_listings(stored, cards, captures).collect()))
    assert got == [("a", "/a", day[2], day[4]), ("c", "/c", None, day[1])]
