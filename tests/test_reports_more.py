"""Reports without a fixed statement: sketches against exact values, the combined report,
and repost clusters on built graphs."""

import datetime
import os

import duckdb
import pytest

from rentscope.operators import history, reports
from rentscope.plans import jobs

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_tolerance(spark, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip("no tables")
    got = {r["district"]: r for r in jobs.approx_price_quantiles_by_district(spark, root).collect()}
    prices = {}
    for district, price in duckdb.sql(f"SELECT district, price FROM '{root}/listing_rows.parquet' "
                                      "WHERE district IS NOT NULL AND price IS NOT NULL").fetchall():
        prices.setdefault(district, []).append(price)
    assert set(got) == set(prices)
    for district, values in prices.items():
        values.sort()
        n = len(values)
        assert got[district]["n"] == n
        for q, col in ((0.5, "p50_price"), (0.9, "p90_price")):
            v = got[district][col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_listings_by_month_within_five_percent(spark, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip("no tables")
    want = {(c, m): (n, d) for c, m, n, d in duckdb.sql(
        f"SELECT category, date_trunc('month', as_of)::DATE, count(*), count(DISTINCT id) "
        f"FROM '{root}/listing_batches.parquet' GROUP BY 1, 2").fetchall()}
    got = {(r["category"], r["month"]): (r["n_rows"], r["distinct_ids"])
           for r in jobs.approx_distinct_listings_by_month(spark, root).collect()}
    assert set(got) == set(want)
    for key, (n, d) in want.items():
        assert got[key][0] == n
        assert abs(got[key][1] - d) <= 0.05 * d


def test_district_report_sections(spark):
    root = data_dir("sf0.01")
    rows = jobs.district_report(spark, root).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"overview", "rooms", "renovation", "construction", "price_per_sqm", "amenities",
                        "price_trends"}
    overview = [r for r in rows if r["section"] == "overview"]
    assert sorted(r["pos"] for r in overview) == list(range(1, len(overview) + 1))
    assert len([r for r in rows if r["section"] == "amenities"]) == 10
    only = jobs.district_report(spark, root, term=None).collect()
    assert {r["section"] for r in only} == {"overview"}


def test_amenities_and_trends_on_empty_match(spark):
    lst = jobs.read_listings(spark, data_dir("sf0.01"))
    amen = reports.district_amenities(lst, "no district has this name").collect()
    assert len(amen) == 10 and all(r["pct"] == 0 for r in amen)
    trends = reports.district_price_trends(lst, "no district has this name").first()
    assert tuple(trends) == (0, 0, 0)
    ppsqm = reports.district_price_per_sqm(lst, "no district has this name").first()
    assert tuple(ppsqm) == (None, None, None)


def _listing_rows(spark, photos):
    return spark.createDataFrame([(i, p) for i, p in photos.items()], "id string, photos array<string>")


def test_repost_clusters_follow_long_chains(spark):
    # A chain a-b-c-...-t linked pairwise through shared files, plus loners and odd links.
    ids = [f"L{i:02d}" for i in range(20)]
    photos = {ids[i]: [f"https://s.rentals.example/f/1/{100 + i}.jpg",
                       f"https://s.rentals.example/f/2/{101 + i}.webp"] for i in range(20)}
    photos["Z1"] = []
    photos["Z2"] = ["no-file-number", "https://s.rentals.example/f/1/abc.jpg"]
    photos["A0"] = ["https://s.rentals.example/f/9/119.jpg"]
    out = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in history.repost_clusters(_listing_rows(spark, photos)).collect()}
    for i in ids:
        assert out[i] == ("A0", 21)
    assert out["A0"] == ("A0", 21)
    assert out["Z1"] == ("Z1", 1) and out["Z2"] == ("Z2", 1)


def test_price_change_events_golden(spark):
    t = [datetime.datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, "a", 0, 0, 100, t[0]), (1, "a", 1, 0, 150, t[0]), (2, "a", 0, 0, 150, t[1]),
            (3, "a", 0, 0, None, t[2]), (4, "a", 0, 0, None, t[3]), (4, "", 0, 1, 5, t[3]), (2, "", 0, 0, 4, t[1])]
    df = spark.createDataFrame(rows, "run_id bigint, id string, page_no int, card_pos int, price bigint, "
                                     "as_of timestamp_ntz")
    got = sorted(tuple(r) for r in history.price_change_events(df).collect())
    assert got == [("", 4, t[3], 4, 5), ("a", 3, t[2], 150, None)]


@pytest.mark.parametrize("term", ["old", "no district has this name", "north"])
def test_district_report_sections_equal_single_reports(spark, term):
    lst = jobs.read_listings(spark, data_dir("sf0.01"))
    rows = reports.district_report(lst, term).collect()

    def section(name):
        return [r for r in rows if r["section"] == name]

    rooms = {r["label"]: (r["count"], r["avg_price"]) for r in section("rooms")}
    want = {str(r["rooms"]): (r["count"], r["avg_price"]) for r in reports.district_by_rooms(lst, term).collect()}
    assert rooms == want
    for name, fn in (("renovation", reports.district_by_renovation), ("construction", reports.district_by_construction)):
        got = {r["label"]: (r["count"], r["avg_price"]) for r in section(name)}
        assert got == {r["type"]: (r["count"], r["avg_price"]) for r in fn(lst, term).collect()}
    amen = {r["label"]: r["value"] for r in section("amenities")}
    assert amen == {r["amenity"]: float(r["pct"]) for r in reports.district_amenities(lst, term).collect()}
    trend = {r["label"]: r["count"] for r in section("price_trends")}
    assert trend == reports.district_price_trends(lst, term).first().asDict()
    pp = section("price_per_sqm")[0]
    want_pp = reports.district_price_per_sqm(lst, term).first()
    assert (pp["value"], pp["min_value"], pp["max_value"]) == tuple(want_pp)
