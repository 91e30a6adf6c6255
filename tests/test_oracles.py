"""Jobs against DuckDB statements of the same results, on clean and on odd tables."""

import os

import pytest

from rentscope.plans import jobs

from .conftest import data_dir
from .helpers import duckdb_rows, rows_of

CASES = {
    "scan_captures": (jobs.scan_captures, jobs.SCAN_CAPTURES_SQL),
    "latest_capture_per_url": (jobs.latest_capture_per_url, jobs.LATEST_CAPTURE_PER_URL_SQL),
    "capture_status_summary": (jobs.capture_status_summary, jobs.CAPTURE_STATUS_SUMMARY_SQL),
    "category_pages": (jobs.category_pages, jobs.CATEGORY_PAGES_SQL),
    "district_overview": (jobs.district_overview, jobs.DISTRICT_OVERVIEW_SQL),
    "district_by_rooms": (jobs.district_by_rooms, jobs.DISTRICT_BY_ROOMS_SQL),
    "district_by_renovation": (jobs.district_by_renovation, jobs.DISTRICT_BY_RENOVATION_SQL),
    "district_by_construction": (jobs.district_by_construction, jobs.DISTRICT_BY_CONSTRUCTION_SQL),
    "district_price_per_sqm": (jobs.district_price_per_sqm, jobs.DISTRICT_PRICE_PER_SQM_SQL),
    "district_amenities": (jobs.district_amenities, jobs.DISTRICT_AMENITIES_SQL),
    "price_per_sqm_by_district": (jobs.price_per_sqm_by_district, jobs.PRICE_PER_SQM_BY_DISTRICT_SQL),
    "district_price_trends": (jobs.district_price_trends, jobs.DISTRICT_PRICE_TRENDS_SQL),
    "newest_first": (jobs.newest_first, jobs.NEWEST_FIRST_SQL),
    "filter_area": (jobs.filter_area, jobs.FILTER_AREA_SQL),
    "filter_keywords": (jobs.filter_keywords, jobs.FILTER_KEYWORDS_SQL),
    "filter_text": (jobs.filter_text, jobs.FILTER_TEXT_SQL),
    "filter_district": (jobs.filter_district, jobs.FILTER_DISTRICT_SQL),
    "filter_rooms": (jobs.filter_rooms, jobs.FILTER_ROOMS_SQL),
    "filter_price": (jobs.filter_price, jobs.FILTER_PRICE_SQL),
    "filter_dealer": (jobs.filter_dealer, jobs.FILTER_DEALER_SQL),
    "listing_rows_bad_json": (jobs.listing_rows_bad_json, jobs.LISTING_ROWS_BAD_JSON_SQL),
    "upsert_counts": (jobs.upsert_counts, jobs.UPSERT_COUNTS_SQL),
    "price_change_events": (jobs.price_change_events, jobs.PRICE_CHANGE_EVENTS_SQL),
    "listing_last_seen": (jobs.listing_last_seen, jobs.LISTING_LAST_SEEN_SQL),
    "search_matches": (jobs.search_matches, jobs.SEARCH_MATCHES_SQL),
    "search_count": (jobs.search_count, jobs.SEARCH_COUNT_SQL),
    "search_listings": (jobs.search_listings, jobs.SEARCH_LISTINGS_SQL),
    "search_request_rejects": (jobs.search_request_rejects, jobs.SEARCH_REQUEST_REJECTS_SQL),
    "market_stats": (jobs.market_stats, jobs.MARKET_STATS_SQL),
    "stats_by_district": (jobs.stats_by_district, jobs.STATS_BY_DISTRICT_SQL),
    "stats_by_rooms": (jobs.stats_by_rooms, jobs.STATS_BY_ROOMS_SQL),
    "search_alerts": (jobs.search_alerts, jobs.SEARCH_ALERTS_SQL),
    "monthly_market_report": (jobs.monthly_market_report, jobs.MONTHLY_MARKET_REPORT_SQL),
    "unify_districts": (jobs.unify_districts, jobs.UNIFY_DISTRICTS_SQL),
    "relevant_listings": (jobs.relevant_listings, jobs.RELEVANT_LISTINGS_SQL),
}

SCALES = ["sf0.01", "odd"]
# Runs without a page cap, unfinished runs and runs without detail pages appear only
# in the larger tables; the crawl checks also run there.
CRAWL_CASES = ["category_pages", "capture_status_summary", "upsert_counts", "price_change_events"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, name, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    job, sql = CASES[name]
    got = rows_of(job(spark, root))
    want = duckdb_rows(root, sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", CRAWL_CASES)
def test_crawl_jobs_match_duckdb_on_larger_tables(spark, name):
    root = data_dir("sf0.1")
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    job, sql = CASES[name]
    assert rows_of(job(spark, root)) == duckdb_rows(root, sql)
