"""Ready-to-run jobs: each takes a session and the folder holding the project's
tables (``<root>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that must leave something behind (error tables, rejects, table snapshots) write
it below the session's shared folder (``spark.checkpoint.dir``), in a new folder per
run. Parameterised reports take their parameters as keyword arguments; the defaults
are ordinary example values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.ranking import global_position
from rentscope.marketplace import ATTRIBUTE_FIELDS
from rentscope.operators import cards as cards_op
from rentscope.operators import (alerts, crawl, details, districts, feeds, filters, history, listings, pricing,
                                 relevance, reports, retrieval, search)
from rentscope.plans import ingest, store
from rentscope.schema import OUTPUT_COLUMNS, TABLE_OUTPUT_COLUMNS
from rentscope.sources import captures as captures_src
from rentscope.sources import listings as listings_src
from rentscope.sources.tables import read_table
from rentscope.storage import job_dir

DEFAULT_DISTRICT_TERM = "old"
DEFAULT_KEYWORDS = ("balcony",)
DEFAULT_TEXT_TERM = "quiet"
DEFAULT_ROOMS = (2, 3)
DEFAULT_PRICE = (10000, 40000)
DEFAULT_AREA = (40.0, 80.0)
DEFAULT_IDS = ("7000001", "10000191", "no such id", "7000001")
DEFAULT_SQL = ("SELECT district, count(*) AS listings, avg(price) AS avg_price "
               "FROM listings GROUP BY district")


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """The stored listings decoded into typed rows (all 59 data columns and times)."""
    return listings_src.import_rows(read_table(spark, root, "listing_rows"))


def _captures(spark, root):
    return read_table(spark, root, "captures")


# ---- captured pages -------------------------------------------------------------

def scan_captures(spark: SparkSession, root: str) -> DataFrame:
    """Successful captures; HTTP errors are written to an error table."""
    ok, errors = captures_src.split_by_status(_captures(spark, root))
    errors.write.parquet(job_dir(spark, "capture_errors"))
    return ok


def latest_capture_per_url(spark: SparkSession, root: str) -> DataFrame:
    return captures_src.latest_capture_per_url(_captures(spark, root))


def capture_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return captures_src.status_summary(_captures(spark, root), read_table(spark, root, "crawl_runs"))


def category_pages(spark: SparkSession, root: str) -> DataFrame:
    return crawl.category_pages(read_table(spark, root, "crawl_runs"),
                                read_table(spark, root, "categories"), _captures(spark, root))


def _frames(spark, root, persist=False) -> ingest.CrawlFrames:
    return ingest.crawl_frames(_captures(spark, root), read_table(spark, root, "crawl_runs"),
                               read_table(spark, root, "categories"), persist=persist)


def pages_until_empty(spark: SparkSession, root: str) -> DataFrame:
    """Kept pages with card counts; where each run stopped is written alongside."""
    frames = _frames(spark, root)
    frames.stops.write.parquet(job_dir(spark, "run_stops"))
    return frames.kept_pages.select("run_id", "page_no", "n_cards", "running_total")


def crawl_run_stops(spark: SparkSession, root: str) -> DataFrame:
    """Where each crawl run stopped: the first page not kept and why."""
    return _frames(spark, root).stops


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    return crawl.category_page_cards(_captures(spark, root))


def _card_fields(spark, root):
    return cards_op.card_fields(crawl.category_page_cards(_captures(spark, root)))


def card_identity(spark: SparkSession, root: str) -> DataFrame:
    return _card_fields(spark, root).select("run_id", "page_url", "card_pos", "id", "url")


def card_image(spark: SparkSession, root: str) -> DataFrame:
    return _card_fields(spark, root).select("run_id", "page_url", "card_pos", "image_url")


def card_price(spark: SparkSession, root: str) -> DataFrame:
    return _card_fields(spark, root).select("run_id", "page_url", "card_pos", "price", "currency",
                                            "price_period")


def card_summary(spark: SparkSession, root: str) -> DataFrame:
    return _card_fields(spark, root).select("run_id", "page_url", "card_pos", "district", "rooms",
                                            "floor_area", "floor", "total_floors")


def normalize_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards of kept pages as listing records; rejected cards are written aside."""
    frames = _frames(spark, root)
    frames.rejects.write.parquet(job_dir(spark, "card_rejects"))
    return frames.cards.select(*OUTPUT_COLUMNS, "run_id", "category", "page_no", "card_pos")


def _fragments(spark, root):
    return crawl.detail_page_fragments(_captures(spark, root))


def extract_attributes(spark: SparkSession, root: str) -> DataFrame:
    return details.attribute_rows(_fragments(spark, root)).select(
        "run_id", "url", "attr_pos", "text", "disabled")


def _attributes_by_rule(spark, root, rule):
    return details.attribute_rows(_fragments(spark, root)).where(
        (F.col("rule") == rule) & F.col("field").isNotNull())


def attr_flags(spark: SparkSession, root: str) -> DataFrame:
    return _attributes_by_rule(spark, root, "flag").select("run_id", "url", "attr_pos", "field", "bool_value")


def attr_measures(spark: SparkSession, root: str) -> DataFrame:
    return _attributes_by_rule(spark, root, "measure").select("run_id", "url", "attr_pos", "field", "num_value")


def attr_key_values(spark: SparkSession, root: str) -> DataFrame:
    return _attributes_by_rule(spark, root, "key_value").select(
        "run_id", "url", "attr_pos", "field", "str_value", F.col("num_value").cast("bigint").alias("num_value"))


def attr_yes_no(spark: SparkSession, root: str) -> DataFrame:
    return _attributes_by_rule(spark, root, "yes_no").select("run_id", "url", "attr_pos", "field", "bool_value")


def parse_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    return details.parse_details(_fragments(spark, root))


def attr_pivot(spark: SparkSession, root: str) -> DataFrame:
    return parse_detail_pages(spark, root).select("run_id", "url", *[f for f, _ in ATTRIBUTE_FIELDS])


def detail_text(spark: SparkSession, root: str) -> DataFrame:
    return _fragments(spark, root).select("run_id", "url", "address", "description")


def detail_dates(spark: SparkSession, root: str) -> DataFrame:
    return _fragments(spark, root).select("run_id", "url", "posted_date", "renewed_date")


def detail_seller(spark: SparkSession, root: str) -> DataFrame:
    return _fragments(spark, root).select("run_id", "url", *details.seller_fields(F.col("ld_blocks")))


def detail_photos(spark: SparkSession, root: str) -> DataFrame:
    return _fragments(spark, root).select("run_id", "url", "photos")


def detail_price_history(spark: SparkSession, root: str) -> DataFrame:
    return _fragments(spark, root).select("run_id", "url", "price_history")


def enrich_with_details(spark: SparkSession, root: str) -> DataFrame:
    frames = _frames(spark, root)
    return frames.enriched.select(*OUTPUT_COLUMNS, "run_id", "category", "page_no", "card_pos")


def ingest_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages to the updated listings table, written as a complete snapshot.

    HTTP errors, rejected cards, where runs stopped and the per-run summary are
    written next to the snapshot. Returns the snapshot's rows.
    """
    out = job_dir(spark, "ingest")
    crawl_runs = read_table(spark, root, "crawl_runs")
    frames = _frames(spark, root, persist=True)
    current = read_listings(spark, root)
    frames.http_errors.write.parquet(f"{out}/http_errors")
    frames.rejects.write.parquet(f"{out}/rejects")
    frames.stops.write.parquet(f"{out}/run_stops")
    table = ingest.ingest_table(current, frames, crawl_runs)
    path = listings_src.write_snapshot(table, f"{out}/listings", 1)
    ingest.crawl_run_summary(crawl_runs, frames, current).write.parquet(f"{out}/run_summary")
    return spark.read.parquet(path).select(*TABLE_OUTPUT_COLUMNS)


def crawl_run_summary(spark: SparkSession, root: str) -> DataFrame:
    crawl_runs = read_table(spark, root, "crawl_runs")
    frames = _frames(spark, root, persist=True)
    return ingest.crawl_run_summary(crawl_runs, frames, read_listings(spark, root))


def missing_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Detail pages that each crawl run failed to get."""
    meta = _captures(spark, root).drop("html")
    return crawl.missing_detail_pages(_frames(spark, root).cards, meta, read_table(spark, root, "crawl_runs"))


def gone_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings that are gone from the site; all others are written as a snapshot."""
    out, stored = job_dir(spark, "live_listings"), read_listings(spark, root)
    found = crawl.gone_listings(stored, _card_fields(spark, root), _captures(spark, root).drop("html"))
    found.write.parquet(f"{out}/gone")
    gone = spark.read.parquet(f"{out}/gone")
    listings_src.write_snapshot(stored.join(gone, "id", "left_anti"), f"{out}/listings", 1)
    return gone


def merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One listings table from own crawls and landed batches, written as a complete snapshot.

    HTTP errors and rejected cards are written next to it.
    """
    out = job_dir(spark, "merged_feeds")
    frames = _frames(spark, root, persist=True)
    frames.http_errors.write.parquet(f"{out}/http_errors")
    frames.rejects.write.parquet(f"{out}/rejects")
    crawled = ingest.stored_runs_batch(frames.enriched, read_table(spark, root, "crawl_runs"))
    merged = feeds.merge_feeds(read_listings(spark, root),
                               {"batch": read_table(spark, root, "listing_batches"), "crawl": crawled})
    path = listings_src.write_snapshot(merged, f"{out}/listings", 1)
    return spark.read.parquet(path).select(*TABLE_OUTPUT_COLUMNS, "feed", "run_id")


# ---- stored table and landed batches -----------------------------------------------

def restore_lost_details(spark: SparkSession, root: str) -> DataFrame:
    """The table after all landed runs, with the details that failed fetches wiped; written as a snapshot."""
    repaired = feeds.restore_details(read_listings(spark, root), read_table(spark, root, "listing_batches"))
    path = listings_src.write_snapshot(repaired, job_dir(spark, "restored_listings"), 1)
    return spark.read.parquet(path).select(*TABLE_OUTPUT_COLUMNS, "details_run_id")


def import_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_listings(spark, root).select(*TABLE_OUTPUT_COLUMNS)


def export_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return listings_src.export_rows(read_table(spark, root, "listing_batches"))


def listing_rows_bad_json(spark: SparkSession, root: str) -> DataFrame:
    return listings_src.bad_json_rows(read_table(spark, root, "listing_rows"))


def flatten_listings(spark: SparkSession, root: str) -> DataFrame:
    """Nest each landed row into sub-records, then take the flat columns back out."""
    keep = ["run_id", "page_no", "card_pos"]
    nested = listings_src.nest(read_table(spark, root, "listing_batches"), keep)
    return listings_src.flatten(nested, keep).select(*OUTPUT_COLUMNS, *keep)


def latest_per_id(spark: SparkSession, root: str) -> DataFrame:
    batch = read_table(spark, root, "listing_batches")
    return listings.latest_per_id(batch).select(*OUTPUT_COLUMNS, "run_id", "category", "page_no",
                                                "card_pos", "as_of")


def upsert_listings(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Apply one landed run (default: the smallest run_id) and write the new snapshot."""
    batch = read_table(spark, root, "listing_batches")
    if run_id is None:
        chosen = batch.agg(F.min("run_id").alias("run_id"))
    else:
        chosen = spark.range(1).select(F.lit(run_id).cast("bigint").alias("run_id"))
    one_run = listings.latest_per_id(batch.join(chosen, "run_id"))
    table = listings.apply_runs(read_listings(spark, root), one_run)
    path = listings_src.write_snapshot(table, job_dir(spark, "listings"), 1)
    return spark.read.parquet(path).select(*TABLE_OUTPUT_COLUMNS)


def upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    return listings.upsert_counts(read_table(spark, root, "listing_rows").select("id"),
                                  read_table(spark, root, "listing_batches"))


def write_listings(spark: SparkSession, root: str) -> DataFrame:
    """Store all landed runs in one write and report what each run did.

    ``stored`` counts the ids whose row in the written table comes from the run.
    """
    table = job_dir(spark, "listings")
    store.write_listings(read_table(spark, root, "listing_batches"), table, read_listings(spark, root))
    stored = store.stored_per_run(spark, table)
    return upsert_counts(spark, root).join(stored, "run_id", "left").select(
        "run_id", "inserted", "updated", F.coalesce("stored", F.lit(0)).alias("stored"))


def lookup_listings(spark: SparkSession, root: str, ids=DEFAULT_IDS) -> DataFrame:
    return filters.lookup(read_listings(spark, root), list(ids)).select(*TABLE_OUTPUT_COLUMNS)


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    ordered = global_position(read_listings(spark, root).select("id", "created_at"),
                              [F.col("created_at").desc_nulls_last(), F.col("id").asc()], "rank")
    return ordered.select("id", "created_at", F.col("rank").cast("bigint").alias("rank"))


def filter_text(spark: SparkSession, root: str, q: str = DEFAULT_TEXT_TERM) -> DataFrame:
    """Listings with the phrase in title, description, district or address."""
    return read_listings(spark, root).where(filters.text_match(q)).select("id")


def filter_district(spark: SparkSession, root: str, term: str = DEFAULT_DISTRICT_TERM) -> DataFrame:
    """Listings whose district contains the term (several districts can match)."""
    return read_listings(spark, root).where(filters.district_match(term)).select("id", "district")


def filter_rooms(spark: SparkSession, root: str, min_rooms=DEFAULT_ROOMS[0], max_rooms=DEFAULT_ROOMS[1]) -> DataFrame:
    return read_listings(spark, root).where(filters.between("rooms", min_rooms, max_rooms)).select("id", "rooms")


def filter_price(spark: SparkSession, root: str, min_price=DEFAULT_PRICE[0], max_price=DEFAULT_PRICE[1]) -> DataFrame:
    return read_listings(spark, root).where(filters.between("price", min_price, max_price)).select("id", "price")


def filter_dealer(spark: SparkSession, root: str, dealer_only: bool = True) -> DataFrame:
    return read_listings(spark, root).where(filters.dealer(dealer_only)).select("id")


def filter_combined(spark: SparkSession, root: str) -> DataFrame:
    """Every filter at once, with the example parameters of the single filters."""
    cond = filters.combined(q=DEFAULT_TEXT_TERM, district=DEFAULT_DISTRICT_TERM, min_rooms=DEFAULT_ROOMS[0],
                            max_rooms=DEFAULT_ROOMS[1], min_price=DEFAULT_PRICE[0], max_price=DEFAULT_PRICE[1],
                            min_area=DEFAULT_AREA[0], max_area=DEFAULT_AREA[1], dealer_only=False,
                            keywords=DEFAULT_KEYWORDS)
    return read_listings(spark, root).where(cond).select("id")


def lookup_listing(spark: SparkSession, root: str, listing_id: str = DEFAULT_IDS[0]) -> DataFrame:
    """One stored listing by exact id (no row when absent)."""
    return filters.lookup(read_listings(spark, root), [listing_id]).select(*TABLE_OUTPUT_COLUMNS)


def nest_listings(spark: SparkSession, root: str) -> DataFrame:
    """Landed listing rows as nested records: 8 top-level fields and 7 sub-records."""
    return listings_src.nest(read_table(spark, root, "listing_batches"), ["run_id", "page_no", "card_pos"])


def filter_keywords(spark: SparkSession, root: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    return filters.keywords(read_listings(spark, root), list(keywords)).select("id")


def filter_area(spark: SparkSession, root: str, min_area=DEFAULT_AREA[0], max_area=DEFAULT_AREA[1]) -> DataFrame:
    return filters.area(read_listings(spark, root), min_area, max_area).select("id", "floor_area")


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    return history.price_change_events(read_table(spark, root, "listing_batches"))


def listing_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return history.listing_last_seen(read_table(spark, root, "listing_rows"),
                                     read_table(spark, root, "listing_batches"))


def listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """When each version of a landed listing applied; the versions with all their columns are written."""
    path = job_dir(spark, "listing_versions")
    history.listing_versions(read_table(spark, root, "listing_batches")).write.parquet(path)
    return spark.read.parquet(path).select("id", "version", "run_id", "valid_from", "valid_to", "price", "changed")


def monthly_market_report(spark: SparkSession, root: str) -> DataFrame:
    return history.monthly_market_report(read_table(spark, root, "listing_batches"))


def unify_districts(spark: SparkSession, root: str) -> DataFrame:
    """The name of every district spelling; listings with these names are written."""
    stored = read_listings(spark, root)
    names = districts.district_names(stored)
    districts.with_district_names(stored, names).write.parquet(job_dir(spark, "listings_by_district_name"))
    return names


def price_estimates(spark: SparkSession, root: str) -> DataFrame:
    """A fair price for every priced listing, from a model that has not seen its own price."""
    return pricing.price_estimates(read_listings(spark, root))


def repost_clusters(spark: SparkSession, root: str) -> DataFrame:
    return history.repost_clusters(read_listings(spark, root))


def adhoc_sql(spark: SparkSession, root: str, sql: str = DEFAULT_SQL) -> DataFrame:
    return filters.adhoc_sql(read_listings(spark, root), sql)


# ---- reports -------------------------------------------------------------------------

def district_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_overview(read_listings(spark, root))


def district_by_rooms(spark: SparkSession, root: str, term: str = DEFAULT_DISTRICT_TERM) -> DataFrame:
    return reports.district_by_rooms(read_listings(spark, root), term)


def district_by_renovation(spark: SparkSession, root: str, term: str = DEFAULT_DISTRICT_TERM) -> DataFrame:
    return reports.district_by_renovation(read_listings(spark, root), term)


def district_by_construction(spark: SparkSession, root: str, term: str = DEFAULT_DISTRICT_TERM) -> DataFrame:
    return reports.district_by_construction(read_listings(spark, root), term)


def district_price_per_sqm(spark: SparkSession, root: str, term: str = DEFAULT_DISTRICT_TERM) -> DataFrame:
    return reports.district_price_per_sqm(read_listings(spark, root), term)


def price_per_sqm_by_district(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_per_sqm_by_district(read_listings(spark, root))


def district_amenities(spark: SparkSession, root: str, term: str = DEFAULT_DISTRICT_TERM) -> DataFrame:
    return reports.district_amenities(read_listings(spark, root), term)


def district_price_trends(spark: SparkSession, root: str, term: str = DEFAULT_DISTRICT_TERM) -> DataFrame:
    return reports.district_price_trends(read_listings(spark, root), term)


def district_report(spark: SparkSession, root: str, term: str | None = DEFAULT_DISTRICT_TERM) -> DataFrame:
    return reports.district_report(read_listings(spark, root), term)


def approx_price_quantiles_by_district(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_price_quantiles(read_listings(spark, root))


def approx_distinct_listings_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_by_month(read_table(spark, root, "listing_batches"))


# ---- search requests -------------------------------------------------------------------

def _search_inputs(spark, root):
    return read_table(spark, root, "search_requests"), read_listings(spark, root)


def search_matches(spark: SparkSession, root: str) -> DataFrame:
    return search.search_matches(*_search_inputs(spark, root))


def search_count(spark: SparkSession, root: str) -> DataFrame:
    """Totals and pages per valid request; invalid requests are written aside."""
    requests, lst = _search_inputs(spark, root)
    search.paging_rejects(requests).write.parquet(job_dir(spark, "search_rejects"))
    return search.search_count(requests, lst)


def search_listings(spark: SparkSession, root: str) -> DataFrame:
    """The requested page per valid request; invalid requests are written aside."""
    requests, lst = _search_inputs(spark, root)
    search.paging_rejects(requests).write.parquet(job_dir(spark, "search_rejects"))
    return search.search_listings(requests, lst)


def market_stats(spark: SparkSession, root: str) -> DataFrame:
    return search.market_stats(*_search_inputs(spark, root))


def stats_by_district(spark: SparkSession, root: str) -> DataFrame:
    return search.stats_by_district(*_search_inputs(spark, root))


def stats_by_rooms(spark: SparkSession, root: str) -> DataFrame:
    return search.stats_by_rooms(*_search_inputs(spark, root))


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary, per-district and per-room statistics of every request in one pass."""
    return search.search_report(*_search_inputs(spark, root))


def search_request_rejects(spark: SparkSession, root: str) -> DataFrame:
    return search.paging_rejects(read_table(spark, root, "search_requests"))


def search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Listings that landed for the first time after a search that they match."""
    return alerts.search_alerts(read_table(spark, root, "search_requests"), read_table(spark, root, "listing_batches"),
                                read_table(spark, root, "listing_rows"))


# ---- questions -------------------------------------------------------------------------

def decode_request_filters(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.decode_filters(read_table(spark, root, "ask_requests"))


def match_requests(spark: SparkSession, root: str) -> DataFrame:
    filters_df = retrieval.decode_filters(read_table(spark, root, "ask_requests"))
    return search.without_repeats(read_listings(spark, root), lambda part: retrieval.match_requests(filters_df, part))


def top_matches(spark: SparkSession, root: str) -> DataFrame:
    filters_df = retrieval.decode_filters(read_table(spark, root, "ask_requests"))
    searches, top = retrieval.newest_matches(filters_df, read_listings(spark, root))
    return searches.join(top, "search").select("request_id", "rank", "id", "shown")


def relevant_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listings whose text best fits each question, whatever became of its filters."""
    return relevance.relevant_listings(read_table(spark, root, "ask_requests"), read_listings(spark, root))


def render_listing_text(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.render_listings(read_listings(spark, root))


def assemble_context(spark: SparkSession, root: str) -> DataFrame:
    """One context per question from the texts of its ranked matches."""
    requests = read_table(spark, root, "ask_requests")
    searches, ranked = retrieval.rendered_matches(requests, read_listings(spark, root))
    return retrieval.assemble_context(requests, ranked, searches=searches)


def retrieval_context(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.retrieval_context(read_table(spark, root, "ask_requests"), read_listings(spark, root))


# ---- DuckDB statements of what some jobs return, over the same tables as views ----------
# They restate each result from the raw tables, independently of the Spark code, and
# are used as checks. Text matching folds only A-Z (``translate``); DuckDB's LIKE has no
# escape character, so a backslash in a term is literal as in the jobs.

_UP, _LOW = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _sql_like(col: str, term: str) -> str:
    return (f"coalesce(translate({col}, '{_UP}', '{_LOW}') LIKE "
            f"'%' || translate({term}, '{_UP}', '{_LOW}') || '%', false)")


def _sql_round_whole(x: str) -> str:
    return f"CAST(round_even(nullif({x}, 0), 0) AS BIGINT)"


def _sql_round_tenth(x: str) -> str:
    return f"CAST(printf('%.1f', nullif({x}, 0)) AS DOUBLE)"


def _sql_pct(k: str, n: str) -> str:
    return f"CAST(round_even(100.0::DOUBLE * ({k}) / ({n}), 0) AS BIGINT)"


SCAN_CAPTURES_SQL = """
SELECT capture_id, run_id, url, status, fetched_at, html FROM captures WHERE status < 400
"""

LATEST_CAPTURE_PER_URL_SQL = """
SELECT capture_id, run_id, url, status, fetched_at, html FROM captures WHERE status < 400
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, capture_id DESC) = 1
"""

CAPTURE_STATUS_SUMMARY_SQL = """
SELECT r.run_id,
       count(c.capture_id)::BIGINT AS fetched,
       (count(*) FILTER (WHERE c.status < 400))::BIGINT AS ok,
       (count(*) FILTER (WHERE c.status BETWEEN 400 AND 499))::BIGINT AS client_errors,
       (count(*) FILTER (WHERE c.status >= 500))::BIGINT AS server_errors,
       (count(c.capture_id) - count(DISTINCT c.url))::BIGINT AS repeats
FROM crawl_runs r LEFT JOIN captures c ON c.run_id = r.run_id
GROUP BY r.run_id
"""

CATEGORY_PAGES_SQL = r"""
WITH mp AS (
  SELECT run_id, max(coalesce(TRY_CAST(regexp_extract(url, '[?&]pn=(\d+)', 1) AS INTEGER), 0)) AS mx
  FROM captures WHERE contains(url, '/en/category/') GROUP BY run_id),
pages AS (
  SELECT r.run_id, r.category, g.page_no,
         'https://rentals.example' || c.path || '?n=' || c.district_codes
           || CASE WHEN g.page_no > 0 THEN '&pn=' || g.page_no ELSE '' END AS url
  FROM crawl_runs r LEFT JOIN categories c ON c.category = r.category LEFT JOIN mp ON mp.run_id = r.run_id,
       LATERAL (SELECT unnest(range(0, CASE WHEN r.max_pages IS NOT NULL THEN r.max_pages
                                            ELSE coalesce(mp.mx, 0) + 1 END)) AS page_no) g),
caps AS (
  SELECT run_id, url, capture_id, status FROM captures
  WHERE status < 400 AND contains(url, '/en/category/')
  QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, capture_id DESC) = 1)
SELECT p.run_id, p.category, CAST(p.page_no AS INTEGER) AS page_no, p.url, k.capture_id, k.status
FROM pages p LEFT JOIN caps k ON k.run_id = p.run_id AND k.url = p.url
"""

_SQL_LISTINGS = r"""
lst AS (
  SELECT *, CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                 THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_ts,
         CASE WHEN json_valid(price_history) AND json_type(price_history) = 'ARRAY'
              THEN from_json(price_history, '["VARCHAR"]') ELSE [] END AS history
  FROM listing_rows)
"""

DISTRICT_OVERVIEW_SQL = f"""
SELECT district, count(*)::BIGINT AS count,
       {_sql_round_whole('avg(price)')} AS avg_price, min(price) AS min_price, max(price) AS max_price,
       {_sql_round_tenth('avg(floor_area)')} AS avg_area, {_sql_round_tenth('avg(rooms)')} AS avg_rooms,
       {_sql_pct("count(*) FILTER (WHERE has_ac <> 0)", "count(*)")} AS pct_ac,
       {_sql_pct("count(*) FILTER (WHERE elevator <> 0)", "count(*)")} AS pct_elevator,
       {_sql_pct("count(*) FILTER (WHERE has_internet <> 0)", "count(*)")} AS pct_internet,
       {_sql_pct("count(*) FILTER (WHERE is_dealer <> 0)", "count(*)")} AS pct_dealer,
       CAST(row_number() OVER (ORDER BY count(*) DESC, district) AS INTEGER) AS pos
FROM listing_rows WHERE district IS NOT NULL AND price IS NOT NULL
GROUP BY district
"""

_IN_TERM = _sql_like("district", f"'{DEFAULT_DISTRICT_TERM}'")


def _breakdown_sql(column: str, name: str) -> str:
    return f"""
SELECT {column} AS {name}, count(*)::BIGINT AS count, {_sql_round_whole('avg(price)')} AS avg_price
FROM listing_rows WHERE {_IN_TERM} AND {column} IS NOT NULL GROUP BY {column}
"""


DISTRICT_BY_ROOMS_SQL = _breakdown_sql("rooms", "rooms")
DISTRICT_BY_RENOVATION_SQL = _breakdown_sql("renovation", "type")
DISTRICT_BY_CONSTRUCTION_SQL = _breakdown_sql("construction_type", "type")

DISTRICT_PRICE_PER_SQM_SQL = f"""
WITH r AS (SELECT CASE WHEN price IS NOT NULL AND floor_area > 0 THEN price / floor_area END AS x
           FROM listing_rows WHERE {_IN_TERM})
SELECT {_sql_round_tenth('avg(x)')} AS avg_ppsqm, {_sql_round_tenth('min(x)')} AS min_ppsqm,
       {_sql_round_tenth('max(x)')} AS max_ppsqm
FROM r
"""

PRICE_PER_SQM_BY_DISTRICT_SQL = f"""
SELECT district, count(*)::BIGINT AS n, {_sql_round_tenth('avg(price / floor_area)')} AS avg_ppsqm,
       {_sql_round_tenth('min(price / floor_area)')} AS min_ppsqm,
       {_sql_round_tenth('max(price / floor_area)')} AS max_ppsqm
FROM listing_rows WHERE district IS NOT NULL AND price IS NOT NULL AND floor_area > 0
GROUP BY district
"""

DISTRICT_AMENITIES_SQL = f"""
WITH m AS (SELECT * FROM listing_rows WHERE {_IN_TERM}),
n AS (SELECT greatest(count(*), 1) AS n FROM m)
{" UNION ALL ".join(
    f"SELECT '{name}' AS amenity, {_sql_pct(f'(SELECT count(*) FROM m WHERE {flag} <> 0)', 'n')} AS pct FROM n"
    for name, flag in reports.REPORT_AMENITIES)}
"""

DISTRICT_PRICE_TRENDS_SQL = f"""
WITH {_SQL_LISTINGS.strip()}
SELECT coalesce(sum(len(list_filter(history, lambda e: contains(e, '▼')))), 0)::BIGINT AS total_drops,
       coalesce(sum(len(list_filter(history, lambda e: NOT contains(e, '▼') AND contains(e, '▲')))), 0)::BIGINT
         AS total_increases,
       (count(*) FILTER (WHERE len(history) > 0))::BIGINT AS listings_with_changes
FROM lst WHERE {_IN_TERM}
"""

NEWEST_FIRST_SQL = f"""
WITH {_SQL_LISTINGS.strip()}
SELECT id, created_ts AS created_at,
       row_number() OVER (ORDER BY created_ts DESC NULLS LAST, id ASC)::BIGINT AS rank
FROM lst
"""

FILTER_AREA_SQL = f"""
SELECT id, floor_area FROM listing_rows
WHERE floor_area >= {DEFAULT_AREA[0]} AND floor_area <= {DEFAULT_AREA[1]}
"""

FILTER_TEXT_SQL = "SELECT id FROM listing_rows WHERE " + " OR ".join(
    _sql_like(c, repr(DEFAULT_TEXT_TERM)) for c in ("title", "description", "district", "address"))

FILTER_DISTRICT_SQL = f"SELECT id, district FROM listing_rows WHERE {_IN_TERM}"

FILTER_ROOMS_SQL = f"SELECT id, rooms FROM listing_rows WHERE rooms BETWEEN {DEFAULT_ROOMS[0]} AND {DEFAULT_ROOMS[1]}"

FILTER_PRICE_SQL = f"SELECT id, price FROM listing_rows WHERE price BETWEEN {DEFAULT_PRICE[0]} AND {DEFAULT_PRICE[1]}"

FILTER_DEALER_SQL = "SELECT id FROM listing_rows WHERE is_dealer <> 0"

FILTER_KEYWORDS_SQL = "SELECT id FROM listing_rows WHERE " + " AND ".join(
    f"({_sql_like('title', repr(k))} OR {_sql_like('description', repr(k))})" for k in DEFAULT_KEYWORDS)

LISTING_ROWS_BAD_JSON_SQL = """
WITH t AS (
  SELECT id, 'photos' AS "column", photos AS value FROM listing_rows
  UNION ALL SELECT id, 'price_history', price_history FROM listing_rows)
SELECT id, "column", value FROM t
WHERE value IS NOT NULL AND NOT (CASE WHEN json_valid(value) AND json_type(value) = 'ARRAY'
  THEN coalesce(list_bool_and(list_transform(json_extract(value, '$[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
  ELSE false END)
"""

UPSERT_COUNTS_SQL = """
WITH runs AS (SELECT run_id, count(*) AS n_rows, max(as_of) AS as_of FROM listing_batches GROUP BY run_id),
firsts AS (SELECT id, min(run_id) AS run_id FROM listing_batches GROUP BY id),
ins AS (SELECT run_id, count(*) AS n FROM firsts f
        WHERE NOT EXISTS (SELECT 1 FROM listing_rows r WHERE r.id = f.id) GROUP BY run_id)
SELECT runs.run_id, runs.as_of, runs.n_rows::BIGINT AS rows, coalesce(ins.n, 0)::BIGINT AS inserted,
       (runs.n_rows - coalesce(ins.n, 0))::BIGINT AS updated
FROM runs LEFT JOIN ins ON ins.run_id = runs.run_id
"""

LISTING_LAST_SEEN_SQL = """
WITH seen AS (SELECT id, min(as_of) AS first_seen, max(as_of) AS last_seen, count(DISTINCT run_id) AS runs_seen
              FROM listing_batches GROUP BY id),
stored AS (SELECT DISTINCT id FROM listing_rows)
SELECT coalesce(s.id, b.id) AS id, s.id IS NOT NULL AS stored, b.first_seen, b.last_seen,
       coalesce(b.runs_seen, 0)::BIGINT AS runs_seen
FROM stored s FULL OUTER JOIN seen b ON b.id = s.id
"""

PRICE_CHANGE_EVENTS_SQL = """
WITH per AS (
  SELECT run_id, id, price, as_of FROM listing_batches
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY page_no DESC, card_pos DESC) = 1),
seq AS (
  SELECT id, run_id, as_of, price, lag(price) OVER w AS old_price, row_number() OVER w AS n
  FROM per WINDOW w AS (PARTITION BY id ORDER BY run_id))
SELECT id, run_id, as_of, old_price, price AS new_price FROM seq
WHERE n > 1 AND old_price IS DISTINCT FROM price
"""

_SQL_PASSES = f"""
(r.q IS NULL OR r.q = '' OR {_sql_like('l.title', 'r.q')} OR {_sql_like('l.description', 'r.q')}
       OR {_sql_like('l.district', 'r.q')} OR {_sql_like('l.address', 'r.q')})
    AND (r.district IS NULL OR r.district = '' OR {_sql_like('l.district', 'r.district')})
    AND (r.min_rooms IS NULL OR coalesce(l.rooms >= r.min_rooms, false))
    AND (r.max_rooms IS NULL OR coalesce(l.rooms <= r.max_rooms, false))
    AND (r.min_price IS NULL OR coalesce(l.price >= r.min_price, false))
    AND (r.max_price IS NULL OR coalesce(l.price <= r.max_price, false))
    AND (NOT coalesce(r.dealer_only, false) OR coalesce(l.is_dealer <> 0, false))
""".strip()

_SQL_SEARCH_PAIRS = f"""
req AS (SELECT DISTINCT * FROM search_requests),
lst AS (SELECT *, CASE WHEN regexp_matches(created_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
                       THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_ts FROM listing_rows),
pairs AS (
  SELECT r.request_id, r.page, r.page_size, l.id, l.title, l.price, l.district, l.rooms, l.floor_area,
         l.is_dealer, l.created_ts
  FROM req r JOIN lst l ON
    {_SQL_PASSES})
"""

SEARCH_MATCHES_SQL = f"WITH {_SQL_SEARCH_PAIRS.strip()}\nSELECT DISTINCT request_id, id FROM pairs"

SEARCH_COUNT_SQL = f"""
WITH {_SQL_SEARCH_PAIRS.strip()},
valid AS (SELECT request_id, page_size FROM req WHERE page >= 1 AND page_size BETWEEN 1 AND 100),
c AS (SELECT request_id, count(*) AS n FROM pairs GROUP BY request_id)
SELECT v.request_id, coalesce(c.n, 0)::BIGINT AS total,
       CAST(CASE WHEN coalesce(c.n, 0) = 0 THEN 0 ELSE (c.n + v.page_size - 1) // v.page_size END AS BIGINT) AS pages
FROM valid v LEFT JOIN c ON c.request_id = v.request_id
"""

SEARCH_LISTINGS_SQL = f"""
WITH {_SQL_SEARCH_PAIRS.strip()},
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY request_id ORDER BY created_ts DESC NULLS LAST, id ASC) AS rank,
         count(*) OVER (PARTITION BY request_id) AS total
  FROM pairs p WHERE page >= 1 AND page_size BETWEEN 1 AND 100)
SELECT request_id, rank::BIGINT AS rank, id, title, price, created_ts AS created_at, total::BIGINT AS total,
       ((total + page_size - 1) // page_size)::BIGINT AS pages
FROM ranked WHERE rank > (page::BIGINT - 1) * page_size AND rank <= page::BIGINT * page_size
"""

SEARCH_REQUEST_REJECTS_SQL = """
SELECT DISTINCT request_id, page, page_size,
       CASE WHEN NOT coalesce(page >= 1, false) AND NOT coalesce(page_size BETWEEN 1 AND 100, false) THEN 'both'
            WHEN NOT coalesce(page >= 1, false) THEN 'page' ELSE 'page_size' END AS reason
FROM search_requests
WHERE NOT coalesce(page >= 1, false) OR NOT coalesce(page_size BETWEEN 1 AND 100, false)
"""

MARKET_STATS_SQL = f"""
WITH {_SQL_SEARCH_PAIRS.strip()},
a AS (SELECT request_id, count(*) AS total, count(*) FILTER (WHERE is_dealer <> 0) AS dealers,
             count(price) AS with_price, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
      FROM pairs GROUP BY request_id)
SELECT r.request_id, coalesce(a.total, 0)::BIGINT AS total_listings, coalesce(a.dealers, 0)::BIGINT AS dealer_count,
       (coalesce(a.total, 0) - coalesce(a.dealers, 0))::BIGINT AS private_count,
       coalesce(a.with_price, 0)::BIGINT AS with_price, {_sql_round_whole('a.avg_price')} AS avg_price,
       a.min_price, a.max_price
FROM (SELECT DISTINCT request_id FROM req) r LEFT JOIN a ON a.request_id = r.request_id
"""

STATS_BY_DISTRICT_SQL = f"""
WITH {_SQL_SEARCH_PAIRS.strip()}
SELECT request_id, district, count(*)::BIGINT AS count, {_sql_round_whole('avg(price)')} AS avg_price,
       {_sql_round_tenth('avg(floor_area)')} AS avg_area,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, district) AS INTEGER) AS pos
FROM pairs WHERE district IS NOT NULL GROUP BY request_id, district
"""

STATS_BY_ROOMS_SQL = f"""
WITH {_SQL_SEARCH_PAIRS.strip()}
SELECT request_id, rooms, count(*)::BIGINT AS count, {_sql_round_whole('avg(price)')} AS avg_price
FROM pairs WHERE rooms IS NOT NULL GROUP BY request_id, rooms
"""

SEARCH_ALERTS_SQL = f"""
WITH landed AS (
  SELECT * FROM listing_batches b WHERE id <> '' AND NOT EXISTS (SELECT 1 FROM listing_rows r WHERE r.id = b.id)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of, run_id, page_no DESC, card_pos DESC) = 1)
SELECT r.request_id, l.id, l.run_id, l.as_of AS landed_at, l.url, l.price
FROM (SELECT DISTINCT * FROM search_requests) r JOIN landed l ON l.as_of > r.requested_at AND {_SQL_PASSES}
"""

MONTHLY_MARKET_REPORT_SQL = """
WITH cards AS (SELECT *, CAST(date_trunc('month', as_of) AS DATE) AS month FROM listing_batches),
last AS (
  SELECT * FROM cards
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY as_of DESC, run_id DESC, page_no DESC, card_pos DESC) = 1),
firsts AS (SELECT id, min(month) AS first_month FROM cards GROUP BY id),
report AS (
  SELECT month, district, currency, price_period, count(*) AS listings,
         count(*) FILTER (WHERE month = first_month) AS new_listings, count(price) AS priced,
         median(price)::DOUBLE AS median_price
  FROM last JOIN firsts USING (id) GROUP BY ALL)
SELECT r.month, r.district, r.currency, r.price_period, r.listings, r.new_listings, r.priced, r.median_price,
       p.median_price AS previous_median
FROM report r LEFT JOIN report p ON p.month = r.month - INTERVAL 1 MONTH AND p.district IS NOT DISTINCT FROM r.district
  AND p.currency IS NOT DISTINCT FROM r.currency AND p.price_period IS NOT DISTINCT FROM r.price_period
"""

UNIFY_DISTRICTS_SQL = r"""
WITH counted AS (SELECT district, count(*) AS listings FROM listing_rows WHERE district IS NOT NULL GROUP BY district),
plain AS (
  SELECT *, regexp_replace(lower(strip_accents(district)), '[^\p{L}\p{Nd}]', '', 'g') AS letters FROM counted),
known AS (SELECT district, listings, CASE WHEN letters = '' THEN ' ' || district ELSE letters END AS plain FROM plain)
SELECT district, first_value(district) OVER (PARTITION BY plain ORDER BY listings DESC, district) AS name, listings,
       (sum(listings) OVER (PARTITION BY plain))::BIGINT AS district_listings
FROM known
"""

_SQL_WORDS = "list_transform(regexp_extract_all({}, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w))"
_SQL_TEXT = " || chr(10) || ".join(f"coalesce({c}, '')" for c in ("title", "description", "district", "address"))

RELEVANT_LISTINGS_SQL = f"""
WITH texts AS (SELECT id, {_SQL_WORDS.format(_SQL_TEXT)} AS words FROM listing_rows),
sizes AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM texts),
found AS (SELECT id, length, word, count(*) AS times
          FROM (SELECT id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
held AS (SELECT word, count(*) AS held FROM found GROUP BY word),
asked AS (SELECT DISTINCT request_id, unnest({_SQL_WORDS.format("question")}) AS word FROM ask_requests),
scores AS (
  SELECT request_id, id,
         round(sum(ln(1 + (total - held + 0.5) / (held + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM asked JOIN found USING (word) JOIN held USING (word), sizes GROUP BY request_id, id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank FROM scores)
SELECT request_id, rank, id, score, rank <= 20 AS shown FROM ranked WHERE rank <= 50
"""
