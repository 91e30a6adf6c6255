"""Crawl runs: which category pages each run should fetch and where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.partitions import spread_if_narrow
from rentscope.operators.cards import extract_cards
from rentscope.operators.details import detail_fragments
from rentscope.marketplace import DEFAULT_PROFILE, SiteProfile
from rentscope.sources.captures import latest_capture_per_url


def category_captures(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Successful category-page captures, one per run and URL."""
    return latest_capture_per_url(captures.where(F.col("url").contains(profile.category_marker)))


def detail_captures(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Successful detail-page captures, one per run and URL."""
    return latest_capture_per_url(captures.where(F.col("url").contains(profile.item_marker)))


def winning_capture_ids(captures: DataFrame, marker: str) -> DataFrame:
    """capture_id of the capture that counts for each run and URL containing ``marker``,
    chosen from metadata alone (no page bodies move)."""
    meta = captures.where((F.col("status") < 400) & F.col("url").contains(marker)) \
        .select("capture_id", "run_id", "url", "fetched_at")
    return (meta.groupBy("run_id", "url")
            .agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
            .select("capture_id"))


def category_page_cards(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Cards of the category pages that count (latest successful capture per run and URL).

    Every successful capture is tokenized where it lies and only the compact cards are
    cut to the winning captures, so page bodies are never shuffled.
    """
    ok = captures.where((F.col("status") < 400) & F.col("url").contains(profile.category_marker))
    cards = extract_cards(spread_if_narrow(ok), profile, with_capture_id=True)
    winners = winning_capture_ids(captures, profile.category_marker)
    return cards.join(winners, "capture_id", "left_semi").drop("capture_id")


def detail_page_fragments(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Fragments of the detail pages that count, tokenized in place and then cut to the
    winning captures (page bodies are never shuffled)."""
    ok = captures.where((F.col("status") < 400) & F.col("url").contains(profile.item_marker))
    frags = detail_fragments(spread_if_narrow(ok.select("run_id", "url", "capture_id", "html")), profile)
    winners = winning_capture_ids(captures, profile.item_marker)
    return frags.join(winners, "capture_id", "left_semi").drop("capture_id")


def category_pages(crawl_runs: DataFrame, categories: DataFrame, captures: DataFrame,
                   profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Expected category page URLs per run (pages 0 .. cap - 1) and the capture of each.

    A run without a cap lists pages up to the largest ``pn`` among its captured
    category URLs (0 when none). Columns: run_id, category, page_no, url,
    capture_id, status.
    """
    captures = captures.drop("html")
    cat_urls = captures.where(F.col("url").contains(profile.category_marker))
    pn = F.coalesce(F.regexp_extract("url", r"[?&]pn=(\d+)", 1).try_cast("int"), F.lit(0))
    max_pn = cat_urls.groupBy("run_id").agg(F.max(pn).alias("max_pn"))
    last_page = F.when(F.col("max_pages").isNotNull(), F.col("max_pages") - 1) \
        .otherwise(F.coalesce(F.col("max_pn"), F.lit(0)))
    runs = (crawl_runs.select("run_id", "category", "max_pages")
            .join(categories.select("category", "path", "district_codes"), "category", "left")
            .join(max_pn, "run_id", "left"))
    pages = runs.select(
        "run_id", "category", "path", "district_codes",
        F.explode(F.when(last_page >= 0, F.sequence(F.lit(0), last_page))
                  .otherwise(F.array().cast("array<int>"))).alias("page_no"))
    url = F.concat(F.lit(profile.base_url), F.col("path"), F.lit("?n="), F.col("district_codes"),
                   F.when(F.col("page_no") > 0, F.concat(F.lit("&pn="), F.col("page_no").cast("string")))
                   .otherwise(F.lit("")))
    pages = pages.select("run_id", "category", F.col("page_no").cast("int").alias("page_no"),
                         url.alias("url"))
    got = category_captures(captures, profile).select("run_id", "url", "capture_id", "status")
    return pages.join(got, ["run_id", "url"], "left") \
        .select("run_id", "category", "page_no", "url", "capture_id", "status")


def pages_until_empty(pages: DataFrame, cards: DataFrame,
                      crawl_runs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep each run's pages up to, not including, the first page that has no capture
    or no cards.

    ``pages`` comes from :func:`category_pages`, ``cards`` from ``extract_cards``.
    Returns (kept pages with run_id, category, page_no, url, n_cards, running_total;
    one row per run with pages: ``stop_page``, the first page not kept, and
    ``reason``: no_capture, no_cards, or when every listed page was kept page_cap, or
    last_captured_page for a run without a cap when ``crawl_runs`` is given).
    """
    counts = cards.groupBy("run_id", F.col("page_url").alias("url")).agg(F.count(F.lit(1)).alias("n"))
    per_page = (pages.join(counts, ["run_id", "url"], "left")
                .withColumn("n_cards", F.when(F.col("capture_id").isNotNull(),
                                              F.coalesce(F.col("n"), F.lit(0))).cast("bigint"))
                .withColumn("bad", F.col("capture_id").isNull() | (F.col("n_cards") == 0)))
    run = Window.partitionBy("run_id")
    per_page = per_page.withColumn("stop_at", F.min(F.when(F.col("bad"), F.col("page_no"))).over(run))
    kept = per_page.where(F.col("stop_at").isNull() | (F.col("page_no") < F.col("stop_at")))
    ordered = run.orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = kept.select("run_id", "category", "page_no", "url", "n_cards",
                       F.sum("n_cards").over(ordered).cast("bigint").alias("running_total"))
    first_bad = per_page.where(F.col("page_no") == F.col("stop_at")).select(
        "run_id", F.when(F.col("capture_id").isNull(), "no_capture").otherwise("no_cards").alias("bad_reason"))
    stops = (pages.groupBy("run_id").agg(F.max("page_no").alias("last_page"))
             .join(per_page.select("run_id", "stop_at").distinct(), "run_id", "left")
             .join(first_bad, "run_id", "left"))
    end = F.lit("page_cap")
    if crawl_runs is not None:
        stops = stops.join(crawl_runs.select("run_id", "max_pages"), "run_id", "left")
        end = F.when(F.col("max_pages").isNull(), F.lit("last_captured_page")).otherwise(end)
    stops = stops.select("run_id",
                         F.coalesce(F.col("stop_at"), F.col("last_page") + 1).cast("int").alias("stop_page"),
                         F.coalesce(F.col("bad_reason"), end).alias("reason"))
    return kept, stops


def missing_detail_pages(cards: DataFrame, captures: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Listing pages that runs with detail pages wanted but never got, to be fetched again.

    ``cards`` are the conforming cards of all runs. One row per run and card URL without a
    successful capture in the run: how often it was tried, the last status (null if never
    tried), and when another run last got the page.
    """
    got = F.coalesce(F.col("status") < 400, F.lit(False))
    wanted = (cards.where("id != ''").select("run_id", "url").distinct()
              .join(crawl_runs.where("fetch_details").select("run_id"), "run_id", "left_semi"))
    tries = captures.groupBy("run_id", "url").agg(
        F.count("*").alias("attempts"), F.bool_or(got).alias("got"),
        F.max_by("status", F.struct("fetched_at", "capture_id")).alias("last_status"))
    successes = captures.where(got).groupBy("url").agg(F.max("fetched_at").alias("last_success"))
    missing = wanted.join(tries, ["run_id", "url"], "left").where("got is null or not got")
    return missing.join(successes, "url", "left").select(
        "run_id", "url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status", "last_success")


def gone_listings(stored: DataFrame, cards: DataFrame, captures: DataFrame) -> DataFrame:
    """Stored listings whose own page was answered with 404 or 410 after the last sign of life.

    A listing is alive when its page is fetched with success, and when a category page shows its
    card (``cards``: run_id, page_url, url). Other errors say nothing. last_seen is the last such
    sign, null without any; gone_since is the first 404 or 410 after it.
    """
    fetched = captures.where("status < 400")
    pages = fetched.groupBy("run_id", F.col("url").alias("page_url")).agg(F.max("fetched_at").alias("seen"))
    shown = cards.join(pages, ["run_id", "page_url"]).select("url", "seen")
    refused = captures.where("status in (404, 410)").select("url", "fetched_at")
    alive = fetched.select("url", F.col("fetched_at").alias("seen")).union(shown)
    last = alive.join(refused, "url", "left_semi").groupBy("url").agg(F.max("seen").alias("last_seen"))
    gone = (refused.join(last, "url", "left").where("last_seen is null or fetched_at > last_seen")
            .groupBy("url").agg(F.max("last_seen").alias("last_seen"), F.min("fetched_at").alias("gone_since")))
    return stored.select("id", "url").join(gone, "url").select("id", "url", "last_seen", "gone_since")
