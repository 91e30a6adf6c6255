"""Captured pages to the listings table, as one Spark plan per step.

    captures ─┬─ category pages → cards → fields ──┐
              └─ detail pages → fragments → records ┴→ enrich → apply runs → snapshot

HTML is dropped right after tokenizing, before any shuffle. Runs are applied in one
aggregation on id (see :func:`rentscope.operators.listings.apply_runs`), not in a loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.cards import card_fields, extract_cards
from rentscope.operators.crawl import category_captures, category_pages, detail_captures, pages_until_empty
from rentscope.operators.details import detail_fragments, parse_details
from rentscope.operators.listings import apply_runs, enrich, normalize_cards, upsert_counts
from rentscope.functions.partitions import spread_if_narrow
from rentscope.marketplace import DEFAULT_PROFILE, SiteProfile
from rentscope.schema import DATA_COLUMNS
from rentscope.storage import shared_dir


@dataclass
class CrawlFrames:
    """Intermediate tables of one ingest, all lazy unless persisted."""

    http_errors: DataFrame
    pages: DataFrame
    raw_cards: DataFrame
    kept_pages: DataFrame
    stops: DataFrame
    cards: DataFrame
    rejects: DataFrame
    details: DataFrame
    enriched: DataFrame


def crawl_frames(captures: DataFrame, crawl_runs: DataFrame, categories: DataFrame,
                 profile: SiteProfile = DEFAULT_PROFILE, persist: bool = False) -> CrawlFrames:
    """Every intermediate table from captured pages to enriched cards.

    Every successful capture is tokenized where it lies; only the compact cards and
    detail records are then cut to the capture that counts per run and URL, so page
    bodies are never shuffled. With ``persist`` the tokenized output is checkpointed
    to the shared folder: the tokenizer then runs once per page even though several
    steps read its output, and a lost executor does not re-run it.
    """
    raw_cards, details = parse_captures(captures, profile)
    if persist:
        shared_dir(captures.sparkSession)
        raw_cards = raw_cards.checkpoint()
        details = details.checkpoint()
    meta = captures.select("capture_id", "run_id", "url", "status", "fetched_at")
    frames = frames_from_parsed(meta, raw_cards, details, crawl_runs, categories, profile)
    if persist:
        # The table, the run summary and the checks all read the enriched cards.
        frames.enriched = frames.enriched.checkpoint()
    return frames


def parse_captures(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame]:
    """Tokenize every successful capture on its own, keeping ``capture_id``.

    Returns (raw cards of category pages, detail records of detail pages). Used when
    captures arrive piecemeal and the capture that counts is only known later.
    """
    ok = spread_if_narrow(captures.where(F.col("status") < 400))
    cat = ok.where(F.col("url").contains(profile.category_marker))
    det = ok.where(F.col("url").contains(profile.item_marker))
    raw_cards = extract_cards(cat, profile, with_capture_id=True)
    details = parse_details(detail_fragments(det.select("run_id", "url", "capture_id", "html"), profile),
                            profile, keep=["capture_id"])
    return raw_cards, details


def frames_from_parsed(meta: DataFrame, raw_cards: DataFrame, details: DataFrame, crawl_runs: DataFrame,
                       categories: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> CrawlFrames:
    """The ingest steps after tokenizing.

    ``meta`` holds capture_id, run_id, url, status, fetched_at of every capture. When
    ``raw_cards`` and ``details`` carry ``capture_id`` they are first cut to the
    capture that counts for each run and URL.
    """
    errors = meta.where(~F.coalesce(F.col("status") < 400, F.lit(False)))
    pages = category_pages(crawl_runs, categories, meta, profile)
    if "capture_id" in raw_cards.columns:
        winners = category_captures(meta, profile).select("capture_id")
        raw_cards = raw_cards.join(winners, "capture_id", "left_semi").drop("capture_id")
    if "capture_id" in details.columns:
        winners = detail_captures(meta, profile).select("capture_id")
        details = details.join(winners, "capture_id", "left_semi").drop("capture_id")
    kept, stops = pages_until_empty(pages, raw_cards, crawl_runs)
    cards, rejects = normalize_cards(card_fields(raw_cards, profile), kept)
    enriched = enrich(cards, details, crawl_runs)
    return CrawlFrames(errors, pages, raw_cards, kept, stops, cards, rejects, details, enriched)


def stored_runs_batch(enriched: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Cards of runs that finished (others store nothing), with as_of = finished_at."""
    finished = crawl_runs.where(F.col("finished_at").isNotNull()) \
        .select("run_id", F.col("finished_at").alias("as_of"))
    return enriched.join(finished, "run_id").select(*DATA_COLUMNS, "run_id", "page_no", "card_pos", "as_of")


def crawl_run_summary(crawl_runs: DataFrame, frames: CrawlFrames, current: DataFrame) -> DataFrame:
    """Per crawl run: pages kept, cards, enriched cards, inserts and updates.

    Inserted counts distinct card ids new to the table and to every earlier stored
    run; updated is cards minus inserted; unfinished runs store nothing.
    """
    pages = frames.kept_pages.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages_kept"))
    cards = frames.enriched.groupBy("run_id").agg(F.count(F.lit(1)).alias("cards"),
                                                  F.count_if("enriched").alias("enriched"))
    batch = stored_runs_batch(frames.enriched, crawl_runs)
    counts = upsert_counts(current.select("id"), batch).select("run_id", "inserted", "updated")
    z = F.lit(0)
    return (crawl_runs.select("run_id").distinct()
            .join(pages, "run_id", "left").join(cards, "run_id", "left").join(counts, "run_id", "left")
            .select("run_id",
                    *[F.coalesce(F.col(c), z).cast("bigint").alias(c)
                      for c in ["pages_kept", "cards", "enriched", "inserted", "updated"]]))


def ingest_table(current: DataFrame, frames: CrawlFrames, crawl_runs: DataFrame) -> DataFrame:
    """The table after applying every finished run in run_id order (lazy)."""
    return apply_runs(current, stored_runs_batch(frames.enriched, crawl_runs))
