"""Listing records: conforming cards, enrichment, per-run dedup and upserts.

Upsert semantics (one landed run applied to the stored table): an id in the run takes
all 59 data columns of its row, nulls included; ``updated_at`` becomes the run's
time; ``created_at`` stays, or is the run's time for a new id; ids not in the run are
unchanged; nothing is deleted. Because a run replaces a row whole, applying runs one
after another in run_id order equals taking, per id, the row of the greatest
``(run_id, page_no, card_pos)`` and the time of the first run that held it. That lets
many runs be applied in one aggregation and one join instead of a loop of rewrites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.schema import ARRAY_COLUMNS, DATA_COLUMNS, TABLE_COLUMNS, TABLE_SCHEMA, TYPES

CARD_COLUMNS = ["id", "url", "title", "price", "currency", "price_period", "image_url", "is_dealer",
                "district", "rooms", "floor_area", "floor", "total_floors"]
POSITION = ["run_id", "category", "page_no", "card_pos"]


def _typed_null(name: str):
    return F.lit(None).cast(TYPES[name]).alias(name)


def normalize_cards(cards: DataFrame, kept_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform parsed cards on kept pages to listing records.

    ``cards`` has the card fields (``card_fields``) keyed by run_id, page_url,
    card_pos; ``kept_pages`` has run_id, category, page_no, url. Returns
    (listings: the 59 data columns plus run_id, category, page_no, card_pos;
    rejects: run_id, page_no, card_pos, url, stage, reason for cards without id or url).
    """
    pages = kept_pages.select("run_id", "category", "page_no", F.col("url").alias("page_url"))
    joined = cards.join(pages, ["run_id", "page_url"], "inner")
    good = F.col("id").isNotNull() & F.col("url").isNotNull()
    cols = []
    for name in DATA_COLUMNS:
        if name == "title":
            cols.append(F.coalesce(F.col("title"), F.lit("")).alias("title"))
        elif name == "is_dealer":
            cols.append(F.coalesce(F.col("is_dealer"), F.lit(False)).alias("is_dealer"))
        elif name in ARRAY_COLUMNS:
            cols.append(F.array().cast("array<string>").alias(name))
        elif name in CARD_COLUMNS:
            cols.append(F.col(name).cast(TYPES[name]).alias(name))
        else:
            cols.append(_typed_null(name))
    listings = joined.where(good).select(*cols, *POSITION)
    rejects = joined.where(~good).select(
        "run_id", "page_no", "card_pos", "url", F.lit("normalize").alias("stage"),
        F.when(F.col("id").isNull(), "missing id").otherwise("missing url").alias("reason"))
    return listings, rejects


def enrich(cards: DataFrame, details: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Overlay each card with its detail record of the same run and URL.

    A detail value wins when non-null, else the card keeps its own; photos and
    price_history come from the detail record when there is one, else ``[]``. Cards
    of runs whose fetch_details is false, or without a successful detail capture,
    are unchanged. Adds ``enriched`` (boolean).
    """
    wanted = crawl_runs.where(F.col("fetch_details")).select("run_id")
    det = (details.join(wanted, "run_id", "left_semi")
           .select("run_id", "url", *[F.col(c).alias(f"d_{c}") for c in details.columns
                                      if c not in ("run_id", "url")], F.lit(True).alias("_hit")))
    joined = cards.join(det, ["run_id", "url"], "left")
    detail_cols = {c for c in details.columns if c not in ("run_id", "url")}
    cols = []
    for name in DATA_COLUMNS:
        if name in ARRAY_COLUMNS:
            cols.append(F.when(F.col("_hit"), F.col(f"d_{name}")).otherwise(F.col(name)).alias(name))
        elif name in detail_cols:
            cols.append(F.coalesce(F.col(f"d_{name}"), F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    extra = [c for c in cards.columns if c not in DATA_COLUMNS]
    return joined.select(*cols, *extra, F.coalesce(F.col("_hit"), F.lit(False)).alias("enriched"))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append card batches (for example one per page) into one batch.

    Every row is kept, duplicates included; the order cards arrived in is carried by
    their (run_id, page_no, card_pos) columns, not by row order. Columns a batch lacks
    read as null.
    """
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


CARD = ["run_id", "page_no", "card_pos"]


def last_cards(batch: DataFrame, per: list[str], *facts: Column, order: tuple[str, ...] = (),
               card: list[str] = CARD) -> DataFrame:
    """The card with the greatest (run_id, page_no, card_pos) for each value of ``per``, with ``facts`` about the group.

    Columns in ``order`` decide before the position does. ``card`` names the columns of the
    position, where more than run, page and place are needed to tell cards apart.

    Winners are found on narrow columns, where a hot id (a promoted listing seen on every
    page) is reduced before the shuffle. Their rows are then fetched by position, which
    spreads evenly, and copies of one card are dropped in place.
    """
    last = batch.groupBy(*per).agg(F.max(F.struct(*order, *card)).alias("_last"), *facts).drop(*per)
    position = [F.col(f"_last.{c}") for c in card]
    return batch.join(last.select("*", *position).drop("_last"), card).dropDuplicates(card)


def latest_per_id(batch: DataFrame) -> DataFrame:
    """Within each run, one row per id: the card with the greatest (page_no, card_pos)."""
    return last_cards(batch, ["run_id", "id"]).select(batch.columns)


STATE_COLUMNS = ["_in_rows", "_src", "_first_run"]
_POSITION = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
                          T.StructField("card_pos", T.IntegerType())])
STATE_SCHEMA = T.StructType([*TABLE_SCHEMA.fields, T.StructField("_in_rows", T.BooleanType()),
                             T.StructField("_src", _POSITION), T.StructField("_first_run", T.LongType())])


def as_state(current: DataFrame) -> DataFrame:
    """The typed table with the bookkeeping that lets runs arrive in any order.

    ``_in_rows``: the id came from the stored table (its created_at never moves);
    ``_src``: (run_id, page_no, card_pos) of the card the row holds; ``_first_run``:
    the smallest run_id that held a new id.
    """
    return current.select(*TABLE_COLUMNS, F.lit(True).alias("_in_rows"),
                          F.lit(None).cast(STATE_SCHEMA["_src"].dataType).alias("_src"),
                          F.lit(None).cast("bigint").alias("_first_run"))


def merge_runs(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge landed runs into a state table (see :func:`as_state`), in any arrival order.

    ``batch``: the 59 data columns plus run_id, page_no, card_pos and as_of (the run's
    time). Per id the card with the greatest (run_id, page_no, card_pos) seen so far
    wins whole and its run's as_of is updated_at; created_at stays for ids of the
    stored table and is the as_of of the smallest run holding the id otherwise. The
    merge is idempotent, so replaying a batch changes nothing.
    """
    winners = last_cards(batch, ["id"], F.min("run_id").alias("n_first_run"),
                         F.min_by(F.col("as_of"), F.col("run_id")).alias("n_first_as_of"))
    incoming = winners.select(
        "id", *[F.col(c).alias(f"n_{c}") for c in DATA_COLUMNS if c != "id"],
        F.col("as_of").alias("n_as_of"), F.struct(*CARD).alias("n_src"),
        "n_first_run", "n_first_as_of", F.lit(True).alias("_new"))
    cur = state.select(*[F.col(c) for c in TABLE_COLUMNS], *STATE_COLUMNS, F.lit(True).alias("_old"))
    both = cur.join(incoming, "id", "full_outer")
    has_new = F.coalesce(F.col("_new"), F.lit(False))
    has_old = F.coalesce(F.col("_old"), F.lit(False))
    take = has_new & (F.col("_src").isNull() | (F.col("n_src") > F.col("_src")))
    in_rows = has_old & F.coalesce(F.col("_in_rows"), F.lit(False))
    earlier = has_new & (~has_old | (F.col("n_first_run") < F.col("_first_run")))
    cols = [F.col("id")]
    for c in DATA_COLUMNS:
        if c != "id":
            cols.append(F.when(take, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c))
    cols += [
        F.when(in_rows, F.col("created_at")).when(earlier, F.col("n_first_as_of"))
        .otherwise(F.col("created_at")).alias("created_at"),
        F.when(take, F.col("n_as_of")).otherwise(F.col("updated_at")).alias("updated_at"),
        in_rows.alias("_in_rows"),
        F.when(take, F.col("n_src")).otherwise(F.col("_src")).alias("_src"),
        F.when(in_rows, F.lit(None).cast("bigint"))
        .otherwise(F.least(F.col("_first_run"), F.col("n_first_run"))).alias("_first_run"),
    ]
    return both.select(*cols)


def apply_runs(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply every run in ``batch`` to the typed table ``current`` as if one after
    another in run_id order; returns the typed table (59 data columns and times)."""
    return merge_runs(as_state(current), batch).select(*TABLE_COLUMNS)


def upsert_counts(current_ids: DataFrame, batch: DataFrame) -> DataFrame:
    """Inserted and updated rows per run, runs applied in run_id order.

    rows counts every batch row; inserted counts distinct ids whose first run is this
    one and that are not in ``current_ids``; updated = rows - inserted.
    """
    per_run = batch.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("as_of").alias("as_of"))
    first = (batch.groupBy("id").agg(F.min("run_id").alias("run_id"))
             .join(current_ids.select("id").distinct(), "id", "left_anti")
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted")))
    return (per_run.join(first, "run_id", "left")
            .select("run_id", "as_of", F.col("rows").cast("bigint").alias("rows"),
                    F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"))
            .withColumn("updated", (F.col("rows") - F.col("inserted")).cast("bigint")))
