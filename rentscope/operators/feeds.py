"""One listings table from several feeds, and details that a failed fetch took from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.operators.listings import CARD, CARD_COLUMNS, apply_runs, last_cards, union_batches
from rentscope.schema import ARRAY_COLUMNS, DATA_COLUMNS, TABLE_COLUMNS

#: Columns that only a listing's own page fills.
DETAIL_COLUMNS = [c for c in DATA_COLUMNS if c not in CARD_COLUMNS and c != "city"]


def merge_feeds(current: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """The typed table ``current`` after the runs of all feeds, in which the newest sighting wins.

    Each feed holds the data columns with run_id, page_no, card_pos and as_of, the time of the
    run. Runs count in order of that time, whatever their ids; at equal times those of a feed
    named earlier come first, then smaller ids; runs without a time come before all others.
    The last card of an id replaces its row whole, and created_at stays or is the time of the
    first run that held the id. Adds feed and run_id of the run a row comes from: ``stored`` and
    null for listings in no run. The order in which runs arrive makes no difference.
    """
    batches = [rows.select(*DATA_COLUMNS, *CARD, "as_of", F.lit(place).alias("_feed"), F.lit(name).alias("feed"))
               for place, (name, rows) in enumerate(feeds.items())]
    newest = last_cards(union_batches(*batches), ["id"], F.min(F.struct("as_of")).alias("_first"),
                        order=("as_of",), card=["_feed", *CARD])
    seen = newest.select("id", F.struct(*DATA_COLUMNS).alias("_seen"), "_first", "as_of", "feed", "run_id")
    stored = current.select("id", F.struct(*DATA_COLUMNS).alias("_stored"), "created_at", "updated_at")
    both = stored.join(seen, "id", "full_outer").withColumn("_row", F.coalesce("_seen", "_stored"))
    known, landed = F.col("_stored").isNotNull(), F.col("_seen").isNotNull()
    return both.select(
        *[F.col(f"_row.{c}") for c in DATA_COLUMNS],
        F.when(known, F.col("created_at")).otherwise(F.col("_first.as_of")).alias("created_at"),
        F.when(landed, F.col("as_of")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.coalesce("feed", F.lit("stored")).alias("feed"), "run_id")


def _has_details() -> Column:
    """Whether any detail column holds a value; false, 0 and empty text are values, an empty list is none."""
    filled = [F.size(c) > 0 if c in ARRAY_COLUMNS else F.col(c).isNotNull() for c in DETAIL_COLUMNS]
    return F.exists(F.array(*filled), lambda value: F.coalesce(value, F.lit(False)))


def restore_details(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after all landed runs, with details from the last version of each listing that had any.

    A crawl that can't fetch a listing's page lands a card without details, which replaces the
    stored row whole. Here all detail columns of a row come together from the newest card that
    holds a value in one of them, else from the stored listing. Adds details_run_id, the run of
    that card: null where the details are the stored ones or there are none.
    """
    details = F.struct(*DETAIL_COLUMNS)
    landed = last_cards(batch.where(_has_details()), ["id"]).select(
        "id", details.alias("_landed"), F.col("run_id").alias("details_run_id"))
    stored = current.where(_has_details()).select("id", details.alias("_stored"))
    rows = apply_runs(current, batch).join(landed, "id", "left").join(stored, "id", "left")
    found = rows.withColumn("_details", F.coalesce("_landed", "_stored", details))
    return found.select(*[F.col(f"_details.{c}") if c in DETAIL_COLUMNS else F.col(c) for c in TABLE_COLUMNS],
                        "details_run_id")
