"""Listing history across landed runs: versions, price changes, monthly figures and reposted flats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.components import connected_components
from rentscope.operators.listings import last_cards, latest_per_id
from rentscope.schema import DATA_COLUMNS


def price_change_events(batches: DataFrame) -> DataFrame:
    """Every price change of a listing between consecutive landed runs holding it.

    Per run and id the card seen last counts; rows are ordered by run_id per id and a
    change is a price that differs from the previous row's (null to a value and a
    value to null included). The window holds one row per run for each id, so even a
    listing promoted in every run stays bounded by the number of runs.
    """
    per_run = latest_per_id(batches.select("run_id", "id", "page_no", "card_pos", "price", "as_of"))
    w = Window.partitionBy("id").orderBy("run_id")
    return (per_run.withColumn("old_price", F.lag("price").over(w))
            .withColumn("n", F.row_number().over(w))
            .where((F.col("n") > 1) & ~F.col("old_price").eqNullSafe(F.col("price")))
            .select("id", "run_id", "as_of", F.col("old_price").cast("bigint").alias("old_price"),
                    F.col("price").cast("bigint").alias("new_price")))


def listing_versions(batches: DataFrame) -> DataFrame:
    """Every version of each landed listing: all data columns, when it applied and what changed.

    Runs are taken in order of their time. A version starts where any column but the id differs
    from the run before. Adds version, run_id, valid_from, valid_to (null for the last) and changed.
    """
    per_run = latest_per_id(batches.select(*DATA_COLUMNS, "run_id", "page_no", "card_pos", "as_of"))
    rest = sorted(c for c in DATA_COLUMNS if c != "id")
    runs = Window.partitionBy("id").orderBy("as_of", "run_id")
    before = per_run.withColumn("_before", F.lag(F.struct(*rest)).over(runs))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in rest]
    first = F.col("_before").isNull()
    starts = before.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))))
    starts = starts.where(first | (F.size("changed") > 0))
    return starts.select(*DATA_COLUMNS, F.row_number().over(runs).cast("bigint").alias("version"), "run_id",
                         F.col("as_of").alias("valid_from"), F.lead("as_of").over(runs).alias("valid_to"), "changed")


def monthly_market_report(batches: DataFrame) -> DataFrame:
    """Supply and exact median price per month, district, currency and price period.

    A listing counts once a month, as the month's last run that holds it shows it. Equal prices
    are counted before medians are taken, so a group's task gets each price once, however many
    listings ask it.
    """
    group = ["month", "district", "currency", "price_period"]
    cards = batches.select("id", "run_id", "page_no", "card_pos", "as_of", "district", "currency", "price_period", "price",
                           F.trunc("as_of", "month").alias("month"))
    first = cards.groupBy("id").agg(F.min("month").alias("first_month"))
    monthly = last_cards(cards, ["month", "id"], order=("as_of",)).join(first, "id")
    prices = monthly.groupBy(*group, "price").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("month") == F.col("first_month")).alias("new"))
    report = prices.groupBy(*group).agg(
        F.sum("n").alias("listings"), F.sum("new").alias("new_listings"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("n"))), F.lit(0)).alias("priced"),
        F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"))
    months = Window.partitionBy(*group[1:]).orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    return report.withColumn("previous_median", F.when(follows, F.lag("median_price").over(months)))


def listing_last_seen(stored_ids: DataFrame, batches: DataFrame) -> DataFrame:
    """When each listing was first and last seen in landed runs, and in how many runs.

    One row per id of the stored table or the batches; ids never seen in a run have
    null times and 0 runs. Useful to find flats that left the site. Aggregations on
    id combine map-side, so a listing seen on every page stays cheap.
    """
    seen = batches.groupBy("id").agg(F.min("as_of").alias("first_seen"), F.max("as_of").alias("last_seen"),
                                     F.count_distinct("run_id").alias("runs_seen"))
    stored = stored_ids.select("id").distinct().withColumn("stored", F.lit(True))
    return (stored.join(seen, "id", "full_outer")
            .select("id", F.coalesce("stored", F.lit(False)).alias("stored"), "first_seen", "last_seen",
                    F.coalesce("runs_seen", F.lit(0)).cast("bigint").alias("runs_seen")))


def photo_file_number(link):
    """Digits between the last '/' and the following '.' of a photo link ('' if none)."""
    return F.regexp_extract(link, r"/(\d+)\.[^/]*$", 1)


def repost_clusters(listings: DataFrame) -> DataFrame:
    """Listings linked through shared photo file numbers, grouped transitively.

    Connected components of the graph that links each listing to its photo files, so a file
    shared by very many listings adds one edge for each of them and no pairs.
    Returns id, cluster_id (smallest id in the cluster, byte order), cluster_size.
    """
    ids = listings.select("id").distinct()
    files = (listings.select("id", F.explode("photos").alias("link"))
             .select("id", photo_file_number(F.col("link")).alias("f"))
             .where(F.col("f") != "").distinct())
    # File nodes start with the last code point, so that they sort after every listing id.
    edges = files.select(F.col("id").alias("left"), F.concat(F.lit(chr(0x10FFFF)), "f").alias("right"))
    found = connected_components(edges).withColumnRenamed("node", "id")
    full = ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("cluster_id"))
    sizes = full.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return full.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
