"""Market reports over the listings table.

Each report is one aggregation with partial (map-side) combining, so a district that
holds a third of all rows still shuffles one partial row per map task. Rounding and
null rules are in :mod:`rentscope.functions.numbers`. Currencies and price periods
are mixed as stored: callers that want one currency filter on ``currency`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.numbers import one_decimal_or_null, percent, whole_or_null
from rentscope.functions.text import like_contains

# Amenities of the drill-down report: (name shown, flag column), in report order.
REPORT_AMENITIES = [
    ("tv", "has_tv"), ("ac", "has_ac"), ("internet", "has_internet"), ("fridge", "has_fridge"),
    ("washer", "has_washer"), ("microwave", "has_microwave"), ("dishwasher", "has_dishwasher"),
    ("coffee_maker", "has_coffee_maker"), ("iron", "has_iron"), ("hair_dryer", "has_hair_dryer"),
]


def _true(col: str):
    return F.coalesce(F.col(col), F.lit(False))


def district_overview(listings: DataFrame) -> DataFrame:
    """Per district (exact text) over priced rows: count, prices, size, amenity and dealer
    shares, and ``pos`` (count descending, then district)."""
    priced = listings.where(F.col("district").isNotNull() & F.col("price").isNotNull())
    agg = priced.groupBy("district").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("price").alias("_avg_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("floor_area").alias("_avg_area"), F.avg("rooms").alias("_avg_rooms"),
        F.count_if(_true("has_ac")).alias("_ac"), F.count_if(_true("elevator")).alias("_el"),
        F.count_if(_true("has_internet")).alias("_net"), F.count_if(_true("is_dealer")).alias("_dealer"),
    )
    shaped = agg.select(
        "district", F.col("count").cast("bigint").alias("count"),
        whole_or_null(F.col("_avg_price")).alias("avg_price"),
        "min_price", "max_price",
        one_decimal_or_null(F.col("_avg_area")).alias("avg_area"),
        one_decimal_or_null(F.col("_avg_rooms")).alias("avg_rooms"),
        percent(F.col("_ac"), F.col("count")).alias("pct_ac"),
        percent(F.col("_el"), F.col("count")).alias("pct_elevator"),
        percent(F.col("_net"), F.col("count")).alias("pct_internet"),
        percent(F.col("_dealer"), F.col("count")).alias("pct_dealer"),
    )
    # One row per district: few enough for a single sorted window.
    ranked = shaped.withColumn("pos", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("district"))).cast("bigint"))
    return ranked.select(*shaped.columns, F.col("pos").cast("int").alias("pos"))


def in_districts(listings: DataFrame, term: str) -> DataFrame:
    """Listings whose district contains ``term`` (LIKE rules), pooled across districts."""
    return listings.where(like_contains(F.col("district"), term))


def breakdown(listings: DataFrame, column: str, name: str) -> DataFrame:
    """Per non-null value of ``column``: row count (priced or not) and average price."""
    return (listings.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("price").alias("_avg"))
            .select(F.col(column).alias(name), "count", whole_or_null(F.col("_avg")).alias("avg_price")))


def district_by_rooms(listings: DataFrame, term: str) -> DataFrame:
    return breakdown(in_districts(listings, term), "rooms", "rooms")


def district_by_renovation(listings: DataFrame, term: str) -> DataFrame:
    return breakdown(in_districts(listings, term), "renovation", "type")


def district_by_construction(listings: DataFrame, term: str) -> DataFrame:
    return breakdown(in_districts(listings, term), "construction_type", "type")


def district_price_per_sqm(listings: DataFrame, term: str) -> DataFrame:
    """Mean, minimum and maximum of per-listing price / floor_area (area > 0); one row."""
    rows = in_districts(listings, term)
    ratio = F.when(F.col("price").isNotNull() & (F.col("floor_area") > 0),
                   F.col("price") / F.col("floor_area"))
    return rows.agg(F.avg(ratio).alias("a"), F.min(ratio).alias("lo"), F.max(ratio).alias("hi")) \
        .select(one_decimal_or_null(F.col("a")).alias("avg_ppsqm"),
                one_decimal_or_null(F.col("lo")).alias("min_ppsqm"),
                one_decimal_or_null(F.col("hi")).alias("max_ppsqm"))


def price_per_sqm_by_district(listings: DataFrame) -> DataFrame:
    """Per district (exact text): listings with a price and an area above 0, and the
    mean, minimum and maximum of their price / floor_area (mean of ratios), each to
    the nearest 0.1 and null when exactly 0. Currencies are mixed as stored."""
    ok = listings.where(F.col("district").isNotNull() & F.col("price").isNotNull() & (F.col("floor_area") > 0))
    ratio = F.col("price") / F.col("floor_area")
    return ok.groupBy("district").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(ratio).alias("a"), F.min(ratio).alias("lo"),
        F.max(ratio).alias("hi"),
    ).select("district", "n", one_decimal_or_null(F.col("a")).alias("avg_ppsqm"),
             one_decimal_or_null(F.col("lo")).alias("min_ppsqm"),
             one_decimal_or_null(F.col("hi")).alias("max_ppsqm"))


def district_amenities(listings: DataFrame, term: str) -> DataFrame:
    """Share of matching rows with each of ten amenities; ten rows, zeros when empty."""
    rows = in_districts(listings, term)
    counts = rows.agg(F.count(F.lit(1)).alias("n"),
                      *[F.count_if(_true(flag)).alias(name) for name, flag in REPORT_AMENITIES])
    stack = ", ".join(f"'{name}', {name}" for name, _ in REPORT_AMENITIES)
    denom = F.when(F.col("n") > 0, F.col("n")).otherwise(F.lit(1))
    return (counts.select("n", F.expr(f"stack({len(REPORT_AMENITIES)}, {stack}) as (amenity, k)"))
            .select("amenity", percent(F.col("k"), denom).alias("pct")))


def district_price_trends(listings: DataFrame, term: str) -> DataFrame:
    """Drops (entries with ▼), increases (▲ without ▼) and listings with any history."""
    rows = in_districts(listings, term)
    drops = F.size(F.filter("price_history", lambda e: e.contains("▼")))
    ups = F.size(F.filter("price_history", lambda e: ~e.contains("▼") & e.contains("▲")))
    return rows.agg(
        F.coalesce(F.sum(drops), F.lit(0)).cast("bigint").alias("total_drops"),
        F.coalesce(F.sum(ups), F.lit(0)).cast("bigint").alias("total_increases"),
        F.count_if(F.size("price_history") > 0).cast("bigint").alias("listings_with_changes"),
    )


def district_report(listings: DataFrame, term: str | None = None) -> DataFrame:
    """The analytics report as one long table: the overview of all districts, plus the
    six drill-down sections for ``term`` when given.

    Columns: section, pos, label, count, avg_price, min_value, max_value, avg_area,
    avg_rooms, pct_ac, pct_elevator, pct_internet, pct_dealer, value.
    """
    cols = ["section", "pos", "label", "count", "avg_price", "min_value", "max_value", "avg_area",
            "avg_rooms", "pct_ac", "pct_elevator", "pct_internet", "pct_dealer", "value"]

    def shape(df: DataFrame, section: str, **exprs) -> DataFrame:
        out = [F.lit(section).alias("section")]
        types = {"pos": "int", "label": "string", "count": "bigint", "avg_price": "bigint",
                 "min_value": "double", "max_value": "double", "avg_area": "double",
                 "avg_rooms": "double", "pct_ac": "bigint", "pct_elevator": "bigint",
                 "pct_internet": "bigint", "pct_dealer": "bigint", "value": "double"}
        for c in cols[1:]:
            out.append((exprs[c] if c in exprs else F.lit(None)).cast(types[c]).alias(c))
        return df.select(*out)

    overview = district_overview(listings)
    parts = [shape(overview, "overview", pos=F.col("pos"), label=F.col("district"),
                   count=F.col("count"), avg_price=F.col("avg_price"),
                   min_value=F.col("min_price"), max_value=F.col("max_price"),
                   avg_area=F.col("avg_area"), avg_rooms=F.col("avg_rooms"), pct_ac=F.col("pct_ac"),
                   pct_elevator=F.col("pct_elevator"), pct_internet=F.col("pct_internet"),
                   pct_dealer=F.col("pct_dealer"))]
    if term:
        parts.extend(_drill_down(listings, term, shape))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _drill_down(listings: DataFrame, term: str, shape) -> list[DataFrame]:
    """The six drill-down sections from one scan and one aggregation.

    Grouping sets give the room, renovation and construction breakdowns and the
    whole-selection totals (price per square metre, amenity counts, price trends) in
    a single pass; each section is then cut out by its grouping id. Positions inside a
    section come from a window over the section's few aggregated rows.
    """
    rows = in_districts(listings, term)
    ratio = F.when(F.col("price").isNotNull() & (F.col("floor_area") > 0), F.col("price") / F.col("floor_area"))
    drops = F.size(F.filter("price_history", lambda e: e.contains("▼")))
    ups = F.size(F.filter("price_history", lambda e: ~e.contains("▼") & e.contains("▲")))
    keys = ["rooms", "renovation", "construction_type"]
    agg = rows.groupingSets([["rooms"], ["renovation"], ["construction_type"], []], *keys).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"), F.avg("price").alias("avg_p"),
        F.avg(ratio).alias("r_avg"), F.min(ratio).alias("r_min"), F.max(ratio).alias("r_max"),
        *[F.count_if(_true(flag)).alias(f"a_{name}") for name, flag in REPORT_AMENITIES],
        F.coalesce(F.sum(drops), F.lit(0)).alias("drops"), F.coalesce(F.sum(ups), F.lit(0)).alias("ups"),
        F.count_if(F.size("price_history") > 0).alias("changed"))
    # Grouping ids: bit 2 rooms, bit 1 renovation, bit 0 construction_type (1 = rolled up).
    by_rooms = agg.where((F.col("gid") == 3) & F.col("rooms").isNotNull())
    by_renovation = agg.where((F.col("gid") == 5) & F.col("renovation").isNotNull())
    by_construction = agg.where((F.col("gid") == 6) & F.col("construction_type").isNotNull())
    # The totals row is absent when nothing matches; a one-row frame supplies the zeros.
    one = rows.sparkSession.range(1).select(F.lit(7).alias("gid"))
    totals = one.join(agg.where(F.col("gid") == 7), "gid", "left")
    section = Window.partitionBy("gid")
    out = [shape(by_rooms, "rooms", label=F.col("rooms").cast("string"), count=F.col("n"),
                 avg_price=whole_or_null(F.col("avg_p")), pos=F.row_number().over(section.orderBy("rooms")))]
    for name, df, col in (("renovation", by_renovation, "renovation"),
                          ("construction", by_construction, "construction_type")):
        out.append(shape(df, name, label=F.col(col), count=F.col("n"), avg_price=whole_or_null(F.col("avg_p")),
                         pos=F.row_number().over(section.orderBy(F.desc("n"), F.asc(col)))))
    out.append(shape(totals, "price_per_sqm", value=one_decimal_or_null(F.col("r_avg")),
                     min_value=one_decimal_or_null(F.col("r_min")), max_value=one_decimal_or_null(F.col("r_max"))))
    denom = F.when(F.coalesce(F.col("n"), F.lit(0)) > 0, F.col("n")).otherwise(F.lit(1))
    stack = ", ".join(f"'{name}', coalesce(a_{name}, 0)" for name, _ in REPORT_AMENITIES)
    amen = totals.select("n", F.expr(f"stack({len(REPORT_AMENITIES)}, {stack}) as (amenity, k)"))
    out.append(shape(amen, "amenities", label=F.col("amenity"), value=percent(F.col("k"), denom)))
    trend = totals.select(F.expr("stack(3, 'total_drops', coalesce(drops, 0), 'total_increases', "
                                 "coalesce(ups, 0), 'listings_with_changes', coalesce(changed, 0)) as (label, k)"))
    out.append(shape(trend, "price_trends", label=F.col("label"), count=F.col("k")))
    return out


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile price per district (prices that occur).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so the rank error is at most n / accuracy whatever the district size.
    """
    priced = listings.where(F.col("district").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("district").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    ).select("district", "n", F.col("q")[0].cast("bigint").alias("p50_price"),
             F.col("q")[1].cast("bigint").alias("p90_price"))


def approx_distinct_by_month(batches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct ids per category and calendar month of ``as_of``.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side; the relative
    standard deviation is ``rsd``.
    """
    return batches.groupBy("category", F.trunc(F.to_date("as_of"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("bigint").alias("distinct_ids"),
    )
