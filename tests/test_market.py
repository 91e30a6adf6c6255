"""Versions, estimates and names of listings, on small rows made for the tests and on whole tables."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentscope.operators import history, pricing
from rentscope.operators.districts import plain_name
from rentscope.plans import jobs
from rentscope.schema import DATA_COLUMNS, FLAG_COLUMNS
from rentscope.sources.tables import read_table

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_equal_a_walk_through_the_runs(spark, scale):
    batches = read_table(spark, data_dir(scale), "listing_batches")
    seen = {}
    for row in batches.collect():
        key = (row["id"], row["as_of"], row["run_id"])
        seen[key] = max(seen.get(key, row), row, key=lambda r: (r["page_no"], r["card_pos"]))
    per_id = defaultdict(list)
    for (listing, as_of, run), row in sorted(seen.items()):
        before = per_id[listing][-1][0] if per_id[listing] else None
        changed = sorted(c for c in DATA_COLUMNS if before is not None and row[c] != before[c])
        if before is None or changed:
            per_id[listing].append((row, as_of, run, changed))
    want = []
    for versions in per_id.values():
        ends = [v[1] for v in versions[1:]] + [None]
        want += [(*(row[c] for c in DATA_COLUMNS), n + 1, run, as_of, end, changed) for n, ((row, as_of, run, changed), end) in enumerate(zip(versions, ends, strict=True))]
    got = history.listing_versions(batches.repartition(5)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def listings_with(spark, prices):
    """Invented listings: (id, price, rooms, floor_area) in one market, all else unknown."""
    rows = spark.createDataFrame(prices, "id string, price bigint, rooms int, floor_area double")
    texts = {"currency": "AMD", "price_period": "daily", "district": None, "renovation": None, "construction_type": None}
    numbers = [F.lit(None).cast("double").alias(c) for c in pricing.NUMBERS if c not in ("rooms", "floor_area")]
    flags = [F.lit(None).cast("boolean").alias(c) for c in (*FLAG_COLUMNS, "is_dealer")]
    return rows.select("*", *(F.lit(v).cast("string").alias(c) for c, v in texts.items()), *numbers, *flags)


def test_estimates_follow_the_details(spark):
    rng = random.Random(2)
    homes = [(str(i), rng.randint(1, 6), float(rng.randint(20, 150))) for i in range(1200)]
    rows = [(i, int(5000 * rooms + 150 * area), rooms, area) for i, rooms, area in homes]
    got = pricing.price_estimates(listings_with(spark, rows)).collect()
    errors = [abs(r["estimate"] - r["price"]) for r in got]
    assert len(got) == 1200 and statistics.mean(errors) < 0.01 * statistics.mean(r[1] for r in rows)


def test_a_price_has_no_part_in_its_own_estimate(spark):
    rng = random.Random(3)
    rows = [(str(i), rng.randint(1000, 90000), rng.randint(1, 6), None) for i in range(60)]
    rows[7] = ("7", 90_000, 2, None)
    changed = [(i, 1 if i == "7" else price, *rest) for i, price, *rest in rows]
    before, after = ({r["id"]: r["estimate"] for r in pricing.price_estimates(listings_with(spark, x)).collect()} for x in (rows, changed))
    assert before["7"] == pytest.approx(after["7"]) and before != after
    few = pricing.price_estimates(listings_with(spark, [("a", 10, 1, None), ("b", 30, None, 2.0), ("c", 0, 1, 1.0)])).collect()
    assert {r["id"]: r["estimate"] for r in few} == {"a": 30, "b": 10}
    assert pricing.price_estimates(listings_with(spark, [("a", 10, 1, None)])).first()["estimate"] is None


def test_estimates_are_no_worse_than_medians(spark):
    groups = defaultdict(list)
    for r in jobs.price_estimates(spark, data_dir("sf0.1")).collect():
        assert r["estimate"] > 0
        groups[r["currency"], r["price_period"]].append((r["price"], r["estimate"]))
    large = [rows for rows in groups.values() if len(rows) >= 1000]
    assert large
    for rows in large:
        median = statistics.median(p for p, _ in rows)
        assert sum(abs(e - p) for p, e in rows) <= 1.1 * sum(abs(median - p) for p, _ in rows)


def test_names_without_accents_case_and_signs():
    assert {plain_name(x) for x in ("Old Quarter ", "OLD-QUARTER", "Öld Quarter")} == {"oldquarter"}
    assert plain_name("Riverside (center)") != plain_name("Riverside") and plain_name("--") != plain_name("")


def test_listings_are_written_with_district_names(spark):
    from rentscope.operators import districts

    stored = jobs.read_listings(spark, data_dir("odd"))
    names = districts.district_names(stored)
    renamed = districts.with_district_names(stored, names)
    assert renamed.columns == stored.columns and renamed.count() == stored.count()
    assert renamed.where("district is null").count() == stored.where("district is null").count()
    assert {r[0] for r in renamed.select("district").distinct().collect()} - {None} == {r["name"] for r in names.collect()}
