"""Matching of many requests with many listings: the work stays below one row per matching pair."""

import datetime

import pytest
from pyspark.sql import functions as F

from rentscope.operators import relevance

START = datetime.datetime(2024, 1, 1)
REQUEST = "request_id long, q string, district string, min_rooms long, max_rooms long, min_price long, max_price long, dealer_only boolean, page int, page_size int"


@pytest.fixture(scope="module")
def many(spark):
    """4,000 listings made up for the test: three prices, two room counts, every tenth without a date."""
    n = F.col("n")
    return spark.range(4000).withColumnRenamed("id", "n").select(
        F.format_string("%05d", n).alias("id"), F.concat(F.lit("Flat "), n % 7).alias("title"), F.lit("quiet yard").alias("description"),
        F.when(n % 2 == 0, "North").otherwise("South").alias("district"), F.lit(None).cast("string").alias("address"),
        (n % 2 + 1).alias("rooms"), (n % 3 * 100).alias("price"), (n % 5 + 0.5).alias("floor_area"), (n % 4 == 0).alias("is_dealer"),
        F.when(n % 10 != 0, F.lit(START.isoformat()).cast("timestamp_ntz") + F.make_dt_interval(mins=n.cast("int"))).alias("created_at"))


@pytest.fixture(scope="module")
def asked(spark):
    rows = [(1, None, None, None, None, None, None, False, 1, 20), (2, "FLAT 3", "", 1, 1, None, 100, True, 2, 10),
            (3, "", "north", None, None, 200, None, None, 3, 100), (4, None, None, None, None, None, None, False, 39, 100),
            (5, "zzz", None, None, None, None, None, False, 1, 20), (6, None, None, None, None, None, None, False, 41, 100)]
    return spark.createDataFrame(rows, REQUEST)


def _newest(rows):
    return sorted(rows, key=lambda r: (r["created_at"] is None, -(r["created_at"] or START).timestamp(), r["id"]))


def test_blocks_do_not_change_relevance(spark, many, monkeypatch):
    asked = spark.createDataFrame([(1, "a flat 3 in the NORTH"), (2, "north: flat 3, in a the"), (3, "zzz"), (4, None)], "request_id long, question string")
    whole = relevance.relevant_listings(asked, many).collect()
    monkeypatch.setattr(relevance, "BLOCK", 300)
    assert sorted(relevance.relevant_listings(asked, many).collect()) == sorted(whole) and len(whole) == 100
    ids = [r["id"] for r in sorted(whole) if r["request_id"] == 1]
    assert ids == [f"{n:05d}" for n in range(4000) if n % 7 == 3 and n % 2 == 0][:50]
