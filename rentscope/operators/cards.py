"""Listing cards of category pages and the fields read from each card.

Only the tokenizer runs in Python (one ``mapInArrow`` pass per page, emitting raw
strings); identity, image, price and summary are JVM column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions import html as html_fn
from rentscope.functions.text import strip_unicode
from rentscope.marketplace import DEFAULT_PROFILE, SiteProfile

IMAGE_TYPE = T.ArrayType(T.StructType([
    T.StructField("src", T.StringType()), T.StructField("data_original", T.StringType()),
]))

CARDS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("page_url", T.StringType()),
    T.StructField("card_pos", T.IntegerType()), T.StructField("href", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("price_text", T.StringType()),
    T.StructField("summary_text", T.StringType()), T.StructField("is_dealer", T.BooleanType()),
    T.StructField("images", IMAGE_TYPE),
])

CARD_KEY = ["run_id", "page_url", "card_pos"]


def _cards_from_batches(batches, marker, with_capture):
    import pyarrow as pa

    img = pa.list_(pa.struct([("src", pa.string()), ("data_original", pa.string())]))
    schema = pa.schema([
        ("run_id", pa.int64()), ("page_url", pa.string()), ("card_pos", pa.int32()),
        ("href", pa.string()), ("title", pa.string()), ("price_text", pa.string()),
        ("summary_text", pa.string()), ("is_dealer", pa.bool_()), ("images", img),
    ])
    if with_capture:
        schema = schema.append(pa.field("capture_id", pa.int64()))
    for batch in html_fn.page_slices(batches):
        cols = {n: [] for n in schema.names}
        runs = batch.column("run_id").to_pylist()
        urls = batch.column("url").to_pylist()
        pages = batch.column("html").to_pylist()
        captures = batch.column("capture_id").to_pylist() if with_capture else [None] * len(runs)
        for run_id, url, page, capture in zip(runs, urls, pages, captures):
            for pos, (href, title, price, summary, dealer, images) in enumerate(
                    html_fn.category_cards(page, marker)):
                if with_capture:
                    cols["capture_id"].append(capture)
                cols["run_id"].append(run_id)
                cols["page_url"].append(url)
                cols["card_pos"].append(pos)
                cols["href"].append(href)
                cols["title"].append(title)
                cols["price_text"].append(price)
                cols["summary_text"].append(summary)
                cols["is_dealer"].append(dealer)
                cols["images"].append([{"src": s, "data_original": d} for s, d in images])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[n], type=schema.field(n).type) for n in schema.names], schema=schema)


def extract_cards(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                  with_capture_id: bool = False) -> DataFrame:
    """One row per card link of each page, in document order (``card_pos`` from 0).

    ``pages`` holds ``run_id, url, html`` (and ``capture_id`` when
    ``with_capture_id``, which is then kept); pages without card links give no
    rows. Only the needed columns enter the Python stage.
    """
    html_fn.ship_by_value()
    marker = profile.card_link_marker
    cols = ["run_id", "url", "html"] + (["capture_id"] if with_capture_id else [])
    schema = (T.StructType(CARDS_SCHEMA.fields + [T.StructField("capture_id", T.LongType())])
              if with_capture_id else CARDS_SCHEMA)
    return pages.select(*cols).mapInArrow(
        lambda it: _cards_from_batches(it, marker, with_capture_id), schema)


def card_id(href: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """What follows the last item marker, cut at '?'; may be ''."""
    marker = profile.card_link_marker
    return F.when(href.contains(marker),
                  F.substring_index(F.substring_index(href, marker, -1), "?", 1))


def card_url(href: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Base URL plus the href without its query, even for absolute hrefs."""
    return F.when(href.isNotNull() & (href != ""),
                  F.concat(F.lit(profile.base_url), F.substring_index(href, "?", 1)))


def card_image(images: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """First image on the image host; data_original preferred; '//' gets 'https:'."""
    host = profile.image_host
    first = F.try_element_at(
        F.filter(images, lambda x: x["src"].contains(host) | x["data_original"].contains(host)),
        F.lit(1))
    chosen = F.when(F.coalesce(first["data_original"], F.lit("")) != "", first["data_original"]) \
        .otherwise(first["src"])
    return F.when(chosen.startswith("//"), F.concat(F.lit("https:"), chosen)).otherwise(chosen)


def price_fields(text: Column) -> list[Column]:
    """price, currency and price_period of a card's price text."""
    low = F.lower(text)
    period = (F.when(low.contains("daily"), "daily")
              .when(low.contains("monthly"), "monthly")
              .when(low.contains("weekly"), "weekly"))
    currency = (F.when(text.contains("$"), "USD")
                .when(text.contains("֏"), "AMD")
                .when(text.contains("€"), "EUR"))
    digits = F.replace(F.regexp_extract(text, r"(?U)[\d,]+", 0), F.lit(","), F.lit(""))
    price = F.when(digits != "", digits.try_cast("bigint"))
    return [price.alias("price"), currency.alias("currency"), period.alias("price_period")]


def summary_fields(text: Column) -> list[Column]:
    """district, rooms, floor_area, floor and total_floors of a card's summary line."""
    has = text.isNotNull() & (text != "")

    def grab(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract(text, pattern, group)

    def number(raw: Column, kind: str) -> Column:
        return F.when(has & (raw != ""), raw.try_cast(kind))

    area = grab(r"(?U)([\d.]+)\s*sq\.m\.")
    area_ok = area.rlike(r"^(\d+\.?\d*|\.\d+)$")
    return [
        F.when(has, strip_unicode(F.substring_index(text, ",", 1))).alias("district"),
        number(grab(r"(?U)(\d+)\s*rm\."), "int").alias("rooms"),
        F.when(has & area_ok, area.try_cast("double")).alias("floor_area"),
        number(grab(r"(?U)(\d+)/(\d+)\s*floor", 1), "int").alias("floor"),
        number(grab(r"(?U)(\d+)/(\d+)\s*floor", 2), "int").alias("total_floors"),
    ]


def card_fields(cards: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Cards with every field a card carries, ready to be conformed to listings."""
    return cards.select(
        *CARD_KEY,
        card_id(F.col("href"), profile).alias("id"),
        card_url(F.col("href"), profile).alias("url"),
        F.col("title"),
        *price_fields(F.col("price_text")),
        card_image(F.col("images"), profile).alias("image_url"),
        F.col("is_dealer"),
        *summary_fields(F.col("summary_text")),
    )
