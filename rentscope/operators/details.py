"""Detail pages: attribute items, their classification and the per-page record.

One ``mapInArrow`` pass tokenizes each page and returns raw fragments (attribute
items, address, description, price-change texts, JSON-LD bodies). Dates and photo
links are read from the raw HTML with JVM regular expressions before that pass, and
every rule that interprets the fragments is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.json import parse_strict_json
from rentscope.functions import html as html_fn
from rentscope.functions.text import strip_unicode
from rentscope.marketplace import ATTRIBUTE_FIELDS, DEFAULT_PROFILE, SiteProfile

ATTRS_TYPE = T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()), T.StructField("disabled", T.BooleanType()),
]))

_INT_RE = r"^[+-]?\d+$"
_NUM_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _fragments_from_batches(batches, passthrough):
    import pyarrow as pa

    attrs_type = pa.list_(pa.struct([("text", pa.string()), ("disabled", pa.bool_())]))
    for batch in html_fn.page_slices(batches):
        attrs, address, description, history, blocks = [], [], [], [], []
        for page in batch.column("html").to_pylist():
            frag = html_fn.detail_fragments(page)
            attrs.append([{"text": t, "disabled": d} for t, d in frag["attrs"]])
            address.append(frag["address"])
            description.append(frag["description"])
            history.append(frag["history"])
            blocks.append(frag["ld_blocks"])
        arrays = [batch.column(n) for n in passthrough] + [
            pa.array(attrs, type=attrs_type),
            pa.array(address, type=pa.string()),
            pa.array(description, type=pa.string()),
            pa.array(history, type=pa.list_(pa.string())),
            pa.array(blocks, type=pa.list_(pa.string())),
        ]
        names = list(passthrough) + ["attrs", "address", "description", "price_history", "ld_blocks"]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def detail_dates(html: Column) -> list[Column]:
    """posted_date and renewed_date: last 'Posted'/'Renewed' + white space + dd.MM.yyyy."""
    def last(word: str) -> Column:
        found = F.regexp_extract_all(html, F.lit(rf"(?U){word}\s+(\d{{2}}\.\d{{2}}\.\d{{4}})"), F.lit(1))
        return F.try_element_at(found, F.lit(-1))
    return [last("Posted").alias("posted_date"), last("Renewed").alias("renewed_date")]


def detail_photos(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """``pages`` with ``photos``: photo links in the raw HTML, first link per file number, with 'https:' added.

    Links and numbers are columns of their own: inside a lambda they would be read from the page again for every link.
    """
    pattern = rf"(?U)//{_quote(profile.photo_host)}/f/\d+/\d+\.(?:jpg|webp)"
    numbers = F.transform("photos", lambda x: F.regexp_extract(x, r"(?U)/(\d+)\.\w+$", 1))
    firsts = F.filter("photos", lambda x, i: F.array_position("photo_numbers", F.col("photo_numbers")[i]) == i + 1)
    photos = F.coalesce(F.transform(firsts, lambda x: F.concat(F.lit("https:"), x)), F.array().cast("array<string>"))
    return (pages.withColumn("photos", F.regexp_extract_all("html", F.lit(pattern), F.lit(0)))
            .withColumn("photo_numbers", numbers).withColumn("photos", photos).drop("photo_numbers"))


def detail_fragments(detail_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per detail page: run_id, url (capture_id when given), posted_date,
    renewed_date, photos, attrs, address, description, price_history and ld_blocks."""
    html_fn.ship_by_value()
    keys = ["run_id", "url"] + (["capture_id"] if "capture_id" in detail_pages.columns else [])
    pre = detail_photos(detail_pages.select(*keys, *detail_dates(F.col("html")), "html"), profile)
    passthrough = keys + ["posted_date", "renewed_date", "photos"]
    schema = T.StructType([pre.schema[n] for n in passthrough] + [
        T.StructField("attrs", ATTRS_TYPE), T.StructField("address", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price_history", T.ArrayType(T.StringType())),
        T.StructField("ld_blocks", T.ArrayType(T.StringType())),
    ])
    return pre.mapInArrow(lambda it: _fragments_from_batches(it, passthrough), schema)


def classify_item(text: Column, disabled: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Classify one attribute item into struct(rule, field, bool_value, num_value, str_value).

    Rules in order: exact flag label; first measure label contained (a value that is
    not a number drops the item); first key-value label the text starts with; a
    yes/no label it starts with. ``rule`` is null when nothing matched and ``field``
    is null when the item was dropped.
    """
    flags = F.create_map(*[F.lit(x) for kv in profile.flag_labels.items() for x in kv])
    flag_field = F.try_element_at(flags, text)

    m_label = m_field = m_int = None
    for label, field, is_int in profile.measure_labels:
        hit = text.contains(label)
        m_label = F.when(hit, F.lit(label)) if m_label is None else m_label.when(hit, F.lit(label))
        m_field = F.when(hit, F.lit(field)) if m_field is None else m_field.when(hit, F.lit(field))
        m_int = F.when(hit, F.lit(is_int)) if m_int is None else m_int.when(hit, F.lit(is_int))
    rest = strip_unicode(F.replace(F.replace(strip_unicode(F.replace(text, m_label, F.lit(""))),
                                             F.lit("sq.m."), F.lit("")), F.lit("m"), F.lit("")))
    m_ok = F.when(m_int, rest.rlike(_INT_RE)).otherwise(rest.rlike(_NUM_RE))
    m_value = rest.try_cast("double")

    k_label = k_field = k_int = None
    for label, field, is_int in profile.key_value_labels:
        hit = text.startswith(label)
        k_label = F.when(hit, F.lit(label)) if k_label is None else k_label.when(hit, F.lit(label))
        k_field = F.when(hit, F.lit(field)) if k_field is None else k_field.when(hit, F.lit(field))
        k_int = F.when(hit, F.lit(is_int)) if k_int is None else k_int.when(hit, F.lit(is_int))
    k_rest = strip_unicode(F.substring(text, F.length(k_label) + 1, F.lit(1 << 30)))
    k_ok = ~k_int | k_rest.rlike(_INT_RE)

    y_label = y_field = None
    for label, field in profile.yes_no_labels:
        hit = text.startswith(label)
        y_label = F.when(hit, F.lit(label)) if y_label is None else y_label.when(hit, F.lit(label))
        y_field = F.when(hit, F.lit(field)) if y_field is None else y_field.when(hit, F.lit(field))
    y_rest = F.lower(strip_unicode(F.substring(text, F.length(y_label) + 1, F.lit(1 << 30))))
    y_value = F.when(y_rest.contains("available") | y_rest.contains("yes"), F.lit(True)) \
        .otherwise(~disabled)
    if profile.read_negation:
        negated = y_rest.startswith("no") | y_rest.contains("not ")
        y_value = F.when(negated, F.lit(False)).otherwise(y_value)

    null_s, null_d, null_b = F.lit(None).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("boolean")
    rule = (F.when(flag_field.isNotNull(), "flag").when(m_label.isNotNull(), "measure")
            .when(k_label.isNotNull(), "key_value").when(y_label.isNotNull(), "yes_no"))
    field = (F.when(flag_field.isNotNull(), flag_field)
             .when(m_label.isNotNull(), F.when(m_ok, m_field))
             .when(k_label.isNotNull(), F.when(k_ok, k_field))
             .when(y_label.isNotNull(), y_field))
    bool_value = (F.when(flag_field.isNotNull(), ~disabled)
                  .when(m_label.isNotNull() | k_label.isNotNull(), null_b)
                  .when(y_label.isNotNull(), y_value))
    num_value = (F.when(flag_field.isNotNull(), null_d)
                 .when(m_label.isNotNull(), F.when(m_ok, m_value))
                 .when(k_label.isNotNull(), F.when(k_int & k_ok, k_rest.try_cast("double"))))
    str_value = (F.when(flag_field.isNotNull() | m_label.isNotNull(), null_s)
                 .when(k_label.isNotNull(), F.when(~k_int, F.nullif(k_rest, F.lit("")))))
    return F.struct(rule.alias("rule"), field.alias("field"), bool_value.alias("bool_value"),
                    num_value.alias("num_value"), str_value.alias("str_value"))


def classified_items(fragments: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Fragments plus ``items``: each attribute item with attr_pos and its class."""
    items = F.transform(F.col("attrs"), lambda x, i: F.struct(
        i.alias("attr_pos"), x["text"].alias("text"), x["disabled"].alias("disabled"),
        classify_item(x["text"], x["disabled"], profile).alias("c")))
    return fragments.withColumn("items", items)


def attribute_rows(fragments: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Long form: one row per attribute item with its classification."""
    return (classified_items(fragments, profile)
            .select("run_id", "url", F.explode("items").alias("it"))
            .select("run_id", "url", F.col("it.attr_pos").alias("attr_pos"),
                    F.col("it.text").alias("text"), F.col("it.disabled").alias("disabled"),
                    F.col("it.c.rule").alias("rule"), F.col("it.c.field").alias("field"),
                    F.col("it.c.bool_value").alias("bool_value"),
                    F.col("it.c.num_value").alias("num_value"),
                    F.col("it.c.str_value").alias("str_value")))


def pivot_attributes(items: Column) -> list[Column]:
    """The 41 attribute columns of one page: per field, the classified item with the
    greatest attr_pos wins (a null text value included); no item gives null."""
    latest = F.reverse(items)
    fields = latest["c"]["field"]
    out = []
    for field, kind in ATTRIBUTE_FIELDS:
        last = F.get(latest, F.array_position(fields, field) - 1)
        if kind == "boolean":
            value = last["c"]["bool_value"]
        elif kind == "string":
            value = last["c"]["str_value"]
        else:
            value = last["c"]["num_value"].try_cast(kind)
        out.append(value.alias(field))
    return out


def seller_fields(blocks: Column) -> list[Column]:
    """seller_name and seller_rating from JSON-LD blocks of type AggregateRating.

    Invalid JSON and non-objects are skipped; the last non-empty name and the last
    numeric rating (a number or a numeric string) win independently.
    """
    parsed = F.transform(blocks, parse_strict_json)
    rating_blocks = F.filter(parsed, lambda v: F.coalesce(
        F.schema_of_variant(v).startswith("OBJECT")
        & (F.schema_of_variant(F.try_variant_get(v, "$['@type']", "variant")) == "STRING")
        & (F.try_variant_get(v, "$['@type']", "string") == "AggregateRating"), F.lit(False)))

    def name_of(v):
        reviewed = F.try_variant_get(v, "$.itemReviewed", "variant")
        name = F.try_variant_get(reviewed, "$.name", "variant")
        ok = (F.schema_of_variant(reviewed).startswith("OBJECT")
              & (F.schema_of_variant(name) == "STRING"))
        text = F.try_variant_get(reviewed, "$.name", "string")
        return F.when(ok & (text != ""), text)

    def rating_of(v):
        raw = F.try_variant_get(v, "$.ratingValue", "variant")
        kind = F.schema_of_variant(raw)
        as_text = F.try_variant_get(raw, "$", "string")
        numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return (F.when(numeric, F.try_variant_get(raw, "$", "double"))
                .when((kind == "STRING") & strip_unicode(as_text).rlike(_NUM_RE),
                      strip_unicode(as_text).try_cast("double")))

    names = F.filter(F.transform(rating_blocks, name_of), lambda x: x.isNotNull())
    ratings = F.filter(F.transform(rating_blocks, rating_of), lambda x: x.isNotNull())
    return [F.try_element_at(names, F.lit(-1)).alias("seller_name"),
            F.try_element_at(ratings, F.lit(-1)).alias("seller_rating")]


DETAIL_TAIL = ["address", "description", "posted_date", "renewed_date", "seller_name",
               "seller_rating", "photos", "price_history"]


def parse_details(fragments: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                  keep: list[str] | None = None) -> DataFrame:
    """One record per detail page: 41 attribute columns, address, description, dates,
    seller, photos and price history (plus the ``keep`` columns)."""
    staged = classified_items(fragments, profile)
    return staged.select(
        "run_id", "url", *(keep or []), *pivot_attributes(F.col("items")),
        "address", "description", "posted_date", "renewed_date",
        *seller_fields(F.col("ld_blocks")), "photos", "price_history")
