"""One field registry for listings, from which every schema is derived.

The stored listings table has 59 data columns plus two audit timestamps. The same
fields appear in four shapes: typed flat rows (the canonical form), interchange rows
(flags as 0/1 integers, arrays as JSON text), nested records (seven sub-records) and
enriched batch rows (typed, plus where the card was seen).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 nullable yes/no flags in table order.
FLAG_COLUMNS = [
    "new_construction", "elevator", "intercom", "concierge", "playground",
    "parking_outdoor", "parking_covered", "parking_garage",
    "has_tv", "has_ac", "has_internet", "has_fridge", "has_stove", "has_microwave",
    "has_coffee_maker", "has_dishwasher", "has_washer", "has_dryer",
    "has_water_heater", "has_iron", "has_hair_dryer",
    "view_yard", "view_street", "view_city", "view_park", "view_ararat",
    "has_towels", "has_bed_sheets", "has_hygiene_products",
]

VIEW_COLUMNS = ["view_yard", "view_street", "view_city", "view_park", "view_ararat"]

# Columns that no card carries and that most report outputs leave out.
HIDDEN_COLUMNS = ["city", *VIEW_COLUMNS]

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_ARR = T.ArrayType(T.StringType())

# (name, typed Spark type) of the 59 data columns, in table order.
DATA_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _S), ("url", _S), ("title", _S), ("price", _L), ("currency", _S),
    ("price_period", _S), ("image_url", _S), ("is_dealer", _B),
    ("district", _S), ("city", _S), ("address", _S),
    ("rooms", _I), ("bathrooms", _I), ("floor", _I), ("total_floors", _I),
    ("floor_area", _D), ("ceiling_height", _D),
    ("construction_type", _S), ("balcony", _S), ("renovation", _S),
    *[(f, _B) for f in FLAG_COLUMNS],
    ("max_guests", _I), ("children_welcome", _S), ("pets_allowed", _S),
    ("description", _S), ("posted_date", _S), ("renewed_date", _S), ("seller_name", _S),
    ("photos", _ARR), ("price_history", _ARR), ("seller_rating", _D),
]

DATA_COLUMNS = [n for n, _ in DATA_FIELDS]
TYPES = dict(DATA_FIELDS)
BOOL_COLUMNS = ["is_dealer", *FLAG_COLUMNS]
ARRAY_COLUMNS = ["photos", "price_history"]
AUDIT_COLUMNS = ["created_at", "updated_at"]

# The 53 data columns that listing outputs return (no city, no view flags).
OUTPUT_COLUMNS = [c for c in DATA_COLUMNS if c not in HIDDEN_COLUMNS]
TABLE_COLUMNS = DATA_COLUMNS + AUDIT_COLUMNS
TABLE_OUTPUT_COLUMNS = OUTPUT_COLUMNS + AUDIT_COLUMNS

# Where a card was seen: one card is (run_id, page_no, card_pos).
CARD_POSITION = [("run_id", T.LongType()), ("category", T.IntegerType()),
                 ("page_no", T.IntegerType()), ("card_pos", T.IntegerType())]


def _struct(fields, nullable=True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


LISTING_SCHEMA = _struct(DATA_FIELDS)
TABLE_SCHEMA = _struct(DATA_FIELDS + [("created_at", T.TimestampNTZType()),
                                      ("updated_at", T.TimestampNTZType())])


def interchange_type(name: str) -> T.DataType:
    """Type of a column in the exported row form of the table."""
    if name in BOOL_COLUMNS:
        return T.IntegerType()
    if name in ARRAY_COLUMNS:
        return T.StringType()
    return TYPES[name]


INTERCHANGE_SCHEMA = _struct([(n, interchange_type(n)) for n in DATA_COLUMNS]
                             + [("created_at", _S), ("updated_at", _S)])

BATCH_SCHEMA = _struct(DATA_FIELDS + CARD_POSITION + [("as_of", T.TimestampNTZType())])

CAPTURES_SCHEMA = _struct([
    ("capture_id", T.LongType()), ("run_id", T.LongType()), ("url", _S),
    ("status", T.IntegerType()), ("fetched_at", T.TimestampNTZType()), ("html", _S),
])

CRAWL_RUNS_SCHEMA = _struct([
    ("run_id", T.LongType()), ("category", T.IntegerType()),
    ("started_at", T.TimestampNTZType()), ("finished_at", T.TimestampNTZType()),
    ("max_pages", T.IntegerType()), ("fetch_details", T.BooleanType()),
])

CATEGORIES_SCHEMA = _struct([
    ("category", T.IntegerType()), ("name", _S), ("path", _S), ("district_codes", _S),
])

SEARCH_REQUESTS_SCHEMA = _struct([
    ("request_id", T.LongType()), ("requested_at", T.TimestampNTZType()),
    ("q", _S), ("district", _S),
    ("min_rooms", T.LongType()), ("max_rooms", T.LongType()),
    ("min_price", T.LongType()), ("max_price", T.LongType()),
    ("dealer_only", T.BooleanType()), ("page", T.IntegerType()), ("page_size", T.IntegerType()),
])

ASK_REQUESTS_SCHEMA = _struct([
    ("request_id", T.LongType()), ("asked_at", T.TimestampNTZType()),
    ("question", _S), ("filter_text", _S),
])

TABLE_SCHEMAS = {
    "captures": CAPTURES_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "categories": CATEGORIES_SCHEMA,
    "listing_rows": INTERCHANGE_SCHEMA,
    "listing_batches": BATCH_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "ask_requests": ASK_REQUESTS_SCHEMA,
}

# The seven sub-records of a nested listing and the flat columns each holds.
NESTED_GROUPS = {
    "location": ["district", "city", "address"],
    "property": ["rooms", "bathrooms", "floor", "total_floors", "floor_area", "ceiling_height",
                 "construction_type", "balcony", "renovation", "new_construction"],
    "building": ["elevator", "intercom", "concierge", "playground",
                 "parking_outdoor", "parking_covered", "parking_garage"],
    "amenities": ["has_tv", "has_ac", "has_internet", "has_fridge", "has_stove",
                  "has_microwave", "has_coffee_maker", "has_dishwasher", "has_washer",
                  "has_dryer", "has_water_heater", "has_iron", "has_hair_dryer"],
    "views": VIEW_COLUMNS,
    "rental_rules": ["has_towels", "has_bed_sheets", "has_hygiene_products", "max_guests",
                     "children_welcome", "pets_allowed"],
    "meta": ["description", "posted_date", "renewed_date", "seller_name", "photos",
             "price_history", "seller_rating"],
}
NESTED_TOP = ["id", "url", "title", "price", "currency", "price_period", "image_url", "is_dealer"]
