"""JSON text helpers for the interchange form of the listings table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "\N{SYMBOL FOR END OF TEXT}"


def parse_strict_json(col) -> Column:
    """The text's JSON value as a variant; null unless the text is one valid JSON value.

    Spark's parser stops after the first value. Inside an array that ends with a mark of
    ours, anything after that value breaks the array or moves the mark.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), col, F.lit(f',"{_END}"]')))
    items = F.try_variant_get(whole, "$", "array<variant>")
    alone = (F.size(items) == 2) & (F.try_variant_get(whole, "$[1]", "string") == _END)
    return F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))


def string_array_or_empty(col) -> Column:
    """Decode a JSON array into ``array<string>``; null, malformed or non-array text
    gives an empty array, never null."""
    return F.coalesce(F.when(parse_strict_json(col).isNotNull(), F.from_json(col, "array<string>")), F.array().cast("array<string>"))


def is_string_array_json(col) -> Column:
    """True when the text is a JSON array whose elements are all strings ('[]' included)."""
    v = parse_strict_json(col)
    kind = F.schema_of_variant(v)
    texts = F.try_variant_get(v, "$", "array<string>")
    # Null elements don't show in the kind of an array that also has strings.
    return F.coalesce(
        kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(texts, lambda text: text.isNotNull()),
        F.lit(False),
    )


def array_to_json_or_null(col) -> Column:
    """Encode an array as JSON text; an empty or null array becomes null."""
    return F.when(F.size(col) > 0, F.to_json(col))
