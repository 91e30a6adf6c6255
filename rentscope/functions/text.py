"""String predicates with the matching rules of the listings search.

Search terms behave like a SQL LIKE pattern wrapped in ``%``: ``%`` and ``_`` stay
wildcards, a backslash is an ordinary character, and only the ASCII letters A-Z ignore
case (``É`` and ``é`` differ). Both sides are folded with ``translate`` so the test
stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def fold_ascii(col) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(_as_col(col), _UPPER, _LOWER)


def contains_pattern(term) -> Column:
    """The LIKE pattern ``%term%`` with backslashes made literal and A-Z folded."""
    escaped = F.replace(_as_col(term), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), fold_ascii(escaped), F.lit("%"))


def like_contains(col, term) -> Column:
    """True when ``col`` contains ``term`` as a LIKE pattern; null column gives false.

    ``term`` may be a Python string or a column (one pattern per row). A literal term
    without wildcards becomes a plain substring test.
    """
    if isinstance(term, str) and "%" not in term and "_" not in term:
        return F.coalesce(fold_ascii(col).contains(term.translate(str.maketrans(_UPPER, _LOWER))), F.lit(False))
    return F.coalesce(F.like(fold_ascii(col), contains_pattern(term)), F.lit(False))


def strip_unicode(col) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_as_col(col), r"(?U)^\s+|\s+$", "")


def has_wildcards(term) -> Column:
    t = _as_col(term)
    return t.contains("%") | t.contains("_")


def prepared_term(term) -> Column:
    """A search term folded once: struct(folded, pattern, wild).

    Terms without ``%`` or ``_`` (almost all) are then matched with a plain substring
    test instead of a pattern compiled for every row pair.
    """
    t = _as_col(term)
    return F.struct(fold_ascii(t).alias("folded"), contains_pattern(t).alias("pattern"),
                    has_wildcards(t).alias("wild"))


def matches_prepared(folded_text, term: Column) -> Column:
    """``folded_text`` (already passed through :func:`fold_ascii`) contains the prepared
    term under the LIKE rules; a null text gives false."""
    text = _as_col(folded_text)
    hit = F.when(term["wild"], F.like(text, term["pattern"])).otherwise(text.contains(term["folded"]))
    return F.coalesce(hit, F.lit(False))
