"""Properties: round trips with generated rows, paging, and independence from partitioning."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.operators import listings, reports
from rentscope.schema import ARRAY_COLUMNS, BOOL_COLUMNS, DATA_COLUMNS, TYPES
from rentscope.sources import listings as listings_src
from rentscope.sources.tables import read_table

from .conftest import data_dir

FEW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
flag = st.one_of(st.none(), st.booleans())
row = st.fixed_dictionaries({
    "id": texts, "url": texts, "title": texts,
    "flags": st.lists(flag, min_size=len(BOOL_COLUMNS), max_size=len(BOOL_COLUMNS)),
    "photos": st.lists(texts, max_size=4), "price_history": st.lists(texts, max_size=4),
})


@FEW
@given(st.lists(row, min_size=1, max_size=30))
def test_export_then_import_is_identity(spark, rows):
    schema = ("id string, url string, title string, "
              + ", ".join(f"{c} boolean" for c in BOOL_COLUMNS)
              + ", photos array<string>, price_history array<string>")
    data = [(r["id"], r["url"], r["title"], *[(f if i else (f or False)) for i, f in enumerate(r["flags"])],
             r["photos"], r["price_history"]) for r in rows]
    typed = spark.createDataFrame(data, schema)
    full = typed.select(*[F.col(c) if c in typed.columns else F.lit(None).cast(TYPES[c]).alias(c)
                          for c in DATA_COLUMNS])
    back = listings_src.import_rows(listings_src.export_rows(full))
    cols = ["id", *BOOL_COLUMNS, *ARRAY_COLUMNS]
    assert sorted(back.select(*cols).collect(), key=repr) == sorted(typed.select(*cols).collect(), key=repr)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    lst = listings_src.import_rows(read_table(spark, root, "listing_rows"))
    batches = read_table(spark, root, "listing_batches")
    one = reports.district_overview(lst.coalesce(1)).collect()
    many = reports.district_overview(lst.repartition(7)).collect()
    assert sorted(one, key=repr) == sorted(many, key=repr)
    a = listings.apply_runs(lst.coalesce(1), batches.coalesce(1)).collect()
    b = listings.apply_runs(lst.repartition(5), batches.repartition(9, "run_id")).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_global_position_numbers_rows_in_order(spark):
    from rentscope.functions.ranking import global_position

    df = spark.range(0, 5000, numPartitions=6).select(
        F.col("id"), (F.col("id") * 7919 % 101).alias("k"))
    ranked = global_position(df, [F.col("k").desc(), F.col("id").asc()], "pos", partitions=7).collect()
    want = sorted(((r["k"], r["id"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r["pos"])
    assert [r["pos"] for r in got] == list(range(1, 5001))
    assert [(r["k"], r["id"]) for r in got] == want


def _sqlite_like_contains(text, term):
    """LIKE '%term%' with % and _ as wildcards, backslash literal, A-Z folded only."""
    import re

    if text is None:
        return False
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.translate(fold))
    return re.fullmatch(f"(?s).*{pattern}.*", text.translate(fold)) is not None


like_chars = st.sampled_from(list("aAbBéÉ%_\\\n .x"))


@FEW
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(like_chars, max_size=8)), st.text(like_chars, max_size=4)),
                min_size=1, max_size=60))
def test_like_rules_match_plain_python(spark, pairs):
    from rentscope.functions.text import like_contains, matches_prepared, prepared_term, fold_ascii

    df = spark.createDataFrame(pairs, "text string, term string")
    got = df.select(like_contains(F.col("text"), F.col("term")).alias("a"),
                    matches_prepared(fold_ascii(F.col("text")), prepared_term(F.col("term"))).alias("b")).collect()
    want = [_sqlite_like_contains(t, q) for t, q in pairs]
    assert [r["a"] for r in got] == want
    assert [r["b"] for r in got] == want
    for term in sorted({q for _, q in pairs})[:3]:
        literal = [r[0] for r in df.select(like_contains(F.col("text"), term)).collect()]
        assert literal == [_sqlite_like_contains(t, term) for t, _ in pairs]
