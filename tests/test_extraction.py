"""Card and detail-page extraction: tokenizer cases, golden values and whole-table checks."""

import pytest
from pyspark.sql import functions as F

from rentscope.functions.html import category_cards, detail_fragments
from rentscope.operators import cards as cards_op
from rentscope.operators import details

# Pages made up for the test, with the markup quirks the extraction must handle.
CARD_PAGE = """<html><body><div class="gl">
<a href="/en/item/1000001?src=list"><img src="/blank.gif" data-original="//s.rentals.example/g/1/1.webp">
<div class="p">20,000 ֏ <span>daily</span></div><div class="l">Sunny apartment</div>
<div class="at">Kentron, 2 rm., 43 sq.m., 8/10 floor</div><span class="ge5">Agency</span></a>
<!-- <a href="/en/item/999">commented out</a> -->
<a href="/en/item/"><div class="l"> </div></a>
<a href="/other/42">not a card</a>
<script>var s = '<a href="/en/item/5">';</script>
<a href="https://rentals.example/en/item/77?x=1"><div class="l">A &amp; B</div><div class="p">€53.50 Weekly</div></a>
</div></body></html>"""

DETAIL_PAGE = """<html><head><script>if(a<b){}</script></head><body>
<div class="loc">5 Park Street</div>
<div class="attr">
  <div class="at2"><div>72 sq.m.</div><div>Floor Area</div></div>
  <div class="at2"><div>Construction Type</div><div>Panels</div></div>
  <div class="at2">Television</div>
  <div class="at2 disabled">Dishwasher</div>
  <div class="at2"><div>3+</div><div>Number of Bathrooms</div></div>
  <div class="at2"><div>Balcony</div><div>Open</div></div>
  <div class="at2"><div>Balcony</div></div>
  <div class="at2 disabled"><div>Elevator</div><div>Not available</div></div>
  <div class="at2"><div>New Construction</div><div>No</div></div>
  <div class="at2"><div>Number of Guests</div><div>10+</div></div>
</div>
<div class="at2">Television outside attr</div>
<!-- <div class="attr"><div class="at2">Iron</div></div> -->
<div class="body">Near the metro &amp; park.<br>No smoking.</div>
<span>Posted 03.02.2024</span><span>Renewed&nbsp;01.08.2024</span><i>Renewed 05.08.2024</i>
<span class="up">+3,000 ֏ ▲</span><span class="down">-1,000 ֏ ▼</span><span class="up"> </span>
<img src="//s.rentals.example/f/1/2.jpg"><img src="//s.rentals.example/f/9/2.webp"><img src="//s.rentals.example/f/9/3.webp">
<script type="application/ld+json">[{"@type": "AggregateRating"}]</script>
<script type="application/ld+json">{"@type": "AggregateRating", "ratingValue": "4.5", "itemReviewed": {"name": "Seller 7"}}</script>
<script type="application/ld+json">{"@type": "AggregateRating", "ratingValue": "high", "itemReviewed": {"name": ""}}</script>
<script type="application/ld+json">{not json</script>
</body></html>"""


def test_category_tokenizer_cases():
    cards = category_cards(CARD_PAGE)
    assert [c[0] for c in cards] == ["/en/item/1000001?src=list", "/en/item/",
                                     "https://rentals.example/en/item/77?x=1"]
    first = cards[0]
    assert first[1:5] == ("Sunny apartment", "20,000 ֏daily", "Kentron, 2 rm., 43 sq.m., 8/10 floor", True)
    assert first[5] == [("/blank.gif", "//s.rentals.example/g/1/1.webp")]
    assert cards[1][1] == "" and cards[1][2] is None and cards[1][4] is False
    assert cards[2][1] == "A & B"


def test_detail_tokenizer_cases():
    frag = detail_fragments(DETAIL_PAGE)
    texts = [t for t, _ in frag["attrs"]]
    assert texts[0] == "72 sq.m.Floor Area"
    assert "Television outside attr" not in texts and "Iron" not in texts
    assert frag["attrs"][3] == ("Dishwasher", True)
    assert frag["address"] == "5 Park Street"
    assert frag["description"] == "Near the metro & park.No smoking."
    assert frag["history"] == ["+3,000 ֏ ▲", "-1,000 ֏ ▼"]
    assert len(frag["ld_blocks"]) == 4


def test_tokenizer_survives_broken_markup():
    assert category_cards("<a href='/en/item/1'><div class=l>x") == [("/en/item/1", "x", None, None, False, [])]
    assert category_cards(None) == []
    assert detail_fragments("<<<>>></div></a><p>")["attrs"] == []


def _pages_df(spark, url, html, run_id=1):
    return spark.createDataFrame([(run_id, url, html)], "run_id bigint, url string, html string")


def test_card_fields_golden(spark):
    pages = _pages_df(spark, "https://rentals.example/en/category/210?n=1", CARD_PAGE)
    got = {r["card_pos"]: r for r in cards_op.card_fields(cards_op.extract_cards(pages)).collect()}
    assert got[0]["id"] == "1000001" and got[0]["url"] == "https://rentals.example/en/item/1000001"
    assert (got[0]["price"], got[0]["currency"], got[0]["price_period"]) == (20000, "AMD", "daily")
    assert got[0]["image_url"] == "https://s.rentals.example/g/1/1.webp"
    assert (got[0]["district"], got[0]["rooms"], got[0]["floor_area"], got[0]["floor"],
            got[0]["total_floors"]) == ("Kentron", 2, 43.0, 8, 10)
    assert got[1]["id"] == "" and got[1]["title"] == ""
    assert got[2]["url"] == "https://rentals.examplehttps://rentals.example/en/item/77"
    assert (got[2]["price"], got[2]["currency"], got[2]["price_period"]) == (53, "EUR", "weekly")


@pytest.mark.parametrize("text,expected", [
    ("20,000 ֏ daily", (20000, "AMD", "daily")),
    ("$53 daily", (53, "USD", "daily")),
    ("€53.50 Weekly", (53, "EUR", "weekly")),
    ("20 000 ֏", (20, "AMD", None)),
    ("Call, 500", (None, None, None)),
    ("Contract price", (None, None, None)),
    (None, (None, None, None)),
])
def test_price_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(*cards_op.price_fields(F.col("t"))).first()
    assert tuple(row) == expected


@pytest.mark.parametrize("text,expected", [
    ("Kentron, 2 rm., 43 sq.m., 8/10 floor", ("Kentron", 2, 43.0, 8, 10)),
    ("2 rm., 43 sq.m.", ("2 rm.", 2, 43.0, None, None)),
    ("Harbor, 4 rm., 1.2.3 sq.m., 4/16 floor", ("Harbor", 4, None, 4, 16)),
    (" Old Quarter , 1 rm.", ("Old Quarter", 1, None, None, None)),
    ("", (None, None, None, None, None)),
])
def test_summary_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(*cards_op.summary_fields(F.col("t"))).first()) == expected


def test_detail_record_golden(spark):
    pages = _pages_df(spark, "https://rentals.example/en/item/1000001", DETAIL_PAGE)
    row = details.parse_details(details.detail_fragments(pages)).first().asDict()
    assert row["floor_area"] == 72.0 and row["construction_type"] == "Panels"
    assert row["has_tv"] is True and row["has_dishwasher"] is False
    assert row["bathrooms"] is None and row["max_guests"] is None
    assert row["balcony"] is None
    assert row["elevator"] is True and row["new_construction"] is True
    assert row["posted_date"] == "03.02.2024" and row["renewed_date"] == "05.08.2024"
    assert row["seller_name"] == "Seller 7" and row["seller_rating"] == 4.5
    assert row["photos"] == ["https://s.rentals.example/f/1/2.jpg", "https://s.rentals.example/f/9/3.webp"]
    assert row["price_history"] == ["+3,000 ֏ ▲", "-1,000 ֏ ▼"]


def test_a_comment_ends_a_text(spark):
    page = '<div class="body">Sunny <!-- made up --> flat</div><div class="loc">5 <!-- x -->Park</div>'
    frag = detail_fragments(page)
    assert frag["description"] == "Sunnyflat" and frag["address"] == "5Park"


def test_negation_can_be_read(spark):
    from dataclasses import replace

    from rentscope.marketplace import DEFAULT_PROFILE

    df = spark.createDataFrame([("ElevatorNot available", False), ("New ConstructionNo", False),
                                ("ElevatorAvailable", True)], "text string, disabled boolean")
    plain = [r[0]["bool_value"] for r in df.select(details.classify_item(F.col("text"), F.col("disabled"))).collect()]
    strict = replace(DEFAULT_PROFILE, read_negation=True)
    read = [r[0]["bool_value"] for r in
            df.select(details.classify_item(F.col("text"), F.col("disabled"), strict)).collect()]
    assert plain == [True, True, True]
    assert read == [False, False, True]


def test_marked_sections_are_comments():
    page = "<a href='/item/1'><div class=l>Sunny<![if lt IE 9]> flat<![made up]> here</div></a><a href='/item/2'><![x"
    assert [(card[0], card[1]) for card in category_cards(page)] == [("/item/1", "Sunnyflathere"), ("/item/2", None)]


def test_a_task_holds_few_pages_at_once():
    import gc

    import pyarrow as pa

    from rentscope.functions import html as html_fn
    from rentscope.operators.details import _fragments_from_batches

    page = '<div class="attr"><div class="at2">Balcony</div></div>'
    batch = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(200)], "html": [page] * 200})
    gc.collect()
    gc.disable()
    try:
        sizes = [out.num_rows for out in _fragments_from_batches(iter([batch]), ["url"])]
        left = sum(isinstance(o, html_fn.Element) for o in gc.get_objects())
    finally:
        gc.enable()
    assert sum(sizes) == 200 and max(sizes) <= html_fn.PAGES and left < 10


def test_photo_links_are_read_once_per_page(spark):
    photos = "".join(f'<img src="//s.rentals.example/f/{i}/{i % 3}.jpg">' for i in range(6))
    pages = spark.createDataFrame([(1, "a", photos), (1, "b", None)], "run_id bigint, url string, html string")
    found = details.detail_fragments(pages)
    assert [r["photos"] for r in found.orderBy("url").collect()] == [
        [f"https://s.rentals.example/f/{i}/{i}.jpg" for i in range(3)], []]
    # Once for the photos and once for each of the two dates.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 3


def test_the_last_item_of_a_field_wins(spark):
    items = ["Balcony", "Elevator", "BalconyOpen", "Floor 3", "Floor x", "Balcony", "Unknown"]
    page = '<div class="attr">' + "".join(f'<div class="at2">{text}</div>' for text in items) + "</div>"
    pages = _pages_df(spark, "https://rentals.example/en/item/1", page).union(
        _pages_df(spark, "https://rentals.example/en/item/2", ""))
    parsed = details.parse_details(details.detail_fragments(pages)).orderBy("url")
    columns = ["balcony", "elevator", "floor", "has_tv"]
    assert [tuple(r) for r in parsed.select(*columns).collect()] == [(None, True, 3, None), (None,) * 4]


def test_plain_and_unusual_tags_read_alike(monkeypatch):
    from html.parser import HTMLParser

    left_over = []
    for name in ("parse_starttag", "parse_endtag"):
        def counted(self, i, standard=getattr(HTMLParser, name)):
            left_over.append(i)
            return standard(self, i)
        monkeypatch.setattr(HTMLParser, name, counted)
    plain = ('<div class="attr"><div class="at2 disabled">Balcony</div></div><div class="loc" class="up">5 > 4</div>'
             '<div class="body"><img src="a>b" alt="">Sunny</div><span class="down">-1</span>')
    unusual = (plain.replace('="at2 disabled"', "='at2 disabled'").replace('class="loc"', "CLASS = loc")
               .replace("</div>", "</DIV >").replace('alt=""', "alt"))
    first = detail_fragments(plain)
    assert not left_over
    assert first == detail_fragments(unusual) and left_over
    assert first["attrs"] == [("Balcony", True)] and first["address"] == "5 > 4" and first["history"] == ["-1"]
    assert detail_fragments('<script><div class="loc">x</div></script><div class="loc">y</div>')["address"] == "y"
