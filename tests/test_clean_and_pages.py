"""Conforming, sentinel, repair and HTML extraction cases on rows the tests build."""

from decimal import Decimal

from pyspark.sql import functions as F

from tomeflow.functions import ranking
from tomeflow.operators import clean
from tomeflow.schemas import LANDING_SCHEMA, STAGING_SCHEMA
from tomeflow.sources import html_pages


def landing(spark, payloads):
    rows = [(i, None, "crawler", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "record_id bigint, arrived_at timestamp_ntz, source string, payload string")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA.fields])


def test_apply_defaults_and_coerce(spark):
    # Made-up payloads: valid, text prices, truncated JSON, an array and a scalar.
    df = landing(spark, ['{"title":"A","original_price":"75.000đ","discount_price":50000,"page_count":"12.0",'
                         '"time_collect":"2024-02-03 04:05:06","description":"x"}',
                         '{"title":"B","author":null,"time_collect":""}', '{"title":"C', '[1,2]', '"s"'])
    out = {r.record_id: r for r in clean.apply_defaults(df).collect()}
    assert set(out) == {0, 1}
    a, b = out[0], out[1]
    assert a.original_price == Decimal("0.00") and a.discount_price == Decimal("50000.00")
    assert a.page_count == 0 and a.category_1 == "Sách trong nước" and a.language == "Tiếng Việt"
    assert b.author == "" and b.time_collect is None
    co = {r.record_id: r for r in clean.coerce_fields(df, "2026-01-01 00:00:00").collect()}
    assert str(co[1].time_collect) == "2026-01-01 00:00:00"


def staging(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in STAGING_SCHEMA.fields}
        base.update(load_batch=0)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_replace_sentinels_idempotent(spark):
    df = staging(spark, [{"url": "a", "author": "", "rating": Decimal("0"), "sold_count": "0.0", "publisher": " "},
                         {"url": "b", "author": "00", "rating": Decimal("4.5"), "sold_count": "12"}])
    cols = ["author", "rating", "sold_count", "publisher"]
    once = clean.replace_sentinels(df, cols)
    twice = clean.replace_sentinels(once, cols)
    key = lambda r: r.url
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    a = {r.url: r for r in once.collect()}
    assert a["a"].author is None and a["a"].rating is None and a["a"].sold_count is None
    assert a["a"].publisher == " " and a["b"].author == "00"


def test_impute_numeric_ranges_and_determinism(spark):
    df = staging(spark, [{"url": "a", "title": "Toán 9"}, {"url": "a", "title": "Toán 9"},
                         {"url": "b", "publish_year": 2001, "page_count": 99, "weight": Decimal("1.5"),
                          "rating": Decimal("4"), "rating_count": 3}])
    out = clean.impute_numeric(df, 7).collect()
    a1, a2 = [r for r in out if r.url == "a"]
    assert a1 == a2 and 2020 <= a1.publish_year <= 2024 and 100 <= a1.page_count <= 300
    assert Decimal("0.2") <= a1.weight <= Decimal("2.5") and Decimal("3.5") <= a1.rating <= Decimal("4.8")
    assert a1.imputed_fields == ["publish_year", "page_count", "weight", "rating", "rating_count"]
    b = [r for r in out if r.url == "b"][0]
    assert b.imputed_fields == [] and b.page_count == 99


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    placed = ranking.positions(df.repartition(5), [F.col("k").desc()])
    rows = placed.collect()
    assert sorted(r.position for r in rows) == list(range(1, 1001))
    assert all(r.position == 1000 - r.k for r in rows)


# A made-up product page with entities, an unclosed table cell, a script with
# fake markup, a banner price and two supplier blocks.
PAGE = """<html><head><script>var x = "<h1>fake</h1>";</script></head><body>
<div class="breadcrumb"><ul><li><a>Root</a></li><li><a>VĂN HỌC</a></li><li><a>TIỂU THUYẾT</a></li></ul></div>
<span class="promo">Giảm 20.000đ</span>
<h1>  Mùa &amp; Gió </h1>
<div class="price-box"><span class="price" id="product-price-1">99.000&nbsp;đ</span>
<span class="price" id="old-price-1">120.000 đ</span><span class="discount-percent">-18%</span></div>
<div><span>4,5/5</span></div><div class="rating-box"><div class="rating" style="width: 90%"></div></div>
<div class="product-view-qty-num">Đã bán 1,5k+</div>
<table><tr><th>Tác giả</th><td>An, Bình<tr><th>Trọng lượng (gr)</th><td><div>270</div></td></tr></table>
<div class="product-view-sa-supplier"><span>Nhà cung cấp:</span><a href="#">Cty X</a></div>
<div class="product-view-sa-supplier"><span>Nhà xuất bản:</span><span>NXB Y</span></div>
<img class="fhs-p-img" src="placeholder.png" data-src="real.jpg">
</body></html>"""


def test_product_fields_from_html():
    f = html_pages.product_fields(PAGE)
    assert f["title_text"] == "Mùa & Gió"
    assert f["price_texts"][0] == "Giảm 20.000đ"
    assert f["current_price_text"] == "99.000 đ" and f["old_price_text"] == "120.000 đ"
    assert f["discount_text"] == "-18%" and f["rating_text"] == "4,5/5" and f["star_width"] == "width: 90%"
    assert f["sold_text"] == "Đã bán 1,5k+"
    assert [(s["label"], s["value"]) for s in f["specs"]] == [("Tác giả", "An, Bình"), ("Trọng lượng (gr)", "270")]
    assert f["specs"][1]["first_div"] == "270"
    assert f["crumbs"] == ["Root", "VĂN HỌC", "TIỂU THUYẾT"]
    assert [b["link_text"] for b in f["supplier_blocks"]] == ["Cty X", None]
    assert f["supplier_blocks"][1]["value"] == "NXB Y"
    assert f["img_src"] == "placeholder.png" and f["img_data_src"] == "real.jpg"
    assert html_pages.product_fields("<p>no title</p>") is None


def test_listing_links():
    page = ('<div class="item-inner"><a href=" /a.html ">x</a><a href="/b.html">y</a></div>'
            '<div class="item-inner"><span>no link</span></div><div class="item-inner"><a href="/f&amp;s">z</a></div>')
    assert html_pages.listing_links(page) == ["/a.html", "/f&s"]
