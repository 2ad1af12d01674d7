"""Table-driven cases for the field normalisers, built from small rows."""

from decimal import Decimal

import pytest

from tomeflow.operators import extract
from tomeflow.schemas import SCRAPED_FIELDS_SCHEMA


def raw_rows(spark, **overrides_list):
    """scraped_fields rows: every field NULL or empty except the given ones."""
    rows = []
    for i, over in enumerate(overrides_list["rows"]):
        base = {f.name: None for f in SCRAPED_FIELDS_SCHEMA.fields}
        base.update(fetch_id=i, url=f"u{i}", price_texts=[], selector_prices=[], specs=[],
                    crumbs=[], supplier_blocks=[])
        base.update(over)
        rows.append(base)
    return spark.createDataFrame(rows, SCRAPED_FIELDS_SCHEMA)


def by_id(df, col):
    return {r.fetch_id: r[col] for r in df.collect()}


def test_normalize_prices(spark):
    texts = ["184.500 đ", "52,500đ", "75", "999", "1000", "0", "", "abc", None, "2 cuốn 50.000đ",
             "99999999999999999"]
    want = [184500, 52500, 75000, 999000, 1000, 0, 0, 0, 0, 250000, 0]
    df = raw_rows(spark, rows=[{"price_texts": texts}])
    got = extract.normalize_prices(df).first().price_values
    assert [int(v) for v in got] == want


def test_resolve_prices(spark):
    df = raw_rows(spark, rows=[
        {"price_texts": ["Giảm 5đ", "120.000 đ"], "current_price_text": "52.500 đ"},
        {"price_texts": [], "selector_prices": [{"selector": "a", "text": " ", "data_price": "75"}],
         "old_price_text": "75"},
        {"price_texts": ["no price"], "current_price_text": "99.000đ"},
    ])
    out = {r.fetch_id: (r.original_price, r.discount_price) for r in extract.resolve_prices(df).collect()}
    assert out[0] == (Decimal("120000.00"), Decimal("52500.00"))
    assert out[1] == (Decimal("75.00"), Decimal("75000.00"))
    assert 2 not in out


@pytest.mark.parametrize("text,want", [("-30%", -30), ("15%", 15), ("-", 0), ("", 0), (None, 0),
                                       ("--5", 0), ("1-5", 0), ("123456", 0)])
def test_normalize_discounts(spark, text, want):
    df = raw_rows(spark, rows=[{"discount_text": text}])
    assert extract.normalize_discounts(df).first().discount_percent == Decimal(want)


@pytest.mark.parametrize("text,width,want", [("5/5", None, "5"), ("4,5 /5", None, "4.5"),
                                             ("/5", "width: 90%", "4.5"), (None, "width: 90%", "0"),
                                             ("/5", None, "0"), ("12/5", None, "0")])
def test_normalize_ratings(spark, text, width, want):
    df = raw_rows(spark, rows=[{"rating_text": text, "star_width": width}])
    assert extract.normalize_ratings(df).first().rating == Decimal(want)


@pytest.mark.parametrize("text,token,number", [
    ("Đã bán 4", "4", 4), ("Đã bán 10k+", "10k+", 10000), ("Đã bán 1,5k+", "1,5k+", 1500),
    ("Đã bán 1.234", "1.234", 1234), ("Đã bán 5.8k", "5.8", 58), ("ĐÃ BÁN 2.01k+", "2.01k+", 2010),
    ("nothing", "", 0), (None, "", 0)])
def test_normalize_sold_counts(spark, text, token, number):
    df = raw_rows(spark, rows=[{"sold_text": text}])
    r = extract.normalize_sold_counts(df).first()
    assert (r.sold_count, r.sold_count_numeric) == (token, number)


def test_scale_bare_k(spark):
    df = raw_rows(spark, rows=[{"sold_text": "Đã bán 5.8k"}])
    r = extract.normalize_sold_counts(df, scale_bare_k=True).first()
    assert (r.sold_count, r.sold_count_numeric) == ("5.8", 5800)


@pytest.mark.parametrize("weight,want", [("270", "0.270"), ("11", "0.011"), ("10", "10"), ("0.5 kg", "0.5"),
                                         ("1.2.3", "0"), ("", "0")])
def test_spec_weight(spark, weight, want):
    specs = [{"label": "Trọng lượng (gr)", "value": weight, "first_div": None}]
    df = raw_rows(spark, rows=[{"specs": specs}])
    assert extract.normalize_specs(df).first().weight == Decimal(want)


def test_spec_year_pages_and_div_preference(spark):
    specs = [{"label": "Năm XB", "value": "12/2025", "first_div": None},
             {"label": "Số trang", "value": "x", "first_div": " 144 "},
             {"label": "Kích Thước Bao Bì", "value": "20 x 14 cm", "first_div": ""}]
    r = extract.normalize_specs(raw_rows(spark, rows=[{"specs": specs}])).first()
    assert (r.publish_year, r.page_count, r.dimensions) == (0, 144, "20 x 14 cm")


@pytest.mark.parametrize("crumbs,want,legacy", [
    (["r"], ("", ""), ("", "")), (["r", "a"], ("a", ""), ("a", "")), (["r", "a", "b"], ("a", "b"), ("a", "b")),
    (["r", "a", "b", "c"], ("a", "b - c"), ("a", "b")), (["r", "a", "b", "c", "d"], ("a", "b"), ("a", "b"))])
def test_breadcrumbs(spark, crumbs, want, legacy):
    df = raw_rows(spark, rows=[{"crumbs": crumbs}])
    r = extract.breadcrumb_categories(df).first()
    assert (r.category_2, r.category_3) == want
    r = extract.breadcrumb_categories(df, legacy=True).first()
    assert (r.category_2, r.category_3) == legacy


def test_resolve_parties(spark):
    blocks = [{"label": "Nhà cung cấp:", "link_text": None, "value": " Cty A ", "text": "Nhà cung cấp: Cty A"},
              {"label": "Nhà xuất bản:", "link_text": None, "value": "NXB B", "text": "x"}]
    specs = [{"label": "Tác giả", "value": "X, Y", "first_div": None}]
    r = extract.resolve_parties(raw_rows(spark, rows=[{"specs": specs, "supplier_blocks": blocks}])).first()
    assert (r.author, r.publisher, r.supplier) == ("X, Y", "NXB B", "Cty A")
    blocks = [{"label": "Nhà cung cấp:", "link_text": "Cty L", "value": None, "text": "Nhà cung cấp:Cty L"}]
    specs = [{"label": "Nhà xuất bản", "value": "NXB S", "first_div": None}]
    r = extract.resolve_parties(raw_rows(spark, rows=[{"specs": specs, "supplier_blocks": blocks}])).first()
    assert (r.author, r.publisher, r.supplier) == ("", "NXB S", "Cty L")
    r = extract.resolve_parties(raw_rows(spark, rows=[{}])).first()
    assert (r.author, r.publisher, r.supplier) == ("", "", "")


def test_resolve_images(spark):
    df = raw_rows(spark, rows=[{"img_src": "placeholder.png", "img_data_src": "x.jpg"},
                               {"img_src": "a.jpg", "img_data_src": "b.jpg"}, {}])
    assert by_id(extract.resolve_images(df), "url_img") == {0: "x.jpg", 1: "a.jpg", 2: None}


def test_whole_record_has_no_nulls_but_image(spark):
    df = raw_rows(spark, rows=[{"title_text": " T ", "price_texts": ["50.000đ"], "fetched_at": None}])
    rec = extract.to_staging_records(df).drop("time_collect", "url_img").first().asDict()
    assert rec["title"] == "T" and all(v is not None for v in rec.values())
