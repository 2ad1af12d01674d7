"""Stored HTML pages to raw field texts.

Parsing HTML is the one step with no Spark built-in (``xpath`` needs
well-formed XML), so it runs in Python inside ``mapInArrow``: each task
parses its own Arrow batches of pages with the standard library's
``html.parser`` into a small element tree and reads the few selectors the
shop's pages use.  Everything downstream is column expressions.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomeflow.schemas import RAW_FIELDS, struct

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
SKIP_TEXT = {"script", "style", "template", "noscript"}
# An opening tag implicitly closes an open element of these kinds.
IMPLIED_CLOSE = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
                 "p": {"p"}, "option": {"option"}}
WS = re.compile(r"\s+")

# Fallback price selectors, in priority order.
PRICE_SELECTORS = [".price-original .price", ".price .current-price", ".product-price .price",
                   "[data-price]", ".price-box .price"]


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag, attrs, parent):
        self.tag, self.parent, self.children = tag, parent, []
        self.attrs = {k: (v if v is not None else "") for k, v in attrs}
        self.classes = set(self.attrs.get("class", "").split())

    def iter(self):
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def text(self) -> str:
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in SKIP_TEXT:
                stack.extend(reversed(node.children))
        return WS.sub(" ", "".join(parts)).strip()

    def first_text_node(self) -> str | None:
        return next((c for c in self.children if isinstance(c, str)), None)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        closes = IMPLIED_CLOSE.get(tag)
        if closes:
            node = self.cur
            while node is not self.root and node.tag not in ("table", "ul", "ol", "tbody"):
                if node.tag in closes:
                    self.cur = node.parent
                    break
                node = node.parent
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = TreeBuilder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    return b.root


def _simple(sel: str):
    """Matcher for one compound selector: tag, .class, #id, [attr]."""
    tag = re.match(r"^[a-zA-Z0-9]+", sel)
    classes = re.findall(r"\.([\w-]+)", sel)
    attrs = re.findall(r"\[([\w-]+)\]", sel)
    tag = tag.group(0).lower() if tag else None
    return lambda n: ((tag is None or n.tag == tag) and all(c in n.classes for c in classes)
                      and all(a in n.attrs for a in attrs))


def select(root: Node, selector: str) -> list[Node]:
    """Elements matching a descendant selector such as '.breadcrumb li a'."""
    steps = [_simple(s) for s in selector.split()]
    out = []
    for n in root.iter():
        if n.tag == "#root" or not steps[-1](n):
            continue
        i, anc = len(steps) - 2, n.parent
        while i >= 0 and anc is not None:
            if steps[i](anc):
                i -= 1
            anc = anc.parent
        if i < 0:
            out.append(n)
    return out


def first(root: Node, selector: str) -> Node | None:
    hits = select(root, selector)
    return hits[0] if hits else None


def product_fields(html: str) -> dict | None:
    """Raw texts of one product page; None when it has no <h1>."""
    root = parse(html)
    h1 = first(root, "h1")
    if h1 is None:
        return None
    elements = [n for n in root.iter() if n.tag != "#root" and n.tag not in SKIP_TEXT]
    price_texts = [n.text() for n in elements if "đ" in (n.first_text_node() or "")]
    spans = select(root, "span.price")
    cur = next((s for s in spans if s.attrs.get("id", "").startswith("product-price-")), None)
    old = next((s for s in spans if s.attrs.get("id", "").startswith("old-price-")), None)
    disc = first(root, "span.discount-percent")
    rating = next((d for d in select(root, "div")
                   if any(isinstance(c, Node) and c.tag == "span" and "/5" in (c.first_text_node() or "")
                          for c in d.children)), None)
    bar = first(root, ".rating-box .rating")
    sold = first(root, "div.product-view-qty-num")
    specs = []
    for tr in select(root, "tr"):
        cells = [c for c in tr.children if isinstance(c, Node)]
        th = next((c for c in cells if c.tag == "th"), None)
        td = next((c for c in cells if c.tag == "td"), None)
        if th is not None and td is not None:
            div = first(td, "div")
            specs.append({"label": th.text(), "value": td.text(),
                          "first_div": div.text() if div is not None else None})
    selector_prices = []
    for sel in PRICE_SELECTORS:
        hit = first(root, sel)
        if hit is not None:
            selector_prices.append({"selector": sel, "text": hit.text(), "data_price": hit.attrs.get("data-price")})
    blocks = []
    for div in select(root, "div.product-view-sa-supplier"):
        bspans = select(div, "span")
        link = first(div, "a")
        blocks.append({"label": bspans[0].text() if bspans else None,
                       "link_text": link.text() if link is not None else None,
                       "value": bspans[1].text() if len(bspans) > 1 else None,
                       "text": div.text()})
    img = first(root, "img.fhs-p-img")
    txt = lambda n: n.text() if n is not None else None
    return {
        "title_text": h1.text(), "price_texts": price_texts,
        "current_price_text": txt(cur), "old_price_text": txt(old), "discount_text": txt(disc),
        "rating_text": txt(rating), "star_width": bar.attrs.get("style") if bar is not None else None,
        "sold_text": txt(sold), "specs": specs, "crumbs": [a.text() for a in select(root, ".breadcrumb li a")],
        "selector_prices": selector_prices, "supplier_blocks": blocks,
        "img_src": img.attrs.get("src") if img is not None else None,
        "img_data_src": img.attrs.get("data-src") if img is not None else None,
    }


def listing_links(html: str) -> list[str]:
    """href of the first <a> of each .item-inner tile, stripped."""
    out = []
    for tile in select(parse(html), ".item-inner"):
        a = first(tile, "a")
        if a is not None and a.attrs.get("href") is not None:
            out.append(a.attrs["href"].strip())
    return out


RAW_SCHEMA = struct(("page_id", T.LongType()), ("url", T.StringType()),
                    ("fetched_at", T.TimestampNTZType()), *RAW_FIELDS)
LINKS_SCHEMA = "page_id bigint, links array<string>"


def _arrow_raw_schema() -> pa.Schema:
    s, ts = pa.string(), pa.timestamp("us")
    spec = pa.struct([("label", s), ("value", s), ("first_div", s)])
    sel = pa.struct([("selector", s), ("text", s), ("data_price", s)])
    block = pa.struct([("label", s), ("link_text", s), ("value", s), ("text", s)])
    return pa.schema([("page_id", pa.int64()), ("url", s), ("fetched_at", ts), ("title_text", s),
                      ("price_texts", pa.list_(s)), ("current_price_text", s), ("old_price_text", s),
                      ("discount_text", s), ("rating_text", s), ("star_width", s), ("sold_text", s),
                      ("specs", pa.list_(spec)), ("crumbs", pa.list_(s)), ("selector_prices", pa.list_(sel)),
                      ("supplier_blocks", pa.list_(block)), ("img_src", s), ("img_data_src", s)])


def _raw_batches(batches):
    arrow_schema = None
    for batch in batches:
        cols = batch.to_pydict()
        rows = []
        for pid, url, ts, html in zip(cols["page_id"], cols["url"], cols["fetched_at"], cols["html"]):
            fields = product_fields(html) if html else None
            if fields is not None:
                rows.append({"page_id": pid, "url": url, "fetched_at": ts, **fields})
        if arrow_schema is None:
            arrow_schema = _arrow_raw_schema()
        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)


def _link_batches(batches):
    schema = pa.schema([("page_id", pa.int64()), ("links", pa.list_(pa.string()))])
    for batch in batches:
        cols = batch.to_pydict()
        rows = [{"page_id": pid, "links": listing_links(html) if html else []}
                for pid, html in zip(cols["page_id"], cols["html"])]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _ship_by_value() -> None:
    """Serialise this module's parsing code with the task, so executors need
    no installed copy of the package."""
    import sys
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spread(pages: DataFrame) -> DataFrame:
    """Parsing costs far more than moving a page, so pages are dealt out to all
    cores instead of staying with the file split they came from.  Spark keeps a
    number of partitions that is given; otherwise it would merge small ones."""
    spark = pages.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return pages.repartition(parts, "page_id")


def extract_product_fields(pages: DataFrame) -> DataFrame:
    """Raw field texts of product pages that have an <h1> (columns of
    ``schemas.RAW_FIELDS`` plus page_id, url, fetched_at)."""
    _ship_by_value()
    cols = spread(pages.select("page_id", "url", "fetched_at", "html"))
    return cols.mapInArrow(_raw_batches, RAW_SCHEMA)


def extract_listing_links(pages: DataFrame) -> DataFrame:
    """(page_id, url) for every tile link of listing pages, repeats included."""
    _ship_by_value()
    links = spread(pages.select("page_id", "html")).mapInArrow(_link_batches, LINKS_SCHEMA)
    return links.select("page_id", F.explode("links").alias("url"))
