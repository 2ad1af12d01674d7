"""Price, percent, rating and counter parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tomeflow.functions.text import col_of, try_cast

MAX_PRICE_DIGITS = 13  # integer digits that fit DECIMAL(15,2)


def digits_value(text: Column | str) -> Column:
    """All ASCII digits of the text read as one integer (DECIMAL(15,2)); NULL
    when there are none or the number does not fit."""
    d = F.regexp_replace(col_of(text), r"[^0-9]", "")
    d = F.regexp_replace(d, r"^0+(?=[0-9])", "")
    return F.when((d != "") & (F.length(d) <= MAX_PRICE_DIGITS),
                  try_cast(d, "decimal(15,0)").cast("decimal(15,2)"))


def shop_price(text: Column | str) -> Column:
    """VND amount of a price text with the shop's thousand-scaling rule.

    Digits only (commas and dots are thousands separators); a value under
    1000 is in thousands; anything that stays under 1000, has no digits or
    does not fit is 0.
    """
    v = digits_value(text)
    scaled = F.when(v < 1000, v * 1000).otherwise(v)
    return F.coalesce(F.when(scaled >= 1000, scaled.cast("decimal(15,2)")),
                      F.lit(0).cast("decimal(15,2)"))


def signed_percent(text: Column | str) -> Column:
    """Keep digits and '-'; an optionally negative integer, else 0."""
    d = F.regexp_replace(col_of(text), r"[^0-9-]", "")
    v = F.when(d.rlike(r"^-?[0-9]+$"), try_cast(d, "decimal(5,2)"))
    return F.coalesce(v, F.lit(0).cast("decimal(5,2)"))


def star_rating(rating_text: Column | str, star_width: Column | str) -> Column:
    """Number before '/5' (decimal comma allowed), else star-bar width / 20."""
    rt, sw = col_of(rating_text), col_of(star_width)
    num = F.regexp_extract(rt, r"(?U)([0-9]+(?:[.,][0-9]+)?)(?=\s*/\s*5)", 1)
    from_text = try_cast(F.regexp_replace(num, ",", "."), "decimal(20,10)")
    width = F.regexp_extract(sw, r"(?U)width:\s*([0-9]+)%", 1)
    from_bar = F.bround(try_cast(width, "decimal(20,0)") / F.lit(20), 2)
    chosen = F.when(num != "", from_text).when(width != "", from_bar)
    fitted = try_cast(chosen, "decimal(3,2)")
    return F.when(rt.isNull(), F.lit(0).cast("decimal(3,2)")).otherwise(
        F.coalesce(fitted, F.lit(0).cast("decimal(3,2)")))


SOLD_PATTERN = r"(?iU)Đã bán\s*([0-9.,]+)(k\+)?"
SOLD_PATTERN_BARE_K = r"(?iU)Đã bán\s*([0-9.,]+)(k\+|k)?"


def sold_counter(sold_text: Column | str, scale_bare_k: bool = False) -> tuple[Column, Column]:
    """(token, number) of the 'Đã bán' counter.

    With 'k+' the run (comma as decimal point) times 1000 in decimal
    arithmetic, truncated; otherwise separators are deleted and the digits
    read.  ``scale_bare_k`` treats a trailing bare 'k' like 'k+' for the
    number only.
    """
    t = col_of(sold_text)
    pattern = SOLD_PATTERN_BARE_K if scale_bare_k else SOLD_PATTERN
    run = F.regexp_extract(t, pattern, 1)
    suffix = F.regexp_extract(t, pattern, 2)
    matched = t.isNotNull() & (run != "")
    has_kplus = suffix.rlike(r"^[kK]\+$")
    token = F.when(matched, F.concat(run, F.when(has_kplus, suffix).otherwise(F.lit("")))).otherwise(F.lit(""))
    thousands = F.floor(try_cast(F.regexp_replace(run, ",", "."), "decimal(30,10)") * 1000)
    plain = try_cast(F.regexp_replace(run, r"[.,]", ""), "decimal(30,0)")
    number = F.when(suffix != "", thousands).otherwise(plain)
    numeric = F.when(matched, F.coalesce(try_cast(number, "int"), F.lit(0))).otherwise(F.lit(0))
    return token, numeric
