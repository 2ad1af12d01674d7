"""Text expressions shared by the jobs; all run inside the JVM."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``).

    Spark's ``trim`` removes only U+0020; ``(?U)\\s`` also covers tabs,
    new lines, no-break and ideographic spaces.
    """
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only, as SQL ``TRIM`` does."""
    return F.trim(col_of(c))


def collapse_ws(c: Column | str) -> Column:
    """Collapse white-space runs to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after stripping Unicode white space."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and their base letters, built from Unicode data.

    Covers Latin-1 Supplement, Latin Extended-A/B and Latin Extended
    Additional (where the Vietnamese letters with two marks live).
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def fold_accents(c: Column | str) -> Column:
    """Drop combining marks and map accented Latin letters to their base letter.

    Works on NFC and NFD text alike; đ and Đ become d and D.
    """
    c = F.regexp_replace(col_of(c), r"\p{M}+", "")
    c = F.translate(c, _ACCENT_SRC, _ACCENT_DST)
    return F.translate(c, "đĐ", "dD")


def slug(c: Column | str) -> Column:
    """Accent-free lower-case key: runs outside ``a-z0-9`` become '-', ends trimmed."""
    s = F.lower(fold_accents(c))
    s = F.regexp_replace(s, r"[^a-z0-9]+", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


def url_slug_segment(url: Column | str) -> Column:
    """Last path segment of a url, without query string, fragment and '.html'."""
    u = F.regexp_replace(col_of(url), r"[?#].*$", "")
    seg = F.regexp_extract(u, r"([^/]*)/*$", 1)
    return F.regexp_replace(seg, r"\.html$", "")


def ilike_contains(c: Column | str, keyword: str) -> Column:
    """Unicode case-insensitive ``LIKE '%keyword%'``; '%' and '_' in the keyword stay wildcards."""
    return F.lower(col_of(c)).like("%" + keyword.lower() + "%")


def try_cast(c: Column | str, to: str) -> Column:
    """Cast that yields NULL instead of failing (ANSI mode stays on elsewhere)."""
    return col_of(c).try_cast(to)
