"""Text column functions: stripping, truncation, ids, URLs and HTML escaping.

All are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casafeed import profile

# Unicode white space as Python's str.strip() sees it.
_WS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; NULL stays NULL."""
    return F.trim(_col(c), F.lit(_WS))


def truncate(c: Column | str, n: int) -> Column:
    """First n code points; a character outside the BMP counts as one."""
    return F.substring(_col(c), 1, n)


def listing_id(url: Column | str) -> Column:
    """Text after the last '--' of a URL (split left to right), the whole URL if none."""
    return F.element_at(F.split(_col(url), "--"), -1)


def absolute_url(href: Column | str, base: str = profile.BASE_URL) -> Column:
    """Base plus href by plain concatenation, with no normalisation."""
    return F.concat(F.lit(base), _col(href))


def html_escape(c: Column | str) -> Column:
    """Write & < > " ' as HTML entities (ampersand first)."""
    out = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def link_line(url: Column | str) -> Column:
    """One digest line for a listing URL: <p><a href='U'>U</a></p>, U escaped."""
    u = html_escape(url)
    return F.concat(F.lit("<p><a href='"), u, F.lit("'>"), u, F.lit("</a></p>"))
