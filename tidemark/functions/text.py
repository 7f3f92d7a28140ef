"""Text cleaning and URL parts as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four sales regions a customer can belong to; anything else is reported as
# 'Unknown' after trimming and capitalising.
REGIONS = ["East", "West", "North", "South"]
UNKNOWN_REGION = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_event_type(c: Column | str = "event_type") -> Column:
    """Trimmed, lower-cased event type; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def clean_region(c: Column | str = "region") -> Column:
    """Region trimmed and capitalised; NULL, empty or unknown names become 'Unknown'."""
    trimmed = F.trim(_col(c))
    cap = F.concat(F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substring(trimmed, 2, 1 << 30)))
    return F.when(cap.isin(*REGIONS), cap).otherwise(F.lit(UNKNOWN_REGION))


def page_path(c: Column | str = "page_url") -> Column:
    """The URL up to, not including, the first '?' or '#'."""
    return F.regexp_extract(_col(c), r"^[^?#]*", 0)


def url_path(c: Column | str = "page_url") -> Column:
    """The path part after scheme and host, before any query or fragment."""
    return F.regexp_extract(page_path(c), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?(.*)$", 1)


def url_param(c: Column | str, name: str) -> Column:
    """Raw value of the first query parameter called exactly ``name``.

    The text after '=' up to the next '&' or '#', not decoded; NULL when the
    URL has no such parameter.
    """
    query = F.regexp_extract(_col(c), r"^[^?#]*\?([^#]*)", 1)
    pattern = r"(?:^|&)" + name + r"=([^&#]*)"
    return F.when(F.regexp(query, F.lit(pattern)), F.regexp_extract(query, pattern, 1))
