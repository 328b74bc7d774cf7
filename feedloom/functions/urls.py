"""URL checks and host extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scheme, "://", then a non-empty authority.
_URL_HEAD = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]+)"


def _prepared(url: Column) -> Column:
    """Leading spaces and C0 controls dropped; tabs, CR and LF removed anywhere."""
    return F.regexp_replace(F.regexp_replace(url, r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")


def is_valid_url(url: Column) -> Column:
    """True when the URL has both a scheme and an authority; never NULL.

    Any scheme counts. An authority with an unbalanced ``[`` or ``]`` is rejected,
    as a URL splitter refuses it.
    """
    s = _prepared(url)
    authority = F.regexp_extract(s, _URL_HEAD, 1)
    balanced = authority.contains("[") == authority.contains("]")
    return F.coalesce(s.rlike(_URL_HEAD) & balanced, F.lit(False))


def url_host(url: Column) -> Column:
    """Lower-cased text after ``://`` up to ``/``, ``?``, ``#`` or ``:``; ``''`` without ``://``."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1)), F.lit(""))
