"""Publish-date parsing and time-zone rendering.

Feeds state publish times as text. Three styles are accepted, tried in order,
each with a required UTC offset (``Z``, ``+HHMM`` or ``+HH:MM``):

* ISO 8601 with seconds: ``2026-11-14T09:30:00+00:00``
* RFC 822 with seconds: ``Sat, 14 Nov 2026 09:30:00 -0500``
* RFC 822 without seconds: ``Sat, 14 Nov 2026 09:30 -0500``

Zone names (``GMT``, ``EST``), fractional seconds, a missing offset, surrounding
white space and impossible dates do not parse and give NULL; zone names parse on request. The weekday must be
a real abbreviation but need not agree with the date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/New_York"

_OFFSET = r"(Z|[+-]\d{2}:?\d{2})"
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})" + _OFFSET + r"\z"
_RFC_HEAD = r"^(?i:mon|tue|wed|thu|fri|sat|sun), (\d{2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2})"
RFC822_PATTERN = _RFC_HEAD + r":(\d{2}) " + _OFFSET + r"\z"
RFC822_SHORT_PATTERN = _RFC_HEAD + r" " + _OFFSET + r"\z"

# English month abbreviations, three letters each, in calendar order.
_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"

#: Offsets of the zone names that feeds write, the same all year.
NAMED_ZONES = {"GMT": "+0000", "UTC": "+0000", "EST": "-0500", "EDT": "-0400"}

STYLES = ("iso", "rfc822", "rfc822_short")


def _offset(raw: Column) -> Column:
    """``Z``, ``+HHMM`` or ``+HH:MM`` rendered as ``+HH:MM``."""
    return (F.when(raw == "Z", F.lit("+00:00"))
            .when(F.length(raw) == 5,
                  F.concat(F.substring(raw, 1, 3), F.lit(":"), F.substring(raw, 4, 2)))
            .otherwise(raw))


def _instant(y, mo, d, h, mi, s, off) -> Column:
    text = F.concat(y, F.lit("-"), mo, F.lit("-"), d, F.lit(" "), h, F.lit(":"), mi,
                    F.lit(":"), s, _offset(off))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def _month_number(mon: Column) -> Column:
    pos = F.instr(F.lit(_MONTHS), F.lower(mon))
    ok = (pos > 0) & ((pos - 1) % 3 == 0)
    return F.when(ok, F.lpad(((pos - 1) / 3 + 1).cast("int").cast("string"), 2, "0"))


def _parse_iso(s: Column) -> Column:
    g = [F.regexp_extract(s, ISO_PATTERN, i) for i in range(1, 8)]
    return F.when(s.rlike(ISO_PATTERN), _instant(*g))


def _parse_rfc(s: Column) -> Column:
    g = [F.regexp_extract(s, RFC822_PATTERN, i) for i in range(1, 8)]
    day, mon, year, hour, minute, sec, off = g
    return F.when(s.rlike(RFC822_PATTERN),
                  _instant(year, _month_number(mon), day, hour, minute, sec, off))


def _parse_rfc_short(s: Column) -> Column:
    g = [F.regexp_extract(s, RFC822_SHORT_PATTERN, i) for i in range(1, 7)]
    day, mon, year, hour, minute, off = g
    return F.when(s.rlike(RFC822_SHORT_PATTERN),
                  _instant(year, _month_number(mon), day, hour, minute, F.lit("00"), off))


def parse_published(s: Column, named_zones: bool = False) -> Column:
    """The instant a publish-date string states, or NULL when no style fits.

    With ``named_zones``, a string may also end in a name of ``NAMED_ZONES``, in any case.
    """
    stated = F.coalesce(_parse_iso(s), _parse_rfc(s), _parse_rfc_short(s))
    if not named_zones:
        return stated
    with_offset = s
    for name, offset in NAMED_ZONES.items():
        with_offset = F.regexp_replace(with_offset, rf"(?i){name}\z", offset)
    return F.coalesce(stated, parse_published(with_offset))


def published_style(s: Column) -> Column:
    """Which accepted style parses ``s``: ``missing``, a style name or ``unparsed``."""
    return (F.when(s.isNull(), F.lit("missing"))
            .when(_parse_iso(s).isNotNull(), F.lit("iso"))
            .when(_parse_rfc(s).isNotNull(), F.lit("rfc822"))
            .when(_parse_rfc_short(s).isNotNull(), F.lit("rfc822_short"))
            .otherwise(F.lit("unparsed")))


def local_seconds(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock seconds since the epoch of ``ts`` in ``zone``.

    ``from_utc_timestamp`` maps microseconds to microseconds, so this does not
    depend on the session time zone.
    """
    return F.floor(F.unix_micros(F.from_utc_timestamp(ts, zone)) / F.lit(1_000_000))


def local_date(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of ``ts`` on the clocks of ``zone``."""
    return F.date_from_unix_date(F.floor(local_seconds(ts, zone) / 86400).cast("int"))


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def local_hour(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd HH`` of ``ts`` on the clocks of ``zone``."""
    secs = local_seconds(ts, zone)
    return F.when(ts.isNotNull(), F.concat(
        local_date(ts, zone).cast("string"), F.lit(" "),
        _two(F.floor(F.pmod(secs, 86400) / 3600))))


def localize(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock rendering of ``ts`` in ``zone``."""
    secs = local_seconds(ts, zone)
    sod = F.pmod(secs, 86400)
    return F.when(ts.isNotNull(), F.concat(
        local_date(ts, zone).cast("string"), F.lit(" "),
        _two(F.floor(sod / 3600)), F.lit(":"),
        _two(F.floor(F.pmod(sod, 3600) / 60)), F.lit(":"),
        _two(F.pmod(sod, 60))))


def to_utc(value) -> dt.datetime:
    """An aware UTC datetime from an ISO string or datetime (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def trailing_bounds(as_of, hours: int = 24) -> tuple[dt.datetime, dt.datetime]:
    """``[as_of - hours, as_of]`` in elapsed time, as aware UTC datetimes."""
    end = to_utc(as_of)
    return end - dt.timedelta(hours=hours), end


def in_trailing_window(ts: Column, as_of, hours: int = 24) -> Column:
    """True when ``ts`` lies in the closed window of ``hours`` elapsed hours up to ``as_of``."""
    start, end = trailing_bounds(as_of, hours)
    return ts.between(F.lit(start), F.lit(end))


def local_date_of(as_of, zone: str = DEFAULT_ZONE) -> dt.date:
    """The calendar date of an instant on the clocks of ``zone``."""
    from zoneinfo import ZoneInfo
    return to_utc(as_of).astimezone(ZoneInfo(zone)).date()
