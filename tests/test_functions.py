"""Edge cases of the column functions on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.functions import dates, text, urls


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_parse_published_styles(spark):
    got = one_col(spark, [
        "2024-03-04T10:00:00+00:00", "2024-03-04T10:00:00Z", "Mon, 04 Mar 2024 10:00:00 -0500",
        "Fri, 04 Mar 2024 10:00:00 -0500", "Thu, 04 Jul 2024 10:00 +0000", "thu, 04 jul 2024 10:00 +05:30",
        "Mon, 04 Mar 2024 10:00:00 GMT", "2024-03-04T10:00:00.123Z", "2024-03-04T10:00:00",
        "2024-02-30T10:00:00Z", "Unknown date", " 2024-03-04T10:00:00Z", None, "Xyz, 04 Mar 2024 10:00:00 +0000",
    ], dates.parse_published)
    expected = [utc(2024, 3, 4, 10), utc(2024, 3, 4, 10), utc(2024, 3, 4, 15), utc(2024, 3, 4, 15),
                utc(2024, 7, 4, 10), utc(2024, 7, 4, 4, 30), None, None, None, None, None, None, None, None]
    got = [None if g is None else g.replace(tzinfo=dt.timezone.utc) for g in got]
    assert got == expected


def test_localize_across_clock_changes(spark):
    df = spark.createDataFrame([(utc(2024, 11, 3, 5, 30),), (utc(2024, 11, 3, 6, 30),), (utc(2024, 3, 4, 10),),
                                (None,)], "ts timestamp")
    got = [r[0] for r in df.select(dates.localize(F.col("ts"))).collect()]
    assert got == ["2024-11-03 01:30:00", "2024-11-03 01:30:00", "2024-03-04 05:00:00", None]


def test_localize_ignores_session_zone(spark):
    df = spark.createDataFrame([(utc(2024, 7, 4, 10),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(dates.localize(F.col("ts")), dates.local_hour(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(got) == ("2024-07-04 06:00:00", "2024-07-04 06")


def test_trailing_window_spans_elapsed_hours(spark):
    as_of = "2024-03-10T16:00:00Z"
    df = spark.createDataFrame([(utc(2024, 3, 9, 16),), (utc(2024, 3, 10, 16),), (utc(2024, 3, 9, 15, 59, 59),),
                                (utc(2024, 3, 10, 16, 0, 1),), (None,)], "ts timestamp")
    got = [r[0] for r in df.select(dates.in_trailing_window(F.col("ts"), as_of)).collect()]
    assert got == [True, True, False, False, None]


def test_clean_title(spark):
    got = one_col(spark, ["Storm hits - ", "A-B --", "- lead", "two\nlines", "It\\'s", "x -\t", None,
                          "\u00a0pad\u2003", "end\u001f"], text.clean_title)
    assert got == ["Storm hits", "A-B", "- lead", "twolines", "It's", "x -", None, "pad", "end"]


def test_clean_content_prefix_rules(spark):
    got = one_col(spark, ["PROMO Road closed", " PROMO x", "\nPROMO x", "PROMO PROMO", "PROMO", " \t", None],
                  lambda c: text.clean_content(c, ["PROMO"]))
    assert got == ["Road closed", "PROMO x", "x", "PROMO", "", "", None]


def test_normalize_keeps_carriage_returns(spark):
    assert one_col(spark, ["a\r\nb\\'c\t"], text.normalize_text) == ["a\rb'c\t"]


def test_valid_url(spark):
    good = ["https://a.example/x", "ftp://a.example", "https://a.example/x y", "  https://a.example",
            "ht\ttps://a.example"]
    bad = ["a.example/x", "//a.example", "https://", "mailto:a@b.example", "Unknown link", None,
           "https://[::1/x", "1http://a.example"]
    assert one_col(spark, good + bad, urls.is_valid_url) == [True] * len(good) + [False] * len(bad)


def test_url_host(spark):
    got = one_col(spark, ["https://A.Example:8080/x", "http://b.example?q", "Unknown link", "x://c#d"], urls.url_host)
    assert got == ["a.example", "b.example", "", "c"]
