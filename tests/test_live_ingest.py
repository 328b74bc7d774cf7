"""The live ingest against a row-by-row statement; feeds and pages are made up for the tests."""

import datetime as dt
import html as entities

from pyspark.sql import functions as F
from feedloom.session import run_dir
from feedloom.sources.fetch import fetch_urls
from feedloom.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 11, 14, 17, tzinfo=dt.timezone.utc)
RUNS = [NOON - dt.timedelta(days=1), NOON]


def feed(*entries):
    """An RSS document of (title, link, hours before noon, content) entries."""
    items = ""
    for title, link, hours, content in entries:
        date = (NOON - dt.timedelta(hours=hours)).strftime("%a, %d %b %Y %H:%M:%S +0000")
        items += "<item>" + (f"<title>{title}</title>" if title else "") + f"<link>{link}</link><pubDate>{date}</pubDate>"
        items += (f"<content:encoded>{entities.escape(content)}</content:encoded>" if content else "") + "</item>"
    return f'<rss version="2.0" xmlns:content="http://purl.org/rss/1.0/modules/content/"><channel>{items}</channel></rss>'


PAGE = "<html><title>Page {0}</title><p>Text of {0}.</p></html>"
DOCUMENTS = {
    "https://a.example/feed": (200, feed(("One", "https://a.example/1", 1, "Body"), (None, "https://a.example/2", 2, None),
                                         ("One", "https://a.example/1", 1, "Body"), ("Old", "https://a.example/3", 30, None),
                                         ("Older", "https://a.example/4", 60, None), ("Lost", "https://a.example/5", 3, None))),
    "https://b.example/feed": (200, "<rss><channel><item>cut off"),
    "https://c.example/feed": (503, "<html>busy</html>"),
}
PAGES = {f"https://a.example/{k}": (200, PAGE.format(k)) for k in (1, 2, 3, 4)}


def subscribed(spark):
    rows = [(url, "poll") for url in [*DOCUMENTS, "https://a.example/feed", "https://gone.example/feed", None]]
    return spark.createDataFrame(rows + [("https://push.example/feed", "push")], "feed_url string, delivery string")


def landed(spark):
    return spark.createDataFrame([(41, dt.date(2026, 1, 1), NOON, "u", "a", "t", None)], SCHEMAS["landed_articles"])


def test_each_url_is_fetched_once(spark):
    folder = run_dir(spark, "t-fetch")

    def fetcher(urls):
        return [(None, None, "refused") if u.endswith("0") else (200, f"{u} by {id(urls)}", None) for u in urls]

    urls = [f"https://h{k % 2}.example/{k}" for k in range(60)] * 2 + [None]
    fetch_urls(spark.createDataFrame([(u,) for u in urls], "url string"), fetcher, partitions=8, slots=3).write.parquet(folder + "/answers")
    rows = spark.read.parquet(folder + "/answers").withColumn("file", F.input_file_name()).collect()
    assert sorted(r.url for r in rows) == sorted(set(urls) - {None})
    assert all((r.status, r.error) == ((None, "refused") if r.url.endswith("0") else (200, None)) for r in rows)
    assert 1 < len({r.file for r in rows if r.host == "h0.example"}) <= 3
