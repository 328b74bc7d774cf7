"""Fetching URLs on executors.

The distinct URLs of a host are dealt over a few slots, each of which asks one URL after
another at its own pace, so a host with many URLs holds up no single task and is never asked
by more than that many at once. Each task calls a *fetcher* on Arrow batches of URLs. A
fetcher is any picklable callable ``list[str] -> list[(status, body, error)]``.
Failures are data: a row with a NULL status and the error text, never an
exception that ends the job. Results should be written out before reuse, so a
retried task does not fetch twice for the same downstream step.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import urls as url_fns
from feedloom.session import ship_package

Fetcher = Callable[[list[str]], list[tuple]]

FETCH_SCHEMA = "url string, host string, status int, body string, error string, fetched_at timestamp"


#: Tasks that may ask one host at the same time.
SLOTS = 4


class HttpFetcher:
    """Plain HTTP GET with a timeout and a pause between requests to one host."""

    def __init__(self, timeout: float = 5.0, pause: float = 0.0, user_agent: str = "feedloom/0.1"):
        self.timeout = timeout
        self.pause = pause
        self.user_agent = user_agent

    def __call__(self, urls: list[str]) -> list[tuple]:
        import urllib.error
        import urllib.request

        out = []
        for u in urls:
            try:
                req = urllib.request.Request(u, headers={"User-Agent": self.user_agent})
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", "replace")
                    out.append((int(resp.status), body, None))
            except urllib.error.HTTPError as exc:
                out.append((int(exc.code), None, f"HTTP {exc.code}"))
            except Exception as exc:  # network failure, bad URL, timeout
                out.append((None, None, f"{type(exc).__name__}: {exc}"))
            if self.pause:
                time.sleep(self.pause)
        return out


def fetch_urls(urls: DataFrame, fetcher: Fetcher | None = None, column: str = "url",
               partitions: int | None = None, slots: int = SLOTS) -> DataFrame:
    """Each distinct URL of ``urls[column]`` fetched once: status, body, error.

    A host's URLs are asked for by up to ``slots`` tasks at a time.
    """
    ship_package()
    fetcher = fetcher or HttpFetcher()
    distinct = urls.select(F.col(column).alias("url")).where(F.col("url").isNotNull()).distinct() \
        .withColumn("host", url_fns.url_host(F.col("url")))
    n = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(F.xxhash64("url"), F.lit(slots))
    by_host = distinct.repartition(n, "host", slot).sortWithinPartitions("host", "url")

    def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            results = fetcher(pdf["url"].tolist())
            stamp = pd.Timestamp.now(tz="UTC")
            yield pd.DataFrame({
                "url": pdf["url"], "host": pdf["host"],
                "status": pd.array([r[0] for r in results], dtype="Int32"),
                "body": [r[1] for r in results], "error": [r[2] for r in results],
                "fetched_at": [stamp] * len(results)})

    return by_host.mapInPandas(_fetch, FETCH_SCHEMA)
