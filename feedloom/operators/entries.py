"""Pushed feed entries: publish dates, defaults, links and per-feed profiles.

Pushed messages can arrive more than once with the same ``item_id``; such
copies are identical, so every per-item result first keeps one row per
``item_id`` (a hash aggregate with map-side merging, so a hot id collapses
before the shuffle). Per-feed results then aggregate with partial aggregation,
which keeps a feed holding a large share of the rows from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import dates, html, text, urls
from feedloom.operators.sql_fragments import (UNIQUE_ITEMS_SQL, parse_published_sql,
                                              published_style_sql, strip_sql, valid_url_sql)
from feedloom.sources.tables import Tables

PLACEHOLDER_DATE = "Unknown date"
PLACEHOLDER_AUTHOR = "Unknown author"
PLACEHOLDER_LINK = "Unknown link"
PLACEHOLDER_TITLE = "Unknown title"


def unique_items(items: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``item_id``, keeping only ``columns`` (plus ``item_id``)."""
    if columns is not None:
        keep = ["item_id"] + [c for c in columns if c != "item_id"]
        items = items.select(*keep)
    return items.dropDuplicates(["item_id"])


def first_content(content) -> "F.Column":
    """Value of the first content element; NULL for a NULL or empty array."""
    return F.try_element_at(content, F.lit(1)).getField("value")


def with_published_ts(items: DataFrame, source: str = "published", named_zones: bool = False) -> DataFrame:
    return items.withColumn("published_ts", dates.parse_published(F.col(source), named_zones))


# ---------------------------------------------------------------- parse and render

def parse_published(items: DataFrame, named_zones: bool = False) -> DataFrame:
    return with_published_ts(unique_items(items, ["published"]), named_zones=named_zones) \
        .select("item_id", "published", "published_ts")


def run_parse_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish-date strings parsed to instants, one row per message."""
    return parse_published(Tables(spark, tables_dir).feed_items)


PARSED_PUBLISH_DATES_SQL = f"""
SELECT item_id, published, {parse_published_sql('published')} AS published_ts
FROM {UNIQUE_ITEMS_SQL}
"""


def localize_published(items: DataFrame, zone: str = dates.DEFAULT_ZONE) -> DataFrame:
    return with_published_ts(unique_items(items, ["published"])).select(
        "item_id", "published_ts", dates.localize(F.col("published_ts"), zone).alias("local_published"))


def run_localize_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish instants rendered as US Eastern wall-clock strings."""
    return localize_published(Tables(spark, tables_dir).feed_items)


LOCAL_PUBLISH_TIMES_SQL = f"""
SELECT item_id, ts AS published_ts,
       strftime(timezone('America/New_York', ts), '%Y-%m-%d %H:%M:%S') AS local_published
FROM (SELECT item_id, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL})
"""


def trailing_window(items: DataFrame, as_of, hours: int = 24) -> DataFrame:
    # Copies of a message are identical, so the window filter runs before the
    # deduplication and only the window's rows are shuffled.
    parsed = with_published_ts(items.select("item_id", "published"))
    return unique_items(parsed.where(dates.in_trailing_window(F.col("published_ts"), as_of, hours))
                        .select("item_id", "published_ts"))


TEST_AS_OF = "2026-11-14T12:00:00Z"


def run_trailing_window(spark: SparkSession, tables_dir: str, as_of=TEST_AS_OF) -> DataFrame:
    """Messages published within the 24 elapsed hours up to ``as_of``."""
    return trailing_window(Tables(spark, tables_dir).feed_items, as_of)


TRAILING_DAY_SQL = f"""
SELECT item_id, ts AS published_ts
FROM (SELECT item_id, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL})
WHERE ts BETWEEN TIMESTAMPTZ '2026-11-13 12:00:00+00' AND TIMESTAMPTZ '2026-11-14 12:00:00+00'
"""


# ---------------------------------------------------------------- defaults and links

def entry_defaults(items: DataFrame) -> DataFrame:
    return unique_items(items, ["published", "author", "link"]).select(
        "item_id",
        F.coalesce("published", F.lit(PLACEHOLDER_DATE)).alias("published"),
        F.coalesce("author", F.lit(PLACEHOLDER_AUTHOR)).alias("author"),
        F.coalesce("link", F.lit(PLACEHOLDER_LINK)).alias("link"))


def run_entry_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent publish date, author and link replaced by placeholder strings."""
    return entry_defaults(Tables(spark, tables_dir).feed_items)


ENTRY_DEFAULTS_SQL = f"""
SELECT item_id, coalesce(published, 'Unknown date') AS published,
       coalesce(author, 'Unknown author') AS author, coalesce(link, 'Unknown link') AS link
FROM {UNIQUE_ITEMS_SQL}
"""


def valid_url(items: DataFrame) -> DataFrame:
    return unique_items(items, ["link"]).select(
        "item_id", "link", urls.is_valid_url(F.col("link")).alias("is_valid"))


def run_valid_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message's link has a scheme and an authority."""
    return valid_url(Tables(spark, tables_dir).feed_items)


VALID_URL_SQL = f"SELECT item_id, link, {valid_url_sql('link')} AS is_valid FROM {UNIQUE_ITEMS_SQL}"


def invalid_link_report(items: DataFrame) -> DataFrame:
    rows = unique_items(items.select("item_id", "feed_id", "link").where(~urls.is_valid_url(F.col("link"))))
    return rows.select(
        "item_id", "feed_id", "link",
        F.when(F.col("link").isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("problem"))


def run_invalid_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose link is missing or unusable."""
    return invalid_link_report(Tables(spark, tables_dir).feed_items)


INVALID_LINK_REPORT_SQL = f"""
SELECT item_id, feed_id, link, CASE WHEN link IS NULL THEN 'missing' ELSE 'invalid' END AS problem
FROM {UNIQUE_ITEMS_SQL} WHERE NOT {valid_url_sql('link')}
"""


# ---------------------------------------------------------------- per-feed profiles

def date_format_profile(items: DataFrame) -> DataFrame:
    rows = unique_items(items, ["feed_id", "published"])
    return rows.groupBy("feed_id", dates.published_style(F.col("published")).alias("style")) \
        .agg(F.count(F.lit(1)).alias("n"))


def run_date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish-date strings per feed by the accepted style they match."""
    return date_format_profile(Tables(spark, tables_dir).feed_items)


DATE_FORMAT_PROFILE_SQL = f"""
SELECT feed_id, {published_style_sql('published')} AS style, count(*) AS n FROM {UNIQUE_ITEMS_SQL} GROUP BY 1, 2
"""


def missing_field_profile(items: DataFrame) -> DataFrame:
    rows = unique_items(items, ["feed_id", "published", "author", "link", "title", "content"])
    value = first_content(F.col("content"))

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return rows.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("items"),
        flag(F.col("published").isNull()).alias("no_published"),
        flag(F.col("author").isNull()).alias("no_author"),
        flag(F.col("link").isNull()).alias("no_link"),
        flag(F.col("title").isNull()).alias("no_title"),
        flag(F.col("content").isNull() | (F.size("content") == 0)).alias("no_content"),
        flag(value.isNull() | text.is_blank(value)).alias("blank_content"),
        flag(F.col("published").isNotNull() & dates.parse_published(F.col("published")).isNull())
        .alias("unparsed_date"))


def run_missing_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, messages lacking each field the ingest relies on."""
    return missing_field_profile(Tables(spark, tables_dir).feed_items)


MISSING_FIELD_PROFILE_SQL = f"""
SELECT feed_id, count(*) AS items, count(*) FILTER (WHERE published IS NULL) AS no_published,
       count(*) FILTER (WHERE author IS NULL) AS no_author, count(*) FILTER (WHERE link IS NULL) AS no_link,
       count(*) FILTER (WHERE title IS NULL) AS no_title,
       count(*) FILTER (WHERE content IS NULL OR len(content) = 0) AS no_content,
       count(*) FILTER (WHERE content[1].value IS NULL OR {strip_sql('content[1].value')} = '') AS blank_content,
       count(*) FILTER (WHERE published IS NOT NULL AND ({parse_published_sql('published')}) IS NULL) AS unparsed_date
FROM {UNIQUE_ITEMS_SQL} GROUP BY feed_id
"""


def _dated(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per message with a parsable publish date (filtered before the
    deduplication, which then shuffles fewer rows)."""
    keep = ["item_id"] + [c for c in columns if c != "item_id"] + ["published"]
    return unique_items(with_published_ts(items.select(*keep)).where(F.col("published_ts").isNotNull()))


def _log_bucket(v):
    """Order-preserving bucket of a real value: 64 buckets per doubling of |v|."""
    mag = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * 64)
    return F.when(v < 0, -mag - 1).otherwise(mag).cast("long")


def exact_quantile(rows: DataFrame, keys: Sequence[str], value: str, q: float) -> DataFrame:
    """Per group, the ``value`` at position ceil(q * n) of its ascending order.

    Exact, without sorting a whole group in one task: a first pass counts rows
    per (group, bucket) with order-preserving log-scale buckets; running sums
    over those few rows locate the bucket that holds the target position; only
    that bucket's rows are then ranked.
    """
    keyed = rows.select(*keys, F.col(value).alias("_v")).withColumn("_b", _log_bucket(F.col("_v")))
    per_bucket = keyed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = per_bucket.withColumn("_cum", F.sum("_c").over(upto)) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))) \
        .withColumn("_k", F.ceil(F.col("_n") * F.lit(q)).cast("long")) \
        .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))) \
        .select(*keys, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_offset"))
    inside = keyed.join(located, [*keys, "_b"])
    ranked = inside.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy("_v")))
    return ranked.where(F.col("_r") == F.col("_offset")).select(*keys, F.col("_v").alias(value))


def publish_lag(items: DataFrame) -> DataFrame:
    rows = _dated(items, ["feed_id", "delivered_at"]).withColumn(
        "lag", (F.unix_micros("delivered_at") - F.unix_micros("published_ts")) / F.lit(1e6))
    stats = rows.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("lag").alias("max_lag"),
        F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("long").alias("early"),
        F.sum(F.when(F.col("lag") > 86400, 1).otherwise(0)).cast("long").alias("late"))
    median = exact_quantile(rows, ["feed_id"], "lag", 0.5).withColumnRenamed("lag", "median_lag")
    return stats.join(median, "feed_id").select("feed_id", "n", "median_lag", "max_lag", "early", "late")


PUBLISH_LAG_SQL = f"""
WITH d AS (SELECT feed_id, delivered_at, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL}),
l AS (SELECT feed_id, (epoch_us(delivered_at) - epoch_us(ts)) / 1e6 AS lag FROM d WHERE ts IS NOT NULL),
r AS (SELECT feed_id, lag, row_number() OVER (PARTITION BY feed_id ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY feed_id) AS n FROM l)
SELECT feed_id, any_value(n) AS n, min(lag) FILTER (WHERE rn = ceil(n / 2)) AS median_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag < 0) AS early, count(*) FILTER (WHERE lag > 86400) AS late
FROM r GROUP BY feed_id
"""


def run_publish_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, delay between stated publication and delivery."""
    return publish_lag(Tables(spark, tables_dir).feed_items)


def late_entries(items: DataFrame, hours: int = 24) -> DataFrame:
    rows = _dated(items, ["feed_id", "delivered_at"])
    lag_us = F.unix_micros("delivered_at") - F.unix_micros("published_ts")
    return rows.where(lag_us > F.lit(hours * 3_600_000_000)).select(
        "item_id", "feed_id", "published_ts", "delivered_at",
        (lag_us / F.lit(3.6e9)).alias("hours_late"))


def run_late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than a day after their stated publication."""
    return late_entries(Tables(spark, tables_dir).feed_items)


LATE_ENTRIES_SQL = f"""
SELECT item_id, feed_id, ts AS published_ts, delivered_at,
       (epoch_us(delivered_at) - epoch_us(ts)) / 3.6e9 AS hours_late
FROM (SELECT *, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL})
WHERE ts IS NOT NULL AND epoch_us(delivered_at) - epoch_us(ts) > 86400000000
"""


def hourly_entry_counts(items: DataFrame, zone: str = dates.DEFAULT_ZONE) -> DataFrame:
    rows = _dated(items, ["feed_id"])
    return rows.groupBy("feed_id", dates.local_hour(F.col("published_ts"), zone).alias("local_hour")) \
        .agg(F.count(F.lit(1)).alias("n"))


def run_hourly_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per feed per local publication hour."""
    return hourly_entry_counts(Tables(spark, tables_dir).feed_items)


HOURLY_ENTRY_COUNTS_SQL = f"""
SELECT feed_id, strftime(timezone('America/New_York', ts), '%Y-%m-%d %H') AS local_hour, count(*) AS n
FROM (SELECT feed_id, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL})
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def latest_entry_per_feed(items: DataFrame) -> DataFrame:
    rows = _dated(items, ["feed_id", "delivered_at", "title", "link"])
    # max over a struct orders by its fields in turn; partial aggregation keeps a
    # hot feed from concentrating in one task.
    best = F.max(F.struct("published_ts", "delivered_at", "item_id", "title", "link")).alias("b")
    return rows.groupBy("feed_id").agg(best).select(
        "feed_id", F.col("b.item_id").alias("item_id"), F.col("b.published_ts").alias("published_ts"),
        F.col("b.title").alias("title"), F.col("b.link").alias("link"))


def run_latest_entry_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest message of every feed by stated publication time."""
    return latest_entry_per_feed(Tables(spark, tables_dir).feed_items)


LATEST_ENTRY_PER_FEED_SQL = f"""
SELECT feed_id, arg_max(item_id, (ts, delivered_at, item_id)) AS item_id, max(ts) AS published_ts,
       arg_max(title, (ts, delivered_at, item_id)) AS title, arg_max(link, (ts, delivered_at, item_id)) AS link
FROM (SELECT *, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL})
WHERE ts IS NOT NULL GROUP BY feed_id
"""


def rolling_day_counts(items: DataFrame, hours: int = 24) -> DataFrame:
    """Per message, how many messages of its feed fall in ``(ts - hours, ts]``.

    Instead of one window over a whole feed (a hot feed would sit in one task),
    messages are bucketed by (feed, hour). A count "at or before t" is the
    feed's total over earlier buckets plus a running count inside t's bucket.
    Each message asks that question twice, at t and at t - hours, and the
    answer is the difference. The largest sort unit is one feed-hour.
    """
    rows = _dated(items, ["feed_id"]).select("item_id", "feed_id", "published_ts")
    span_us = hours * 3_600_000_000
    real = rows.select("item_id", "feed_id", F.col("published_ts").alias("t"),
                       F.lit(1).alias("is_real"))
    probe = rows.select("item_id", "feed_id",
                        F.timestamp_micros(F.unix_micros("published_ts") - F.lit(span_us)).alias("t"),
                        F.lit(0).alias("is_real"))
    points = real.unionByName(probe).withColumn(
        "bucket", F.floor(F.unix_micros("t") / F.lit(3_600_000_000)))
    # Feed-wide totals of the buckets strictly before each bucket: a running sum
    # over one row per (feed, bucket), which stays small however hot a feed is.
    bucket_counts = points.groupBy("feed_id", "bucket").agg(F.sum("is_real").alias("cnt"))
    by_bucket = Window.partitionBy("feed_id").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = bucket_counts.withColumn("before", F.sum("cnt").over(by_bucket) - F.col("cnt")) \
        .drop("cnt")
    w = Window.partitionBy("feed_id", "bucket").orderBy("t") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = points.withColumn("inside", F.sum("is_real").over(w)) \
        .join(before, ["feed_id", "bucket"]) \
        .withColumn("upto", F.col("before") + F.col("inside"))
    at_t = counted.where("is_real = 1").select("item_id", "feed_id", F.col("t").alias("published_ts"),
                                               F.col("upto").alias("upto_t"))
    at_start = counted.where("is_real = 0").select("item_id", F.col("upto").alias("upto_start"))
    return at_t.join(at_start, "item_id").select(
        "item_id", "feed_id", "published_ts",
        (F.col("upto_t") - F.col("upto_start")).cast("long").alias("n_24h"))


def run_rolling_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, its feed's messages in the preceding 24 hours."""
    return rolling_day_counts(Tables(spark, tables_dir).feed_items)


ROLLING_DAY_COUNTS_SQL = f"""
WITH d AS (SELECT item_id, feed_id, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL})
SELECT a.item_id, a.feed_id, a.ts AS published_ts, count(*) AS n_24h
FROM d a JOIN d b ON a.feed_id = b.feed_id AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 24 HOUR
WHERE a.ts IS NOT NULL
GROUP BY ALL
"""


def cross_feed_links(items: DataFrame) -> DataFrame:
    rows = items.where(F.col("link").isNotNull()).select("link", "feed_id", "item_id", "delivered_at")
    first = F.min(F.struct("delivered_at", "feed_id")).alias("first")
    return rows.groupBy("link").agg(
        F.countDistinct("feed_id").alias("feeds"),
        F.countDistinct("item_id").alias("messages"),
        first).where("feeds >= 2").select(
        "link", "feeds", "messages", F.col("first.delivered_at").alias("first_delivered_at"),
        F.col("first.feed_id").alias("first_feed_id"))


def run_cross_feed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links delivered by more than one feed."""
    return cross_feed_links(Tables(spark, tables_dir).feed_items)


CROSS_FEED_LINKS_SQL = """
SELECT link, count(DISTINCT feed_id) AS feeds, count(DISTINCT item_id) AS messages,
       min(delivered_at) AS first_delivered_at,
       arg_min(feed_id, (delivered_at, feed_id)) AS first_feed_id
FROM feed_items WHERE link IS NOT NULL
GROUP BY link HAVING count(DISTINCT feed_id) >= 2
"""


def entry_dedup(items: DataFrame) -> DataFrame:
    rows = items.where(F.col("link").isNotNull()).select(
        "feed_id", "link", "item_id", "delivered_at", "published", "title")
    best = F.max(F.struct("delivered_at", "item_id", "published", "title")).alias("b")
    return rows.groupBy("feed_id", "link").agg(best, F.countDistinct("item_id").alias("deliveries")) \
        .select("feed_id", "link", F.col("b.item_id").alias("item_id"),
                F.col("b.delivered_at").alias("delivered_at"), F.col("b.published").alias("published"),
                F.col("b.title").alias("title"), "deliveries")


def run_entry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed and link: the latest delivery, with the delivery count."""
    return entry_dedup(Tables(spark, tables_dir).feed_items)


ENTRY_DEDUP_SQL = """
SELECT feed_id, link,
       arg_max(item_id, (delivered_at, item_id)) AS item_id, max(delivered_at) AS delivered_at,
       arg_max(published, (delivered_at, item_id)) AS published,
       arg_max(title, (delivered_at, item_id)) AS title,
       count(DISTINCT item_id) AS deliveries
FROM feed_items WHERE link IS NOT NULL GROUP BY feed_id, link
"""


def distinct_authors_approx(items: DataFrame, zone: str = dates.DEFAULT_ZONE,
                            rsd: float = 0.02) -> DataFrame:
    rows = _dated(items, ["feed_id", "author"]).where(F.col("author").isNotNull())
    return rows.groupBy("feed_id", dates.local_date(F.col("published_ts"), zone).alias("day")) \
        .agg(F.approx_count_distinct("author", rsd).alias("authors"))


def run_distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per feed and local day."""
    return distinct_authors_approx(Tables(spark, tables_dir).feed_items)


def last_paragraph(items: DataFrame) -> DataFrame:
    rows = items.select("item_id", "content").where(F.col("content").isNotNull() & (F.size("content") > 0))
    rows = unique_items(rows).withColumn("value", first_content(F.col("content")))
    return rows.select("item_id", html.last_paragraph(F.col("value")).alias("last_paragraph"))


def run_last_paragraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the last paragraph of each message's own HTML."""
    return last_paragraph(Tables(spark, tables_dir).feed_items)
