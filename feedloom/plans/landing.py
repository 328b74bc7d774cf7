"""Landing-table jobs: append, id assignment with constraints, day replacement,
ad hoc SQL, and the projection of pulled entries onto landing columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import dates, text
from feedloom.operators.entries import TEST_AS_OF, first_content, unique_items
from feedloom.session import run_dir
from feedloom.sources import landing
from feedloom.operators.sql_fragments import (UNIQUE_ITEMS_SQL, clean_content_sql, clean_title_sql,
                                              parse_published_sql)
from feedloom.sources.tables import LANDING_COLUMNS, Tables

BATCH_COLUMNS = [c for c in LANDING_COLUMNS if c != "table_id"]


def landing_constraints(spark: SparkSession, batch: DataFrame, current_max: int, folder: str) -> DataFrame:
    """Validate a batch (a NULL in a required column fails the job) and give its
    rows unique ids above ``current_max``, non-decreasing with the date."""
    staged = landing.stage(batch, f"{folder}/staged")
    return landing.assign_ids(staged, current_max).select(*LANDING_COLUMNS)


def run_landing_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing rows re-identified above the table's current maximum id."""
    landed = Tables(spark, tables_dir).landed_articles
    current_max = int(landed.select(F.max("table_id")).first()[0] or 0)
    return landing_constraints(spark, landed.drop("table_id"), current_max, run_dir(spark, "constraints"))


def landing_append(spark: SparkSession, table: str, batch: DataFrame, folder: str) -> DataFrame:
    """Append ``batch`` (columns matched by name, in any order) to the table at ``table``."""
    by_name = batch.select(*BATCH_COLUMNS)
    current_max = landing.table_max_id(spark, table)
    rows = landing_constraints(spark, by_name, current_max, folder)
    landing.publish(rows.withColumn(landing.RUN_COLUMN, F.lit(f"append-{uuid.uuid4().hex[:12]}")), table)
    return landing.read_landing(spark, table).select(*LANDING_COLUMNS)


def overwrite_day(spark: SparkSession, table: str, day, batch: DataFrame, folder: str) -> DataFrame:
    """Replace the rows of ``day`` with ``batch``; other days are untouched.

    Ids come from above the maximum of the other days, so rerunning the same
    replacement gives the same rows.
    """
    stored = landing.read_landing(spark, table)
    others_max = int(stored.where(F.col("extraction_date") != F.lit(day))
                     .select(F.max("table_id")).first()[0] or 0)
    day_max = int(stored.where(F.col("extraction_date") == F.lit(day)).select(F.max("table_id")).first()[0] or 0)
    ids_from = max(others_max, day_max)
    rows = landing_constraints(spark, batch.where(F.col("extraction_date") == F.lit(day)).select(*BATCH_COLUMNS),
                               ids_from, folder)
    landing.replace_day(rows, table, day)
    return landing.read_landing(spark, table).select(*LANDING_COLUMNS)


def table_query(spark: SparkSession, tables_dir: str, query: str, columns: list[str],
                tables: tuple[str, ...] = ("landed_articles",)) -> DataFrame:
    """Run SQL over the stored tables (registered as temporary views) and name
    the result columns in order."""
    t = Tables(spark, tables_dir)
    for name in tables:
        getattr(t, name).createOrReplaceTempView(name)
    return spark.sql(query).toDF(*columns)


# The ingest's read-back of the newest batch, with the landing columns named.
NEWEST_BATCH_QUERY = """
SELECT * FROM landed_articles
WHERE extraction_date = (SELECT MAX(extraction_date) FROM landed_articles)
"""


def run_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landing batch read by SQL, with named columns."""
    return table_query(spark, tables_dir, NEWEST_BATCH_QUERY, LANDING_COLUMNS)


def landing_projection(items: DataFrame, as_of=TEST_AS_OF, zone: str = dates.DEFAULT_ZONE) -> DataFrame:
    rows = unique_items(items, ["published", "link", "author", "title", "content"])
    return rows.select(
        "item_id", F.lit(dates.local_date_of(as_of, zone)).alias("extraction_date"),
        dates.parse_published(F.col("published")).alias("published_date"),
        F.col("link").alias("url"), "author", "title", first_content(F.col("content")).alias("content"))


def run_landing_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulled entries stamped with the batch date and projected onto landing columns."""
    return landing_projection(Tables(spark, tables_dir).feed_items)


LANDING_PROJECTION_SQL = f"""
SELECT item_id, DATE '2026-11-14' AS extraction_date, {parse_published_sql('published')} AS published_date,
       link AS url, author, title, content[1].value AS content
FROM {UNIQUE_ITEMS_SQL}
"""


def fresh_clean_articles(items: DataFrame, as_of=TEST_AS_OF, zone: str = dates.DEFAULT_ZONE,
                         dedupe: bool = True) -> DataFrame:
    """Cleaned messages with real content; with ``as_of``, only those published in
    the 24 hours up to it. ``dedupe`` keeps one row per ``item_id`` (a stream
    deduplicates upstream instead)."""
    rows = items.select("item_id", "feed_id", "published", "title", "content") \
        .withColumn("published_ts", dates.parse_published(F.col("published")))
    if as_of is not None:
        rows = rows.where(dates.in_trailing_window(F.col("published_ts"), as_of))
    if dedupe:
        # Copies are identical, so filtering first shuffles only the window's rows.
        rows = unique_items(rows)
    out = rows.select(
        "item_id", "feed_id", "published_ts",
        dates.localize(F.col("published_ts"), zone).alias("local_published"),
        text.clean_title(F.col("title")).alias("cleaned_title"),
        text.clean_content(first_content(F.col("content"))).alias("cleaned_content"))
    return out.where(F.col("cleaned_content").isNotNull() & (F.col("cleaned_content") != ""))


def run_fresh_clean_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the last 24 hours with real content, clean titles and local times."""
    return fresh_clean_articles(Tables(spark, tables_dir).feed_items)


FRESH_CLEAN_ARTICLES_SQL = f"""
SELECT * FROM (
  SELECT item_id, feed_id, ts AS published_ts,
         strftime(timezone('America/New_York', ts), '%Y-%m-%d %H:%M:%S') AS local_published,
         {clean_title_sql('title')} AS cleaned_title, {clean_content_sql('content[1].value')} AS cleaned_content
  FROM (SELECT *, {parse_published_sql('published')} AS ts FROM {UNIQUE_ITEMS_SQL})
  WHERE ts BETWEEN TIMESTAMPTZ '2026-11-13 12:00:00+00' AND TIMESTAMPTZ '2026-11-14 12:00:00+00')
WHERE cleaned_content IS NOT NULL AND cleaned_content <> ''
"""

