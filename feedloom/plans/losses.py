"""What daily ingest runs miss: how many runs landed each feed entry, and why none did.

An entry can land at instants that form an interval: from its publication and its arrival on, until it is a
day old or, in a polled feed, until the next document takes its place. A day holds one run, so the
interval is compared with the runs of two days at most, and no entry is paired with all runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.operators.feeds import split_fetches
from feedloom.plans.ingest import daily_instants
from feedloom.sources.staging import stored
from feedloom.sources.tables import Tables

DAY = dt.timedelta(hours=24)


def appearances(spark: SparkSession, sources: DataFrame, fetches: DataFrame, items: DataFrame) -> DataFrame:
    """Every entry of a polled document or message with a link, and when it could be taken: ``since``, ``until``.

    ``since`` is NULL where no run reads the feed; ``until`` is NULL where nothing follows.
    """
    entries, quarantine = split_fetches(spark, fetches)
    # One short row per document that parses.
    order = Window.partitionBy("feed_id").orderBy("fetched_at", "fetch_id")
    polls = fetches.select("fetch_id", "feed_id", "fetched_at").join(quarantine.select("fetch_id"), "fetch_id", "left_anti") \
        .withColumn("until", F.lead("fetched_at").over(order))
    polled = sources.where("delivery = 'poll'").select("feed_id", F.lit(True).alias("read")).distinct()
    polls = polls.join(polled, "feed_id", "left").select("fetch_id", F.when(F.col("read"), F.col("fetched_at")).alias("since"), "until")
    pulled = entries.select("fetch_id", "feed_id", "link", "published").join(polls, "fetch_id").drop("fetch_id")
    pushed = items.select("feed_id", "link", "published", F.col("delivered_at").alias("since"), F.lit(None).cast("timestamp").alias("until"))
    return pulled.unionByName(pushed).where("link IS NOT NULL")


def ingest_losses(found: DataFrame, instants: list[dt.datetime], zone: str = dates.DEFAULT_ZONE) -> DataFrame:
    """Per ``feed_id`` and ``link`` of ``appearances``: the number of ``runs`` that land it, and the ``outcome``.

    ``instants`` holds one run per local day of ``zone``. The outcome is ``landed``, or else ``unparsed_date``,
    ``out_of_range`` of all runs, or ``missed``.
    """
    run_of = F.create_map(*(F.lit(v) for i in instants for v in (dates.local_date_of(i, zone), dates.to_utc(i))))
    published = F.col("published_ts")
    day = dates.local_date(published, zone)

    def lands(date: Column) -> Column:
        run = F.try_element_at(run_of, date)
        return run.between(F.greatest(published, F.col("since")), published + DAY) & (F.col("until").isNull() | (run < F.col("until")))

    first, last = F.lit(dates.to_utc(min(instants)) - DAY), F.lit(dates.to_utc(max(instants)))
    rows = found.withColumn("published_ts", dates.parse_published(F.col("published"))).select(
        "feed_id", "link", published.isNotNull().alias("parsed"), F.coalesce(published.between(first, last), F.lit(False)).alias("in_range"),
        F.when(F.col("since").isNotNull(), F.filter(F.array(day, F.date_add(day, 1)), lands)).alias("landed"))
    # The set holds a few short arrays per entry: pairs of neighbouring days at most.
    entries = rows.groupBy("feed_id", "link").agg(F.max("parsed").alias("parsed"), F.max("in_range").alias("in_range"),
                                                  F.size(F.array_distinct(F.flatten(F.collect_set("landed")))).cast("long").alias("runs"))
    outcome = (F.when(F.col("runs") > 0, "landed").when(~F.col("parsed"), "unparsed_date")
               .when(~F.col("in_range"), "out_of_range").otherwise("missed"))
    return entries.select("feed_id", "link", "runs", outcome.alias("outcome"))


def run_ingest_losses(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 9, 16),
                      last: dt.date = dt.date(2026, 11, 14), zone: str = dates.DEFAULT_ZONE) -> DataFrame:
    """How many daily runs of a range landed each entry, and why the others were lost."""
    t = Tables(spark, tables_dir)
    found = stored(appearances(spark, t.feed_sources, t.feed_fetches, t.feed_items), "appearances")
    return ingest_losses(found, daily_instants(first, last, zone), zone)
