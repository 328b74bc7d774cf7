"""A daily digest of landed articles: one line per story, copies merged.

Copies of an article are often extended by a line. A story is therefore named by the shortest known
text that the article's own text begins with. In sorted order, all extensions of a text
follow it directly, so one pass over sorted texts finds their beginnings. Texts are sorted in
ranges, which splits even a beginning that very many texts share; the text that a range
starts within is found from the ends of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import text, urls
from feedloom.operators.articles import populated
from feedloom.operators.replies import final_summaries
from feedloom.session import ship_package
from feedloom.sources.staging import stored
from feedloom.sources.tables import Tables

#: Characters that a text needs to name the stories of others.
LEAST_CHARS = 100


def _beginnings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For sorted texts, how many characters the shortest text of this range has that each begins with."""
    part, current = TaskContext.get().partitionId(), None
    for frame in frames:
        lengths = []
        for body in frame["body"]:
            if current is None or not body.startswith(current):
                current = body
            lengths.append(len(current))
        yield pd.DataFrame({"part": part, "body": frame["body"], "chars": lengths})


def shortest_beginnings(bodies: DataFrame) -> DataFrame:
    """``body`` and ``chars``, the length of the shortest of all ``bodies`` that it begins with. Bodies are distinct.

    Two texts and a number per range reach the driver.
    """
    ship_package(bodies.sparkSession)
    found = stored(bodies.repartitionByRange("body").sortWithinPartitions("body")
                   .mapInPandas(_beginnings, "part int, body string, chars int"), "beginnings")
    ends = found.groupBy("part").agg(F.min("body").alias("first"), F.max(F.struct("body", "chars")).alias("last")).orderBy("part")
    open_text, entered = None, []
    for end in ends.toLocalIterator():
        if open_text is not None and end.first.startswith(open_text):
            entered.append((end.part, open_text))
        if open_text is None or not end.last.body.startswith(open_text):
            open_text = end.last.body[:end.last.chars]
    within = bodies.sparkSession.createDataFrame(entered, "part int, beginning string")
    chars = F.when(F.startswith("body", "beginning"), F.char_length("beginning")).otherwise(F.col("chars"))
    return found.join(within, "part", "left").select("body", chars.alias("chars"))


def with_stories(articles: DataFrame, least: int = LEAST_CHARS) -> DataFrame:
    """``articles`` (with ``cleaned_content``) and the ``story`` of each, a digest of the text that names it.

    Texts of fewer than ``least`` characters name only themselves.
    """
    long_enough = F.char_length("cleaned_content") >= least
    bodies = stored(articles.where(long_enough).select(F.col("cleaned_content").alias("body")).distinct(), "bodies")
    names = stored(shortest_beginnings(bodies).select(
        F.sha2("body", 256).alias("digest"), F.sha2(F.substring("body", F.lit(1), F.col("chars")), 256).alias("name")), "story-names")
    digest = F.sha2("cleaned_content", 256)
    return articles.withColumn("digest", digest).join(names, "digest", "left") \
        .withColumn("story", F.coalesce("name", "digest")).drop("digest", "name")


def daily_digest(landed: DataFrame, replies: DataFrame, least: int = LEAST_CHARS) -> DataFrame:
    """One row per extraction date and story: the lead article, its copies, their sites and the first summary.

    The lead is the article of the least ``table_id``; ``first_seen`` is the story's earliest date in any batch.
    """
    rows = with_stories(populated(landed), least).select(
        "extraction_date", "story", "table_id", "url", text.clean_title(F.col("title")).alias("cleaned_title"),
        urls.url_host(F.col("url")).alias("host"))
    rows = rows.join(final_summaries(replies).select("table_id", "summary"), "table_id", "left")
    summary = F.when(F.col("summary").isNotNull(), F.struct("table_id", "summary"))
    sites = rows.groupBy("extraction_date", "story", "host").agg(
        F.min(F.struct("table_id", "url", "cleaned_title")).alias("lead"), F.count("*").alias("copies"), F.min(summary).alias("best"))
    stories = sites.groupBy("extraction_date", "story").agg(
        F.min("lead").alias("lead"), F.sum("copies").alias("copies"), F.count(F.when(F.col("host") != "", 1)).alias("sites"),
        F.min("best").alias("best"))
    return stories.select(
        "extraction_date", "lead.*", "copies", "sites",
        F.min("extraction_date").over(Window.partitionBy("story")).alias("first_seen"), F.col("best.summary").alias("summary"))


def run_daily_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest of every landing batch."""
    t = Tables(spark, tables_dir)
    return daily_digest(t.landed_articles, t.summary_replies)
