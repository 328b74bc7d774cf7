"""Declared schemas of the stored tables and a reader that applies them.

Every source is read with its schema spelled out, so a column that changes type
upstream fails loudly instead of flowing through as something else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom.session import ship_package

CONTENT_TYPE = T.ArrayType(T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("value", T.StringType()),
]))

SCHEMAS: dict[str, T.StructType] = {
    "feed_sources": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("feed_url", T.StringType()),
        T.StructField("dialect", T.StringType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
    "feed_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("feed_url", T.StringType()),
        T.StructField("entry_pos", T.IntegerType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("published", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", CONTENT_TYPE),
    ]),
    "feed_fetches": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("feed_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "page_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
    "landed_articles": T.StructType([
        T.StructField("table_id", T.LongType()),
        T.StructField("extraction_date", T.DateType()),
        T.StructField("published_date", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    "summary_replies": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("table_id", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("chunk_id", T.IntegerType()),
        T.StructField("reply", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "emotion_labels": T.StructType([
        T.StructField("table_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]),
    "emotion_comments": T.StructType([
        T.StructField("comment_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]),
}

LANDING_COLUMNS = ["table_id", "extraction_date", "published_date", "url",
                   "author", "title", "content"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema. Executors get the package, which Python functions over the rows need."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """The stored tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table's files as a streaming source; new files are picked up as they land.

    The table is a single file or a folder of part files. The pattern matches either.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{table_path(tables_dir, name)}*")
