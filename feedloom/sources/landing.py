"""The landing table: Parquet files partitioned by write, ingest run and ``extraction_date``.

Every write puts its rows into a folder of its own under ``rows``. They count only once the
list of live folders under ``published`` names it. A new list is one small file that appears in one
step, so a write that stops at any point leaves the old rows or the new ones, never a mix. In the
same step it can take the place of earlier runs, or of all rows of a day. One job writes at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.staging import read_or_empty
from feedloom.sources.tables import LANDING_COLUMNS, SCHEMAS

REQUIRED = ("extraction_date", "published_date", "url", "author", "title")
RUN_COLUMN = "ingest_run"
#: The live folders of one version: where each is, the run that wrote it, and days that a later write has replaced.
PUBLISHED = "version long, folders array<struct<folder: string, run: string, replaced_days: array<date>>>"


def require_not_null(batch: DataFrame, columns=REQUIRED) -> DataFrame:
    """Fail the whole job if any row lacks a required value."""
    checked = []
    for c in batch.columns:
        col = F.col(c)
        if c in columns:
            col = F.coalesce(col, F.raise_error(F.lit(f"landing row without {c}")).cast(
                batch.schema[c].dataType)).alias(c)
        checked.append(col)
    return batch.select(*checked)


def stage(batch: DataFrame, path: str, *extra: str) -> DataFrame:
    """Validate and store a batch (all landing columns but the id, and ``extra``) before ids are assigned.

    Each row keeps the number of the task that wrote it and its position there.
    """
    cols = [c for c in LANDING_COLUMNS if c != "table_id"]
    require_not_null(batch.select(*cols, *extra)) \
        .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}) \
        .write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)


def assign_ids(staged: DataFrame, current_max: int | Column) -> DataFrame:
    """Give staged rows unique ids above ``current_max`` that never decrease with
    ``extraction_date``.

    Positions are counted per date and part. Running sums over the dates, and over the parts
    of each date, give every part a base; a row's id is base + position. No window runs over
    the rows themselves.
    """
    spans = staged.groupBy("extraction_date", "_part").agg(
        F.min("_pos").alias("_first"), (F.max("_pos") - F.min("_pos") + 1).alias("_span"))
    before = lambda w: F.coalesce(F.sum("_span").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = spans.groupBy("extraction_date").agg(F.sum("_span").alias("_span")) \
        .select("extraction_date", before(Window.orderBy("extraction_date")).alias("_day_base"))
    bases = spans.select("extraction_date", "_part", "_first",
                         before(Window.partitionBy("extraction_date").orderBy("_part")).alias("_part_base")) \
        .join(days, "extraction_date")
    max_col = current_max if isinstance(current_max, Column) else F.lit(current_max)
    table_id = max_col + 1 + F.col("_day_base") + F.col("_part_base") + F.col("_pos") - F.col("_first")
    return staged.join(bases, ["extraction_date", "_part"]).withColumn("table_id", table_id.cast("long")) \
        .drop("_part", "_pos", "_first", "_day_base", "_part_base")


def table_max_id(spark: SparkSession, path: str) -> int:
    """Largest id of the landing table; 0 before anything is written."""
    return int(read_landing(spark, path).select(F.max("table_id")).first()[0] or 0)


def live_folders(spark: SparkSession, table_path: str) -> tuple[int, list[Row]]:
    """The newest version's number and its folders; 0 and none before anything is published."""
    newest = read_or_empty(spark, f"{table_path}/published", PUBLISHED).orderBy(F.desc("version")).first()
    return (newest.version, newest.folders) if newest else (0, [])


def publish(batch: DataFrame, table_path: str, replaced_runs: Sequence[str] = (), replaced_day: dt.date | None = None) -> None:
    """Add ``batch`` (landing columns and ``ingest_run``) to the table, in place of earlier runs or of a day's rows.

    Names of runs are parts of paths, so they hold only letters, digits and hyphens. What is replaced goes even if the batch is empty.
    """
    spark = batch.sparkSession
    write = f"write={uuid.uuid4().hex}"
    (batch.select(*LANDING_COLUMNS, RUN_COLUMN).write.partitionBy(RUN_COLUMN, "extraction_date")
     .parquet(f"{table_path}/rows/{write}"))
    written = read_or_empty(spark, f"{table_path}/rows/{write}", _schema()).select(RUN_COLUMN).distinct().collect()
    version, folders = live_folders(spark, table_path)
    hidden = [replaced_day] if replaced_day else []
    kept = [(f.folder, f.run, sorted({*f.replaced_days, *hidden})) for f in folders if f.run not in replaced_runs]
    added = [(f"{write}/{RUN_COLUMN}={row[0]}", row[0], []) for row in written]
    (spark.createDataFrame([(version + 1, kept + added)], PUBLISHED).coalesce(1)
     .write.mode("append").parquet(f"{table_path}/published"))


def _schema() -> T.StructType:
    return T.StructType([*SCHEMAS["landed_articles"].fields, T.StructField(RUN_COLUMN, T.StringType())])


def read_landing(spark: SparkSession, table_path: str) -> DataFrame:
    """The published rows with their ``ingest_run``; empty when there are none yet."""
    _, folders = live_folders(spark, table_path)
    if not folders:
        return spark.createDataFrame([], _schema())
    base = f"{table_path}/rows"
    rows = spark.read.option("basePath", base).schema(_schema()).parquet(*(f"{base}/{f.folder}" for f in folders))
    for folder in folders:
        if folder.replaced_days:
            write = folder.folder.split("/")[0].removeprefix("write=")
            rows = rows.where(~((F.col("write") == write) & (F.col(RUN_COLUMN) == folder.run)
                                & F.col("extraction_date").isin(folder.replaced_days)))
    return rows.select(*LANDING_COLUMNS, RUN_COLUMN)


def load_initial(landed: DataFrame, table_path: str, run: str = "initial") -> None:
    """Write existing landing rows as the table's first run."""
    publish(landed.withColumn(RUN_COLUMN, F.lit(run)), table_path)


def replace_day(rows: DataFrame, table_path: str, day: dt.date, run: str = "replaced") -> None:
    """Swap all rows of ``extraction_date = day`` for ``rows``, stored as one run."""
    publish(rows.where(F.col("extraction_date") == F.lit(day)).withColumn(RUN_COLUMN, F.lit(run)), table_path, replaced_day=day)
