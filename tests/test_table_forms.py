"""Streams read a table stored as one file or as a folder of part files; only missing tables count as empty."""

import pytest
from pyspark.sql import functions as F

from feedloom.functions import dates
from feedloom.sources.staging import read_or_empty


def test_only_a_missing_path_reads_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a long").count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("deliberately corrupted for this test")
    with pytest.raises(Exception):
        read_or_empty(spark, str(broken), "a long").count()


def test_dates_do_not_end_in_a_line_feed(spark):
    found = spark.createDataFrame([("2026-11-01T10:00:00Z",), ("2026-11-01T10:00:00Z\n",)], "p string") \
        .select(dates.parse_published(F.col("p")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in found] == [True, False]
