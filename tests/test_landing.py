"""Landing-table writes: constraints, ids, appends, day replacement, restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.plans import landing
from feedloom.session import run_dir
from feedloom.sources import landing as table
from feedloom.sources.tables import Tables

ROW = "extraction_date date, published_date timestamp, url string, author string, title string, content string"


def batch(spark, rows):
    return spark.createDataFrame(rows, ROW)


def ts(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_null_required_column_fails_whole_batch(spark):
    # Made-up landing rows; the second lacks an author.
    rows = [(dt.date(2026, 1, 2), ts(2026, 1, 2), "https://a.example/1", "x", "t", None),
            (dt.date(2026, 1, 2), ts(2026, 1, 2), "https://a.example/2", None, "t", "c")]
    with pytest.raises(Exception):
        landing.landing_constraints(spark, batch(spark, rows), 0, run_dir(spark, "t-null")).collect()


def test_ids_unique_above_max_and_ordered_by_date(spark):
    # Made-up landing rows spread over five dates and seven partitions.
    rows = [(dt.date(2026, 1, 1 + (i % 5)), ts(2026, 1, 1), f"https://a.example/{i}", "a", "t", "c")
            for i in range(200)]
    df = spark.createDataFrame(rows, ROW).repartition(7)
    out = landing.landing_constraints(spark, df, 41, run_dir(spark, "t-ids")).collect()
    ids = [r.table_id for r in out]
    assert len(set(ids)) == 200 and min(ids) > 41
    by_date = {}
    for r in out:
        by_date.setdefault(r.extraction_date, []).append(r.table_id)
    days = sorted(by_date)
    for a, b in zip(days, days[1:]):
        assert max(by_date[a]) < min(by_date[b])


def landed_rows(spark, days, run, first_id=1):
    """Made-up landing rows, one per date."""
    rows = [(first_id + k, dt.date(2026, 1, day), ts(2026, 1, day), f"https://a.example/{run}/{k}", "a", "t", None, run)
            for k, day in enumerate(days)]
    return spark.createDataFrame(rows, f"table_id long, {ROW}, ingest_run string")


def urls(spark, path):
    return sorted(r.url.removeprefix("https://a.example/") for r in table.read_landing(spark, path).collect())


def test_writes_replace_only_what_they_name(spark):
    path = run_dir(spark, "t-publish")
    assert urls(spark, path) == []
    table.publish(landed_rows(spark, [1, 2], "one"), path)
    table.publish(landed_rows(spark, [2, 3], "two"), path)
    table.replace_day(landed_rows(spark, [2], "new").drop("ingest_run"), path, dt.date(2026, 1, 2))
    assert urls(spark, path) == ["new/0", "one/0", "two/1"]
    table.publish(landed_rows(spark, [4], "two"), path, replaced_runs=["two"])
    assert urls(spark, path) == ["new/0", "one/0", "two/0"]
    table.publish(landed_rows(spark, [], "two"), path, replaced_runs=["two"])       # a rerun that finds nothing
    assert urls(spark, path) == ["new/0", "one/0"]


@pytest.mark.parametrize("step", ["rows", "list", "publication"])
@pytest.mark.parametrize("change", [{}, {"replaced_runs": ["one"]}, {"replaced_day": dt.date(2026, 1, 1)}])
def test_a_write_that_stops_leaves_the_old_rows(spark, monkeypatch, step, change):
    path = run_dir(spark, "t-stopped")
    table.publish(landed_rows(spark, [1, 2], "one"), path)
    batch = landed_rows(spark, [1], "two")
    stop = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        if step == "rows":
            batch = batch.repartition(2).withColumn("title", F.raise_error(F.lit("stopped")))
        elif step == "list":
            patch.setattr(table, "live_folders", stop)
        else:
            patch.setattr(type(spark), "createDataFrame", stop)
        table.publish(batch, path, **change)
    assert urls(spark, path) == ["one/0", "one/1"]


_BACKFILL = {}
