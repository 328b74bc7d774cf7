"""Stories and the daily digest against plain searches; all articles are made up."""

import datetime as dt
import random

import pytest

from feedloom.operators import digest
from feedloom.sources.tables import SCHEMAS


def beginning(body, bodies, least):
    return min((b for b in bodies if len(b) >= least and body.startswith(b)), key=len, default=body)


@pytest.mark.parametrize("partitions", [1, 13])
def test_shortest_beginnings(spark, partitions):
    pick = random.Random(7)
    shared = "a much shared beginning " * 3
    bodies = {shared, shared + "é", "zz", "\U0001f600" * 5, "��"}
    bodies |= {shared + "".join(pick.choices("ab \n", k=pick.randrange(9))) for _ in range(200)}
    bodies |= {"".join(pick.choices("ab", k=pick.randrange(1, 9))) for _ in range(100)}
    default = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = digest.shortest_beginnings(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.body: r.body[:r.chars] for r in found} == {b: beginning(b, bodies, 0) for b in bodies}


def digest_by_hand(rows, summaries, least):
    """``rows`` of id, date, url, title, cleaned body."""
    bodies = {r[4] for r in rows}
    stories = {}
    for row in sorted(rows):
        stories.setdefault(beginning(row[4], bodies, least), []).append(row)
    out = []
    for members in stories.values():
        for date in {r[1] for r in members}:
            of_date = [r for r in members if r[1] == date]
            hosts = {r[2].split("://")[1].split("/")[0] for r in of_date if "://" in r[2]} - {""}
            summary = next((summaries[r[0]] for r in of_date if summaries.get(r[0])), None)
            out.append((date, *of_date[0][:1], of_date[0][2], of_date[0][3], len(of_date), len(hosts), min(r[1] for r in members), summary))
    return sorted(out)


def test_digest(spark):
    pick = random.Random(8)
    openings = [f"Story {k} of the town." for k in range(6)]
    rows = []
    for k in range(200):
        body = pick.choice(openings) + pick.choice(["", "", " More.", " More. And more.", f" Own line {k}."])
        url = pick.choice(["https://a.example/", "https://b.example/", "no address "]) + str(k)
        rows.append((k, dt.date(2026, 1, pick.randrange(1, 5)), url, f"Title {k}", body))
    summaries = {k: pick.choice([None, f"Summary {k}"]) for k in range(0, 200, 3)}
    at = dt.datetime(2026, 1, 1)
    landed = spark.createDataFrame([(i, d, at, u, "x", t, b) for i, d, u, t, b in rows] + [(999, dt.date(2026, 1, 1), at, "u", "x", "t", None)],
                                   SCHEMAS["landed_articles"])
    replies = spark.createDataFrame([(i, i, "stuff", None, None, f'{{"summary": "{s}"}}' if s else "cut off", at) for i, s in summaries.items()],
                                    SCHEMAS["summary_replies"])
    found = digest.daily_digest(landed, replies, least=20).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == digest_by_hand(rows, summaries, 20)


def test_job_covers_every_article(spark, small_dir):
    from feedloom.operators.articles import run_populated_content
    found = digest.run_daily_digest(spark, small_dir).collect()
    assert sum(r.copies for r in found) == run_populated_content(spark, small_dir).count()
    assert len({r.table_id for r in found}) == len(found)
