"""Version history, token quantiles and distinct-author estimates against direct computation."""

import math
from collections import defaultdict

import duckdb

from feedloom.operators import articles, entries


def test_article_versions(spark, sf_dir):
    rows = duckdb.sql(f"""SELECT url, extraction_date, table_id, title, content FROM '{sf_dir}/landed_articles.parquet'
                          WHERE url <> 'Unknown link' ORDER BY url, extraction_date, table_id""").fetchall()
    by_url = defaultdict(list)
    for r in rows:
        by_url[r[0]].append(r)
    want = set()
    for url, rs in by_url.items():
        starts = [r for i, r in enumerate(rs) if i == 0 or (r[3], r[4]) != (rs[i - 1][3], rs[i - 1][4])]
        for v, r in enumerate(starts, 1):
            nxt = starts[v][1] if v < len(starts) else None
            want.add((url, v, r[2], r[3], r[4], r[1], nxt, v == len(starts)))
    got = {tuple(r) for r in articles.run_article_versions(spark, sf_dir).collect()}
    assert got == want


def test_distinct_authors_within_error(spark, sf_dir):
    from pyspark.sql import functions as F
    from feedloom.functions import dates
    items = entries.unique_items(entries.Tables(spark, sf_dir).feed_items)
    dated = items.withColumn("ts", dates.parse_published(F.col("published"))) \
        .where("ts IS NOT NULL AND author IS NOT NULL")
    truth = {(r.feed_id, r.day): r.n for r in dated.groupBy(
        "feed_id", dates.local_date(F.col("ts")).alias("day")).agg(F.countDistinct("author").alias("n")).collect()}
    got = {(r.feed_id, r.day): r.authors for r in entries.run_distinct_authors_approx(spark, sf_dir).collect()}
    assert set(got) == set(truth)
    errors = [abs(got[k] - truth[k]) / truth[k] for k in truth]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
