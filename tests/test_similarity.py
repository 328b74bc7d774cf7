"""Near-duplicate pairs against an all-pairs Jaccard computation."""

import re

import duckdb

from feedloom.operators import similarity
from feedloom.operators.sql_fragments import clean_content_sql


def shingles(body):
    words = re.split(r"\s+", body.lower().strip())
    if len(words) < 5:
        return {" ".join(words)}
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_recall_and_precision(spark, sf_dir):
    rows = duckdb.sql(f"""
        SELECT table_id, url, cc FROM (SELECT table_id, url, {clean_content_sql('content')} AS cc
        FROM '{sf_dir}/landed_articles.parquet') WHERE cc IS NOT NULL AND cc <> ''""").fetchall()
    sets = [(t, u, shingles(c)) for t, u, c in rows]
    truth = {}
    for i, (ta, ua, sa) in enumerate(sets):
        for tb, ub, sb in sets[i + 1:]:
            if ua == ub:
                continue
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.5:
                truth[(min(ta, tb), max(ta, tb))] = j
    got = {(r.table_id_a, r.table_id_b): r.estimate for r in similarity.run_near_duplicate_stories(spark, sf_dir).collect()}
    high = [k for k, j in truth.items() if j >= 0.9]
    assert all(k in got for k in high)
    for k, est in got.items():
        assert k in truth and abs(est - truth[k]) <= 0.1


def test_stories_join_urls_and_bodies(spark):
    from pyspark.sql import functions as F

    from feedloom.session import run_dir

    # Made-up articles: 1-2 share a URL, 2-3 a body, 3-4 nearly; 300 copies lie at placeholder links.
    words = [f"word{i}" for i in range(200)]
    a, b = " ".join(words), " ".join(reversed(words))
    rows = [(1, "u1", b + " one"), (2, "u1", a), (3, "u3", a), (4, "u4", a + " more"), (5, "Unknown link", "alone"),
            (6, "Unknown link", "other text")] + [(i, "Unknown link", "copied body text") for i in range(100, 400)]
    landed = spark.createDataFrame(rows, "table_id long, url string, content string") \
        .withColumns({"title": F.lit("t"), "extraction_date": F.current_date()})
    found = {r.table_id: (r.story_id, r.articles) for r in
             similarity.story_clusters(landed, run_dir(spark, "t-stories")).collect()}
    assert found == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)} | {i: (100, 300) for i in range(100, 400)}
