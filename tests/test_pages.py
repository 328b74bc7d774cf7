"""Page text, titles and last paragraphs against an event-driven HTML parser."""

import duckdb

from feedloom.operators import entries
from tests import html_rules


def cached_pages(sf_dir):
    return duckdb.sql(f"""
        SELECT url, arg_max(html, (fetched_at, snapshot_id)) AS html
        FROM '{sf_dir}/page_snapshots.parquet' WHERE status = 200 AND html IS NOT NULL GROUP BY url
    """).fetchall()


def test_last_paragraph(spark, sf_dir):
    rows = duckdb.sql(f"""
        SELECT DISTINCT ON (item_id) item_id, content[1].value AS v
        FROM '{sf_dir}/feed_items.parquet' WHERE content IS NOT NULL AND len(content) > 0
    """).fetchall()
    expected = {i: ("" if v is None else html_rules.last_paragraph(v)) for i, v in rows}
    got = {r.item_id: r.last_paragraph for r in entries.run_last_paragraph(spark, sf_dir).collect()}
    assert got == expected
