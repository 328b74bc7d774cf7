"""Spark jobs against DuckDB statements of the same results."""

import os

import pytest

from feedloom.operators import articles, entries
from feedloom.plans import landing
from tests.oracle import assert_same


def test_latest_entry_per_feed(spark, sf_dir):
    # Copies of one message are identical here, so any copy gives the same row.
    assert_same(entries.run_latest_entry_per_feed(spark, sf_dir), entries.LATEST_ENTRY_PER_FEED_SQL, sf_dir)


def test_fresh_clean_articles(spark, sf_dir):
    assert_same(landing.run_fresh_clean_articles(spark, sf_dir), landing.FRESH_CLEAN_ARTICLES_SQL, sf_dir)
