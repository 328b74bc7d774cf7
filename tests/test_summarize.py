"""Summarisation dataflow with the extractive stand-in and with test backends."""

import json

from pyspark.sql import functions as F

from feedloom.operators import summarize
from feedloom.session import run_dir


def chunk_rows(spark, n_articles=3, n_chunks=6):
    rows = [(a, c, f"Article {a} chunk {c} says something. It goes on at length here.")
            for a in range(n_articles) for c in range(n_chunks)]
    return spark.createDataFrame(rows, "table_id long, chunk_id int, chunk string")


def test_single_pass_one_row_per_article(spark):
    out = summarize.summarize_single_pass(chunk_rows(spark)).collect()
    assert sorted(r.table_id for r in out) == [0, 1, 2]
    assert all(f"Article {r.table_id} chunk" in r.summary for r in out)


def test_min_words_skips_model(spark):
    out = summarize.summarize_single_pass(chunk_rows(spark, 1, 1), min_words=1000).collect()
    assert [(r.table_id, r.summary) for r in out] == [(0, None)]


def test_map_reduce_collapses_in_rounds(spark):
    out = summarize.summarize_map_reduce(chunk_rows(spark), run_dir(spark, "t-mr"),
                                         backend=summarize.KeySentences(max_words=6),
                                         collapse_tokens=30).collect()
    assert sorted(r.table_id for r in out) == [0, 1, 2]
    assert all(r.complete and r.rounds >= 1 and r.summary for r in out)


class Echo:
    """A backend that never shortens its input (made up for the test)."""

    def __call__(self, prompts):
        return [json.dumps({"summary": p.split(summarize.TEXT_MARK, 1)[-1]}) for p in prompts]


def test_article_that_stops_shrinking_is_flagged_and_never_sent_over_budget(spark):
    out = summarize.summarize_map_reduce(chunk_rows(spark, 1, 8), run_dir(spark, "t-cap"), backend=Echo(),
                                         collapse_tokens=40).collect()
    assert [(r.table_id, r.complete, r.summary) for r in out] == [(0, False, None)]


KEY = "The council approved the harbour bridge after the harbour bridge inquiry."


def test_key_sentence_at_the_end_is_found_on_both_routes(spark):
    # A made-up article whose last sentence holds the words that run through it.
    topics = ["council", "harbour", "bridge"]
    body = " ".join(f"Resident{i} wrote{i} letters{i} about{i} {topics[i % 3]} matters{i}." for i in range(300))
    docs = spark.createDataFrame([(1, f"{body} {KEY}")], "table_id long, body string")
    for limit, route in ((10 ** 6, "stuff"), (500, "map_reduce")):
        out = summarize.summarize_articles(docs, "body", run_dir(spark, "t-key"), limit=limit).collect()
        assert [(r.route, r.complete, KEY in r.summary) for r in out] == [(route, True, True)]


def test_no_case_number_of_a_long_record_is_lost(spark, small_dir):
    import re

    from feedloom.functions.text import clean_content
    from feedloom.plans import batch
    from feedloom.sources.tables import Tables

    texts = {r[0]: r[1] for r in Tables(spark, small_dir).long_articles.select(
        "article_id", clean_content(F.col("content"))).collect() if r[1]}
    found = batch.run_summarize_long_articles(spark, small_dir).collect()
    assert {r.article_id: r.summary for r in found} == {
        i: " ".join(sorted(set(re.findall(r"[A-Z]{2}-[0-9]{4}", t)))) for i, t in texts.items()}
    assert {r.route for r in found} == {"stuff", "map_reduce"}
