"""Noun phrases, keywords and their trends on sentences and counts written for the tests."""

import datetime as dt

import pytest

from feedloom.operators import articles, enrich


@pytest.mark.parametrize("text, phrases", [
    ("Police said residents reported damage.", []),
    ("Durham County opened a public library near Chapel Hill.", ["durham county", "public library", "chapel hill"]),
    ("The city council approved new school buses. Officials praised local volunteers.",
     ["city council", "school buses", "local volunteers"]),
    ("", []),
    (None, None),
])
def test_noun_phrases(spark, text, phrases):
    rows = spark.createDataFrame([(1, text)], "table_id long, cleaned_content string")
    assert enrich.article_noun_phrases(rows).first().noun_phrases == phrases


def test_keywords_keep_accents_and_follow_seeds(spark):
    rows = spark.createDataFrame([(1, "The café and the Café near a naïve résumé"), (2, "durham zoo"), (3, ""), (4, None)],
                                 "table_id long, cleaned_content string")
    found = enrich.seeded_keywords(rows).collect()
    assert {r.keyword for r in found if r.table_id == 1} == {"café", "naïve", "résumé"}
    assert [(r.rank, r.keyword) for r in found if r.table_id == 2] == [(1, "durham"), (2, "zoo")]
    assert {r.table_id for r in found} == {1, 2}


def test_keywords_follow_meaning_not_spelling(spark):
    # Made-up reports: the harbor's come with boats and tides, the market's with apples and bread.
    subjects = ["harbor quay ferry tide", "market apple bread stall"]
    rows = [(i, f"{subjects[i % 2]} report{i} today") for i in range(60)] + [(100, "ferry apple"), (101, "tide bread")]
    articles = spark.createDataFrame(rows, "table_id long, cleaned_content string")
    for seed, first in (("harbor", ["ferry", "tide"]), ("market", ["apple", "bread"])):
        found = enrich.seeded_keywords(articles, seeds=[seed], seed_weight=0.5).where("table_id >= 100 AND rank = 1")
        assert [r.keyword for r in found.orderBy("table_id").collect()] == first
    again = enrich.seeded_keywords(articles.repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, enrich.seeded_keywords(articles).collect()))


def test_keywords_of_another_model(spark):
    rows = spark.createDataFrame([(1, "some text")], "table_id long, cleaned_content string")
    found = enrich.seeded_keywords(rows, keywords=lambda text: [(text[:4], 0.5)]).collect()
    assert [tuple(r) for r in found] == [(1, 1, "some", 0.5)]


def test_trends_show_keywords_that_fell_to_zero(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 5)]
    landed = spark.createDataFrame([(i, days[i // 2]) for i in range(6)], "table_id long, extraction_date date")
    words = spark.createDataFrame([(0, "storm"), (1, "storm"), (2, "storm"), (3, "vote"), (4, "vote"), (5, "vote")],
                                  "table_id long, keyword string")
    got = {(r.extraction_date, r.keyword): (r.articles, r.previous, r.trend)
           for r in enrich.keyword_trends(landed, words).collect()}
    assert got == {(days[0], "storm"): (2, 0, "new"), (days[1], "storm"): (1, 2, "falling"),
                   (days[1], "vote"): (1, 0, "new"), (days[2], "storm"): (0, 1, "falling"),
                   (days[2], "vote"): (2, 1, "rising")}


def test_version_merge_is_repeatable(spark):
    day = dt.date(2026, 1, 1)
    # Made-up landing rows: one article changes twice on the second day.
    rows = [("u", 1, day, "a"), ("u", 2, day + dt.timedelta(1), "b"), ("u", 3, day + dt.timedelta(1), "c")]
    landed = spark.createDataFrame([(u, i, d, t, None) for u, i, d, t in rows],
                                   "url string, table_id long, extraction_date date, title string, content string")
    history = spark.createDataFrame([], articles.HISTORY_SCHEMA)
    for batch in (landed.where("table_id = 1"), landed.where("table_id > 1"), landed.where("table_id > 1")):
        history = articles.merge_versions(history, batch)
    assert sorted((r.version, r.title, r.is_current) for r in history.collect()) == [
        (1, "a", False), (2, "b", False), (3, "c", True)]
