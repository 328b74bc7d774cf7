"""Toxicity, language and quality models on small made-up corpora with planted signals."""

import random

import numpy as np
import pytest

from feedloom.llm import language_id, quality, toxicity

TONGUES = {"aa": "the and ing tion er of to", "bb": "der die und ung schaft ein zu", "cc": "le la ement que eau des un"}


def prose(rng, lang, n):
    parts = TONGUES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        lang = rng.choice(list(TONGUES))
        text, toxic, good = prose(rng, lang, rng.randrange(20, 120)), int(rng.random() < 0.2), int(rng.random() < 0.7)
        if toxic:           # a made-up insult, with changing endings
            text += " " + " ".join("grubnok" + rng.choice(["", "s", "ish"]) for _ in range(3))
        if not good:
            text = " ".join(w.upper() + "!!" for w in text.split())
        rows.append((i, text, lang, f"src{i % 5}", toxic, good))
    rows += [(1000, None, None, None, None, None), (1001, "", "aa", "src1", 0, 1), (1002, "123 !?", None, "src1", 5, 7),
             (1003, prose(rng, "aa", 40000), "aa", "src1", 0, 1), (1, *rows[1][1:])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")
    return table.cache()


def accuracy(pairs):
    return sum(a == b for a, b in pairs) / len(pairs)


def test_toxicity_on_held_out_rows(spark, corpus):
    docs, labels = corpus.drop("toxic", "quality"), corpus.select("doc_id", "toxic").distinct()
    model = toxicity.train_on_labels(docs, labels)
    scored = corpus.select("doc_id", "toxic", toxicity.held_out("doc_id").alias("held_out"),
                           toxicity.toxicity("text", model).alias("score")).collect()
    assert len(scored) == 905 and all(0 <= r.score <= 1 for r in scored)
    assert accuracy([(r.toxic, int(r.score >= toxicity.THRESHOLD)) for r in scored if r.held_out and r.toxic in (0, 1)]) > 0.97


def test_toxicity_without_labels_or_rows(spark, corpus):
    docs = corpus.drop("toxic", "quality")
    model = toxicity.train_on_labels(docs, corpus.where("toxic = 0").select("doc_id", "toxic"))
    assert model.score("anything") == model.score(None) < 1e-6
    assert docs.where(toxicity.toxicity("text", model) < toxicity.THRESHOLD).count() == docs.count()
    assert docs.limit(0).select(toxicity.toxicity("text", model)).count() == 0


def test_long_text_has_the_features_of_its_parts(monkeypatch):
    text = prose(random.Random(3), "bb", 3000)
    whole = set(toxicity.distinct_buckets(text).tolist())
    monkeypatch.setattr(toxicity, "BLOCK", 100)
    assert set(toxicity.distinct_buckets(text).tolist()) == whole


def test_language_on_held_out_rows(spark, corpus):
    contents = language_id.dictionaries(corpus.where(~toxicity.held_out("doc_id")))
    assert set(contents) == set(TONGUES)
    found = corpus.select("doc_id", "lang", toxicity.held_out("doc_id").alias("held_out"),
                          language_id.language("text", contents).alias("found")).collect()
    assert accuracy([(r.lang, r.found.lang) for r in found if r.held_out and r.lang]) > 0.97
    assert {r.found.lang for r in found if r.doc_id in (1000, 1001, 1002)} == {"und"}
    assert all(0 <= r.found.margin <= 1 for r in found)


def test_narrow_margins_are_rejected():
    same = (("aa", b"the and ing tion " * 20), ("bb", b"the and ing tion " * 20))
    assert language_id.classify("the and ing", same)[1:] == (0.0, False)
    assert language_id.classify("words", ()) == ("und", 0.0, False)


def test_dictionaries_learn_more_than_openings(spark):
    # Made-up texts that all open with the same notice in another language.
    rows = [(i, "notice " * 100 + "inhalt " * 300, "bb") for i in range(20)]
    content = language_id.dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["bb"]
    assert content.count(b"inhalt") > content.count(b"notice") > 0
    assert len(content) <= 20 * (language_id.SAMPLE_LONGEST + 1)


def test_quality_on_held_out_rows(spark, corpus):
    docs = corpus.drop("toxic", "quality")
    labels = corpus.where(~toxicity.held_out("doc_id")).select("doc_id", "quality")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    truth = corpus.where(toxicity.held_out("doc_id") & corpus.quality.isin(0, 1) & (corpus.text != "")).collect()
    assert len(scores) == 904 and all(0 <= s <= 1 for s in scores.values())
    assert accuracy([(r.quality, int(scores[r.doc_id] >= quality.THRESHOLD)) for r in truth]) > 0.97
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_by_wording_alone(spark):
    # Made-up texts of the same words, source and length; only which words follow each other differs.
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        pairs, good = [["red", "fox"], ["old", "mill"], ["wet", "road"], ["tall", "tree"]], int(rng.random() < 0.5)
        words = [w for pair in rng.choices(pairs, k=30) for w in (pair if good else pair[::-1])]
        rows.append((i, " ".join(words), "aa", "one", good))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    labels = table.where(~toxicity.held_out("doc_id") & (table.doc_id % 2 == 0)).select("doc_id", "quality")
    scores = {r.doc_id: r.score for r in quality.score_quality(table, labels).collect()}
    assert accuracy([(good, int(scores[i] >= quality.THRESHOLD)) for i, _, _, _, good in rows]) > 0.97


def test_scores_of_all_texts_follow_the_trained_view(spark):
    texts = [None, "", "One two one two.", "Caf\u00e9 | menu!! " * 400]
    weights = np.random.default_rng(5).normal(size=quality.MEASURES + (1 << quality.WORDING_BITS))
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = {r.k: r.margin for r in rows.select("k", quality.text_margin("text", weights, 0.5).alias("margin")).collect()}
    assert found == pytest.approx({k: 0.5 + quality.text_vector(text).dot(weights) for k, text in enumerate(texts)})


def test_texts_without_letters_have_no_language():
    languages = (("aa", b"the and ing"), ("bb", b"der die und"))
    for text in (None, "", "½ ②", "²³", "Ⅷ 12", "_ -", "\U0001f600"):
        assert language_id.classify(text, languages) == ("und", 0.0, False)
    assert language_id.classify("the ½", languages)[0] == "aa"


def test_toxic_documents_go_and_all_others_stay(spark, tmp_path):
    # Made-up insults; labels are read from the folder as the stage does.
    rng = random.Random(2)
    rows = [(k, prose(rng, "aa", 60) + (" grubnok grubnoks" * 2 if k % 4 == 0 else ""), "x") for k in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None), rows[1]], "doc_id long, text string, score string")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(500)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    kept = toxicity.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted([-1, 1, *(k for k in range(600) if k % 4)])
