"""Emotion classifier output shape and its hold-out report."""

from feedloom.operators import emotions


def test_classifier_labels_every_article(spark, sf_dir):
    out = emotions.run_classify_emotions(spark, sf_dir)
    meta = out.schema["label"].metadata["evaluation"]
    assert set(meta) == {"holdout_articles", "holdout_accuracy", "majority_share"}
    rows = out.collect()
    from feedloom.operators.articles import run_populated_content
    assert len(rows) == run_populated_content(spark, sf_dir).count()
    assert len({r.table_id for r in rows}) == len(rows)
    assert all(r.label in emotions.EMOTIONS and 0.0 <= r.score <= 1.0 for r in rows)


def test_comments_are_learnt_and_evaluated(spark, sf_dir):
    meta = emotions.run_classify_emotions(spark, sf_dir).schema["label"].metadata["comment_evaluation"]
    assert meta["holdout_comments"] >= 700
    assert meta["holdout_accuracy"] >= 0.6


def test_no_held_out_text_is_trained_on(spark):
    # Made-up comments: each text comes up four times, so a split by row alone would part equal texts.
    rows = [(f"comment {i % 100}", "joy") for i in range(400)]
    split = emotions.split_holdout(spark.createDataFrame(rows, "text string, label_name string")).collect()
    held = {r.text for r in split if r.holdout}
    assert len(split) == 400 and 0 < len(held) < 100
    assert not held & {r.text for r in split if not r.holdout}


def test_comment_labels_are_cleaned(spark):
    # Made-up comments and articles.
    docs = spark.createDataFrame([(1, "an article")], "table_id long, text string")
    labels = spark.createDataFrame([(1, "a", "fear")], "table_id long, annotator string, emotion string")
    comments = spark.createDataFrame([("x", " JOY "), ("y", None), ("z", "no emotion")], "body string, emotion string")
    found = {tuple(r) for r in emotions.labelled_texts(docs, labels, comments).collect()}
    assert found == {("articles", "an article", "fear"), ("comments", "x", "joy")}
