"""Text models over articles; all texts are made up for the tests."""

from pyspark.sql import functions as F

from feedloom.operators import text_models as tm

TEXTS = ["Who? You.", "No end", "x" * 1000, "é" * 999 + "!", "Who? You.", "???", ""]


def labels(spark, models, batch=256):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "table_id long, text string").repartition(3)
    return sorted((r.table_id, r.task, r.label, r.score) for r in tm.label_texts(rows, models, batch).collect())


def test_labels_of_all_articles(spark):
    want = {0: ("asks", 0.5), 1: None, 2: None, 3: ("tells", 0.0), 4: ("asks", 0.5), 5: ("asks", 1.0), 6: None}
    length = ["short", "short", "long", "long", "short", "short", "short"]
    rows = [(k, "question", *(want[k] or (None, None))) for k in want] + [(k, "length", label, 1.0) for k, label in enumerate(length)]
    assert labels(spark, tm.MODELS) == sorted(rows, key=lambda r: (r[0], r[1]))


def test_a_further_model_sees_each_text_once_in_any_batches(spark):
    seen = spark.sparkContext.accumulator(0)

    def shouts(texts):
        seen.add(len(texts))
        return [("loud", 1.0) if "!" in t else None for t in texts]

    models = {**tm.MODELS, "shouts": shouts}
    found = labels(spark, models)
    assert seen.value == len(set(TEXTS))
    assert [r for r in found if r[1] == "shouts" and r[2]] == [(3, "shouts", "loud", 1.0)]
    assert labels(spark, models, batch=1) == found
    assert labels(spark, {}) == []


def test_job(spark, small_dir):
    found = tm.run_label_with_models(spark, small_dir)
    assert found.count() == found.select("table_id", "task").distinct().count() > 0
    assert found.where((F.col("task") == "length") & F.col("label").isNull()).count() == 0
