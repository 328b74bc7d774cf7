"""Text models over all cleaned articles: a label and a score from each.

A model is any picklable callable that takes a list of texts and gives, for each, a pair of
label and score, or None. Models are passed by task name, so another one needs no change here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.articles import populated
from feedloom.session import ship_package
from feedloom.sources.staging import stored
from feedloom.sources.tables import Tables

Model = Callable[[list[str]], list[tuple[str, float] | None]]
#: Texts that a model gets at a time.
BATCH = 256


def asks_questions(texts: list[str]) -> list[tuple[str, float] | None]:
    """``asks`` or ``tells``, with the share of sentence ends that are question marks; nothing for a text without any end."""
    found: list[tuple[str, float] | None] = []
    for text in texts:
        questions = text.count("?")
        ends = questions + text.count(".") + text.count("!")
        found.append(("asks" if questions else "tells", questions / ends) if ends else None)
    return found


def is_long(texts: list[str]) -> list[tuple[str, float] | None]:
    """``long`` from 1,000 characters on, else ``short``."""
    return [("long" if len(text) >= 1000 else "short", 1.0) for text in texts]


MODELS: dict[str, Model] = {"question": asks_questions, "length": is_long}


def _labeller(task: str, model: Model, batch: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), batch):
                part = frame[at:at + batch]
                answers = [answer or (None, None) for answer in model(part["text"].tolist())]
                yield pd.DataFrame({"digest": part["digest"].tolist(), "task": task, "label": [a[0] for a in answers],
                                    "score": pd.array([a[1] for a in answers], "Float64")})

    return label


def label_texts(articles: DataFrame, models: Mapping[str, Model], batch: int = BATCH) -> DataFrame:
    """Every model's answer for every article: ``table_id``, ``task``, ``label``, ``score``.

    ``articles`` has ``table_id`` and ``text``. Each distinct text goes to each model once, and its
    answer is stored and joined back to all articles with that text. Where a model gives nothing,
    label and score are NULL. Without models there are no rows.
    """
    ship_package(articles.sparkSession)
    articles = articles.select("table_id", "text", F.sha2("text", 256).alias("digest"))
    texts = stored(articles.select("digest", "text").dropDuplicates(["digest"]), "distinct-texts")
    nothing = articles.sparkSession.createDataFrame([], "digest string, task string, label string, score double")
    answers = [texts.mapInPandas(_labeller(task, model, batch), nothing.schema) for task, model in models.items()]
    return articles.select("table_id", "digest").join(stored(reduce(DataFrame.unionAll, answers, nothing), "model-answers"), "digest") \
        .select("table_id", "task", "label", "score")


def run_label_with_models(spark: SparkSession, tables_dir: str, models: Mapping[str, Model] | None = None) -> DataFrame:
    """Labels and scores of all cleaned articles by every model."""
    articles = populated(Tables(spark, tables_dir).landed_articles)
    return label_texts(articles.select("table_id", F.col("cleaned_content").alias("text")), models or MODELS)
