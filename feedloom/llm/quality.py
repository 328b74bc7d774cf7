"""Quality of documents by co-training two views.

One classifier reads the text: its words, the pairs of words that follow each other, and how
its letters and lines are distributed. The other sees only the metadata around it (source,
language, length). Few documents have a label, so the two teach each other on a pool of
documents without one: in every round, each is trained on the labels and on the documents that
the other is confident about. Confidence is calibrated on labelled rows that neither trains on.
In the end a logistic regression over both views, fitted on those same rows, scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.toxicity import held_out
from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

ROUNDS = 2
#: Calibrated probability from which on a view's opinion is passed to the other view.
CONFIDENCE = 0.97
#: Weight of such a row in training, beside 1 for a labelled one.
PSEUDO_WEIGHT = 0.3
#: Documents below this score are of low quality.
THRESHOLD = 0.5
#: Most labelled documents to learn from, and most others in the pool on which the views teach each other.
LABELLED_ROWS = 50_000
POOL_ROWS = 20_000
#: The rows to learn from are bounded, so few partitions hold them; every training step visits each.
SAMPLE_PARTITIONS = 8
METADATA_FEATURES = 1 << 10
#: Words and pairs of words share 2^14 features by their hash.
WORDING_BITS = 14
MEASURES = 13
WORD_BLOCK = 500
WORD = re.compile(r"\w+")
PAIR_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def wording(text: str | None) -> np.ndarray:
    """Features of the distinct words and pairs of neighbouring words in a text, ascending."""
    words = WORD.findall((text or "").lower())
    hashes = {word: zlib.crc32(word.encode("utf-8", "surrogatepass")) for word in set(words)}
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = found[:-1] * PAIR_MIX[0] + found[1:] + np.uint64(1)
    return np.unique(np.concatenate([found, pairs]) * PAIR_MIX[1] >> np.uint64(64 - WORDING_BITS)).astype(np.int32)


def text_features(text: str | None) -> list[float]:
    """How a text is made up: 13 numbers, all 0 for a text without words."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    if not words:
        return [0.0] * MEASURES
    n, chars = len(words), len(text)
    letters = sum(map(len, LETTERS.findall(text)))
    capitals = len(CAPITALS.findall(text))
    marks = len(SYMBOLS.findall(text))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    # Distinct words are counted in blocks, so that long texts compare with short ones.
    blocks = [words[i:i + WORD_BLOCK] for i in range(0, n, WORD_BLOCK)]
    distinct = sum(len(set(b)) for b in blocks) / n
    commonest = sum(max(Counter(b).values()) for b in blocks) / n
    same_lines = 1 - len(set(lines)) / len(lines)
    ended = text.count(".") / n
    return [letters / chars, min(1.0, capitals / max(letters, 1)), marks / chars, marks / n, repeats / n, distinct, commonest,
            same_lines, ended, text.count("|") / n, text.count("!") / n, min(30.0, chars / n) / 10, float(np.log1p(n)) / 10]


LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
SYMBOLS = re.compile(r"[^\w\s.,;:'\"()?-]")


def text_vector(text: str | None) -> SparseVector:
    """The text view: measures first, then wording, whose features together have length 1."""
    found = wording(text)
    values = np.concatenate([text_features(text), np.full(len(found), 1 / np.sqrt(max(1, len(found))))])
    return SparseVector(MEASURES + (1 << WORDING_BITS), np.concatenate([np.arange(MEASURES, dtype=np.int32), found + MEASURES]), values)


def text_margin(text: Column | str, weights: np.ndarray, intercept: float) -> Column:
    """What a linear model over ``text_vector`` says of a text, without moving the vectors."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(weights)

    def margin(text: str | None) -> float:
        found = wording(text)
        measured = np.dot(shared.value[:MEASURES], text_features(text))
        return float(intercept + measured + shared.value[found + MEASURES].sum() / np.sqrt(max(1, len(found))))

    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([margin(t) for t in texts], dtype="float64")

    return F.pandas_udf(batch, T.DoubleType())(text)


def with_metadata(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns and the metadata view."""
    hasher = FeatureHasher(inputCols=["source", "lang", "length"], outputCol="metadata_view", numFeatures=METADATA_FEATURES)
    rows = docs.select(*kept, F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                       (F.log1p(F.coalesce(F.length("text"), F.lit(0))) / 10).alias("length"))
    return hasher.transform(rows).select(*kept, "metadata_view")


def _regression(features: str, name: str, **settings: object) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol="label", weightCol="weight", maxIter=40, tol=1e-4, predictionCol="",
                              rawPredictionCol=f"{name}_margin", probabilityCol=f"{name}_p", **settings)


def _fit(view: str, taught: DataFrame, judged: DataFrame) -> PipelineModel:
    """A classifier of one view, trained on ``taught``, and the calibration of its margins on ``judged``."""
    model = _regression(f"{view}_view", view, regParam=1e-3, standardization=view != "text").fit(taught)
    calibration = _regression(f"{view}_margin", f"{view}_calibrated", regParam=1e-3).fit(model.transform(judged))
    return PipelineModel([model, calibration])


def training_rows(docs: DataFrame, labels: DataFrame, labelled_rows: int, pool_rows: int) -> DataFrame:
    """Both views of the labelled documents and of the pool (``label`` NULL), chosen by a hash of their ids."""
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(*by_hash).limit(labelled_rows)
    pool = docs.select("doc_id").join(labels, "doc_id", "left_anti").orderBy(*by_hash).limit(pool_rows).distinct()
    chosen = stored(known.unionByName(pool, allowMissingColumns=True), "quality-sample-ids")
    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
    calibrates = F.crc32(F.concat(F.lit("calibration"), F.col("doc_id").cast("string"))) % 4 == 0
    rows = rows.select("*", calibrates.alias("calibrates"), F.udf(text_vector, VectorUDT())("text").alias("text_view"))
    return stored(with_metadata(rows, "label", "calibrates", "text_view"), "quality-sample").coalesce(SAMPLE_PARTITIONS)


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, labelled_rows: int = LABELLED_ROWS,
                  pool_rows: int = POOL_ROWS) -> DataFrame:
    """Quality score of every document: ``doc_id``, ``text_score``, ``metadata_score``, ``score``.

    ``docs`` needs ``doc_id``, ``text``, ``source``, ``lang``; ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad; others are ignored). NULL counts as an empty text and as a source or language of
    its own; every row is scored, repeated ones alike. A quarter of the labelled rows, by a checksum
    of the id, serves for calibration. If either part lacks one of the two labels, scores are 0.5.
    """
    labels = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = training_rows(docs, labels, labelled_rows, pool_rows)
    taught = rows.where("label IS NOT NULL AND NOT calibrates").withColumn("weight", F.lit(1.0))
    judged = rows.where("label IS NOT NULL AND calibrates").withColumn("weight", F.lit(1.0))
    if min(part.select("label").distinct().count() for part in (taught, judged)) < 2:
        half = F.lit(0.5)
        return docs.select("doc_id", half.alias("text_score"), half.alias("metadata_score"), half.alias("score"))

    probability = lambda column: vector_to_array(column)[1]
    pool = rows.where("label IS NULL").withColumn("weight", F.lit(PSEUDO_WEIGHT))
    views = ["text", "metadata"]
    models = {view: _fit(view, taught, judged) for view in views}
    for _ in range(rounds):
        learnt = {}
        for view, other in zip(views, reversed(views)):
            opinion = probability(f"{other}_calibrated_p")
            told = (models[other].transform(pool)
                    .withColumn("label", F.when(opinion >= CONFIDENCE, 1.0).when(opinion <= 1 - CONFIDENCE, 0.0))
                    .where("label IS NOT NULL").select(taught.columns))
            learnt[view] = _fit(view, taught.unionByName(told), judged)
        models = learnt

    both = VectorAssembler(inputCols=[f"{view}_margin" for view in views], outputCol="both_view")
    combined = Pipeline(stages=[both, _regression("both_view", "both", regParam=1e-3)]).fit(
        models["metadata"].transform(models["text"].transform(judged)))
    reader, calibration = models["text"].stages
    margin = text_margin("text", reader.coefficients.toArray(), reader.intercept)
    scored = with_metadata(docs.withColumn("margin", margin), "doc_id", "margin")
    scored = scored.withColumn("text_margin", array_to_vector(F.array(-F.col("margin"), F.col("margin"))))
    scored = combined.transform(models["metadata"].transform(calibration.transform(scored)))
    return scored.select("doc_id", probability("text_calibrated_p").alias("text_score"),
                         probability("metadata_calibrated_p").alias("metadata_score"), probability("both_p").alias("score"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep; held-out labels are not used."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scores = score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).alias("keep"),
                         "text_score", "metadata_score")
