"""Toxicity of documents by a linear classifier over character n-grams.

A text's features are the n-grams it contains, hashed into buckets. Each feature is scaled
by its naive Bayes log-count ratio, the log of how much larger a share of toxic texts than
of clean ones has it, and a logistic regression weighs the scaled features. Both are learnt
from a sample of labelled rows of bounded size; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

GRAM_SIZES = (4, 5, 6)
BUCKET_BITS = 18
#: Labelled rows to learn from at most, taken in the order of a hash of their id.
SAMPLE_ROWS = 20_000
#: Added to each count before ratios are taken.
SMOOTHING = 1.0
#: A feature is used if its log-count ratio is so many standard errors from zero.
LEAST_EVIDENCE = 4.0
REGULARISATION = 1e-3
#: Intercept of a model that has learnt nothing, which scores every text close to 0.
UNTAUGHT = -20.0
#: From this score on a document counts as toxic.
THRESHOLD = 0.3
#: Characters hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the text's character n-grams, repeats included, block by block."""
    text = f" {(text or '').lower()} "
    longest = max(GRAM_SIZES)
    for at in range(0, max(1, len(text) - longest + 1), BLOCK):
        part = text[at:at + BLOCK + longest - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = codes
        for size in range(2, longest + 1):
            grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1:]
            if size in GRAM_SIZES and len(grams):
                mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


#: For each bucket, where it was seen last; only of use right after it is written.
LAST_SEEN = np.zeros(1 << BUCKET_BITS, np.int32)


def _once(buckets: np.ndarray) -> np.ndarray:
    """Each of the buckets once, in linear time."""
    at = np.arange(len(buckets), dtype=np.int32)
    LAST_SEEN[buckets] = at
    return buckets[LAST_SEEN[buckets] == at]


def distinct_buckets(text: str | None, among: np.ndarray | None = None) -> np.ndarray:
    """The text's buckets, each once; with ``among``, only those for which it holds a value but 0."""
    parts = [_once(b if among is None else b[among[b] != 0]) for b in gram_buckets(text)]
    return _once(np.concatenate([np.empty(0, np.uint32), *parts]))


@dataclass
class ToxicityModel:
    """Weight of every bucket and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text gets what the intercept alone gives."""
        logit = self.intercept + float(self.weights[distinct_buckets(text, self.weights)].sum(dtype=np.float64))
        return 1 / (1 + float(np.exp(-np.clip(logit, -500, 500))))


def _count_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            counts[int(toxic), distinct_buckets(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "clean_rows": counts[0, seen], "toxic_rows": counts[1, seen]})


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """Naive Bayes log-count ratio of every bucket with enough evidence, 0 for the others."""
    rows = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = (sample.mapInPandas(_count_buckets, "bucket long, clean_rows long, toxic_rows long")
              .groupBy("bucket").agg(F.sum("clean_rows").alias("clean"), F.sum("toxic_rows").alias("toxic")))
    toxic, clean = F.col("toxic") + SMOOTHING, F.col("clean") + SMOOTHING
    ratio = F.log(toxic / (rows.get(1, 0) + 2 * SMOOTHING)) - F.log(clean / (rows.get(0, 0) + 2 * SMOOTHING))
    found = (counts.select("bucket", ratio.alias("ratio"), F.sqrt(1 / toxic + 1 / clean).alias("error"))
             .where(F.abs("ratio") >= LEAST_EVIDENCE * F.col("error")).select("bucket", "ratio").toPandas())
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    ratios[found["bucket"]] = found["ratio"]
    return ratios


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1; others are ignored).

    Without examples of both there is nothing to learn, and no text counts as toxic.
    """
    chosen = (labelled.where("toxic IN (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    chosen = stored(chosen, "toxicity-sample-ids").withColumnsRenamed({"doc_id": "id", "toxic": "label"})
    sample = stored(labelled.join(chosen, labelled.doc_id == chosen.id, "left_semi").where("toxic IN (0, 1)")
                    .select("text", "toxic"), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), UNTAUGHT)
    ratios = log_count_ratios(sample)
    # Only features with a ratio take part, so the regression numbers those.
    used = np.flatnonzero(ratios)
    number = np.zeros(len(ratios), np.int32)
    number[used] = np.arange(len(used))
    shared, size = sample.sparkSession.sparkContext.broadcast((ratios, number)), max(1, len(used))

    def scaled(text: str | None) -> SparseVector:
        ratios, number = shared.value
        buckets = np.sort(distinct_buckets(text, ratios)).astype(np.int32)
        return SparseVector(size, number[buckets], ratios[buckets])

    features = stored(sample.select(F.udf(scaled, VectorUDT())("text").alias("features"),
                                    F.col("toxic").cast("double").alias("label")), "toxicity-features")
    fitted = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=60).fit(features)
    weights = np.zeros(len(ratios), np.float32)
    weights[used] = fitted.coefficients.toArray()[:len(used)] * ratios[used]
    return ToxicityModel(weights, float(fitted.intercept))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column, higher for texts likelier to be toxic; NULL counts as empty."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def score_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score_batch, T.DoubleType())(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a row is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from those documents that have a label and are not held out."""
    labels = labels.where(~held_out("doc_id")).select("doc_id", "toxic")
    return train(docs.select("doc_id", "text").join(labels, "doc_id"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: documents that score as toxic go.

    The others stay with all their columns, repeated rows among them. Without labels of both kinds all stay.
    """
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity("text", model) < THRESHOLD)
