"""Word vectors learnt from which words occur in the same articles.

Every word has a fixed random vector. An article is the sum of its words' random vectors, rare
words weighing more, and a word is the mean of the articles it occurs in, less what all articles
have in common. So words of one subject point the same way, however they are spelt, while words
found everywhere are short. Words find their vector by a hash in a table of fixed size; those
that share a place by chance share a vector.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.batches import in_parts

PLACES = 1 << 17
DIMENSIONS = 64
#: Articles without a subject that every word is taken to occur in besides its own; keeps chance finds short.
PRIOR = 2
#: Vectors are summed as whole numbers of this fraction, so that the order of articles doesn't matter.
UNIT = 1 << 20
ROWS = 4096
WORD = re.compile(r"\b\w\w+\b")


@lru_cache(maxsize=1 << 17)
def place(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 42) % PLACES


def places(text: str | None, ignored: frozenset[str]) -> np.ndarray:
    """Places of the distinct words of a text."""
    return np.unique(np.array([place(w) for w in set(WORD.findall((text or "").lower())) - ignored], np.int64))


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1.0)


@dataclass
class WordVectors:
    """A vector for every place, and how much a word there tells about its article."""

    vectors: np.ndarray
    weights: np.ndarray

    def mean(self, words: Iterable[str], counts: Iterable[int] | None = None) -> np.ndarray:
        """Direction of some words together."""
        at = np.array([place(word) for word in words], np.int64)
        share = self.weights[at] * (1 if counts is None else np.log1p(np.fromiter(counts, float)))
        return unit(share @ self.vectors[at])


def learn_word_vectors(articles: DataFrame, column: str, ignored: frozenset[str] = frozenset()) -> WordVectors:
    """Vectors of all words in ``column`` but the ignored ones. NULL counts as empty, repeated rows each time.

    The articles are read twice. Each task hands over sums of at most ``PLACES`` rows, which are all that is shuffled.
    """
    texts = articles.select(F.col(column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(PLACES, np.int64)
        for part in in_parts(batches):
            for text in part["text"].to_pylist():
                found[places(text, ignored)] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"place": used, "articles": found[used]})

    counted = texts.mapInArrow(count, "place long, articles long").groupBy("place").agg(F.sum("articles").alias("articles")).toPandas()
    counts = np.zeros(PLACES)
    counts[counted["place"]] = counted["articles"]
    weights = np.log1p(texts.count() / np.maximum(counts, 1)).astype(np.float32)
    shared = articles.sparkSession.sparkContext.broadcast(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = np.random.default_rng(1).integers(0, 2, (PLACES, DIMENSIONS), np.int8) * 2 - 1
        sums, seen = np.zeros((PLACES, DIMENSIONS), np.int64), np.zeros(PLACES, bool)
        for part in in_parts(batches):
            for text in part["text"].to_pylist():
                at = places(text, ignored)
                sums[at] += np.rint(unit(shared.value[at].astype(float) @ signs[at]) * UNIT).astype(np.int64)
                seen[at] = True
        used = np.flatnonzero(seen)
        for start in range(0, len(used), ROWS):
            rows = used[start:start + ROWS]
            yield pa.RecordBatch.from_pydict({"place": rows, **{f"d{k}": sums[rows, k] for k in range(DIMENSIONS)}})

    columns = [f"d{k}" for k in range(DIMENSIONS)]
    summed = (texts.mapInArrow(add_up, ", ".join(f"{name} long" for name in ["place", *columns]))
              .groupBy("place").agg(*(F.sum(name).alias(name) for name in columns)).toPandas())
    sums = np.zeros((PLACES, DIMENSIONS))
    sums[summed["place"]] = summed[columns].to_numpy(float) / UNIT
    common = sums.sum(axis=0) / max(1.0, counts.sum())
    vectors = (sums - counts[:, None] * common) / (counts[:, None] + PRIOR)
    return WordVectors(vectors.astype(np.float32), weights)
