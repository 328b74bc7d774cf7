"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a rolling hash, and of every ``WINDOW`` consecutive
hashes the smallest is selected, the rightmost if several are equal. Two texts that share a
passage of at least ``GRAM + WINDOW - 1`` characters therefore share a selected hash, and
passages shorter than ``GRAM`` never match. Positions are kept, so a match can be located.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

GRAM = 24
#: Small enough that texts of a few dozen characters have several hashes to compare.
WINDOW = 16
#: Hashes looked at together. A hash has 48 bits, which leaves 16 for its place among them.
BLOCK = 1 << 16
#: Documents that one task compares, in large tables.
TASK_ROWS = 50_000
#: Odd base of the rolling hash, so that its powers can be divided by, modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [base] * (BLOCK + GRAM), np.uint64))


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def rolling_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """48-bit hash of each run of ``size`` codes, from one running sum."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * POWERS[:len(codes)])))
    hashes = (sums[size:] - sums[:-size]) * INVERSES[:len(sums) - size]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes >> np.uint64(16)


@dataclass
class Fingerprint:
    """Selected hashes of a text and where their runs of characters begin, in order of position."""

    hashes: np.ndarray
    positions: np.ndarray

    def __str__(self) -> str:
        """The hashes in order, twelve hexadecimal digits each; empty for an empty text."""
        return self.hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Twice the shared hashes over all hashes of both, repeats not counted; 1 if both are empty."""
        a, b = set(self.hashes.tolist()), set(other.hashes.tolist())
        return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def winnow(text: str) -> Fingerprint:
    """Fingerprint of a text. One shorter than ``GRAM`` is hashed as a whole, an empty one has no hash."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    size = min(GRAM, len(codes))
    hashes, positions = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    total = len(codes) - size + 1 if size else 0
    for at in range(0, max(total - WINDOW + 1, min(total, 1)), BLOCK - WINDOW + 1):
        run = rolling_hashes(codes[at:at + BLOCK + size - 1], size)
        # The later of two equal hashes has the smaller key.
        keys = (run << np.uint64(16)) | np.arange(BLOCK - 1, BLOCK - 1 - len(run), -1, dtype=np.int64).astype(np.uint64)
        width = 1
        while width < min(WINDOW, len(run)):
            step = min(width, min(WINDOW, len(run)) - width)
            keys, width = np.minimum(keys[:-step], keys[step:]), width + step
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        hashes.append(keys >> np.uint64(16))
        positions.append(at + BLOCK - 1 - (keys & np.uint64(0xFFFF)).astype(np.int64))
    where, first = np.unique(np.concatenate(positions), return_index=True)
    return Fingerprint(np.concatenate(hashes)[first], where)


def with_tail_of(text: str, other: str) -> str:
    """``text`` with its second half replaced by the beginning of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare(doc_id: int | None, text: str, own: Fingerprint, following: str, its: Fingerprint) -> tuple:
    edited = with_tail_of(text, following)
    changed = winnow(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), str(own),
            str(changed), own.likeness(changed), own.likeness(its))


def _compare_neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Results of the rows of whole ranges, each ended by a copy of the document that follows it."""
    last = None
    for frame in frames:
        rows = []
        for doc_id, text, is_copy in zip(frame["doc_id"], frame["text"], frame["is_copy"]):
            if last is None and is_copy:        # a row that repeats the id of the document that follows
                continue
            own = winnow(text)
            if last:
                rows.append(compare(*last, text, own))
            last = None if is_copy else (doc_id and int(doc_id), text, own)
        found = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
        yield found.assign(doc_id=pd.array([row[0] for row in rows], "Int64"))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, and how like it is to an edited copy and to the next document.

    ``docs`` needs ``doc_id`` and ``text`` (NULL counts as empty); other columns are ignored. The
    next document is the one of the next smaller id, after the smallest the largest; rows that
    repeat an id follow each other in the order of a hash of their text, NULL ids come last. The
    edited copy has its second half replaced by the beginning of the next document.

    Texts are moved once, into ranges of ids. The first document of each range is also copied
    to the end of the range before, so that every document meets its neighbour.
    """
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // TASK_ROWS)
    ranges = 4 * tasks
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place"))
    cuts = docs.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    cut = Bucketizer(splits=[-math.inf, *sorted({0.0, *cuts}), math.inf], inputCol="place", outputCol="range")
    order = Window.orderBy("range")
    firsts = stored(cut.transform(docs.select("doc_id", "place")).groupBy("range").agg(F.max("doc_id").alias("first"))
                    .select("first", F.coalesce(F.lead("range").over(order), F.min("range").over(Window.partitionBy()))
                            .alias("also_in")), "ranges")
    dealt = (cut.transform(docs).join(firsts, F.col("doc_id").eqNullSafe(F.col("first")), "left")
             .select("doc_id", "text", F.explode(F.array_compact(F.array(
                 F.struct("range", F.lit(False).alias("is_copy")),
                 F.when(F.col("also_in").isNotNull(), F.struct(F.col("also_in").alias("range"), F.lit(True).alias("is_copy")))
             ))).alias("to")).select("doc_id", "text", "to.*"))
    return (dealt.repartition(tasks, "range")
            .sortWithinPartitions("range", "is_copy", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
            .select(F.col("doc_id").cast("string").alias("doc_id"), "text", "is_copy").mapInPandas(_compare_neighbours, RESULT))


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowing fingerprints of all documents and their edited copies, with likenesses."""
    return fingerprint_neighbours(read_table(spark, tables_dir, "documents"))
