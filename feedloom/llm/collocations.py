"""Phrases of words that belong together, mined with Toivonen's sampling.

A phrase can only be frequent if all shorter phrases inside it are. A sample of the documents
proposes the frequent phrases. One pass over all documents then counts exactly every phrase whose
two parts (all words but the last, all but the first) are proposed. That covers the proposed ones
and their negative border, the shortest phrases that were not proposed. If a phrase of the border
turns out frequent, longer ones built on it may have been missed. It is added to the proposals, and
an expansion pass counts what this newly admits, and what that admits in turn, up to the longest
phrases. So no frequent phrase is missed, whatever the sample.

Proposals travel as a table of bits of fixed size, which a phrase finds by its hash. Phrases that share a
bit by chance are counted in vain, never wrongly. Counts are kept by the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: Share of the documents that proposes phrases.
SAMPLE_SHARE = 1 / 16
#: A phrase is proposed from this share of the count that a just frequent one has in the sample on average.
PROPOSED_SHARE = 0.75
#: The table of proposals has 2^26 bits (8 MB), whatever the size of the corpus.
TABLE_BITS = 26
TOP = 2000
#: A phrase goes if a longer one around it is at least this often, in hundredths of its count.
COVERED_SHARE = 80
#: Bytes of text whose phrases are counted together.
BLOCK = 1 << 22
#: Phrases handed over to Spark at a time.
ROWS = 20_000
UNKNOWN = "und"

#: Upper case to lower case; what ends a piece becomes a line feed, a tab a space.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")
COUNTS = "lang string, words int, phrase string, count long"
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its first words and its last one."""
    mixed = (left ^ (left >> np.uint64(29))) * MIX[0] + right
    return (mixed ^ (mixed >> np.uint64(32))) * MIX[1]


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang))


class Proposals:
    """Table of bits in which every proposed phrase has one set; without a table, all phrases are proposed."""

    def __init__(self, table: np.ndarray | None = None):
        self.table = table

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if self.table is None:
            return np.ones(len(hashes), bool)
        place = hashes >> np.uint64(64 - TABLE_BITS)
        return self.table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


class WordNumbers(dict):
    """Numbers words as they come. 0 stands for no word, 1 for the end of a piece."""

    def __init__(self):
        super().__init__({b"": 0, b"\n": 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def count_block(lang: str, data: bytes, context: int, longest: int, now: Proposals,
                before: Proposals | None) -> Iterator[tuple[list[str], np.ndarray]]:
    """Counts of all phrases that ``now`` admits and ``before`` did not: phrases, each behind ``lang`` and a tab, and their counts.

    ``data`` is folded text. Phrases that lie within its first ``context`` words are left out. Without
    ``before``, single words are counted as well, and all of them together as a phrase of no word.
    With it, a phrase that is counted admits longer ones as if it were proposed.
    """
    numbers = WordNumbers()
    split = data.replace(b"\n", b" \n ").split(b" ")
    text = np.fromiter(map(numbers.__getitem__, split), np.int64, len(split))
    del split
    text = text[text != 0]
    words = [word.decode("utf-8", "surrogatepass") for word in numbers]
    first_words = [f"{lang}\t{word}" for word in words]
    word_hashes = np.fromiter((word_hash(lang, word) for word in numbers), np.uint64, len(numbers))[text]
    hashes, inside, wanted = word_hashes, text != 1, np.zeros(len(text), bool)
    if before is None:
        counts = np.bincount(text[context:], minlength=2)
        counts[1] = 0
        seen = np.flatnonzero(counts)
        yield [f"{lang}\t"], counts.sum(keepdims=True)
        yield [first_words[number] for number in seen.tolist()], counts[seen]
    for size in range(2, min(longest, len(text)) + 1):
        inside = inside[:-1] & (text[size - 1:] != 1)
        both = now.has(hashes)
        if before is not None:
            both |= wanted
        wanted = inside & both[:-1] & both[1:]
        if before is not None:
            known = before.has(hashes)
            wanted &= ~(known[:-1] & known[1:])
        hashes = joined_hash(hashes[:-1], word_hashes[size - 1:])
        starts = np.flatnonzero(wanted)
        starts = starts[starts + size > context]
        phrase = text[starts]
        for k in range(1, size):
            pairs = phrase << 32 | text[starts + k]
            if k < size - 1:
                phrase = np.unique(pairs, return_inverse=True)[1]
        _, first, counts = np.unique(pairs, return_index=True, return_counts=True)
        starts = starts[first]
        for at in range(0, len(starts), ROWS):
            columns = [map((words if k else first_words).__getitem__, text[starts[at:at + ROWS] + k].tolist()) for k in range(size)]
            yield list(map(" ".join, zip(*columns))), counts[at:at + ROWS]


def blocks(rows: Iterator[tuple[str, str]], longest: int) -> Iterator[tuple[str, bytes, int]]:
    """Folded texts put together by language, or cut where they are long: language, text, words repeated from before."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for lang, text in rows:
        data = text.encode("utf-8", "surrogatepass").translate(FOLD)
        context = 0
        while len(data) > BLOCK:
            end = data.rfind(b"\n", 0, BLOCK)
            if end > 0:
                part, data, again = data[:end], data[end + 1:], 0
            else:
                end = max(data.rfind(b" ", BLOCK // 2, BLOCK), data.find(b" ", BLOCK) if b" " not in data[BLOCK // 2:BLOCK] else -1)
                last = data[:max(end, 0)].split()[1 - longest:]
                rest = b" ".join([*last, data[end:]])
                if end < 0 or len(rest) >= len(data):       # a single word as long as a block
                    break
                part, data, again = data[:end], rest, len(last)
            yield lang, part, context
            context = again
        if context:
            yield lang, data, context
            continue
        waiting.setdefault(lang, []).append(data)
        size += len(data)
        if size > BLOCK:
            yield from ((of, b"\n".join(parts), 0) for of, parts in waiting.items())
            waiting, size = {}, 0
    yield from ((of, b"\n".join(parts), 0) for of, parts in waiting.items())


def count_phrases(texts: DataFrame, longest: int, now: Proposals, before: Proposals | None = None) -> DataFrame:
    """``count_block`` over all rows of ``lang`` and ``text``, summed up."""
    shared = texts.sparkSession.sparkContext.broadcast((now, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()))
        for lang, data, context in blocks(rows, longest):
            for phrases, counts in count_block(lang, data, context, longest, *shared.value):
                yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], ["key", "count"])

    # One key of language and phrase is cheaper to group by than several columns. No word holds a tab or a space.
    phrase = F.substring_index("key", "\t", -1)
    lang = F.substring("key", F.lit(1), F.char_length("key") - F.char_length(phrase) - 1)
    words = F.when(phrase == "", 0).otherwise(F.char_length(phrase) - F.char_length(F.replace(phrase, F.lit(" "))) + 1)
    return (texts.mapInArrow(count, "key string, count long").groupBy("key").agg(F.sum("count").alias("count"))
            .select(lang.alias("lang"), words.alias("words"), phrase.alias("phrase"), "count"))


def phrase_place(lang: Column | str, phrase: Column | str) -> Column:
    """Place of a phrase's bit in the table of proposals."""
    def places(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        found = []
        for lang, phrase in zip(langs, phrases):
            first, *others = (np.array([word_hash(lang, word.encode("utf-8", "surrogatepass"))], np.uint64) for word in phrase.split(" "))
            for word in others:
                first = joined_hash(first, word)
            found.append(int(first[0] >> np.uint64(64 - TABLE_BITS)))
        return pd.Series(found, dtype="int64")

    return F.pandas_udf(places, T.LongType())(lang, phrase)


def with_phrases(proposals: Proposals | None, phrases: DataFrame) -> tuple[Proposals, bool]:
    """The proposals with ``phrases`` added, and whether that changed anything. At most 2^20 short rows reach the driver."""
    place = phrases.select(phrase_place("lang", "phrase").alias("place"))
    cells = (place.groupBy(F.shiftright("place", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toPandas())
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64) if proposals is None else proposals.table.copy()
    old = table[cells["cell"]]
    table[cells["cell"]] |= cells["bits"].to_numpy(np.int64).view(np.uint64)
    return Proposals(table), bool((table[cells["cell"]] != old).any())


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                     sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in its language: ``lang``, ``words``, ``phrase``, ``count``.

    Single words are included, and one row of 0 words per language counts all word occurrences. ``docs``
    needs ``lang`` (NULL: ``und``) and ``text`` (NULL: empty); other columns are ignored, repeated rows
    count each time. The sample decides how much is counted, never what is found.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    needed = F.col("count") >= max(2, round(PROPOSED_SHARE * least * sample_share))
    sample = count_phrases(texts.sample(sample_share, seed=1), longest - 1, Proposals())
    proposals, _ = with_phrases(None, sample.where(needed & (F.col("words") > 0)))
    frequent = (F.col("count") >= least) | (F.col("words") == 0)
    found = stored(count_phrases(texts, longest, proposals).where(frequent), "frequent-phrases")
    more, border_failed = with_phrases(proposals, found.where(F.col("words").between(1, longest - 1)))
    if border_failed:
        expansion = count_phrases(texts, longest, more, before=proposals)
        found = found.unionAll(stored(expansion.where(frequent), "expanded-phrases"))
    return found


def best_phrases(frequent: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together rather than apart.

    ``frequent`` is what ``frequent_phrases`` gives. A phrase is cut in two where that tells most against
    it; ``l`` and ``r`` count the two parts. Products are taken as decimals, since they may exceed 64 bits.
    """
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    candidates = frequent.where((F.col("words") >= 2) & (F.col("count") >= least))
    parts = frequent.where("words > 0").select("lang", "phrase", "count")
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
            .withColumn("top", exact("count") * 2_000_000).withColumn("bottom", exact("l") + exact("r"))
            .withColumn("score", F.expr("top div bottom")))
    scored = (cuts.groupBy("lang", "phrase", F.col("count").alias("a"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    spans = F.array(*(F.struct(F.lit(at).alias("at"), F.lit(size).alias("size"))
                      for size in range(2, LONGEST) for at in range(1, LONGEST - size + 2)))
    inner = F.array_join(F.slice(F.split("phrase", " "), F.col("span.at"), F.col("span.size")), " ")
    covers = (candidates.where("words > 2").withColumn("span", F.explode(spans))
              .where("span.size < words AND span.at + span.size - 1 <= words")
              .groupBy("lang", inner.alias("phrase")).agg(F.max("count").alias("longer")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * COVERED_SHARE)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def run_mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most, over all documents."""
    return best_phrases(frequent_phrases(read_table(spark, tables_dir, "documents")))
