"""Language of documents by compression.

For every language, sample text becomes a zstandard dictionary of raw content. A text
is compressed with each dictionary; the language whose dictionary gives the smallest
result has the most in common with it. Texts are compressed in blocks that start from the
dictionary alone, so that a long text is judged by it throughout. The margin between the
two smallest sizes tells how sure the choice is; where it is narrow, the choice is rejected.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedloom.llm.toxicity import held_out
from feedloom.sources.tables import read_table

#: Sample texts of each language that fill its dictionary, and their length at most.
SAMPLE_TEXTS, SAMPLE_LONGEST = 60, 3000
BLOCK_BYTES = 1024
LEVEL = 6
#: A choice is accepted if the second smallest size is larger by this share at least.
LEAST_MARGIN = 0.02
UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
LETTER = regex.compile(r"\p{L}")


def letters(text: str | None) -> str:
    """The text's words in lower case, without digits and punctuation, which say little about language."""
    return NO_LETTERS.sub(" ", (text or "").lower()).strip()


def dictionaries(labelled: DataFrame, texts: int = SAMPLE_TEXTS, longest: int = SAMPLE_LONGEST) -> dict[str, bytes]:
    """Raw dictionary content per language, from rows with ``doc_id``, ``text`` and ``lang``.

    Rows without text or language are left out. The sample is the first ``texts`` rows of each language in
    the order of a hash, among those of up to ``longest`` characters. They are taken whole.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (labelled.where("lang IS NOT NULL AND text <> ''").where(F.char_length("text") <= longest)
              .select("lang", "text", F.row_number().over(order).alias("place")).where(F.col("place") <= texts))
    found: dict[str, bytes] = {}
    for row in sample.orderBy("lang", "place").collect():
        found[row.lang] = found.get(row.lang, b"") + letters(row.text).encode() + b"\n"
    return found


@lru_cache(maxsize=8)
def _compressors(languages: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for language, content in languages:
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        out.append((language, zstandard.ZstdCompressor(dict_data=shared, write_checksum=False, write_content_size=False)))
    return out


def classify(text: str | None, languages: tuple[tuple[str, bytes], ...]) -> tuple[str, float, bool]:
    """Best language, margin (0 to 1) and whether the margin is wide enough to accept it.

    A text without letters is ``und`` with margin 0, as is every text if there is no language.
    """
    data = letters(text).encode("utf-8", "surrogatepass")
    if not languages or not LETTER.search(text or ""):
        return UNDETERMINED, 0.0, False
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), language) for language, c in _compressors(languages))
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    margin = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], margin, margin >= LEAST_MARGIN


def language(text: Column | str, contents: dict[str, bytes]) -> Column:
    """Struct of ``lang``, ``margin`` and ``accepted`` for a text column; see ``classify``."""
    languages = tuple(sorted(contents.items()))

    def classify_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(t, languages) for t in texts], columns=["lang", "margin", "accepted"])

    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("margin", T.DoubleType()),
                         T.StructField("accepted", T.BooleanType())])
    return F.pandas_udf(classify_batch, kind)(text)


def run_predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by dictionaries that have not seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    contents = dictionaries(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language("text", contents).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"),
                        F.col("found.accepted").alias("accepted"))
