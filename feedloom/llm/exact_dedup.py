"""Exact deduplication of documents by recipes of content-defined chunks.

A text is cut where its content says so (after a sentence or line end, at least
``MIN_CHUNK`` characters on), so equal texts fall into equal chunks. Each distinct chunk is
moved once to check its 64-bit digest against the text behind it. A document then is its
recipe, the ordered list of its chunks' digests, and only recipes are grouped and joined:
about one byte for every hundred of text.

Digests that stand for more than one chunk are found in the check; a document that has such
a chunk carries its text beside the recipe. Equal recipes therefore mean equal texts. Among
n distinct chunks about n²/2^65 digests clash, some hundred in 100 TB, so their list is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

MIN_CHUNK, MAX_CHUNK = 256, 4096
CHUNKS = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?\n]\s)|.{{1,{MAX_CHUNK}}}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_text(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)      # ASCII only, where lower() does the same, faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0))


def chunk_digest(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def clashing_digests(texts: DataFrame, digest=chunk_digest) -> DataFrame:
    """Digests that stand for more than one chunk of ``text``, as one row with one array."""
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        digest(F.col("chunk")).alias("digest"), "chunk").distinct()
    return stored(distinct.groupBy("digest").count().where(F.col("count") > 1)
                  .agg(F.collect_list("digest").alias("clashing")), "clashing-digests")


def duplicate_groups(docs: DataFrame, digest=chunk_digest) -> DataFrame:
    """For every row, which document of its equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal if they
    are the same after A-Z is put in lower case; NULL counts as empty. Returns ``doc_id``,
    ``keep_id`` (the largest id of the group), ``group_size`` (rows), ``kept`` and
    ``text_sha256``. Rows that repeat an id with an equal text are members of one group and
    are marked alike; a NULL id stays only if all ids of its group are NULL.
    """
    texts = docs.select("doc_id", normal_text(docs.text).alias("text"))
    clashing = clashing_digests(texts, digest)
    recipes = stored(
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), chunks(F.col("text")).alias("chunks"),
                     clashing.select("clashing").scalar().alias("clashing"))
        .select("doc_id", "text_sha256", F.transform("chunks", digest).alias("recipe"),
                F.when(F.size("clashing") > 0,
                       F.filter("chunks", lambda c: F.array_contains("clashing", digest(c)))).alias("unclear")),
        "recipes")
    groups = stored(recipes.groupBy("recipe", "unclear")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .withColumnsRenamed({"recipe": "r", "unclear": "u"}), "recipe-groups")
    return (recipes.join(groups, (F.col("recipe") == F.col("r")) & F.col("unclear").eqNullSafe(F.col("u")))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def run_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of each group of equal documents stays, for every document."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


#: The same decisions from whole texts, for tables small enough to group by them.
DUPLICATE_GROUPS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of equal texts, only the row with the largest id stays.

    Of rows that repeat that id with the same text, one stays.
    """
    kept = stored(duplicate_groups(docs).where("kept").groupBy("doc_id", "text_sha256").count(), "kept")
    digest = F.sha2(normal_text(docs.text), 256)
    same = docs.doc_id.eqNullSafe(kept.doc_id) & (digest == kept.text_sha256)
    repeated = docs.join(kept.where("count > 1"), same, "left_semi")
    return (docs.join(kept.where("count = 1"), same, "left_semi")
            .unionAll(repeated.withColumn("same_text", digest.substr(1, 64))
                      .dropDuplicates(["doc_id", "same_text"]).drop("same_text")))
