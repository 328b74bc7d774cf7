"""Prepares a corpus for training: from raw documents to a mixed, deduplicated, encoded set.

Each stage takes all that the one before kept. Its result is written as a table in the shared
work folder and read again, so a lost executor never repeats earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import bpe, exact_dedup, mixing, simhash, toxicity
from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("exact_dedup", exact_dedup.drop_duplicates),
    ("near_dedup", simhash.keep_one_per_group),
    ("mixing", mixing.take_mix),
    ("encoding", bpe.encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
