"""Functions over texts hold about a megabyte of them at a time, however many rows a batch has.

All texts here are made up for the tests."""

import json
import sys

import pyarrow as pa
from pyspark.sql import functions as F
from feedloom.functions.batches import PART_BYTES, in_parts
from feedloom.operators import enrich, summarize


def texts(spark, rows=400, length=10_000):
    """One partition of ``rows`` equally long texts."""
    return spark.range(0, rows, 1, 1).select(F.col("id").alias("table_id"), F.repeat(F.lit("word "), length // 5).alias("body"))


def test_parts_keep_all_rows_in_order():
    values = ["a", None, "b" * 50, "", "c" * 9, "d" * 9, None]
    parts = [p.to_pylist() for p in in_parts([pa.array(values), pa.array([], pa.string())], 40)]
    assert [v for p in parts for v in p] == values
    assert all(len(p) < 2 or sum(len(v or "") for v in p) <= 40 for p in parts)


def prompt_sizes(prompts):
    """A backend that replies with the length of all prompts it was given together."""
    return [json.dumps({"summary": str(sum(map(len, prompts)))})] * len(prompts)


def test_the_model_gets_prompts_in_parts(spark):
    asked = texts(spark).withColumnRenamed("body", "prompt")
    sizes = [int(json.loads(r.reply)["summary"]) for r in summarize.call_model(asked, lambda p: prompt_sizes(p)).collect()]
    assert len(sizes) == 400 and max(sizes) <= PART_BYTES


def test_chunks_are_summarised_in_parts(spark):
    chunks = texts(spark).select("table_id", F.lit(0).alias("chunk_id"), F.col("body").alias("chunk"))
    sizes = [int(r.summary) for r in summarize.summarize_chunks(chunks, lambda p: prompt_sizes(p)).collect()]
    assert len(sizes) == 400 and max(sizes) <= PART_BYTES


def test_keywords_of_a_batch_are_not_gathered(spark):
    # The score is the number of objects that the worker holds when it comes to a text.
    held = enrich.seeded_keywords(texts(spark, 10_000, 400), "body",
                                  keywords=lambda text: [("held", float(sys.getallocatedblocks()))]).collect()
    scores = [r.score for r in held]
    assert len(scores) == 10_000 and max(scores) - min(scores) < 20_000
