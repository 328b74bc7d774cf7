"""Article summaries by a language model: one pass for articles that fit the
model's context, map-reduce for the rest.

The model is a *backend*: any picklable callable that takes a list of prompts
and returns one reply string per prompt (``{"summary": "..."}`` JSON). It runs
inside ``mapInArrow`` on executors, up to a megabyte of prompts per call, so a
remote model can be called with batched requests and a local one loaded once
per worker. Replies are stored before use, so a retried task does not call the
model again for data already written.

The default backend is :class:`KeySentences`, a deterministic extractive stand-in
that weighs every sentence of the text in the prompt. It makes the dataflow
testable offline; it is not a language model and its summaries are not those of one.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions import tokens
from feedloom.functions.batches import in_parts
from feedloom.functions.replies import summary_field
from feedloom.operators.chunks import article_chunks
from feedloom.operators.terms import ONE_PASS_LIMIT, route
from feedloom.session import ship_package

Backend = Callable[[list[str]], list[str]]

TEXT_MARK = "\n<<<\n"
END_MARK = "\n>>>\n"

# Prompt templates; the text to summarise sits between the two marks.
REPLY_FORMAT = ' Reply with JSON and nothing else: {"summary": "..."}.' + TEXT_MARK + "{text}" + END_MARK
ARTICLE_PROMPT = ("Below is a story from a local news site or a thread from a town forum. Tell someone who will not "
                  "read it what happened, to whom, where and when, and what is still open. Keep names, dates and "
                  "figures as they are, add nothing, and stay under 200 words." + REPLY_FORMAT)
MAP_PROMPT = ("Below is one part of a long article; other parts are handled separately. Note in up to 100 words the "
              "facts of this part that a summary of the whole would need: events, people, places, dates, figures."
              + REPLY_FORMAT)
REDUCE_PROMPT = ("Below are notes on consecutive parts of one long article, in order. Join them into one account of "
                 "up to 200 words that covers every part, says each thing once and keeps names, dates and figures."
                 + REPLY_FORMAT)

COLLAPSE_TOKENS = 3000


class KeySentences:
    """Extractive stand-in model: the sentences whose words are most frequent in the whole text.

    They are returned in text order as ``{"summary": ...}``, whole, as many as fit
    ``max_words``; the best one is always among them.
    """

    def __init__(self, max_words: int = 60):
        self.max_words = max_words

    def __call__(self, prompts: list[str]) -> list[str]:
        return [json.dumps({"summary": self._summary(p)}) for p in prompts]

    def _summary(self, prompt: str) -> str:
        body = prompt.split(TEXT_MARK, 1)[-1].rsplit(END_MARK, 1)[0]
        sentences = re.split(r"(?<=[.!?])\s+", body.strip())
        terms = [[w for w in re.findall(r"\w+", s.lower()) if len(w) > 3] for s in sentences]
        counts = Counter(w for words in terms for w in words)
        weight = [sum(counts[w] for w in words) / (len(words) or 1) for words in terms]
        chosen, room, seen = [], self.max_words, set()
        for k in sorted(range(len(sentences)), key=lambda k: (-weight[k], k)):
            length = len(sentences[k].split())
            if sentences[k] not in seen and (length <= room or not chosen):
                chosen.append(k)
                seen.add(sentences[k])
                room -= length
        return " ".join(sentences[k] for k in sorted(chosen))


class CaseNumbers:
    """A backend that reports which case numbers (such as BW-4127) a text names, in ascending order."""

    def __call__(self, prompts: list[str]) -> list[str]:
        bodies = [p.split(TEXT_MARK, 1)[-1].rsplit(END_MARK, 1)[0] for p in prompts]
        return [json.dumps({"summary": " ".join(sorted(set(re.findall(r"[A-Z]{2}-[0-9]{4}", b))))}) for b in bodies]


def call_model(prompts: DataFrame, backend: Backend | None = None, prompt_col: str = "prompt") -> DataFrame:
    """Adds ``reply`` to every row by calling ``backend`` on about a megabyte of prompts at a time."""
    ship_package()
    backend = backend or KeySentences()
    schema = T.StructType(list(prompts.schema.fields) + [T.StructField("reply", T.StringType())])

    def _call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            replies = backend([p if p is not None else "" for p in part[prompt_col].to_pylist()]) if len(part) else []
            yield part.append_column("reply", pa.array(replies, pa.string()))

    return prompts.mapInArrow(_call, schema)


def _persist(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _prompt(template: str, text_col):
    head, tail = template.split("{text}")
    return F.concat(F.lit(head), text_col, F.lit(tail))


def summarize_single_pass(chunks: DataFrame, backend: Backend | None = None,
                          min_words: int = 0) -> DataFrame:
    """One model call per article over all its chunks in order.

    ``chunks`` has ``table_id``, ``chunk_id``, ``chunk``. Articles shorter than
    ``min_words`` words get a NULL summary without a call.
    """
    docs = chunks.groupBy("table_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk_id", "chunk"))).alias("parts")) \
        .select("table_id", F.array_join(F.col("parts.chunk"), "\n\n").alias("text"))
    docs = docs.withColumn("n_words", F.size(F.split(F.trim(F.col("text")), r"\s+")))
    asked = docs.where(F.col("n_words") >= min_words).select(
        "table_id", _prompt(ARTICLE_PROMPT, F.col("text")).alias("prompt"))
    replied = call_model(asked, backend).select("table_id", summary_field(F.col("reply")).alias("summary"))
    return docs.select("table_id").join(replied, "table_id", "left")


def summarize_chunks(chunks: DataFrame, backend: Backend | None = None) -> DataFrame:
    """Map step: one model call per chunk, on its own."""
    asked = chunks.select("table_id", "chunk_id", _prompt(MAP_PROMPT, F.col("chunk")).alias("prompt"))
    return call_model(asked, backend).select(
        "table_id", "chunk_id", summary_field(F.col("reply")).alias("summary"))


def _group_partials(partials: DataFrame, budget: int) -> DataFrame:
    """Greedy in-order packing of each article's partial summaries into groups of
    at most ``budget`` tokens: ``table_id, group_id, text, fits, total, stuck``.

    ``fits`` tells whether all partials of the article fit one group, ``total`` is their
    number of tokens. An article is ``stuck`` if it does not fit and the round before did
    not shorten it, or if a single partial exceeds the budget."""
    per_article = partials.groupBy("table_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk_id", "summary", "n_tokens"))).alias("p"),
        F.max("n_tokens").alias("longest"), F.max("before").alias("before"))
    init = F.struct(F.array().cast("array<int>").alias("ids"), F.lit(-1).alias("gid"),
                    F.lit(0).alias("used"))

    def step(acc, x):
        fits = (acc["gid"] >= 0) & (acc["used"] + 1 + x["n_tokens"] <= budget)
        gid = F.when(fits, acc["gid"]).otherwise(acc["gid"] + 1)
        used = F.when(fits, acc["used"] + 1 + x["n_tokens"]).otherwise(x["n_tokens"])
        return F.struct(F.concat(acc["ids"], F.array(gid)).alias("ids"), gid.alias("gid"), used.alias("used"))

    total = F.aggregate(F.col("p.n_tokens"), F.lit(0), lambda a, x: a + x) + F.size("p") - 1
    folded = per_article.select("table_id", "p", F.aggregate(F.col("p"), init, step).alias("f"),
                                total.alias("total"), "longest", "before")
    stuck = (F.col("total") > budget) & ((F.col("longest") > budget) | (F.col("total") >= F.col("before")))
    exploded = folded.select("table_id", (F.col("total") <= budget).alias("fits"), "total",
                             F.coalesce(stuck, F.lit(False)).alias("stuck"),
                             F.posexplode(F.arrays_zip(F.col("f.ids").alias("gid"),
                                                       F.col("p.summary").alias("summary"))))
    return exploded.groupBy("table_id", "fits", "total", "stuck", F.col("col.gid").alias("group_id")).agg(
        F.array_sort(F.collect_list(F.struct("pos", F.col("col.summary").alias("summary")))).alias("g")) \
        .select("table_id", "fits", "total", "stuck", "group_id", F.array_join(F.col("g.summary"), "\n\n").alias("text"))


def summarize_map_reduce(chunks: DataFrame, folder: str, backend: Backend | None = None,
                         collapse_tokens: int = COLLAPSE_TOKENS,
                         encoding: str = tokens.DEFAULT_ENCODING) -> DataFrame:
    """Map each chunk, collapse partial summaries in groups of up to
    ``collapse_tokens`` round after round, then reduce them to one per article.

    Returns ``table_id, summary, rounds, complete``. Each round is written to ``folder``
    before the next starts, and rounds go on while they shorten an article. One that a
    round no longer shortens is never sent to the model over budget: it has
    ``complete = false`` and a NULL summary.
    """
    partials = summarize_chunks(chunks, backend).withColumn("before", F.lit(None).cast("int"))
    rounds, texts = 0, []
    while True:
        partials = partials.withColumn("summary", F.coalesce("summary", F.lit("")))
        partials = _persist(partials.withColumn("n_tokens", tokens.token_count(F.col("summary"), encoding)),
                            folder, f"round-{rounds}")
        grouped = _persist(_group_partials(partials, collapse_tokens), folder, f"groups-{rounds}")
        texts.append(grouped.where("fits OR stuck").select("table_id", F.when(F.col("fits"), F.col("text")).alias("text"))
                     .distinct().withColumn("rounds", F.lit(rounds)))
        pending = grouped.where("NOT fits AND NOT stuck")
        if pending.isEmpty():
            break
        rounds += 1
        asked = pending.select("table_id", "group_id", F.col("total").alias("before"),
                               _prompt(REDUCE_PROMPT, F.col("text")).alias("prompt"))
        partials = call_model(asked, backend).select("table_id", F.col("group_id").alias("chunk_id"),
                                                     summary_field(F.col("reply")).alias("summary"), "before")
    ended = reduce(DataFrame.unionByName, texts)
    final = call_model(ended.where("text IS NOT NULL").withColumn("prompt", _prompt(REDUCE_PROMPT, F.col("text"))), backend)
    final = final.select("table_id", summary_field(F.col("reply")).alias("summary"), "rounds", F.lit(True).alias("complete"))
    unfinished = ended.where("text IS NULL").select("table_id", F.lit(None).cast("string").alias("summary"), "rounds",
                                                    F.lit(False).alias("complete"))
    return _persist(final.unionByName(unfinished), folder, "final")


def summarize_articles(docs: DataFrame, column: str, folder: str, backend: Backend | None = None,
                       limit: int = ONE_PASS_LIMIT, reserve_tokens: int = 0,
                       min_words: int = 0) -> DataFrame:
    """Route each article by its token count and summarise it on that route.

    Returns ``table_id, n_tokens, route, summary, complete``; ``complete`` is false where
    summaries of parts could not be brought within the budget.
    """
    counted = _persist(docs.select("table_id", column)
                       .withColumn("n_tokens", tokens.token_count(F.col(column)))
                       .withColumn("route", route(F.col("n_tokens"), limit, reserve_tokens)),
                       folder, "routed")
    chunked = _persist(article_chunks(counted, column).join(counted.select("table_id", "route"), "table_id"),
                       folder, "chunks")
    short = _persist(summarize_single_pass(chunked.where("route = 'stuff'"), backend, min_words)
                     .withColumn("complete", F.lit(True)), folder, "one-pass")
    long_ = summarize_map_reduce(chunked.where("route = 'map_reduce'"), f"{folder}/map-reduce", backend) \
        .select("table_id", "summary", "complete")
    return counted.select("table_id", "n_tokens", "route") \
        .join(short.unionByName(long_), "table_id", "left")
