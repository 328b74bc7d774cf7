"""Batch jobs over the landing table: the newest batch cleaned, enriched and
summarised, and the summarisation steps on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import text, tokens
from feedloom.operators import emotions, enrich, summarize
from feedloom.operators.articles import clean_latest_batch, populated
from feedloom.operators.chunks import article_chunks
from feedloom.operators.terms import ONE_PASS_LIMIT, route
from feedloom.session import run_dir
from feedloom.sources.fetch import fetch_urls
from feedloom.sources.tables import Tables


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_summarize_single_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model call per short article (one-pass route) over its chunks in order."""
    folder = run_dir(spark, "single-pass")
    docs = populated(Tables(spark, tables_dir).landed_articles).select("table_id", "cleaned_content")
    counted = _persist(docs.withColumn("n_tokens", tokens.token_count(F.col("cleaned_content"))), f"{folder}/counted")
    short = counted.where(route(F.col("n_tokens")) == "stuff")
    return summarize.summarize_single_pass(article_chunks(short, "cleaned_content"))


def run_summarize_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map step: each chunk of every cleaned article summarised on its own."""
    docs = populated(Tables(spark, tables_dir).landed_articles).select("table_id", "cleaned_content")
    return summarize.summarize_chunks(article_chunks(docs, "cleaned_content"))


def run_summarize_map_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-reduce summaries of every cleaned article: map, collapse rounds, reduce."""
    folder = run_dir(spark, "map-reduce")
    docs = populated(Tables(spark, tables_dir).landed_articles).select("table_id", "cleaned_content")
    chunks = _persist(article_chunks(docs, "cleaned_content"), f"{folder}/chunks")
    return summarize.summarize_map_reduce(chunks, f"{folder}/rounds")


def run_summarize_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per cleaned article of the newest batch, routed by length."""
    folder = run_dir(spark, "summaries")
    batch = clean_latest_batch(Tables(spark, tables_dir).landed_articles)
    return summarize.summarize_articles(batch.select("table_id", "cleaned_content"), "cleaned_content",
                                        folder)


def run_summarize_long_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case numbers named anywhere in each hearing record, gathered part by part where it is long."""
    docs = Tables(spark, tables_dir).long_articles.select(
        F.col("article_id").alias("table_id"), text.clean_content(F.col("content")).alias("cleaned_content"))
    found = summarize.summarize_articles(docs.where("cleaned_content <> ''"), "cleaned_content",
                                         run_dir(spark, "long-summaries"), backend=summarize.CaseNumbers())
    return found.select(F.col("table_id").alias("article_id"), "route", "summary")


def enrich_latest_batch(spark: SparkSession, landed: DataFrame, labels: DataFrame, comments: DataFrame,
                        folder: str, limit: int = ONE_PASS_LIMIT) -> DataFrame:
    """Newest batch cleaned, with noun phrases, keywords, emotions, token counts,
    chunks in order and summaries, all keyed by ``table_id``."""
    batch = _persist(clean_latest_batch(landed), f"{folder}/batch")
    nouns = enrich.article_noun_phrases(batch).withColumnRenamed("noun_phrases", "content_nouns")
    kw = enrich.seeded_keywords(batch, corpus=populated(landed)).groupBy("table_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "keyword", "score"))).alias("k")) \
        .select("table_id", F.col("k.keyword").alias("content_keywords"),
                F.col("k.score").alias("keyword_scores"))
    emo = emotions.classify_emotions(landed, labels, comments).select(
        "table_id", F.col("label").alias("emotion"), F.col("score").alias("emotion_score"))
    summaries = summarize.summarize_articles(batch.select("table_id", "cleaned_content"),
                                             "cleaned_content", f"{folder}/summaries", limit=limit)
    chunks = spark.read.parquet(f"{folder}/summaries/chunks").groupBy("table_id") \
        .agg(F.count(F.lit(1)).alias("n_chunks"),
             F.array_sort(F.collect_list(F.struct("chunk_id", "chunk"))).getField("chunk").alias("chunks"))
    return batch.join(nouns, "table_id", "left").join(kw, "table_id", "left") \
        .join(emo, "table_id", "left").join(summaries, "table_id", "left") \
        .join(chunks, "table_id", "left")


def run_enrich_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest batch, cleaned and enriched end to end."""
    t = Tables(spark, tables_dir)
    return enrich_latest_batch(spark, t.landed_articles, t.emotion_labels, t.emotion_comments,
                               run_dir(spark, "enrich"))


def run_fetch_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct subscribed feed URL fetched once, with status, body and error."""
    folder = run_dir(spark, "fetch")
    fetched = fetch_urls(Tables(spark, tables_dir).feed_sources, column="feed_url")
    return _persist(fetched, f"{folder}/responses")
