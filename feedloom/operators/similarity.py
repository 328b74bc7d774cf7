"""Near-duplicate article bodies by MinHash with banding.

Each body becomes the set of its 5-word shingles, hashed to 64 bits. A
signature of ``bands * rows`` minimum hashes is cut into bands; two articles
become candidates when any band matches exactly, an equi-join on
``(band, band_hash)``. Candidates are then scored by the exact Jaccard
similarity of their shingle-hash sets, so the reported estimate is exact up to
64-bit hash collisions. With 20 bands of 5 rows, a pair at J = 0.9 is found
with probability above 0.9999 and a pair at J = 0.3 becomes a candidate only
about 5% of the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.articles import populated
from feedloom.operators.components import connected_components
from feedloom.session import run_dir
from feedloom.sources.staging import stored
from feedloom.sources.tables import Tables

SHINGLE_WORDS = 5
#: What stands in the URL column when an entry had no link.
UNKNOWN_LINK = "Unknown link"


def _words(body):
    return F.split(F.regexp_replace(F.lower(body), r"(?U)^\s+|\s+\z", ""), r"(?U)\s+")


def shingle_table(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``table_id, url, h``: the sorted distinct 64-bit hashes of each body's
    ``size``-word shingles.

    Words are the lower-cased body split on white space; a body of fewer than
    ``size`` words is one shingle. ``size`` shifted slices of the word array are
    zipped and exploded, so each shingle is hashed by generated code, and the
    hashes are gathered back per article.
    """
    w = docs.select("table_id", "url", _words(F.col("body")).alias("w"))
    count = F.greatest(F.size("w") - F.lit(size - 1), F.lit(1))
    zipped = F.arrays_zip(*[F.slice("w", k + 1, count).alias(f"w{k}") for k in range(size)])
    rows = w.select("table_id", "url", F.explode(zipped).alias("z")) \
        .select("table_id", "url",
                F.xxhash64(F.concat_ws(" ", *[F.col(f"z.w{k}") for k in range(size)])).alias("x"))
    return rows.groupBy("table_id", "url").agg(F.array_sort(F.collect_set("x")).alias("h"))


def minhash_signatures(shingled: DataFrame, num_hashes: int, key: str = "table_id") -> DataFrame:
    """``key, sig``: ``num_hashes`` minimum hashes per document, each under its own
    seeded hash function.

    The shingle hashes are exploded and reduced by one grouped aggregation with
    one ``min`` per hash function, which runs in generated code with partial
    aggregation, rather than as nested lambdas over arrays.
    """
    rows = shingled.select(key, F.explode("h").alias("x"))
    mins = [F.min(F.xxhash64(F.col("x"), F.lit(i))) for i in range(num_hashes)]
    return rows.groupBy(key).agg(F.array(*mins).alias("sig"))


def distinct_bodies(docs: DataFrame) -> DataFrame:
    """``docs`` (``table_id``, ``url``, ``body``) with ``first_id``, the smallest id of an equal body."""
    digest = F.sha2("body", 256)
    firsts = docs.groupBy(digest.alias("digest")).agg(F.min("table_id").alias("first_id"))
    return docs.withColumn("digest", digest).join(stored(firsts, "distinct-bodies"), "digest").drop("digest")


def similar_bodies(bodies: DataFrame, folder: str, threshold: float = 0.5, bands: int = 20,
                   rows_per_band: int = 5) -> DataFrame:
    """Pairs ``(table_id_a < table_id_b)`` of distinct bodies with Jaccard >= threshold, and ``estimate``.

    ``bodies`` has ``table_id``, ``url`` and ``body``. Shingle sets are written to
    ``folder`` once; signatures and exact scores both read them.
    """
    spark = bodies.sparkSession
    shingle_table(bodies).write.mode("overwrite").parquet(f"{folder}/shingles")
    shingled = spark.read.parquet(f"{folder}/shingles")
    sig = minhash_signatures(shingled, bands * rows_per_band)
    banded = sig.select(
        "table_id",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows_per_band + 1,
                                                              rows_per_band)))).alias("band", "bh"))
    banded.write.mode("overwrite").parquet(f"{folder}/bands")
    banded = spark.read.parquet(f"{folder}/bands")
    a, b = banded.alias("a"), banded.alias("b")
    candidates = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bh") == F.col("b.bh"))
                        & (F.col("a.table_id") < F.col("b.table_id"))) \
        .select(F.col("a.table_id").alias("table_id_a"), F.col("b.table_id").alias("table_id_b")) \
        .distinct()
    left = shingled.select(F.col("table_id").alias("table_id_a"), F.col("h").alias("h_a"))
    right = shingled.select(F.col("table_id").alias("table_id_b"), F.col("h").alias("h_b"))
    scored = candidates.join(left, "table_id_a").join(right, "table_id_b").withColumn(
        "estimate", F.size(F.array_intersect("h_a", "h_b")) / F.size(F.array_union("h_a", "h_b")))
    return scored.where(F.col("estimate") >= threshold).select("table_id_a", "table_id_b", "estimate")


def _articles(landed: DataFrame) -> DataFrame:
    return populated(landed).select("table_id", "url", F.col("cleaned_content").alias("body"))


def near_duplicate_stories(landed: DataFrame, folder: str) -> DataFrame:
    """Pairs of articles at different URLs with nearly the same body.

    Equal bodies are compared once; their articles are paired up only in the result.
    """
    articles = stored(distinct_bodies(_articles(landed)), "articles")
    pairs = similar_bodies(articles.where("table_id = first_id").drop("first_id"), folder)
    equal = articles.groupBy("first_id").count().where("count > 1").select(
        F.col("first_id").alias("table_id_a"), F.col("first_id").alias("table_id_b"), F.lit(1.0).alias("estimate"))
    a = articles.select(F.col("first_id").alias("table_id_a"), F.col("table_id").alias("id_a"), F.col("url").alias("url_a"))
    b = articles.select(F.col("first_id").alias("table_id_b"), F.col("table_id").alias("id_b"), F.col("url").alias("url_b"))
    return (pairs.unionByName(equal).join(a, "table_id_a").join(b, "table_id_b")
            .where((F.col("url_a") != F.col("url_b")) & ((F.col("table_id_a") != F.col("table_id_b")) | (F.col("id_a") < F.col("id_b"))))
            .select(F.least("id_a", "id_b").alias("table_id_a"), F.greatest("id_a", "id_b").alias("table_id_b"), "estimate"))


def run_near_duplicate_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of landed articles at different URLs with nearly the same body."""
    return near_duplicate_stories(Tables(spark, tables_dir).landed_articles,
                                  run_dir(spark, "near-duplicates"))


def story_clusters(landed: DataFrame, folder: str, threshold: float = 0.9,
                   no_url: str = UNKNOWN_LINK) -> DataFrame:
    """Story of every article: ``table_id``, ``story_id`` (its smallest id) and ``articles`` (their number).

    Articles of one URL, equal bodies and bodies of at least ``threshold`` similarity belong
    together, however long the chain. Groups are linked through their smallest id, so a URL or
    body with many articles adds one link for each, not one per pair.
    """
    articles = stored(distinct_bodies(_articles(landed)), "articles")
    similar = similar_bodies(articles.where("table_id = first_id").drop("first_id"), folder, threshold)
    by_url = articles.where(F.col("url") != no_url).groupBy("url").agg(F.min("table_id").alias("first_of_url"))
    links = (articles.select(F.col("table_id").alias("a"), F.col("first_id").alias("b"))
             .unionAll(articles.join(stored(by_url, "first-of-url"), "url").select("table_id", "first_of_url"))
             .unionAll(similar.select("table_id_a", "table_id_b")))
    grown = connected_components(links)
    stories = stored(articles.join(grown, articles.table_id == grown.node, "left")
                     .select("table_id", F.coalesce("component", "table_id").alias("story_id")), "stories")
    sizes = stored(stories.groupBy("story_id").agg(F.count("*").alias("articles")), "story-sizes")
    return stories.join(sizes, "story_id").select("table_id", "story_id", "articles")


def run_story_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed articles grouped into stories."""
    return story_clusters(Tables(spark, tables_dir).landed_articles, run_dir(spark, "stories"))
