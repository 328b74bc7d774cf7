"""The landing table of past ingest runs: cleaning, batches, deduplication,
merges into an article store, version history and per-batch profiles.

The landing table has no natural key: a rerun or a re-sent entry lands the
same article again under a new ``table_id``. Keys here are URLs or hashes of
``(url, title, content)``, grouped with partial aggregation so a hot key
collapses before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import text, urls
from feedloom.operators.entries import PLACEHOLDER_AUTHOR, PLACEHOLDER_LINK
from feedloom.operators.sql_fragments import (HOST_SQL, clean_content_sql, clean_title_sql,
                                              normalize_sql, prefix_pos_sql)
from feedloom.session import run_dir
from feedloom.sources.tables import LANDING_COLUMNS, Tables

PREFIXES = text.BOILERPLATE_PREFIXES


# ---------------------------------------------------------------- cleaning

def normalize_landed(landed: DataFrame) -> DataFrame:
    return landed.select("table_id", text.normalize_text(F.col("title")).alias("title_norm"),
                         text.normalize_text(F.col("content")).alias("content_norm"))


def run_normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and bodies with line feeds deleted and escaped apostrophes unescaped."""
    return normalize_landed(Tables(spark, tables_dir).landed_articles)


NORMALIZED_TEXT_SQL = f"""
SELECT table_id, {normalize_sql('title')} AS title_norm, {normalize_sql('content')} AS content_norm
FROM landed_articles
"""


def run_clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles normalised, trailing spaces and hyphens dropped, white space trimmed."""
    landed = Tables(spark, tables_dir).landed_articles
    return landed.select("table_id", text.clean_title(F.col("title")).alias("cleaned_title"))


CLEANED_TITLES_SQL = f"SELECT table_id, {clean_title_sql('title')} AS cleaned_title FROM landed_articles"


def run_clean_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies normalised, one leading boilerplate prefix removed, white space trimmed."""
    landed = Tables(spark, tables_dir).landed_articles
    return landed.select("table_id", text.clean_content(F.col("content"), PREFIXES).alias("cleaned_content"))


CLEANED_CONTENT_SQL = f"SELECT table_id, {clean_content_sql('content')} AS cleaned_content FROM landed_articles"


def with_cleaned(landed: DataFrame, prefixes: Sequence[str] = PREFIXES) -> DataFrame:
    return landed.withColumn("cleaned_title", text.clean_title(F.col("title"))) \
        .withColumn("cleaned_content", text.clean_content(F.col("content"), prefixes))


def populated(landed: DataFrame, prefixes: Sequence[str] = PREFIXES) -> DataFrame:
    """Landed rows whose cleaned body is neither NULL nor empty, with ``cleaned_content``."""
    return landed.withColumn("cleaned_content", text.clean_content(F.col("content"), prefixes)) \
        .where(F.col("cleaned_content").isNotNull() & (F.col("cleaned_content") != ""))


def run_populated_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed articles whose cleaned body is not empty."""
    return populated(Tables(spark, tables_dir).landed_articles).select("table_id", "cleaned_content")


POPULATED_CONTENT_SQL = f"""
SELECT table_id, cc AS cleaned_content
FROM (SELECT table_id, {clean_content_sql('content')} AS cc FROM landed_articles)
WHERE cc IS NOT NULL AND cc <> ''
"""


# ---------------------------------------------------------------- batches

def latest_batch(landed: DataFrame) -> DataFrame:
    """Every row of the newest ``extraction_date``.

    The newest date is a scalar subquery; on a table partitioned by
    ``extraction_date`` it becomes a partition filter, so only that partition's
    files are read.
    """
    newest = landed.select(F.max("extraction_date")).scalar()
    return landed.where(F.col("extraction_date") == newest)


def run_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row of the newest extraction date."""
    return latest_batch(Tables(spark, tables_dir).landed_articles)


LATEST_BATCH_SQL = """
SELECT * FROM landed_articles WHERE extraction_date = (SELECT max(extraction_date) FROM landed_articles)
"""


def clean_latest_batch(landed: DataFrame, prefixes: Sequence[str] = PREFIXES) -> DataFrame:
    return with_cleaned(latest_batch(landed), prefixes) \
        .where(F.col("cleaned_content").isNotNull() & (F.col("cleaned_content") != ""))


def run_clean_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest batch, cleaned, without empty bodies."""
    return clean_latest_batch(Tables(spark, tables_dir).landed_articles)


CLEAN_LATEST_BATCH_SQL = f"""
SELECT * FROM (
  SELECT *, {clean_title_sql('title')} AS cleaned_title, {clean_content_sql('content')} AS cleaned_content
  FROM landed_articles WHERE extraction_date = (SELECT max(extraction_date) FROM landed_articles))
WHERE cleaned_content IS NOT NULL AND cleaned_content <> ''
"""


# ---------------------------------------------------------------- deduplication

def dedupe_landed_articles(landed: DataFrame) -> DataFrame:
    rows = landed.where(F.col("url") != PLACEHOLDER_LINK)
    first = F.min(F.struct(*LANDING_COLUMNS)).alias("first")
    return rows.groupBy("url").agg(first, F.count(F.lit(1)).alias("copies")) \
        .select(*[F.col(f"first.{c}").alias(c) for c in LANDING_COLUMNS], "copies")


def run_dedupe_landed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landing row per URL (the first stored), with the number of copies."""
    return dedupe_landed_articles(Tables(spark, tables_dir).landed_articles)


DEDUPE_LANDED_ARTICLES_SQL = """
SELECT arg_min(table_id, table_id) AS table_id, arg_min(extraction_date, table_id) AS extraction_date,
       arg_min(published_date, table_id) AS published_date, url,
       arg_min(author, table_id) AS author, arg_min(title, table_id) AS title,
       arg_min(content, table_id) AS content, count(*) AS copies
FROM landed_articles WHERE url <> 'Unknown link' GROUP BY url
"""


def _pair_key(*cols) -> "F.Column":
    """A hash of several nullable strings in which NULL differs from any text."""
    return F.sha2(F.to_json(F.array(*cols)), 256)


# ---------------------------------------------------------------- article store

STORE_COLUMNS = ["url", "table_id", "published_date", "author", "title", "content",
                 "first_seen", "last_seen", "versions"]


def _batch_summary(batch: DataFrame) -> DataFrame:
    rows = batch.where(F.col("url") != PLACEHOLDER_LINK)
    latest = F.max(F.struct("extraction_date", "table_id", "published_date", "author",
                            "title", "content")).alias("l")
    return rows.groupBy("url").agg(
        latest, F.min("extraction_date").alias("first_seen"),
        F.max("extraction_date").alias("last_seen"),
        F.collect_set(_pair_key(F.col("title"), F.col("content"))).alias("version_keys"))


def empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], (
        "url string, table_id bigint, published_date timestamp, author string, title string, "
        "content string, first_seen date, last_seen date, versions bigint, version_keys array<string>"))


def merge_into_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert landing rows into a store keyed by URL; the newest row's values win.

    New URLs are inserted, known ones updated. The store keeps the hash set of
    each URL's (title, content) versions, so re-applying a batch leaves the
    store unchanged. Only store rows whose URL is in the batch take part in the
    join; the rest pass through an anti-join against the batch's URLs, which
    adaptive execution broadcasts when the batch is small, so the bulk of the
    store is not shuffled.
    """
    summary = _batch_summary(batch)
    urls_in_batch = summary.select("url")
    untouched = store.join(urls_in_batch, "url", "left_anti")
    b = summary.alias("b")
    s = store.join(urls_in_batch, "url", "left_semi").alias("s")
    joined = s.join(b, F.col("s.url") == F.col("b.url"), "full_outer")
    store_key = F.struct(F.col("s.last_seen"), F.col("s.table_id"))
    batch_key = F.struct(F.col("b.l.extraction_date"), F.col("b.l.table_id"))
    batch_wins = F.col("s.url").isNull() | (F.col("b.url").isNotNull() & (batch_key > store_key))

    def pick(batch_col, store_col):
        return F.when(batch_wins, F.col(batch_col)).otherwise(F.col(store_col))

    keys = F.array_union(F.coalesce("s.version_keys", F.array().cast("array<string>")),
                         F.coalesce("b.version_keys", F.array().cast("array<string>")))
    merged = joined.select(
        F.coalesce("s.url", "b.url").alias("url"),
        pick("b.l.table_id", "s.table_id").alias("table_id"),
        pick("b.l.published_date", "s.published_date").alias("published_date"),
        pick("b.l.author", "s.author").alias("author"),
        pick("b.l.title", "s.title").alias("title"),
        pick("b.l.content", "s.content").alias("content"),
        F.least("s.first_seen", "b.first_seen").alias("first_seen"),
        F.greatest("s.last_seen", "b.last_seen").alias("last_seen"),
        F.size(keys).cast("long").alias("versions"),
        keys.alias("version_keys"))
    return untouched.unionByName(merged)


def write_store(store: DataFrame, path: str) -> None:
    """Write the store with each file sorted by URL (a local sort, no shuffle), so
    Parquet min/max statistics let URL lookups skip most files."""
    store.sortWithinPartitions("url").write.mode("overwrite").parquet(path)


def upsert_articles(spark: SparkSession, landed: DataFrame, folder: str) -> DataFrame:
    """Replay the landing table into a URL-keyed store: all earlier batches in one
    merge, then the newest batch, then the newest batch again (a no-op)."""
    newest = landed.select(F.max("extraction_date")).scalar()
    earlier = landed.where(F.col("extraction_date") < newest)
    last = landed.where(F.col("extraction_date") == newest)
    path = None
    store = empty_store(spark)
    for step, batch in enumerate((earlier, last, last)):
        merged = merge_into_store(store, batch)
        path = f"{folder}/store-{step}"
        write_store(merged, path)
        store = spark.read.parquet(path)
    return store


def run_upsert_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article store after merging all landing batches in date order."""
    landed = Tables(spark, tables_dir).landed_articles
    store = upsert_articles(spark, landed, run_dir(spark, "article-store"))
    return store.select(*STORE_COLUMNS)


UPSERT_ARTICLES_SQL = """
SELECT url, arg_max(table_id, (extraction_date, table_id)) AS table_id,
       arg_max(published_date, (extraction_date, table_id)) AS published_date,
       arg_max(author, (extraction_date, table_id)) AS author,
       arg_max(title, (extraction_date, table_id)) AS title,
       arg_max(content, (extraction_date, table_id)) AS content,
       min(extraction_date) AS first_seen, max(extraction_date) AS last_seen,
       count(DISTINCT to_json([title, content])) AS versions
FROM landed_articles WHERE url <> 'Unknown link' GROUP BY url
"""


# ---------------------------------------------------------------- version history

HISTORY_SCHEMA = ("url string, version int, table_id bigint, title string, content string, "
                  "valid_from date, valid_to date, is_current boolean")


def _versions_from_rows(rows: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Number versions over ordered rows; ``base`` holds each URL's current version
    (its number and first row) to continue from."""
    cols = ["url", "extraction_date", "table_id", "title", "content"]
    staged = rows.select(*cols, F.lit(None).cast("int").alias("base_version"))
    if base is not None:
        staged = base.select("url", F.col("valid_from").alias("extraction_date"), "table_id",
                             "title", "content", F.col("version").alias("base_version")) \
            .unionByName(staged)
    w = Window.partitionBy("url").orderBy("extraction_date", "table_id")
    prev_key = F.lag(_pair_key(F.col("title"), F.col("content"))).over(w)
    marked = staged.withColumn("starts", F.when(
        prev_key.isNull() | (prev_key != _pair_key(F.col("title"), F.col("content"))), 1).otherwise(0))
    marked = marked.withColumn("base", F.max("base_version").over(Window.partitionBy("url")))
    running = F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = marked.withColumn("version", (F.coalesce("base", F.lit(1)) - 1 + running).cast("int"))
    starts = numbered.where("starts = 1")
    wv = Window.partitionBy("url").orderBy("version")
    return starts.select(
        "url", "version", "table_id", "title", "content",
        F.col("extraction_date").alias("valid_from"),
        F.lead("extraction_date").over(wv).alias("valid_to"),
        F.lead("version").over(wv).isNull().alias("is_current"))


def merge_versions(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a landing batch to a version history (type-2 slowly changing rows).

    For URLs in the batch, the current version is re-evaluated together with the
    batch rows: a changed (title, content) closes it (``valid_to`` set,
    ``is_current`` false) and opens a new version. Other rows pass unchanged.
    Rows up to the one that opened the current version are in the history already,
    so applying a batch again changes nothing.
    """
    rows = batch.where(F.col("url") != PLACEHOLDER_LINK)
    touched = rows.select("url").distinct()
    current = history.where("is_current").join(touched, "url", "left_semi")
    untouched = history.join(touched, "url", "left_anti")
    closed = history.where(~F.col("is_current")).join(touched, "url", "left_semi")
    opened = current.select("url", F.struct("valid_from", "table_id").alias("opened"))
    later = F.struct(F.col("extraction_date").alias("valid_from"), "table_id") > F.col("opened")
    rows = rows.join(opened, "url", "left").where(F.col("opened").isNull() | later).drop("opened")
    redone = _versions_from_rows(rows, current)
    return untouched.unionByName(closed).unionByName(redone)


def article_versions(spark: SparkSession, landed: DataFrame, folder: str) -> DataFrame:
    """Build the history from all batches but the newest, then merge the newest."""
    newest = landed.select(F.max("extraction_date")).scalar()
    earlier = landed.where((F.col("extraction_date") < newest) & (F.col("url") != PLACEHOLDER_LINK))
    first = _versions_from_rows(earlier)
    path0 = f"{folder}/history-0"
    first.write.mode("overwrite").parquet(path0)
    merged = merge_versions(spark.read.parquet(path0), landed.where(F.col("extraction_date") == newest))
    path1 = f"{folder}/history-1"
    merged.write.mode("overwrite").parquet(path1)
    return spark.read.parquet(path1)


def run_article_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change history of each article's title and body across landing runs."""
    landed = Tables(spark, tables_dir).landed_articles
    return article_versions(spark, landed, run_dir(spark, "article-history"))


ARTICLE_VERSIONS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(to_json([title, content])) OVER w IS NULL
                   OR lag(to_json([title, content])) OVER w <> to_json([title, content]) THEN 1 ELSE 0 END AS starts
  FROM landed_articles WHERE url <> 'Unknown link'
  WINDOW w AS (PARTITION BY url ORDER BY extraction_date, table_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY url ORDER BY extraction_date, table_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM o),
v AS (SELECT url, CAST(version AS INTEGER) AS version, table_id, title, content, extraction_date AS valid_from
      FROM s WHERE starts = 1)
SELECT url, version, table_id, title, content, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY url ORDER BY version) IS NULL AS is_current
FROM v
"""


# ---------------------------------------------------------------- per-batch profiles

def daily_site_volume(landed: DataFrame) -> DataFrame:
    named = F.when(F.col("author") != PLACEHOLDER_AUTHOR, F.col("author"))
    return landed.groupBy("extraction_date", urls.url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("url").alias("urls"),
        F.countDistinct(named).alias("authors"))


def run_daily_site_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and site: rows, distinct URLs and named authors."""
    return daily_site_volume(Tables(spark, tables_dir).landed_articles)


DAILY_SITE_VOLUME_SQL = f"""
SELECT extraction_date, {HOST_SQL.format(c='url')} AS host, count(*) AS rows, count(DISTINCT url) AS urls,
       count(DISTINCT author) FILTER (WHERE author <> 'Unknown author') AS authors
FROM landed_articles GROUP BY 1, 2
"""


def author_leaderboard(landed: DataFrame, top: int = 10) -> DataFrame:
    rows = landed.where((F.col("author") != PLACEHOLDER_AUTHOR) & (F.col("url") != PLACEHOLDER_LINK))
    counts = rows.groupBy(urls.url_host(F.col("url")).alias("host"), "author") \
        .agg(F.countDistinct("url").alias("articles"))
    # row_number() <= k lets Spark apply a per-partition group limit before the
    # shuffle, so a host with many authors does not move them all.
    w = Window.partitionBy("host").orderBy(F.desc("articles"), F.asc("author"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top) \
        .select("host", "rank", "author", "articles")


def run_author_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten authors of each site by distinct articles landed."""
    return author_leaderboard(Tables(spark, tables_dir).landed_articles)


AUTHOR_LEADERBOARD_SQL = f"""
SELECT host, rank, author, articles FROM (
  SELECT host, author, articles,
         row_number() OVER (PARTITION BY host ORDER BY articles DESC, author COLLATE "C" ASC) AS rank
  FROM (SELECT {HOST_SQL.format(c='url')} AS host, author, count(DISTINCT url) AS articles
        FROM landed_articles WHERE author <> 'Unknown author' AND url <> 'Unknown link' GROUP BY 1, 2))
WHERE rank <= 10
"""


def syndicated_copies(landed: DataFrame) -> DataFrame:
    rows = populated(landed).select(
        "table_id", "url", F.sha2(F.col("cleaned_content"), 256).alias("content_key"))
    return rows.groupBy("content_key").agg(
        F.countDistinct("url").alias("urls"), F.count(F.lit(1)).alias("rows"),
        F.min("table_id").alias("first_table_id"),
        F.array_sort(F.collect_list("table_id")).alias("table_ids")).where("urls >= 2")


def run_syndicated_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of landed articles with identical cleaned bodies at different URLs."""
    return syndicated_copies(Tables(spark, tables_dir).landed_articles)


SYNDICATED_COPIES_SQL = f"""
SELECT sha256(cc) AS content_key, count(DISTINCT url) AS urls, count(*) AS rows,
       min(table_id) AS first_table_id, list_sort(list(table_id)) AS table_ids
FROM (SELECT table_id, url, {clean_content_sql('content')} AS cc FROM landed_articles)
WHERE cc IS NOT NULL AND cc <> ''
GROUP BY 1 HAVING count(DISTINCT url) >= 2
"""


def landing_id_audit(landed: DataFrame) -> DataFrame:
    per_date = landed.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("table_id").alias("min_id"),
        F.max("table_id").alias("max_id"))
    # One row per date on each side: a small self-join.
    a, b = per_date.alias("a"), per_date.alias("b")
    overlaps = a.join(b, (F.col("a.extraction_date") != F.col("b.extraction_date"))
                      & (F.col("a.min_id") <= F.col("b.max_id"))
                      & (F.col("b.min_id") <= F.col("a.max_id")), "left_semi") \
        .select(F.col("extraction_date"), F.lit(True).alias("overlaps"))
    keyed = landed.select("extraction_date", _pair_key(F.col("url"), F.col("title"), F.col("content")).alias("k"))
    per_key_date = keyed.groupBy("k", "extraction_date").agg(F.count(F.lit(1)).alias("n"))
    first_date = F.min("extraction_date").over(Window.partitionBy("k"))
    repeated = per_key_date.withColumn("first", first_date) \
        .where(F.col("extraction_date") > F.col("first")) \
        .groupBy("extraction_date").agg(F.sum("n").alias("repeated"))
    return per_date.join(overlaps, "extraction_date", "left").join(repeated, "extraction_date", "left") \
        .select("extraction_date", "rows", "min_id", "max_id",
                F.coalesce("overlaps", F.lit(False)).alias("overlaps"),
                F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"))


def run_landing_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: id range, overlap with other batches, and repeated articles."""
    return landing_id_audit(Tables(spark, tables_dir).landed_articles)


LANDING_ID_AUDIT_SQL = """
WITH d AS (SELECT extraction_date, count(*) AS rows, min(table_id) AS min_id, max(table_id) AS max_id
           FROM landed_articles GROUP BY 1),
k AS (SELECT extraction_date, to_json([url, title, content]) AS k FROM landed_articles),
f AS (SELECT k, min(extraction_date) AS first FROM k GROUP BY k)
SELECT d.extraction_date, rows, min_id, max_id,
       EXISTS (SELECT 1 FROM d o WHERE o.extraction_date <> d.extraction_date
               AND d.min_id <= o.max_id AND o.min_id <= d.max_id) AS overlaps,
       (SELECT count(*) FROM k JOIN f USING (k) WHERE k.extraction_date = d.extraction_date
          AND k.extraction_date > f.first) AS repeated
FROM d
"""


def boilerplate_hits(landed: DataFrame, prefixes: Sequence[str] = PREFIXES) -> DataFrame:
    rows = landed.select(
        "extraction_date",
        text.matched_prefix(text.normalize_text(F.col("content")), prefixes).alias("prefix_pos"),
        text.clean_content(F.col("content"), prefixes).alias("cleaned_content"))
    return rows.where(F.col("prefix_pos").isNotNull()).groupBy("extraction_date", "prefix_pos").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.when(F.col("cleaned_content") == "", 1).otherwise(0)).cast("long").alias("emptied"))


def run_boilerplate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each boilerplate prefix is stripped, and how often nothing is left."""
    return boilerplate_hits(Tables(spark, tables_dir).landed_articles)


BOILERPLATE_HITS_SQL = f"""
SELECT extraction_date, pos AS prefix_pos, count(*) AS hits, count(*) FILTER (WHERE cc = '') AS emptied
FROM (SELECT extraction_date, {prefix_pos_sql('content')} AS pos, {clean_content_sql('content')} AS cc
      FROM landed_articles)
WHERE pos IS NOT NULL GROUP BY 1, 2
"""


def content_length_profile(landed: DataFrame, prefixes: Sequence[str] = PREFIXES) -> DataFrame:
    rows = landed.select("extraction_date", "content",
                         text.clean_content(F.col("content"), prefixes).alias("cc"))
    kept = F.col("content").isNotNull() & (F.col("cc") != "")
    length = F.when(kept, F.length("cc"))
    return rows.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("content").isNull(), 1).otherwise(0)).cast("long").alias("null_content"),
        F.sum(F.when(F.col("content").isNotNull() & (F.col("cc") == ""), 1).otherwise(0))
        .cast("long").alias("empty_after_clean"),
        F.min(length).alias("min_chars"), F.max(length).alias("max_chars"),
        F.avg(length).alias("avg_chars"))


def run_content_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: missing and empty bodies, and the length of the rest."""
    return content_length_profile(Tables(spark, tables_dir).landed_articles)


CONTENT_LENGTH_PROFILE_SQL = f"""
SELECT extraction_date, count(*) AS rows, count(*) FILTER (WHERE content IS NULL) AS null_content,
       count(*) FILTER (WHERE content IS NOT NULL AND cc = '') AS empty_after_clean,
       CAST(min(length(cc)) FILTER (WHERE cc <> '') AS INTEGER) AS min_chars,
       CAST(max(length(cc)) FILTER (WHERE cc <> '') AS INTEGER) AS max_chars,
       avg(length(cc)) FILTER (WHERE cc <> '') AS avg_chars
FROM (SELECT extraction_date, content, {clean_content_sql('content')} AS cc FROM landed_articles)
GROUP BY 1
"""
