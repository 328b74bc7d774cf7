"""Allow and block rules for URLs, matched through short hash prefixes.

A URL is expanded into expressions: each suffix of its host at a dot, joined with each
prefix of its path at a slash. A rule is such an expression too, so matching is an equality
join. The join key is a short prefix of the expression's SHA-256; the full digest confirms
a hit, and of several rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8
#: What happens to a URL that no rule fits.
OTHERWISE = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict). A path is empty or begins and ends with a slash."""
    for host, path, verdict in rules:
        if path and not (path[0] == path[-1] == "/") or verdict not in ("allow", "block") or not host:
            raise ValueError(f"not a rule: {(host, path, verdict)}")
    rows = [F.struct(*[F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule)]) for rule in rules]
    if not rows:
        return spark.createDataFrame([], "host string, path string, verdict string")
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's. The longest
    rule decides, ``block`` before ``allow`` for two that are equal. URLs without ``://`` and
    NULL have an empty host and path and fit no rule; without a rule, ``otherwise`` is the
    verdict. Every row gets a result, repeated ones too; columns of ``pages`` named like the
    results are replaced.

    No rule has more labels or folders than the longest ones, so URLs are expanded only so far.
    """
    rules = stored(rules.select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
        F.sha2(F.concat("host", "path"), 256).substr(1, PREFIX_DIGITS).alias("prefix"),
        F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("slashes")), "rules")
    urls = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(pages.url), "path": url_path(pages.url)})
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), "most_labels"), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(0), "most_slashes"), lambda n: F.array_join(
        F.concat(F.slice(folders, 1, n), F.array(F.lit(""))), "/"))
    depth = rules.agg(F.coalesce(F.max("labels"), F.lit(1)).alias("labels"),
                      F.coalesce(F.max("slashes"), F.lit(0)).alias("slashes"))
    digests = (urls.where("host <> ''").select("host", "path").distinct()
               .withColumn("most_labels", F.least(F.size(labels), depth.select("labels").scalar()))
               .withColumn("most_slashes", F.least(F.size(folders) - 1, depth.select("slashes").scalar()))
               .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("folders"))
               .select("host", "path", F.explode("folders").alias("folder"), "suffix")
               .select("host", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("digest")))
    rank = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    judged = stored(digests.join(rules, F.col("digest").substr(1, PREFIX_DIGITS) == F.col("prefix"))
                    .where("digest = rule_digest")
                    .groupBy("host", "path").agg(F.max(rank).alias("best"))
                    .select("host", "path", "best.rule", "best.verdict"), "judged-urls")
    return (urls.join(judged, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))))


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and deciding rule for the URL of every page."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rule_table(spark, RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts by testing every rule on every URL.
JUDGE_URLS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                                           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
urls AS (SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '^(?:.*?)://([^/?#]*)', 1, 's'),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '^(?:.*?)://[^/?#]*([^?#]*)', 1, 's') AS path
    FROM pages)
SELECT page_id, u.host, u.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
GROUP BY page_id, u.host, u.path
"""
