"""Noun phrases and seed-steered keywords of article bodies.

Noun phrases come from a rule-based tagger (capitalisation, stop words, suffixes)
whose adjacent tags are merged. Keywords are ranked by word vectors that are learnt
from the articles themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.batches import in_parts
from feedloom.operators.articles import populated
from feedloom.operators.word_vectors import WORD, WordVectors, learn_word_vectors, place, unit
from feedloom.session import ship_package
from feedloom.sources.tables import Tables

# English function words ignored as candidates and tagged as non-nouns.
STOP_WORDS = (
    "a about above after again against all am an and any are as at be because been before "
    "being below between both but by can could did do does doing down during each few for "
    "from further had has have having he her here hers herself him himself his how i if in "
    "into is it its itself just me more most my myself no nor not now of off on once only or "
    "other our ours ourselves out over own same she should so some such than that the their "
    "theirs them themselves then there these they this those through to too under until up "
    "very was we were what when where which while who whom why will with would you your "
    "yours yourself yourselves near new co op don t s"
).split()

# Seed terms that steer keyword ranking towards the region the feeds cover.
SEED_KEYWORDS = ("raleigh", "chapel hill", "bull city", "durham", "triangle", "north carolina",
                 "nc", "carolina", "fayetteville", "crabtree")

# Suffixes that mark a word as an adjective for the rule-based tagger.
ADJECTIVE_SUFFIXES = ("ous", "ful", "ive", "able", "ible", "al", "ic", "less", "ish")

# ---------------------------------------------------------------- noun phrases

# Frequent verbs of news text that no suffix gives away.
VERBS = (
    "added agree ask became become began begin bought bring brought build built buy call came caught "
    "chose come cut drew drive drove fell felt find flew found gave get gets give gives go goes gone got "
    "grew grow held help hit hold keep kept knew know known laid leave led left let lose lost made make "
    "makes may meant meet met might must need needs paid put ran read rose run said sang sat saw say says "
    "see seek seem seems seen sell send sent set shall shot shut sold sought spent spoke stood take taken "
    "takes taught tell tells think thought threw told took try understood want wants went win won wore "
    "write wrote"
).split()

# Participles (but not nouns such as "speed" or "building") and adverbs.
_VERB_PATTERN = r"[^e]ed$|(?<!^.|build|meet|even|morn)ing$|[^aeiou](?<!supp|assemb|^f)ly$"
_ADJ_PATTERN = "(?:" + "|".join(ADJECTIVE_SUFFIXES) + ")$"


def _tag(tok: Column, prev: Column, following: Column) -> Column:
    """One letter per token: P proper noun, J adjective, N noun, X anything else.

    A capital at the start of a sentence marks a name only if another capital follows.
    """
    lower = F.lower(tok)
    sentence_start = prev.isNull() | prev.rlike(r"^[.!?]$")
    capital = tok.rlike(r"^\p{Lu}")
    named = ~sentence_start | F.coalesce(following.rlike(r"^\p{Lu}"), F.lit(False))
    return (F.when(tok.rlike(r"^[.!?]$") | lower.isin(STOP_WORDS) | (F.length(tok) < 2), F.lit("X"))
            .when(capital & named, F.lit("P"))
            .when(lower.isin(VERBS) | lower.rlike(_VERB_PATTERN), F.lit("X"))
            .when(lower.rlike(_ADJ_PATTERN), F.lit("J"))
            .otherwise(F.lit("N")))


# Adjacent tokens merge as proper noun + proper noun, noun + noun, adjective +
# adjective and adjective + noun. Whether a token joins the phrase before it
# depends only on the two tokens' tags, so the phrases are the maximal matches
# of this pattern over the tag letters: proper-noun runs, adjective runs ending
# in nouns, and noun runs of two or more. A lone noun or adjective is no phrase.
_MARK = "\u0001"
_PHRASES = (f"(?:{_MARK}P:[^{_MARK}]*)+"
            f"|(?:{_MARK}J:[^{_MARK}]*)+(?:{_MARK}N:[^{_MARK}]*)+"
            f"|(?:{_MARK}N:[^{_MARK}]*){{2,}}")


def noun_phrases(col: Column) -> Column:
    """Lower-cased noun phrases of a text, in order, repeats kept.

    Tokens are tagged, written into one string as ``<mark><tag>:<word>`` and
    the phrases read back with one regular-expression scan, so the work is
    linear in the length of the text.
    """
    toks = F.regexp_extract_all(col, F.lit(r"\p{L}[\p{L}'\-]*|[.!?]"), 0)
    none = F.array(F.lit(None).cast("string"))
    beside = F.arrays_zip(F.concat(none, toks).alias("prev"), F.slice(toks, 2, F.greatest(F.size(toks), F.lit(1))).alias("next"))
    coded = F.array_join(F.zip_with(toks, F.slice(beside, 1, F.size(toks)), lambda t, b: F.concat(
        F.lit(_MARK), _tag(t, b.getField("prev"), b.getField("next")), F.lit(":"), t)), "")
    found = F.regexp_extract_all(coded, F.lit(_PHRASES), 0)
    return F.transform(found, lambda m: F.lower(F.trim(F.regexp_replace(m, f"{_MARK}[PJN]:", " "))))


def article_noun_phrases(articles: DataFrame, column: str = "cleaned_content") -> DataFrame:
    return articles.select("table_id", noun_phrases(F.col(column)).alias("noun_phrases"))


def run_noun_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned article's lower-cased noun phrases, repeats kept."""
    return article_noun_phrases(populated(Tables(spark, tables_dir).landed_articles))


# ---------------------------------------------------------------- keywords

IGNORED = frozenset(STOP_WORDS)


def text_keywords(text: str | None, vectors: WordVectors, seeds: Sequence[str], top: int,
                  seed_weight: float) -> list[tuple[str, float]]:
    """The ``top`` words nearest to the text's direction blended with that of ``seeds``; ties by code point."""
    words = Counter(word for word in WORD.findall((text or "").lower()) if word not in IGNORED and not word[0].isdigit())
    if not words:
        return []
    wanted = vectors.mean(word for seed in seeds for word in WORD.findall(seed.lower()))
    aim = unit((1 - seed_weight) * vectors.mean(words, words.values()) + seed_weight * wanted)
    scores = np.round(vectors.vectors[[place(word) for word in words]].astype(float) @ aim, 4) + 0.0
    ranked = sorted(zip((-scores).tolist(), words))
    return [(word, 0.0 - score) for score, word in ranked[:top]]


def seeded_keywords(articles: DataFrame, column: str = "cleaned_content", top: int = 5,
                    seeds: Sequence[str] = SEED_KEYWORDS, seed_weight: float = 0.25,
                    keywords: Callable[[str | None], list[tuple[str, float]]] | None = None,
                    corpus: DataFrame | None = None) -> DataFrame:
    """Top ``top`` words per article by similarity to the article blended with the seeds (weights 3:1).

    Word vectors are learnt from ``corpus``, by default the articles themselves. Each article is then
    scored where it lies, in Arrow batches. ``keywords`` can replace the scoring by a model's: it maps
    a text to ranked (keyword, score) pairs.
    """
    spark = articles.sparkSession
    ship_package(spark)
    if keywords is None:
        learnt = learn_word_vectors(articles if corpus is None else corpus, column, IGNORED)
        shared = spark.sparkContext.broadcast(learnt)
        keywords = lambda text: text_keywords(text, shared.value, seeds, top, seed_weight)

    @F.arrow_udf("array<struct<keyword: string, score: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = pa.list_(pa.struct({"keyword": pa.string(), "score": pa.float64()}))
        for part in in_parts(batches):
            yield pa.array([[{"keyword": word, "score": score} for word, score in keywords(text) or ()]
                            for text in part.to_pylist()], found)

    return articles.select("table_id", F.posexplode(find(F.col(column))).alias("place", "found")) \
        .select("table_id", (F.col("place") + 1).alias("rank"), "found.keyword", "found.score")


def run_seeded_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five seed-steered keywords of each cleaned article, with scores."""
    return seeded_keywords(populated(Tables(spark, tables_dir).landed_articles))


def keyword_trends(articles: DataFrame, keywords: DataFrame, top: int = 20) -> DataFrame:
    """Per day, the keywords of most articles on it or the landing day before, and their change.

    A keyword that no article has any more is listed with 0 articles, as falling.
    """
    counts = keywords.join(articles.select("table_id", "extraction_date"), "table_id") \
        .groupBy("extraction_date", "keyword").agg(F.count(F.lit(1)).alias("articles"))
    # One row per day.
    days = articles.select("extraction_date").distinct() \
        .withColumn("next_day", F.lead("extraction_date").over(Window.orderBy("extraction_date")))
    before = counts.join(days, "extraction_date").where(F.col("next_day").isNotNull()) \
        .select(F.col("next_day").alias("extraction_date"), "keyword", F.lit(0).alias("articles"),
                F.col("articles").alias("previous"))
    daily = counts.withColumn("previous", F.lit(0)).unionByName(before).groupBy("extraction_date", "keyword") \
        .agg(F.sum("articles").alias("articles"), F.sum("previous").alias("previous"))
    change = F.col("articles") - F.col("previous")
    trend = (F.when(F.col("previous") == 0, "new").when(change > 0, "rising").when(change < 0, "falling")
             .otherwise("steady"))
    by_day = Window.partitionBy("extraction_date") \
        .orderBy(F.greatest("articles", "previous").desc(), F.desc("articles"), "keyword")
    return daily.withColumn("rank", F.row_number().over(by_day)).where(F.col("rank") <= top) \
        .select("extraction_date", "rank", "keyword", "articles", "previous", change.alias("change"),
                trend.alias("trend"))


def run_keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of the top extracted keywords, with rising and falling terms."""
    arts = populated(Tables(spark, tables_dir).landed_articles)
    return keyword_trends(arts, seeded_keywords(arts))

