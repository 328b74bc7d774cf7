"""Human emotion labels: consensus, annotator agreement, a classifier trained on
labelled comments and on the articles' consensus, and daily emotion shares per site.

The classifier is a Spark ML pipeline (tokens -> hashed term frequencies ->
IDF -> multinomial logistic regression), trained and applied on executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import text, tokens, urls
from feedloom.operators.articles import populated
from feedloom.sources.tables import Tables

log = logging.getLogger(__name__)

# The 28 emotion names of the label set, in alphabetical order, neutral included.
EMOTIONS = (
    "admiration", "amusement", "anger", "annoyance", "approval", "caring", "confusion",
    "curiosity", "desire", "disappointment", "disapproval", "disgust", "embarrassment",
    "excitement", "fear", "gratitude", "grief", "joy", "love", "nervousness", "neutral",
    "optimism", "pride", "realization", "relief", "remorse", "sadness", "surprise",
)

CLASSIFIER_TOKENS = 512


def emotion_name(label: Column) -> Column:
    """A label as people type it, without surrounding space and in lower case."""
    return F.lower(text.strip_space(label))


def votes(labels: DataFrame) -> DataFrame:
    """One normalised vote per (table_id, annotator); unknown or NULL labels dropped."""
    return labels.select("table_id", "annotator", emotion_name(F.col("emotion")).alias("emotion")) \
        .where(F.col("emotion").isin(*EMOTIONS)) \
        .dropDuplicates(["table_id", "annotator"])


def consensus(labels: DataFrame) -> DataFrame:
    v = votes(labels)
    per_label = v.groupBy("table_id", "emotion").agg(F.count(F.lit(1)).alias("votes"))
    # Most votes first, ties to the alphabetically first name. Each article has
    # at most 28 candidate rows, so the window sorts tiny groups.
    w = Window.partitionBy("table_id").orderBy(F.desc("votes"), F.asc("emotion"))
    top = per_label.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    annotators = v.groupBy("table_id").agg(F.countDistinct("annotator").alias("n_annotators"))
    return top.join(annotators, "table_id").select(
        "table_id", F.col("emotion").alias("label"), "votes", "n_annotators",
        (F.col("votes") / F.col("n_annotators")).alias("agreement"))


def run_emotion_label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed emotion label per labelled article."""
    return consensus(Tables(spark, tables_dir).emotion_labels)


_NORM_SQL = r"lower(regexp_replace(emotion, '^[\s\x{a0}\x{0b}\x{1c}-\x{1f}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{a0}\x{0b}\x{1c}-\x{1f}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))"
_EMOTIONS_SQL = ", ".join(f"'{e}'" for e in EMOTIONS)
VOTES_SQL = f"""
SELECT DISTINCT ON (table_id, annotator) table_id, annotator, {_NORM_SQL} AS emotion
FROM emotion_labels WHERE {_NORM_SQL} IN ({_EMOTIONS_SQL})
ORDER BY table_id, annotator
"""

EMOTION_CONSENSUS_SQL = f"""
WITH v AS ({VOTES_SQL}),
c AS (SELECT table_id, emotion, count(*) AS votes FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY votes DESC, emotion) AS rn FROM c),
a AS (SELECT table_id, count(DISTINCT annotator) AS n_annotators FROM v GROUP BY 1)
SELECT r.table_id, emotion AS label, votes, n_annotators, votes / n_annotators AS agreement
FROM r JOIN a USING (table_id) WHERE rn = 1
"""


def annotator_agreement(labels: DataFrame) -> DataFrame:
    v = votes(labels)
    c = consensus(labels).select("table_id", F.col("label").alias("consensus"), "n_annotators")
    joined = v.join(c, "table_id")
    return joined.groupBy("annotator").agg(
        F.countDistinct("table_id").alias("labels"),
        F.sum(F.when(F.col("emotion") == F.col("consensus"), 1).otherwise(0)).cast("long").alias("agreed"),
        F.sum(F.when(F.col("n_annotators") >= 2, 1).otherwise(0)).cast("long").alias("shared")) \
        .select("annotator", "labels", "agreed", (F.col("agreed") / F.col("labels")).alias("rate"), "shared")


def run_annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each annotator's rate of agreement with the consensus label."""
    return annotator_agreement(Tables(spark, tables_dir).emotion_labels)


ANNOTATOR_AGREEMENT_SQL = f"""
WITH v AS ({VOTES_SQL}),
c AS (SELECT table_id, emotion, count(*) AS votes FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY votes DESC, emotion) AS rn FROM c),
a AS (SELECT table_id, count(DISTINCT annotator) AS n_annotators FROM v GROUP BY 1),
k AS (SELECT r.table_id, emotion AS consensus, n_annotators FROM r JOIN a USING (table_id) WHERE rn = 1)
SELECT annotator, count(DISTINCT v.table_id) AS labels,
       count(*) FILTER (WHERE v.emotion = k.consensus) AS agreed,
       count(*) FILTER (WHERE v.emotion = k.consensus) / count(DISTINCT v.table_id) AS rate,
       count(*) FILTER (WHERE n_annotators >= 2) AS shared
FROM v JOIN k USING (table_id) GROUP BY annotator
"""


# ---------------------------------------------------------------- classifier

def holdout_flag(seed: int = 7, fraction: float = 0.2):
    """True for a random ``fraction`` of rows; materialise the result before reuse."""
    return F.rand(seed) < F.lit(fraction)


def classifier_text(landed: DataFrame, limit: int = CLASSIFIER_TOKENS) -> DataFrame:
    return populated(landed).select(
        "table_id", "extraction_date", "url",
        tokens.truncate_to_tokens(F.col("cleaned_content"), limit).alias("text"))


def train_emotion_model(train: DataFrame, top_features: int = 100, reg: float = 0.01, vocabulary: int = 1 << 18):
    """Fit tokens -> binary term counts -> chi-squared selection -> multinomial
    logistic regression.

    Emotion cues are a few rare words among many common ones; keeping only the
    terms most associated with the labels stops the common words from drowning
    them. An article without any selected term falls to the intercepts, i.e.
    the prior of the labels. ``vocabulary`` bounds the number of distinct terms,
    the most frequent first.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import (CountVectorizer, RegexTokenizer, StringIndexer,
                                    UnivariateFeatureSelector)

    indexer = StringIndexer(inputCol="label_name", outputCol="label", stringOrderType="alphabetAsc")
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False,
                         toLowercase=True)
    counts = CountVectorizer(inputCol="words", outputCol="tf", minDF=2.0, binary=True,
                             vocabSize=vocabulary)
    select = UnivariateFeatureSelector(featuresCol="tf", outputCol="features", labelCol="label",
                                       selectionMode="numTopFeatures") \
        .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(top_features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=100, regParam=reg)
    return Pipeline(stages=[indexer, tok, counts, select, lr]).fit(train)


def labelled_texts(docs: DataFrame, labels: DataFrame, comments: DataFrame) -> DataFrame:
    """``source``, ``text`` and ``label_name`` of every article with a consensus
    label and of every comment labelled with a known emotion."""
    articles = docs.join(consensus(labels), "table_id") \
        .select(F.lit("articles").alias("source"), "text", F.col("label").alias("label_name"))
    remarks = comments.select(F.lit("comments").alias("source"), F.col("body").alias("text"),
                              emotion_name(F.col("emotion")).alias("label_name")) \
        .where(F.col("text").isNotNull() & F.col("label_name").isin(*EMOTIONS))
    return articles.unionByName(remarks)


def split_holdout(labelled: DataFrame, seed: int = 7) -> DataFrame:
    """``labelled`` with ``holdout``: true for a random fifth and for every text equal to one of it."""
    # The draw is stored, so training and evaluation see the same split.
    drawn = labelled.withColumn("drawn", holdout_flag(seed)).checkpoint()
    held = drawn.where("drawn").select("text", F.lit(True).alias("holdout")).distinct()
    return drawn.drop("drawn").join(held, "text", "left").fillna(False, ["holdout"])


def holdout_report(predicted: DataFrame) -> dict[str, dict]:
    """Per source: held-out texts, the share labelled as people did, and the share of their most frequent label."""
    groups = predicted.groupBy("source", "human").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("label") == F.col("human")).cast("long")).alias("right")).collect()
    report = {}
    for source in ("articles", "comments"):
        rows = [r for r in groups if r["source"] == source]
        n = sum(r["n"] for r in rows)
        report[source] = {f"holdout_{source}": n,
                          "holdout_accuracy": sum(r["right"] for r in rows) / n if n else 0.0,
                          "majority_share": max(r["n"] for r in rows) / n if n else 0.0}
    return report


def classify_emotions(landed: DataFrame, labels: DataFrame, comments: DataFrame, seed: int = 7) -> DataFrame:
    """Label every populated article. The hold-out evaluation rides along as metadata of the
    ``label`` column: ``evaluation`` for articles and ``comment_evaluation`` for comments, each
    with the number held out, ``holdout_accuracy`` and ``majority_share``."""
    from pyspark.ml.functions import vector_to_array

    # The truncated text feeds several fits and a scoring pass: compute it once.
    docs = classifier_text(landed).checkpoint()
    labelled = split_holdout(labelled_texts(docs, labels, comments), seed).checkpoint()
    model = train_emotion_model(labelled.where(~F.col("holdout")))
    names = model.stages[0].labels
    label = F.element_at(F.array(*[F.lit(n) for n in names]), (F.col("prediction") + 1).cast("int"))
    held = labelled.where("holdout").withColumnRenamed("label_name", "human")
    report = holdout_report(model.transform(held).select("source", "human", label.alias("label")))
    log.info("emotion classifier hold-out: %s", report)
    return model.transform(docs).select(
        "table_id",
        label.alias("label", metadata={"evaluation": report["articles"], "comment_evaluation": report["comments"]}),
        F.array_max(vector_to_array(F.col("probability"))).alias("score"))


def run_classify_emotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled comments and articles (a fifth of each held out) and label every cleaned article."""
    t = Tables(spark, tables_dir)
    return classify_emotions(t.landed_articles, t.emotion_labels, t.emotion_comments)


def emotion_trends(landed: DataFrame, predictions: DataFrame) -> DataFrame:
    rows = landed.select("table_id", "extraction_date", urls.url_host(F.col("url")).alias("host")) \
        .join(predictions.select("table_id", "label"), "table_id")
    counts = rows.groupBy("extraction_date", "host", "label").agg(F.count(F.lit(1)).alias("articles"))
    total = F.sum("articles").over(Window.partitionBy("extraction_date", "host"))
    return counts.withColumn("share", F.col("articles") / total)


def run_emotion_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each predicted emotion per site."""
    t = Tables(spark, tables_dir)
    return emotion_trends(t.landed_articles, run_classify_emotions(spark, tables_dir))
