"""Exact deduplication against plain grouping by text; all texts are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from feedloom.llm import exact_dedup


def expected(rows):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    out = []
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def sentences(rng, n):
    return "".join("".join(rng.choices("abc É", k=rng.randrange(5, 90))) + rng.choice([". ", "!\n", "\n\n"]) for _ in range(n))


ROWS = [(1, "Same Text"), (2, "same text"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "same text"),
        (8, "same text"), (None, "same text"), (None, "alone"), (9, "x" * 30000), (10, "X" * 30000), (11, "x" * 29999)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "keep", 1) for i, t in rows], "doc_id long, text string, keep_id string, r int")


def test_groups(spark):
    rng = random.Random(1)
    texts = [sentences(rng, 60) for _ in range(8)]
    near = [t[:-9] + "different" for t in texts]
    rows = ROWS + list(enumerate(texts * 3 + near, 100))
    found = exact_dedup.duplicate_groups(table(spark, rows))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_clashing_digests_do_not_merge_texts(spark):
    rng = random.Random(2)
    rows = ROWS + list(enumerate([sentences(rng, 30) for _ in range(12)] * 2, 100))
    found = exact_dedup.duplicate_groups(table(spark, rows), digest=lambda chunk: F.length(chunk).cast("long") % 2)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_chunks_rebuild_the_text(spark):
    rng = random.Random(3)
    texts = [sentences(rng, 80), "no break " * 2000, "", "\n"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    parts = [r.c for r in docs.select(exact_dedup.chunks(F.col("text")).alias("c")).collect()]
    assert sorted("".join(p) for p in parts) == sorted(texts)
    assert max(len(c) for p in parts for c in p) <= exact_dedup.MAX_CHUNK


def test_stage_keeps_one_row_of_each_text(spark):
    docs = table(spark, ROWS)
    out = exact_dedup.drop_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted((r.doc_id or -1, len(r.text)) for r in out.collect()) == [
        (-1, 5), (3, 10), (5, 0), (6, 1), (7, 1), (8, 9), (10, 30000), (11, 29999)]
    assert exact_dedup.drop_duplicates(spark, docs.limit(0), "").count() == 0
