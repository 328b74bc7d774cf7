"""Near-duplicate groups against a comparison of all pairs; all texts are made up."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from feedloom.llm import simhash


def by_definition(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id reachable from each (id, fingerprint)."""
    parent = {i: i for i, _ in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= simhash.MAX_BITS:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


def test_fingerprints(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " \t", "One", "one two three", "a a a a a a", "É É\x0b\x1cx y z"]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 300))) for _ in range(40)]
    for block in (7, simhash.BLOCK):
        monkeypatch.setattr(simhash, "BLOCK", block)
        assert [simhash.text_fingerprint(t) % (1 << 64) for t in texts] == [by_definition(t) for t in texts]


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(6):
            prints.add(centre)
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 6])):
                centre ^= 1 << b
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    found = simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in signed], "fp long"), crowded).collect()
    smallest = {}
    for r in found:
        smallest[r.group] = min(signed[r.fp], smallest.get(r.group, 1 << 64))
    assert len(found) == len(prints)
    assert {signed[r.fp]: smallest[r.group] for r in found} == groups([(p, p) for p in prints])


def test_near_copies_of_one_text_give_no_pairs(spark):
    """Each of many fingerprints around one has a bounded number of links, however many there are."""
    rng = random.Random(4)
    centre, prints = rng.getrandbits(63), set()
    while len(prints) < 900:
        prints.add(centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    close = simhash.close_links(table)
    assert close.count() <= 65 * len(prints)
    near = table.join(simhash.connected_components(close), F.col("fp") == F.col("node")).select("fp", F.col("component").alias("near_group"))
    assert near.count() == len(prints) and simhash.fingerprint_links(near).count() == 0


def test_groups_of_documents(spark):
    rng = random.Random(3)
    base = [rng.choices(["w%d" % i for i in range(500)], k=200) for _ in range(10)]
    rows = [(i, " ".join(base[i % 10][:200 - i // 10])) for i in range(60)] + [(100, None), (101, ""), (102, "?"), (5, "again")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = simhash.near_duplicate_groups(docs)
    unique = [(i, by_definition(t)) for i, t in rows if t != "again"]
    assert {r.doc_id: r.component_id for r in found.where("doc_id <> 5").collect()} == {
        i: g for i, g in groups(unique).items() if i != 5}
    kept = simhash.keep_one_per_group(spark, docs.where("text IS NULL OR text <> 'again'"), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups(unique).values()))
    assert simhash.keep_one_per_group(spark, docs.limit(0), "").count() == 0
