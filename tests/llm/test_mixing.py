"""Targets, rates and copies of a mix; all documents are made up."""

import math
import random

from feedloom.llm import mixing


def shared_out(sizes):
    """Targets by sharing again and again what sources cannot take; source names in order."""
    weights = dict(zip(sizes, [5, 2, 1] * len(sizes)))
    targets, rest, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), list(sizes)
    while rest > 1e-6 and free:
        total, give, rest = sum(weights[s] for s in free), rest, 0.0
        for s in list(free):
            targets[s] += give * weights[s] / total
            if targets[s] >= 3 * sizes[s]:
                rest += targets[s] - 3 * sizes[s]
                targets[s] = 3.0 * sizes[s]
                free.remove(s)
    return targets


def corpus(spark, rows):
    return spark.createDataFrame([(i, " ".join(["w"] * n) if n is not None else None, s, 1) for i, n, s in rows],
                                 "doc_id long, text string, source string, size int")


def test_targets(spark):
    rng = random.Random(1)
    for sizes in [{"a": 10, "b": 10}, {"B": 5, "a": 0, "é": 1000, None: 7}, {"x": 0}, {"a": 1000, "b": 1, "c": 1, "d": 50},
                  {f"s{i:02}": rng.randrange(1, 10 ** rng.randrange(1, 6)) for i in range(30)}]:
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        expected = shared_out(sizes)
        assert all(math.isclose(found[s], expected[s], abs_tol=1e-6) for s in sizes), (sizes, found, expected)


def plain_rates(sizes, target):
    """Rates of one source's documents by halving the interval that holds lambda."""
    rates = lambda tilt: [min(3.0, math.exp(min(700.0, tilt * size))) for size in sizes]
    low, high = -800.0, 800.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if sum(map(float.__mul__, rates(middle), map(float, sizes))) > target else (middle, high)
    return rates(low)


def test_rates_equal_those_of_a_plain_solver(spark):
    rng = random.Random(3)
    sources = {"much less": ([1, 2, 3, 50, 400] * 5, 0.05), "less": ([rng.randrange(1, 99) for _ in range(50)], 0.6), "same": ([5, 6], 1.0),
               "more": ([rng.randrange(1, 3000) for _ in range(50)], 1.7), "nearly all": ([7, 80, 900], 2.99), None: ([4, 4, 4], 3.0)}
    cells = [(name, size, sizes.count(size)) for name, (sizes, _) in sources.items() for size in sorted(set(sizes))] + [("less", 0, 9), ("none", 0, 3)]
    targets = [(name, sum(sizes) * share) for name, (sizes, share) in sources.items()] + [("none", 0.0)]
    found = mixing.balanced_rates(spark.createDataFrame(cells, "source string, size long, rows long"),
                                  spark.createDataFrame(targets, "source string, target double")).collect()
    assert len(found) == len(cells)
    for name, (sizes, share) in sources.items():
        expected = dict(zip(sizes, plain_rates(sizes, sum(sizes) * share)))
        for r in found:
            if r.source == name and r.size:
                assert math.isclose(r.rate, expected[r.size], rel_tol=1e-3, abs_tol=1e-4), (r, expected)
    assert all(r.rate == 1 for r in found if r.size == 0)


def test_mix_meets_targets_with_whole_documents(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 2, 3, 5, 40, 400]), rng.choice(["hot"] * 6 + ["b", "c", "d"])) for i in range(600)]
    rows += [(1000, 0, "b"), (1001, None, None), (1002, 3, None), (None, 4, "b"), (1, rows[1][1], rows[1][2])]
    docs = corpus(spark, rows)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    taken = {}
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    for r in found:
        assert abs(taken[r.source] - r.target) <= 4, r
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, again), key=repr)
    mixed = mixing.take_mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.take_mix(spark, docs.limit(0), "").count() == 0
