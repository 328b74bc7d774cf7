"""Mixing sources of documents to target weights by entropy balancing.

Each source is to give a set number of words. Among all document rates that meet these
constraints, entropy balancing takes those closest to the corpus as it is. In its solution a
document's rate is exp(lambda * size), with one lambda for each source, which minimises a convex dual; no rate
exceeds ``MAX_COPIES``. Newton's method finds all lambdas at once: each step is one distributed sum
over the numbers of documents per source and size. Bounds on both sides keep it from overshooting.

Rates become whole copies without losing or gaining words: per source, sizes are rounded
from the largest down, and what rounding leaves goes to the next smaller size. The
remainder is about half the smallest document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Newton's method stops when every source is this close to its target, or after so many steps.
TOLERANCE, NEWTON_STEPS = 1e-6, 60
WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which documents of one source and size are dealt to be numbered.
PARTS = 4096


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source: ``sources`` (``source``, ``source_size``) with ``target``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share the sum of all
    sizes. No target exceeds ``max_copies`` times its source's size; what that cuts off is
    shared by weight among the others, until none is above. The windows see one short row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = F.col("source_size") * max_copies
    by_room = Window.orderBy("room")
    everywhere = Window.partitionBy()
    # With a common level of words per weight, the sources of least room per weight fill up first.
    filled = (sources.withColumn("weight", weight).withColumn("room", full / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everywhere))
              .withColumn("at_room", F.sum(full).over(by_room) + F.col("room") * (
                  F.sum("weight").over(everywhere) - F.sum("weight").over(by_room)))
              .withColumn("is_full", F.col("at_room") < F.col("total")))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("is_full"), full)).over(everywhere), F.lit(0))
    level = rest / F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everywhere)
    return filled.withColumn("target", F.when(F.col("is_full"), full.cast("double")).otherwise(
        F.least(full.cast("double"), level * F.col("weight")))).select("source", "source_size", "target")


def balanced_rates(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``cells`` (``source``, ``size``, ``rows``) with the ``rate`` at which documents of that size are taken.

    Documents without words have a rate of 1. Lambda is kept for sizes relative to the source's average.
    """
    words = F.col("size") * F.col("rows")
    unbounded = F.lit(float("inf"))
    average = cells.groupBy("source").agg((F.greatest(F.sum(words), F.lit(1)) / F.sum("rows")).alias("average")).withColumnRenamed("source", "s")
    state = targets.join(average, targets.source.eqNullSafe(average.s)).select(
        F.col("source").alias("s"), "target", "average", F.lit(0.0).alias("tilt"), (-unbounded).alias("low"), unbounded.alias("high"))

    def rated(state: DataFrame) -> DataFrame:
        rate = F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("tilt") * F.col("size") / F.col("average")))
        return cells.join(state, cells.source.eqNullSafe(state.s)).withColumn("rate", rate)

    for _ in range(NEWTON_STEPS):
        slope = F.when(F.col("rate") < MAX_COPIES, words * F.col("rate") * F.col("size") / F.col("average"))
        sums = rated(state).groupBy("s", "target", "average", "tilt", "low", "high").agg(
            F.sum(words * F.col("rate")).alias("taken"), F.sum(slope).alias("slope"))
        over = F.col("taken") > F.col("target")
        sums = sums.withColumns({"met": F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target"),
                                 "low": F.when(over, F.col("low")).otherwise(F.col("tilt")),
                                 "high": F.when(over, F.col("tilt")).otherwise(F.col("high"))})
        newton = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope")
        between = (F.when(F.col("high") == unbounded, F.col("tilt") * 2 + 1).when(F.col("low") == -unbounded, F.col("tilt") * 2 - 1)
                   .otherwise((F.col("low") + F.col("high")) / 2))
        moved = F.when(F.col("met"), F.col("tilt")).when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(between)
        state = stored(sums.select("s", "target", "average", moved.alias("tilt"), "low", "high", "met"), "balancing")
        if state.where("NOT met").isEmpty():
            break
        state = state.drop("met")
    return rated(state).select("source", "size", "rows", "rate")


def copies_by_size(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies of all documents of each size of one source; documents without words get one copy each."""
    cells = cells.sort_values("size", ascending=False)
    copies, left = np.zeros(len(cells), np.int64), 0.0
    for k, (size, rows, rate) in enumerate(zip(cells["size"], cells["rows"], cells["rate"])):
        if size == 0:
            copies[k] = rows
            continue
        wanted = rows * rate * size + left
        copies[k] = min(max(round(wanted / size), 0), MAX_COPIES * rows)
        left = wanted - copies[k] * size
    return cells.assign(copies=copies)[["source", "size", "rows", "copies"]]


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    ``doc_id``, ``text_key`` (a hash of id and text), ``source``, ``size`` (words; 0 for NULL),
    ``source_size``, ``target`` (its source's) and ``copies`` (0 to 3). The choice among documents
    of one source and size follows ``text_key``, so reruns agree and rows that repeat each
    other get the same number of copies. An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "source",
                               F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
                   "document-sizes")
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    part = F.pmod("text_key", F.lit(PARTS))
    parts = stored(sizes.groupBy("source", "size", part.alias("part")).agg(F.count("*").alias("rows")), "parts")
    cells = stored(parts.groupBy("source", "size").agg(F.sum("rows").alias("rows")), "sizes")
    copies = (balanced_rates(cells, targets).groupBy("source").applyInPandas(copies_by_size, "source string, size long, rows long, copies long"))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    copies, parts = copies.withColumnsRenamed({"source": "s", "size": "z"}), parts.withColumnsRenamed({"source": "s", "size": "z"})
    offsets = stored(parts.join(copies, parts.s.eqNullSafe(copies.s) & (parts.z == copies.z))
                     .select(parts.s, parts.z, "part", "before", "rows", "copies"), "offsets")
    place = F.rank().over(Window.partitionBy("source", "size", "part").orderBy("text_key")) + F.col("before")
    placed = (sizes.withColumn("part", part)
              .join(offsets.withColumnRenamed("part", "p"),
                    F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p")))
              .withColumn("place", place))
    each = F.floor(F.col("copies") / F.col("rows"))
    return (placed.withColumn("copies", (each + (F.col("place") <= F.col("copies") - each * F.col("rows")).cast("int")))
            .join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")))
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "copies"))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: every document as often as the mix takes it, which may be not at all."""
    copies = mix_sources(docs).groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    same = docs.doc_id.eqNullSafe(copies.doc_id) & (F.xxhash64(docs.doc_id, docs.text) == copies.text_key)
    return (docs.join(copies, same).select(*[docs[c] for c in docs.columns],
                                           F.explode(F.sequence(F.lit(1), copies.copies)).alias("copy")).drop("copy"))
