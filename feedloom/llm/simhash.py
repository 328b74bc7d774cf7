"""Near-duplicate documents by SimHash fingerprints.

Each text becomes one 64-bit fingerprint: a bit is set if it is set in more than half
of the hashes of the text's word shingles. Fingerprints that differ in few bits are
linked, and documents that links connect form a component.

Links are found without comparing all pairs. A fingerprint is cut into 32 segments of
two bits, and its vector of set bits per segment is a point in a grid. Moving one bit
moves the point by at most one step, so the Manhattan distance of two points never
exceeds the number of differing bits. If that is at most four, the distance is at most
two in one half of the segments. Each fingerprint is therefore entered, for each half,
in its own cell and in all cells one step away: two points that are two steps apart
share a cell. The pairs of a cell are then verified on all 64 bits.

The many fingerprints around one much copied text would give pairs by the square of their
number. Those of at most two differing bits are therefore linked first, in linear work, and
the grid only looks for links between the groups that this leaves.

A dense cluster could fill a cell with many fingerprints. Cells above ``CROWDED`` are
not paired up: their fingerprints are entered under every value that differs from them
in at most two bits. Two fingerprints share such a value exactly if they differ in at
most four bits, so all that share one are linked to the smallest of them, in linear work.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedloom.operators.components import connected_components
from feedloom.sources.staging import stored
from feedloom.sources.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
#: From about this many fingerprints on, a cell has more pairs than the linear way has rows.
CROWDED = 4096
#: Shingles hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        to = min(at + BLOCK, total)
        parts = map(joined.__getitem__, map(slice, starts[at:to].tolist(), ends[at + size - 1:to + size - 1].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, to - at)
        by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[8 * k:8 * k + 8] += np.bincount(by_byte[:, k], minlength=256) @ BITS_OF_BYTE
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """SimHash fingerprint of each text."""
    return pd.Series([text_fingerprint(t) for t in texts], dtype="int64")


def _half_cells(half: Column) -> Column:
    """Grid cells of one half (32 bits, 16 segments): its own cell and those one step away.

    A cell is a number of two binary digits per segment, each holding the segment's set bits.
    """
    odd = F.lit(0x55555555)
    low, high = half.bitwiseAND(odd), F.shiftrightunsigned(half, 1).bitwiseAND(odd)
    own = low + high
    digit = lambda k: F.shiftright(own, 2 * k).bitwiseAND(F.lit(3))
    up = [F.when(digit(k) < 2, own + F.lit(1 << 2 * k)) for k in range(16)]
    down = [F.when(digit(k) > 0, own - F.lit(1 << 2 * k)) for k in range(16)]
    return F.array_compact(F.array(own, *up, *down))


def grid_cells(prints: DataFrame, *others: str) -> DataFrame:
    """Each ``fp`` entered in its cells of both halves: ``fp``, ``cell`` and ``others``."""
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    return (prints.select("fp", *others, F.explode(F.array(F.struct(F.lit(0).cast("long").alias("side"), low.alias("bits")),
                                                  F.struct(F.lit(1 << 32).alias("side"), high.alias("bits")))).alias("half"))
            .select("fp", *others, "half.side", F.explode(_half_cells(F.col("half.bits"))).alias("cell"))
            .select("fp", *others, (F.col("side") + F.col("cell")).alias("cell")))


def crowded_links(prints: DataFrame) -> DataFrame:
    """Every ``fp`` linked to the smallest one that shares a value at most two bits from both.

    No value is within two bits of more than 2,081 fingerprints, so the groups are bounded.
    """
    bit = lambda i: F.when(F.col(i) < 64, F.expr(f"shiftleft(1L, {i})")).otherwise(F.lit(0).cast("long"))
    near = (prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i"))
            .select("fp", "i", F.explode(F.sequence(F.col("i"), F.lit(64))).alias("j"))
            .select("fp", F.col("fp").bitwiseXOR(bit("i")).bitwiseXOR(bit("j")).alias("near")))
    return (near.select(F.min("fp").over(Window.partitionBy("near")).alias("a"), F.col("fp").alias("b"))
            .where("a <> b"))


def close_links(prints: DataFrame) -> DataFrame:
    """Every ``fp`` linked to the smallest one that shares a value at most one bit from both.

    Fingerprints of up to two differing bits share such a value, so these links connect them, in
    linear work: 65 short rows each. No value is shared by more than 65 fingerprints.
    """
    bits = F.array(F.lit(0).cast("long"), *(F.expr(f"shiftleft(1L, {i})") for i in range(64)))
    near = prints.select("fp", F.explode(bits).alias("bit")).select(F.col("fp").alias("b"), F.col("fp").bitwiseXOR(F.col("bit")).alias("near"))
    shared = stored(near.groupBy("near").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a <> last").drop("last"), "shared-values")
    return near.join(shared, "near").where("a <> b").select("a", "b").distinct()


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between the groups of distinct ``fp`` that at most four differing bits connect.

    ``prints`` has ``fp`` and ``near_group``, the group that closer links have found for it. Only pairs
    of different groups are returned, so copies around one text, which are all alike, give none. In cells of
    more than ``crowded`` members the links returned connect the same fingerprints.
    """
    cells = grid_cells(prints.select("fp"))
    full = stored(cells.groupBy("cell").count().where(F.col("count") > crowded).select("cell"), "crowded-cells")
    usual = grid_cells(prints, "near_group").join(full, "cell", "left_anti")
    a, b = usual.alias("a"), usual.alias("b").hint("merge")
    pairs = (a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.near_group") < F.col("b.near_group"))
                    & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS))
             .select(F.col("a.near_group").alias("a"), F.col("b.near_group").alias("b")))
    groups = prints.select(F.col("fp").alias("f"), "near_group")
    linked = crowded_links(cells.join(full, "cell", "left_semi").select("fp").distinct())
    far = (linked.join(groups.select(F.col("f").alias("a"), F.col("near_group").alias("group_a")), "a")
           .join(groups.select(F.col("f").alias("b"), F.col("near_group").alias("group_b")), "b"))
    return pairs.unionAll(far.select("group_a", "group_b"))


def fingerprint_groups(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Group of every distinct ``fp``: all that links of up to four differing bits connect have the same ``group``."""
    close = connected_components(close_links(prints))
    near = stored(prints.join(close, prints.fp == close.node, "left")
                  .select("fp", F.coalesce("component", "fp").alias("near_group")), "near-groups")
    far = connected_components(fingerprint_links(near, crowded))
    return near.join(far, near.near_group == far.node, "left").select("fp", F.coalesce("component", "near_group").alias("group"))


def near_duplicate_groups(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Group of near-duplicates of every document: ``doc_id``, ``fp``, ``component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``component_id`` is
    the smallest ``doc_id`` that links lead to, the document itself included. Texts that are
    NULL, empty or without words all have fingerprint 0 and so form one group. Rows that
    repeat a ``doc_id`` each get a row; a NULL ``doc_id`` takes its group's smallest id.
    """
    texts = stored(docs.select("doc_id", fingerprint("text").alias("fp")), "fingerprints")
    prints = stored(texts.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = stored(fingerprint_groups(prints.select("fp"), crowded), "fingerprint-groups")
    smallest = prints.join(groups, "fp").groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = stored(groups.join(smallest, "group").select("fp", "component_id"), "groups")
    return texts.join(found, "fp").select("doc_id", "fp", "component_id")


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of each group of near-duplicates, only the document of the smallest id stays."""
    stay = near_duplicate_groups(docs).where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(stay, docs.doc_id.eqNullSafe(stay.doc_id), "left_semi")
