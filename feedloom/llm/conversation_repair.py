"""Repair of conversations with the fewest, cheapest edits.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Blank and repeated turns are deleted. The others can be
kept, given another role or deleted, and empty turns can be inserted; ``COSTS`` holds the prices.

Viterbi's algorithm finds the cheapest edits: for each state that the conversation can be in
after a turn, one survivor holds the best way there. The survivors' edits form a tree. As soon as all
survivors descend from one edit, that edit is final; it is emitted and forgotten. So a conversation
is read once, as a stream, and only turns that are still open are held. Among equally cheap ways
the one whose letters (``D``, ``I``, ``K``, ``R``) come first in the alphabet wins. Survivors are
ranked by all their open edits, so that a tie compares the whole of them and yet takes one step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
#: Price of each edit, and of leaving a turn in place that breaks off.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
#: States are named after the last turn's initial, "" before the first one. What may follow each, and what ends well.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
CLOSING = {"": "", "a": "", "u": "a", "s": "ua"}
#: The most that it costs, from the first state on, to do as the best way from the second one does.
DETOUR = {("a", ""): 2, ("a", "s"): 0, ("a", "u"): 5, ("u", "a"): 5, ("u", ""): 7, ("u", "s"): 5, ("s", ""): 10,
          ("s", "u"): 5, ("s", "a"): 10, ("", "s"): 0, ("", "a"): 0, ("", "u"): 5}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str          # "blank", "duplicate", "truncated" or ""


class Edit(NamedTuple):
    """What happens to a turn, and its role and text afterwards. An inserted one has no ``turn``."""

    letter: str
    turn: int | None
    role: str
    text: str


class Node:
    """An edit of one turn that survivors build on. ``inserted`` and ``role`` are initials."""

    __slots__ = ("parent", "children", "turn", "letters", "roles")

    def __init__(self, parent: Node | None, turn: Turn | None, letters: str, roles: str):
        self.parent, self.children, self.turn, self.letters, self.roles = parent, [], turn, letters, roles
        if parent:
            parent.children.append(self)

    def release(self) -> None:
        """Forget this edit and those before it that nothing builds on any more."""
        node = self
        while node.parent and not node.children:
            node.parent.children.remove(node)
            node = node.parent

    def edits(self) -> Iterator[Edit]:
        for letter, role in zip(self.letters, self.roles):
            if letter == "I":
                yield Edit("I", None, ROLES[role], "")
            elif letter == "R":
                yield Edit("R", self.turn.turn, ROLES[role], self.turn.text)
            else:
                yield Edit(letter, self.turn.turn, self.turn.role, self.turn.text)


@lru_cache(maxsize=None)
def moves(initial: str, fault: str) -> list[tuple[str, str, int, str, str]]:
    """Every way to handle a turn: state before, state after, cost, letters and initials.

    A turn is inserted only right before one that stays: further ahead of it the letters would
    come later in the alphabet, and no state needs two.
    """
    found = [(state, state, COSTS["D"], "D", "-") for state in FOLLOWS]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state in FOLLOWS:
        for inserted in ("", *(i for i in ROLES if i in FOLLOWS[state])):
            now = FOLLOWS[inserted or state]
            price = extra + COSTS["I"] * len(inserted)
            letters = "I" * len(inserted)
            if initial and initial in now:
                found.append((state, initial, price + COSTS["K"], letters + "K", inserted + initial))
            found += [(state, role, price + COSTS["R"], letters + "R", inserted + role) for role in ROLES if role in now]
    return found


class Repair:
    """Repairs one conversation whose turns are added in order."""

    def __init__(self):
        self.root = Node(None, None, "", "")
        #: Cost, rank and last edit of the best way to each state.
        self.survivors: dict[str, tuple[int, int, Node]] = {"": (0, 0, self.root)}

    def add(self, turn: Turn) -> list[Edit]:
        """Edits that are final by now."""
        best: dict[str, tuple[int, int, str, str, Node]] = {}
        for before, after, price, letters, roles in moves(turn.role[:1], turn.fault):
            if before in self.survivors:
                cost, rank, node = self.survivors[before]
                way = (cost + price, rank, letters, roles, node)
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        kept = {state: way for state, way in best.items()
                if not any(other != state and best[other][0] + DETOUR[other, state] < way[0] for other in best)}
        held = turn._replace(text="") if turn.fault in ("blank", "duplicate") else turn
        old = [node for _, _, node in self.survivors.values()]
        self.survivors = {state: (cost, place, Node(node, held, letters, roles)) for place, (state, (cost, _, letters, roles, node))
                          in enumerate(sorted(kept.items(), key=lambda item: item[1][1:3]))}
        for node in old:
            node.release()
        return self._settled()

    def _settled(self) -> list[Edit]:
        edits: list[Edit] = []
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            edits += self.root.edits()
        return edits

    def finish(self) -> tuple[list[Edit], int]:
        """All edits that were still open, and the cost of the whole repair."""
        cost, _, closing, node = min((cost + COSTS["I"] * len(CLOSING[state]), rank, CLOSING[state], node)
                                     for state, (cost, rank, node) in self.survivors.items())
        node = Node(node, None, "I" * len(closing), closing)
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        return [edit for node in reversed(path) for edit in node.edits()], cost


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order within one partition, with ``again``: whether role and text came earlier.

    Turns of equal number follow each other by role and text. The earliest of equal turns is found by a
    grouped minimum, so that no task has to remember all texts of a long conversation.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    first = (turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").withColumnsRenamed({"conv_id": "c", "role": "r", "digest": "d"}))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    return (turns.join(first, same, "left").select("conv_id", "turn", "role", "text", again.alias("again"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Conversations of ordered rows, each with its turns as a stream."""
    def rows() -> Iterator[tuple[object, Turn]]:
        last = None
        for batch in batches:
            for conversation, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.rstrip(SPACE)
                this = (conversation, turn, role, text)
                fault = ("blank" if not words else "duplicate" if again or this == last
                         else "truncated" if words[-1] not in ENDINGS else "")
                last = this
                yield conversation, Turn(turn, role, text, fault)

    for conversation, its_rows in groupby(rows(), key=lambda row: row[0]):
        yield conversation, (turn for _, turn in its_rows)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _per_partition(turns: DataFrame, results: Callable[[object, Iterator[Turn]], Iterator[tuple]], columns: list[tuple[str, T.DataType, pa.DataType]]) -> DataFrame:
    """``results`` of every conversation, as rows of ``conv_id`` and ``columns``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *((name, kind) for name, _, kind in columns)])
        yield from _in_batches((row for key, its_turns in _conversations(all_batches()) for row in results(key, its_turns)), schema)

    fields = [T.StructField("conv_id", turns.schema["conv_id"].dataType), *(T.StructField(name, kind) for name, kind, _ in columns)]
    return ordered_turns(turns).mapInArrow(work, T.StructType(fields))


def _edits(turns: Iterator[Turn]) -> Iterator[Edit]:
    repair = Repair()
    for turn in turns:
        yield from repair.add(turn)
    yield from repair.finish()[0]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation: ``conv_id``, ``place`` (from 1), ``edit``, ``turn``, ``role``, ``text``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    repaired conversation is what remains without the rows of edit ``D``, whose text may be left out.
    A NULL text is blank, a NULL role no known one, NULL turn numbers come first, and rows without
    ``conv_id`` form one conversation. An empty table gives no rows.
    """
    def rows(conversation: object, its_turns: Iterator[Turn]) -> Iterator[tuple]:
        for place, edit in enumerate(_edits(its_turns), 1):
            yield conversation, place, edit.letter, edit.turn, edit.role, edit.text

    return _per_partition(turns, rows, [("place", T.LongType(), pa.int64()), ("edit", T.StringType(), pa.string()),
                                        ("turn", T.LongType(), pa.int64()), ("role", T.StringType(), pa.string()),
                                        ("text", T.StringType(), pa.string())])


def audit_conversation(conversation: object, turns: Iterator[Turn]) -> Iterator[tuple]:
    """Faults, cheapest repair and a digest of the repaired text of one conversation, read as a stream."""
    repair, faults, letters = Repair(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
    illegal, numbers, lowest, before = 0, 0, None, None
    digest, newline = hashlib.sha256(), b""

    def take(edits: list[Edit]) -> None:
        nonlocal newline
        letters.append("".join(edit.letter for edit in edits))
        for edit in edits:
            if edit.letter != "D":
                digest.update(newline + f"{edit.role}:{edit.text}".encode("utf-8", "surrogatepass"))
                newline = b"\n"

    for turn in turns:
        if turn.fault:
            faults[turn.fault] += 1
        illegal += before is not None and before.role[:1] + turn.role[:1] not in ("su", "ua", "au")
        if turn.turn is not None and (before is None or before.turn != turn.turn):
            lowest = turn.turn if lowest is None else lowest
            numbers += 1
        before = turn
        take(repair.add(turn))
    rest, cost = repair.finish()
    take(rest)
    gaps = before.turn - lowest + 1 - numbers if numbers else 0
    yield (conversation, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest())


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, and cost, letters and outcome of its repair.

    Takes what ``repair_conversations`` takes. ``gaps`` counts numbers missing between the first and the
    last turn, ``illegal`` neighbours whose roles don't follow each other, ``audit`` holds the edits'
    letters and ``repaired_sha256`` is the digest of the repaired turns as lines of ``role:text``.
    """
    counts = [(name, T.LongType(), pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return _per_partition(turns, audit_conversation, [*counts, ("audit", T.StringType(), pa.string()),
                                                      ("repaired_sha256", T.StringType(), pa.string())])
