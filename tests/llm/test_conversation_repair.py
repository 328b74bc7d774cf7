"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from feedloom.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost, letters and repaired turns by trying every edit at every place, up to three insertions in a row."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def best(at, state, inserted):
        found = [(0, "", ())] if at == len(turns) and state in ("", "a") else []

        def add(price, letter, text, rest):
            if rest:
                found.append((price + rest[0], letter + rest[1], text + rest[2]))
        if inserted < 3:
            for role in ("user", "assistant"):
                if role[0] in follows[state]:
                    add(5, "I", (f"{role}:",), best(at, role[0], inserted + 1))
        if at < len(turns):
            _, role, text, fault = turns[at]
            add(2, "D", (), best(at + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] and role[0] in follows[state]:
                    add(extra, "K", (f"{role}:{text}",), best(at + 1, role[0], 0))
                for new in ("user", "assistant"):
                    if new[0] in follows[state]:
                        add(extra + 1, "R", (f"{new}:{text}",), best(at + 1, new[0], 0))
        return min(found, default=None)

    return best(0, "", 0)


def check(turns):
    (row,) = cr.audit_conversation(1, iter(turns))
    cost, letters, lines = cheapest(tuple(turns))
    assert row[6:] == (cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()), turns
    assert SOUND.fullmatch("".join(line[0] for line in lines))


def test_equals_plain_search():
    pick = random.Random(4)
    for _ in range(3000):
        roles = pick.choice([["user"], ["assistant"], ["user", "assistant"], ["system", "user", "assistant", "tool", ""]])
        faults = pick.choice([[""], ["", "", "truncated"], ["", "blank", "duplicate", "truncated"], ["blank"]])
        check([cr.Turn(k, pick.choice(roles), f"t{k}.", pick.choice(faults)) for k in range(pick.randrange(10))])


def test_few_edits_stay_open_in_a_long_conversation():
    def most_open(roles, faults):
        repair, most = cr.Repair(), 0
        for k in range(5000):
            repair.add(cr.Turn(k, roles[k % len(roles)], "x.", faults[k % len(faults)]))
            open_nodes, depth = {id(n): n for _, _, n in repair.survivors.values()}, 0
            for node in open_nodes.values():
                steps = 0
                while node is not repair.root:
                    node, steps = node.parent, steps + 1
                depth = max(depth, steps)
            most = max(most, depth)
        return most

    assert most_open(["user", "assistant"], [""]) < 10
    assert most_open(["user", "assistant", "assistant"], ["", "", "", "blank"]) < 30
    assert most_open(["user"], ["duplicate"]) < 10


def test_tables(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", "Hi."), (1, 9, "user", "And"),
            (2, None, "user", None), (2, None, None, "Who?"), (None, 3, "assistant", "No id."), (3, 2, "system", " \t"),
            (2 ** 60 + 1, 1, "user", "Long id."), (2 ** 60 + 1, 2, "assistant", "x" * 200_000 + ".")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: r for r in cr.audit_conversations(turns.repartition(3)).collect()}
    assert set(found) == {1, 2, 3, None, 2 ** 60 + 1}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (6, 0, 2, 1, 2, 6, "KKDDD")
    two = found[2]
    assert (two.gaps, two.blank, two.cost, two.audit) == (0, 1, 4, "DD")
    assert (found[3].blank, found[3].audit) == (1, "D")
    assert found[2 ** 60 + 1].audit == "KK"
    edits = cr.repair_conversations(turns).where("conv_id = 1").orderBy("place").collect()
    assert [(e.edit, e.turn, e.role) for e in edits[:3]] == [("K", 0, "user"), ("K", 1, "assistant"), ("D", 1, "assistant")]
    assert cr.audit_conversations(turns.where("false")).count() == 0
