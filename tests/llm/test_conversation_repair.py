"""Conversation repair against a search through all edits; the turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from reelcat.llm import conversation_repair
from reelcat.llm.conversation_repair import BLANK, DUPLICATE, FINE, TRUNCATED

TURNS = "conv_id long, turn long, role string, text string, fault int"
START = re.compile("(s?(ua)*u?)?")


def cheapest(turns):
    """Cost, audit and repaired turns: the least of all ways to edit the turns."""
    best = None

    def extend(at, cost, audit, out):
        nonlocal best
        roles = "".join(role[:1] for role, _ in out)
        if best and cost > best[0] or not START.fullmatch(roles):
            return
        if at == len(turns):
            if not roles or roles.endswith("a"):
                best = min(best or (cost, audit, out), (cost, audit, out))
        else:
            role, text, fault = turns[at]
            extend(at + 1, cost + 4, audit + "D", out)
            if fault not in (BLANK, DUPLICATE):
                cost_kept = cost + 3 * (fault == TRUNCATED)
                extend(at + 1, cost_kept, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    extend(at + 1, cost_kept + 3, audit + "R", [*out, (new, text)])
        if not audit.endswith("II"):
            for new in ("user", "assistant"):
                extend(at, cost + 3, audit + "I", [*out, (new, "")])

    extend(0, 0, "", [])
    return best


def fault_of(role, text, seen):
    bare = text.strip(" \t\n\v\f\r")
    return BLANK if not bare else DUPLICATE if (role, text) in seen else FINE if bare[-1] in ".!?" else TRUNCATED


def made_turns(seed, count):
    draw = random.Random(seed)
    rows = []
    for conv in range(count):
        turns = sorted(draw.choices(range(8), k=draw.randrange(1, 6)))
        rows += [(conv, t, draw.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                  draw.choice(["One.", "Two!", "Three? ", "four", " \n", None]), -1) for t in turns]
    return rows


@pytest.mark.parametrize("batch", [10000, 2])  # with 2, conversations go on over several batches
def test_repairs_equal_brute_force(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = made_turns(5, 60)
    table = spark.createDataFrame(rows, TURNS).repartition(3)
    found = {r.conv_id: r for r in conversation_repair.audit_conversations(table).collect()}
    repaired = sorted(conversation_repair.repair_conversations(table).collect(), key=lambda r: (r.conv_id, r.position))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv, own in itertools.groupby(rows, key=lambda r: r[0]):
        own = sorted((t, role or " ", text or " ") for _, t, role, text, _ in own)
        seen, turns = set(), []
        for _, role, text in own:
            turns.append((role, text, fault_of(role, text, seen)))
            seen.add((role, text))
        cost, audit, out = cheapest(turns)
        r, faults, numbers = found[conv], [t[2] for t in turns], [t[0] for t in own]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert [(t.role, t.text) for t in repaired if t.conv_id == conv] == out
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED))
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))


def test_long_conversation_and_odd_ids(spark):
    rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 0) for i in range(30000)]
    rows += [(1, None, "user", "Hello.", 0), (1, None, "assistant", "Yes.", 0)]
    found = {r.conv_id: r for r in conversation_repair.audit_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found[None].audit == "K" * 30000 and found[None].cost == found[None].gaps == 0
    assert (found[1].gaps, found[1].audit, found[1].cost) == (0, "IKKI", 6)  # the assistant's turn sorts first
    assert conversation_repair.audit_conversations(spark.createDataFrame([], TURNS)).count() == 0
