"""Repair of conversations against all possible edits, on short chats that the tests make up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hazelake.llm import conversations
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, audit string, id string"
FORM = re.compile("(s?(ua)+)?")


def all_edits(turns):
    """Cheapest (cost, initials, roles) over every way to edit turns of (role initial, kind of fault)."""
    best = None
    gaps = [list(itertools.chain.from_iterable(itertools.product("ua", repeat=n) for n in range(3)))] * (len(turns) + 1)
    options = []
    for role, fault in turns:
        extra = int(fault == "truncated")
        kept = [(extra, "K", role), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        options.append([(3, "D", "")] + (kept if fault not in ("blank", "duplicate") else []))
    for choice in itertools.product(*options):
        for added in itertools.product(*gaps):
            cost = sum(c[0] for c in choice) + 2 * sum(map(len, added))
            if best and cost > best[0]:
                continue
            roles = "".join(itertools.chain.from_iterable(zip(map("".join, added), [*(c[2] for c in choice), ""])))
            if FORM.fullmatch(roles):
                names = "".join("I" * len(a) + e for a, e in zip(added, [*(c[1] for c in choice), ""]))
                best = min(best or (cost, names, roles), (cost, names, roles))
    return best


def kinds(turns):
    faults = {"": 0, "truncated": 4}
    return np.array(["suao".index(r) + faults[f] if f in faults else 8 for r, f in turns], np.int64)


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(1)
    for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4):
        turns = [(rng.choice("suao"), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(n)]
        assert conversations.cheapest_edits(kinds(turns)) == all_edits(turns)[:2], turns


def test_long_conversations_equal_a_walk_turn_by_turn():
    rng = random.Random(2)
    for n in (5, 17, 64, 501):
        turns = [(rng.choice("suuaao"), rng.choice(["", "", "", "truncated", "blank"])) for _ in range(n)]
        ways = {0: (0, "")}  # cheapest edits that lead to each state
        for role, fault in [*turns, ("", "end")]:
            for _ in range(3):
                for state, (cost, edits) in list(ways.items()):
                    to = (2, 2, 3, 2)[state]
                    ways[to] = min(ways.get(to, (9**9, "")), (cost + 2, edits + "I"))
            if fault == "end":
                break
            after = {}
            for state, (cost, edits) in ways.items():
                extra = int(fault == "truncated")
                to = [(state, 3, "D")]
                if fault in ("", "truncated"):
                    to.append(((2, 2, 3, 2)[state], 2 + extra, "R"))
                    kept = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}.get((role, state))
                    to += [(kept, extra, "K")] if kept else []
                for new, more, edit in to:
                    after[new] = min(after.get(new, (9**9, "")), (cost + more, edits + edit))
            ways = after
        assert conversations.cheapest_edits(kinds(turns)) == min(ways[0] if 0 in ways else (9**9, ""), ways.get(3, (9**9, "")))


@pytest.fixture(scope="module")
def chats(spark):
    """Invented chats, among them blank, repeated and unnumbered turns and unknown roles."""
    rng = random.Random(3)
    rows = []
    for chat in range(60):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = rng.choice(["Yes.", "No!", "Well", " \n", "", None, "So it is. \t", f"Number {turn}?"])
            rows += [(chat, rng.choice([turn, turn, turn + 2000, None]), role, text, "x", "y")] * rng.choice([1, 1, 1, 2])
    rows += [(100, turn, ("user", "assistant")[turn % 2], f"{turn}.", None, None) for turn in range(5000)]
    rows += [(None, 1, "user", "Hello?", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_reports_and_repaired_turns(spark, chats):
    expected = spark.createDataFrame([(1,), (200,), (200,)], "conv_id long")
    audits = conversations.audit(chats, expected=expected)
    found = {r["conv_id"]: r for r in conversations.digested(chats, audits).collect()}
    repaired = {}
    for row in conversations.repaired(chats, audits).collect():
        repaired.setdefault(row["conv_id"], {})[row["turn"]] = (row["role"], row["text"])
    keys = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    given = {}
    for row in chats.withColumn("key", keys).collect():
        given.setdefault(row["conv_id"], []).append(row)
    assert set(found) == {*given, 200}
    assert tuple(found[200])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for chat, rows in given.items():
        rows.sort(key=lambda r: (r["turn"] is not None, r["turn"] or 0, r["key"]))
        seen, turns = set(), []
        for row in rows:
            role, text = row["role"] or "", (row["text"] or "").rstrip(" \t\n\v\f\r")
            fault = "" if text[-1:] in (".", "!", "?") else "truncated"
            fault = "blank" if not text else "duplicate" if (role, row["text"]) in seen else fault
            seen.add((role, row["text"]))
            turns.append((role[:1] if role[:1] in ("s", "u", "a") else "o", fault))
        numbers = {r["turn"] for r in rows} - {None}
        report = found[chat]
        assert report["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [
            sum(t[1] == f for t in turns) for f in ("blank", "duplicate", "truncated")
        ]
        assert report["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (report["cost"], report["audit"]) == conversations.cheapest_edits(kinds(turns))
        lines = [f"{role}:{text}" for _, (role, text) in sorted(repaired.get(chat, {}).items())]
        assert report["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert FORM.fullmatch("".join(line[0] for line in lines))
        kept = [r["text"] or "" for r, edit in zip(rows, report["audit"].replace("I", "")) if edit != "D"]
        assert [line.split(":", 1)[1] for line in lines if not line.endswith(":")] == kept


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    audits = conversations.audit(none)
    assert audits.isEmpty() and conversations.repaired(none, audits).isEmpty()
    assert conversations.digested(none, audits).isEmpty()
