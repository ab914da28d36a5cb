"""Repairing conversations, against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from crashlens.llm.conversations import Repairs, compressed, repair_report

SCHEMA = "extra string, conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    """The first fault of each (role, text) row."""
    seen, out = set(), []
    for role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text or "")
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def every_repair(rows, found, most_inserts=3):
    """The cheapest (cost, audit, repaired rows) among all edits with few inserts."""
    best = None
    for length in range(len(rows), len(rows) + most_inserts + 1):
        for audit in product("DIKR", repeat=length):
            if sum(edit != "I" for edit in audit) != len(rows):
                continue
            ways = [(0, [])]
            left = list(zip(rows, found))
            for edit in audit:
                if edit == "I":
                    ways = [(c + 2, [*out, (NAMES[r], "")]) for c, out in ways for r in "ua"]
                    continue
                (role, text), fault = left.pop(0)
                extra = fault == "truncated"
                if edit == "D":
                    ways = [(c + 3, out) for c, out in ways]
                elif fault in ("blank", "duplicate"):
                    ways = []
                elif edit == "K":
                    ways = [(c + extra, [*out, (role, text)]) for c, out in ways]
                else:
                    ways = [(c + 2 + extra, [*out, (NAMES[r], text)]) for c, out in ways for r in "ua"]
            for cost, out in ways:
                if re.fullmatch("(s?(ua)+)?", "".join((role or " ")[0] for role, _ in out)):
                    best = min(best or (99, "", []), (cost, "".join(audit), out), key=lambda w: w[:2])
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Well", " ", None, "So it is?\n", "Ends. \t"]
    rows, expected = [], {}
    for conv in range(60):
        turns = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
                 for t in sorted(rng.sample(range(9), rng.randint(1, 4)))]
        found = faults([t[1:] for t in turns])
        cost, audit, out = every_repair([t[1:] for t in turns], found)
        initials = [(role or " ")[0] for _, role, _ in turns]
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        expected[conv] = (turns[-1][0] - turns[0][0] + 1 - len(turns), *(found.count(f) for f in ("blank", "duplicate", "truncated")),
                          sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, digest)
        rows += [("x", conv, *turn) for turn in turns]
    rng.shuffle(rows)
    got = repair_report(spark, spark.createDataFrame(rows, SCHEMA))
    assert {row[0]: tuple(row[1:]) for row in got.collect()} == expected


def test_rules_change_no_result():
    rng = random.Random(8)
    plain, rules = Repairs([]), ["ua", "UA", "sd", "一一", "七u", "dd"]
    for _ in range(300):
        turns = "".join(rng.choice("suaxdSUAXuaua") for _ in range(rng.randint(0, 40)))
        assert Repairs(rules)(compressed(turns, rules)) == plain(turns)


def test_odd_conversations(spark):
    rows = [("x", None, 0, "user", "No id."), ("x", None, 1, "assistant", "Still one."),
            ("x", 1, None, "assistant", "Last."), ("x", 1, 3, "user", "First?"), ("x", 1, 3, "user", "First?"),
            *(("x", 2, i, "ua"[i % 2] + "x", f"{i}.") for i in range(3_000))]
    listed = spark.createDataFrame([(1,), (2,), (7,), (None,), (7,)], "conv_id long")
    got = {row["conv_id"]: row for row in repair_report(spark, spark.createDataFrame(rows, SCHEMA), listed).collect()}
    assert len(got) == 4 and got[None]["audit"] == "KK" and got[None]["cost"] == 0
    assert (got[1]["duplicate"], got[1]["gaps"], got[1]["cost"], got[1]["audit"]) == (1, 0, 7, "IKKDI")
    assert got[2]["audit"] == "K" * 3_000 and got[2]["cost"] == 0
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[7]) == (7, 0, 0, 0, 0, 0, 0, "", empty)
    assert repair_report(spark, spark.createDataFrame([], SCHEMA)).count() == 0
