"""Repair of conversations against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from phasekit.llm import repair

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(letters: str) -> tuple[int, str]:
    """Cost and edits of the best repair, keeping the best way into each state."""

    def insert(ways: dict) -> dict:
        for _ in range(3):
            for state, (cost, made) in list(ways.items()):
                for role in "ua":
                    if after := FOLLOWS.get((state, role)):
                        ways[after] = min(ways.get(after, (10**9, "")), (cost + 5, made + "I"))
        return ways

    ways = insert({"": (0, "")})
    for letter in letters:
        ahead: dict = {}
        for state, (cost, made) in ways.items():
            tried = [(state, cost + 2, "D")]
            if letter != "-":
                extra = 5 * letter.isupper()
                tried += [(FOLLOWS.get((state, letter.lower())), cost + extra, "K")]
                tried += [(FOLLOWS.get((state, role)), cost + 1 + extra, "R") for role in "ua"]
            for after, price, edit in tried:
                if after is not None:
                    ahead[after] = min(ahead.get(after, (10**9, "")), (price, made + edit))
        ways = insert(ahead)
    return min(ways[state] for state in ("", "a") if state in ways)


def test_edits_are_the_cheapest_and_first():
    own = random.Random(5)
    for turn in range(1500):
        letters = "".join(own.choices("suaxSUAX-", weights=[1, 5, 5, 1, 1, 2, 2, 1, 2], k=own.randrange(1, 12 if turn % 3 else 60)))
        edits, cost = repair.repair(letters)
        assert (cost, "".join(filter(str.isupper, "".join(edits)))) == cheapest(letters), letters
        assert len(edits) == len(letters)


def test_conversations_are_inspected_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "And"), (1, 6, "assistant", " \n"), (None, 1, "user", "Who?"), (None, None, None, None), (2, 1, "tool", "x"),
    ]
    rows += [(3, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(1, 9001)]  # spreads over blocks
    turns = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, place string")
    found = repair.inspect(turns.repartition(7))
    faults = [r.fault for r in found.where("id = 1").orderBy("place").collect()]
    assert faults == [None, None, None, "duplicate", "truncated", "blank"]
    planned = repair.plan_edits(found)
    plans = {r.id: (r.audit, r.cost, r.illegal) for r in planned.collect()}
    assert plans == {1: ("KKKDDD", 6, 1), None: ("DD", 4, 1), 2: ("D", 2, 0), 3: ("K" * 9000, 0, 0)}
    applied = repair.apply_edits(found, planned)
    lines = {1: "system:Be kind.\nuser:Hi!\nassistant:Hello.",
             3: "\n".join(f"{role}:{text}" for c, _, role, text in rows if c == 3)}
    assert {r.id: r.sha256 for r in repair.digests(applied).collect()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in lines.items()}


def test_no_turns(spark):
    found = repair.inspect(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    planned = repair.plan_edits(found)
    assert planned.count() == repair.digests(repair.apply_edits(found, planned)).count() == 0
