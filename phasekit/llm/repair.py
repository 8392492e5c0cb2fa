"""Repairs the turns of conversations with the cheapest edits.

A conversation should alternate between user and assistant, start with the user
after at most one system turn, and end with the assistant. Turns without text and
repeated turns go; others are kept, given the other role or removed, and missing
turns are added as empty ones, whatever costs least. Of equally cheap repairs the
one whose edits read first in the alphabet is taken: D(elete), I(nsert), K(eep),
R(ole changed).

The search runs backwards over the turns with one cost for each state in which a
repaired conversation can stand. It stores these costs at every so many turns
only, about the square root of their number, and computes those between again
while it walks forward and picks the edits.

Rows are sorted and numbered across all tasks, so the turns of a long
conversation are spread out. Its search needs one letter for each turn.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasekit.llm.common import cut, in_slices, whole

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, RENAME, UNFINISHED = 2, 5, 1, 5

#: States of a repaired conversation: nothing yet, after the system turn, after a
#: user turn, after an assistant turn. For each, the role that may follow and the
#: state after it.
NEXT = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
#: What is missing at the end in each state, and its cost.
ENDS = ("", "IuIa", "Ia", "")
END_COSTS = (0, 2 * INSERT, INSERT, 0)

#: A turn's letter is its role's initial, or x; capital if the turn breaks off.
#: Turns that must go are "-", with their initial kept beside them.
GOES = "-"
#: Turns whose letters are gathered before those of a conversation are joined.
BLOCK_BITS = 12


def after(state: int, initial: str) -> int | None:
    """The state after a turn with this initial, or None where it may not stand."""
    if state == 0 and initial == "s":
        return 1
    role, follows = NEXT[state]
    return follows if initial == role else None


@functools.cache
def options(letter: str, ahead: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """Cost to the end, edit and next state of what can be done with the turn
    itself. ``ahead`` holds the costs after it. Differences between the costs of
    the states are small, so few different tuples ever occur."""
    found = [(DELETE + ahead[state], "D", state)]
    if letter != GOES:
        extra = UNFINISHED if letter.isupper() else 0
        kept, (role, follows) = after(state, letter.lower()), NEXT[state]
        if kept is not None:
            found.append((extra + ahead[kept], "K", kept))
        found.append((RENAME + extra + ahead[follows], f"R{role}", follows))
    return found


@functools.cache
def costs(letter: str, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn from those after it."""
    own = [min(options(letter, ahead, state))[0] for state in range(4)]
    second, third = min(own[2], INSERT + own[3]), min(own[3], INSERT + own[2])
    return min(own[0], INSERT + second), min(own[1], INSERT + second), second, third


@functools.cache
def lowered(values: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(value - min(values) for value in values)


@functools.cache
def edits(letter: str, ahead: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The first of the cheapest edits at a turn, with turns inserted before it,
    the state after it, and what they cost."""
    before, made = costs(letter, ahead), ""
    start = before[state]
    while True:
        cheapest = [x for x in options(letter, ahead, state) if x[0] == before[state]]
        role, follows = NEXT[state]
        if INSERT + before[follows] == before[state] and not any(x[1] == "D" for x in cheapest):
            made, state = f"{made}I{role}", follows
            continue
        _, edit, follows = min(cheapest, key=lambda x: x[1])
        return made + edit, follows, start - ahead[follows]


def repair(letters: str) -> tuple[list[str], int]:
    """The edits at each turn, those of the last followed by what is missing at the
    end, and their cost in all."""
    step = math.isqrt(len(letters)) + 1
    ahead, stored = END_COSTS, {}
    for k in range(len(letters) - 1, -1, -1):
        if (k + 1) % step == 0 or k == len(letters) - 1:
            stored[k // step] = ahead
        ahead = lowered(costs(letters[k], ahead))
    found, state, total = [], 0, 0
    for block in range(-(-len(letters) // step)):
        part = letters[block * step:(block + 1) * step]
        aheads = [stored[block]]
        for letter in reversed(part[1:]):
            aheads.append(lowered(costs(letter, aheads[-1])))
        for letter, ahead in zip(part, reversed(aheads), strict=True):
            edit, state, cost = edits(letter, ahead, state)
            found.append(edit)
            total += cost
    found[-1] += ENDS[state]
    return found, total + END_COSTS[state]


def inspect(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
            text_col: str = "text") -> DataFrame:
    """All turns in order, as a written table: ``place`` (ascends within each
    conversation), ``id``, ``turn``, ``role``, ``text`` and ``fault``.

    The fault is ``blank`` for texts of white space alone, else ``duplicate`` if role
    and text were seen earlier in the conversation, else ``truncated`` if the text
    does not end in ``.``, ``!`` or ``?``, else null. Turns without a number come
    first; those with equal numbers are ordered by role and text. Null roles and
    texts count as empty; rows with a null id form one conversation. Other columns
    are not read.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        whole(role_col).alias("role"), whole(text_col).alias("text"))
    # Starts, hashes and row numbers order texts without long sort keys, and let
    # copies of one row spread over tasks.
    order = ["id", "turn", "role", "start", "hash", "number"]
    rows = rows.withColumns({"start": F.substring("text", 1, 100), "hash": F.xxhash64("text"), "number": F.monotonically_increasing_id()})
    rows = cut(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("start", "hash", "number")
               .withColumn("place", F.monotonically_increasing_id()))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    firsts = rows.where(last != "").groupBy("id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    fault = (F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return cut(rows.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
               .select("place", "id", "turn", "role", "text", fault.alias("fault")))


def plan_edits(inspected: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: ``id``, ``audit`` (initials of all
    edits in order), ``cost``, ``illegal`` (neighbouring turns whose roles may not
    follow each other) and ``parts``, the edits by place, for ``apply_edits``."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GOES).when(
        F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    # The turns of a conversation that share a block have places without gaps.
    blocks = inspected.groupBy("id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", initial.alias("role"), letter.alias("letter")))).alias("turns"))
    blocks = blocks.select("id", F.struct("first", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.letter", "").alias("letters")).alias("block"))
    joined = blocks.groupBy("id").agg(F.sort_array(F.collect_list("block")).alias("blocks"))
    kind = inspected.schema["id"].dataType.simpleString()
    part_type = pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.list_(pa.string()))]))

    def plan(blocks: list[dict]) -> tuple[str, int, int, list[dict]]:
        roles = "".join(block["roles"] for block in blocks)
        found, cost = repair("".join(block["letters"] for block in blocks))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        parts, at = [], 0
        for block in blocks:
            parts.append({"first": block["first"], "edits": found[at:at + len(block["roles"])]})
            at += len(block["roles"])
        return "".join(filter(str.isupper, "".join(found))), cost, illegal, parts

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            audits, totals, illegal, parts = zip(*map(plan, batch.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(audits), pa.array(totals, pa.int64()), pa.array(illegal, pa.int64()), pa.array(parts, part_type)],
                names=["id", "audit", "cost", "illegal", "parts"])

    return joined.mapInArrow(run, f"id {kind}, audit string, cost long, illegal long, parts array<struct<first:long,edits:array<string>>>")


def apply_edits(inspected: DataFrame, planned: DataFrame) -> DataFrame:
    """One row for each edit: ``id``, ``place`` and ``step`` (which order a
    conversation), ``edit``, and the ``role`` and ``text`` after it. Turns with edit D
    are no longer part of the conversation."""
    edits_at = planned.select(F.explode("parts").alias("part")).select("part.first", F.posexplode("part.edits").alias("k", "edits")).select(
        (F.col("first") + F.col("k")).alias("place"), F.regexp_extract_all("edits", F.lit("[KD]|[IR][ua]"), F.lit(0)).alias("edits"))
    rows = inspected.join(edits_at, "place").select("id", "place", "role", "text", F.posexplode("edits").alias("step", "edit"))
    role = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant").otherwise(F.col("role"))
    return rows.select("id", "place", "step", F.substring("edit", 1, 1).alias("edit"), role.alias("role"),
                       F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))


def digests(applied: DataFrame) -> DataFrame:
    """``id`` and ``sha256`` of each repaired conversation's ``role:text`` lines. A task
    reads sorted lines one after another and holds none of them."""
    lines = applied.where("edit != 'D'").repartition("id").sortWithinPartitions("id", "place", "step").select(
        "id", F.concat_ws(":", "role", "text").alias("line"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, names = None, ["id", "sha256"]
        for batch in in_slices(batches):
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now is None or now[0] != key:
                    done += [now] if now else []
                    now = key, hashlib.sha256(line.encode())
                else:
                    now[1].update(b"\n" + line.encode())
            kind = batch.schema.types[0]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([h.hexdigest() for _, h in done], pa.string())], names=names)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([now[0]], kind), pa.array([now[1].hexdigest()])], names=names)

    return lines.mapInArrow(run, f"id {applied.schema['id'].dataType.simpleString()}, sha256 string")
