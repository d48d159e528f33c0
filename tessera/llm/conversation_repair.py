"""Repair of damaged conversations at the lowest cost of edits.

A sound conversation is one optional system turn followed by pairs of a user and
an assistant turn. Each turn is kept, given another role or deleted, and empty
turns can be inserted. An iterative-deepening A* search finds the cheapest edits:
depth-first, edits in the order of their letters, under a rising bound, with a
table of the states that failed. The first path that it accepts is the answer.

Long conversations are cut into sections first. In the middle of seven sound,
alternating turns every cheapest repair keeps the turn and inserts nothing: of
three such turns in a row it keeps one at least, as changing all three costs more
than stepping in and out of the alternation, and between two kept turns keeping is
free. So both sides of such a turn can be searched apart, on different machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import durable
from tessera.llm.ordered import in_order, joined_sha256, running_sums

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SOUND, CUT_OFF, TO_DELETE = 0, 1, 2
OPEN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_TURN = {OPEN: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
SECTION = 256


class Repair(NamedTuple):
    """``report``: one row per conversation. ``turns``: the repaired turns, in the
    order of (at, step)."""

    report: DataFrame
    turns: DataFrame


def _least(initial: str, fault: int) -> int:
    """What a turn costs at least, wherever it stands."""
    if fault == TO_DELETE:
        return DELETE
    cost = TRUNCATED if fault == CUT_OFF else 0
    return cost if initial in AFTER else min(DELETE, cost + REROLE)


def _moves(state: int, initial: str, fault: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, turns used, next state) in the order of the letters."""
    wanted = NEXT_TURN[state]
    moves = [("I", INSERT, 0, AFTER[wanted])]
    if initial:
        moves.insert(0, ("D", DELETE, 1, state))
        extra = TRUNCATED if fault == CUT_OFF else 0
        if fault != TO_DELETE:
            if initial == wanted or (initial == "s" and state == OPEN):
                moves.append(("K", extra, 1, AFTER[initial]))
            moves.append(("R", REROLE + extra, 1, AFTER[wanted]))
    return moves


def cheapest_edits(initials: str, faults: list[int], start: int, ends: set[int]) -> tuple[int, str]:
    """The lowest cost and the first of its edit sequences in ASCII order."""
    n = len(initials)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + _least(initials[i], faults[i])
    failed: dict[tuple[int, int], int] = {}  # the largest budget that did not suffice
    known: dict[tuple[int, str, int], list] = {}
    bound = least[0]
    while True:
        path: list[str] = []
        stack = [(0, start, bound, iter([("", 0, 0, start)]))]
        while stack:
            i, state, budget, moves = stack[-1]
            move = next(moves, None)
            if move is None:
                failed[i, state] = max(budget, failed.get((i, state), -1))
                stack.pop()
                if path:
                    path.pop()
                continue
            edit, cost, used, after = move
            at, left = i + used, budget - cost
            if left < least[at] or (edit and left <= failed.get((at, after), -1)):
                continue
            path.append(edit)
            if at == n and after in ends:
                return bound - left, "".join(path)
            here = (after, initials[at], faults[at]) if at < n else (after, "", SOUND)
            if here not in known:
                known[here] = _moves(*here)
            stack.append((at, after, left, iter(known[here])))
        bound += 1


def _per_turn(edits: str) -> list[str]:
    """Edits split by turn: insertions go with the turn after them, those at the
    end with the last turn."""
    parts = [""]
    for e in edits:
        parts[-1] += e
        if e != "I":
            parts.append("")
    last = parts.pop()
    parts[-1] += last
    return parts


def _repair_section(initials: str, faults: list[int], first: bool, last: bool) -> tuple[int, int, str, list[str], list[str]]:
    start = OPEN if first else AFTER["a" if initials[0] == "u" else "u"]
    ends = {OPEN, AFTER_ASSISTANT} if last else {AFTER[initials[-1]]}
    illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
    cost, edits = cheapest_edits(initials, faults, start, ends)
    by_turn, roles, state, i = _per_turn(edits), [], start, 0
    for turn_edits in by_turn:
        role = ""
        for e in turn_edits:
            new = "" if e == "D" else initials[i] if e == "K" else NEXT_TURN[state]
            state = AFTER.get(new, state)
            role += new or "-"
            i += e != "I"
        roles.append(role)
    return cost, illegal, edits, by_turn, roles


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["cost", "illegal", "edits", "by_turn", "roles"]
    for b in batches:
        args = zip(b.initials, b.faults, b.section == 0, ~b.cut, strict=True)
        found = pd.DataFrame([_repair_section(i, list(f), first, last) for i, f, first, last in args], columns=names, index=b.index)
        yield pd.concat([b[["key", "section", "ats"]], found], axis=1)


def _faults(rows: DataFrame) -> DataFrame:
    """The first fault of each turn, and the initial of its role ('?' if empty)."""
    said = F.xxhash64("role", "text"), F.crc32(F.concat_ws("\x00", "role", "text")), F.length("text")
    firsts = rows.groupBy("key", *said).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    cut_off = ~F.col("end").isin(".", "!", "?")
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(cut_off, "truncated").otherwise("none")
    initial = F.when(F.col("role") == "", "?").otherwise(F.substring("role", 1, 1))
    narrow = rows.select("key", "at", "block", initial.alias("initial"), end.alias("end")).join(firsts, "at", "left")
    return narrow.select("key", "at", "block", "initial", fault.alias("fault"))


def _sections(turns: DataFrame) -> DataFrame:
    """(key, section, cut, ats, initials, faults): ``cut`` marks sections that end
    where all cheapest repairs agree."""
    along = Window.partitionBy("key", "block").orderBy("at")

    def sound(step: int) -> Column:
        """Whether the turn ``step`` rows on has no fault and the role that alternation gives it."""
        turn = F.lead(F.struct("initial", "fault"), step).over(along)
        other = F.when(F.col("initial") == "u", "a").otherwise("u")
        role = F.col("initial") if step % 2 == 0 else other
        return F.coalesce((turn["fault"] == "none") & (turn["initial"] == role), F.lit(False))

    calm = F.col("initial").isin("u", "a")
    for step in range(-3, 4):
        calm = calm & sound(step)
    marked = turns.withColumn("calm", calm)
    fresh = ~F.coalesce(F.lag("calm").over(along), F.lit(False)) | (F.col("at") % SECTION == 0)
    marked = marked.withColumn("cut", F.col("calm") & fresh).drop("calm")
    numbered = running_sums(marked, "key", {"cuts": F.col("cut").cast("long")})
    code = F.when(F.col("fault") == "truncated", CUT_OFF).when(F.col("fault") == "none", SOUND).otherwise(TO_DELETE)
    grouped = numbered.groupBy("key", (F.col("cuts") - F.col("cut").cast("long")).alias("section")).agg(
        F.max("cut").alias("cut"), F.array_sort(F.collect_list(F.struct("at", "initial", code.alias("code")))).alias("t")
    )
    return grouped.select("key", "section", "cut", F.col("t.at").alias("ats"), F.array_join("t.initial", "").alias("initials"), F.col("t.code").alias("faults"))


def repair(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repair:
    """Find the faults of each conversation and its cheapest repair.

    ``report`` has key, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles cannot follow each other), cost, and audit, the
    initials of the edits Delete, Insert, Keep and Rerole. ``turns`` has key, at,
    step, role, text and edit.

    Turns count in the order of ``turn``, nulls first, ties by role and text. A
    null role or text is an empty one; an empty text is blank, and a role that is
    neither system, user nor assistant has to change. A repeated row is a duplicate
    turn. Rows with a null key are left out, other columns are ignored.
    ``conversations`` names keys that are reported even if they have no turn, with
    zeros and an empty audit. An empty table gives no row.
    """
    empty = F.lit("")
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), empty).alias("role"), F.coalesce(F.col(text).cast("string"), empty).alias("text"),
    )
    rows = in_order(rows, "key", ["turn", "role", "text"])
    faults = durable(_faults(rows))
    found = durable(
        _sections(faults).mapInPandas(
            _search, f"key {rows.schema['key'].dataType.simpleString()}, section long, ats array<long>, cost long, illegal long, edits string, by_turn array<string>, roles array<string>"
        )
    )
    gap = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("section", "edits"))), lambda s: s["edits"]), "")
    report = (
        rows.groupBy("key").agg(F.coalesce(gap, F.lit(0)).cast("long").alias("gaps"))
        .join(faults.groupBy("key").agg(*counts), "key")
        .join(found.groupBy("key").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit")), "key")
    )
    if conversations is not None:
        report = conversations.select(F.col(key).alias("key")).filter("key is not null").distinct().join(report, "key", "left")
        report = report.na.fill(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).na.fill("", ["audit"])
    return Repair(report.withColumnRenamed("key", key), _repaired(rows, found).withColumnRenamed("key", key))


def _repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The turns that the edits leave."""
    edits = found.select(F.explode(F.arrays_zip("ats", "by_turn", "roles")).alias("e")).select("e.ats", "e.by_turn", "e.roles")
    steps = F.posexplode(F.split("by_turn", "")).alias("step", "edit")
    done = rows.join(edits, rows["at"] == edits["ats"]).select("key", "at", "role", "text", "roles", steps).filter("edit != 'D'")
    new = F.when(F.expr("substring(roles, step + 1, 1)") == "u", "user").otherwise("assistant")
    return done.select(
        "key", "at", "step", F.when(F.col("edit") == "K", F.col("role")).otherwise(new).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit",
    )


def turns_digest(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, sha256) over the ``role:text`` of a conversation's repaired turns,
    one line each."""
    lines = turns.select(key, "at", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return joined_sha256(lines, [key], ["at", "step"], "line", b"\n")
