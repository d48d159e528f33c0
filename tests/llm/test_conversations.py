"""Conversation operators against plain Python; all turns are made up."""

import hashlib
import heapq
import random

import pytest

from tessera.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, at string"
TEXTS = ["Yes.", "No!", "Why?", "and so", "", " \t", None, "Ünï. "]


def turn_order(turn):
    _, number, role, text, _ = turn
    return (number is not None, number or 0, role or "", text or "")


@pytest.fixture(scope="module")
def turns():
    """Conversations of many shapes: empty, repeated and null turns, ties, and one long enough to be cut into sections."""
    rng = random.Random(5)
    rows = [(None, 0, "user", "Lost.", "x")]
    for conv in range(60):
        for i in range(rng.choice([1, 2, 3, 6, 9])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool", ""])
            rows += [(conv, rng.choice([i, i, None]), role, rng.choice(TEXTS), "x")] * rng.choice([1, 1, 1, 2])
    for i in range(700):
        role = ("user", "assistant")[i % 2] if rng.random() > 0.03 else "user"
        rows.append((99, i, role, f"Turn {i}{rng.choice('.....,')}", "x"))
    rng.shuffle(rows)
    return rows


def by_conversation(rows):
    out = {}
    for row in rows:
        if row[0] is not None:
            out.setdefault(row[0], []).append(row)
    return {k: [(r[2] or "", r[3] or "") for r in sorted(v, key=turn_order)] for k, v in out.items()}


def cheapest(turns):
    """Cost, edits and repaired lines by uniform-cost search over whole paths."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(" \t\n\v\f\r")[-1:]
        faults.append("b" if not end else "d" if turn in seen else "" if end in ".!?" else "t")
        seen.add(turn)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, lines, faults
        if (i, last) in done:
            continue
        done.add((i, last))
        new, wanted = ("a", "assistant") if last == "u" else ("u", "user")
        heapq.heappush(heap, (cost + 3, edits + "I", i, new, (*lines, f"{wanted}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last, lines))
            if faults[i] in ("", "t"):
                extra = 3 * (faults[i] == "t")
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, new, (*lines, f"{wanted}:{text}")))
                if role[:1] == new or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def test_repair_equals_uniform_cost_search(spark, turns):
    fixed = conversation_repair.repair(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(1000,), (None,), (1,)], "conv_id long").union(
        spark.createDataFrame(turns, SCHEMA).select("conv_id")))
    got = {r.conv_id: r for r in fixed.report.collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_repair.turns_digest(fixed.turns).collect()}
    conversations = by_conversation(turns)
    assert set(got) == {1000, *conversations}
    assert tuple(got[1000])[1:] == (0, 0, 0, 0, 0, 0, "")
    for conv, said in conversations.items():
        cost, edits, lines, faults = cheapest(said)
        row = got[conv]
        assert (row.cost, row.audit) == (cost, edits), conv
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, "bdt"))
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        numbers = {r[1] for r in turns if r[0] == conv and r[1] is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        want = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        assert digests.get(conv) == want


def test_trie_equals_counting_all_prefixes(spark, turns):
    rows = turns + [(200 + i, r[1], r[2], r[3], "x") for i in (0, 1, 2) for r in turns if r[0] == 7 + i // 2]
    trie = prefix_trie.build(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(-4,), (None,)], "conv_id long"))
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in trie.nodes.collect()}
    digests = {(r.conv_id, r.depth): r.sha256 for r in prefix_trie.ends_digest(trie.ends).collect()}
    said = {-4: [], **by_conversation(rows)}
    said = {**said, **{c: tuple(t) for c, t in said.items()}}
    members, below = {}, {}
    for conv, path in said.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    for path in sorted(members, key=len, reverse=True):
        children = [below[p] for p in below if len(p) == len(path) + 1 and p[:-1] == path]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves = sum(c[1] for c in children) or 1
        below[path] = (len(children), leaves, saved + sum(c[2] for c in children))
    name = {p: (min(m), len(p)) for p, m in members.items()}
    assert got == {name[p]: (name[p[:-1]][0] if p else None, len(members[p]), *below[p]) for p in members}
    ends = {}
    for conv, path in said.items():
        ends.setdefault(name[path], []).append(conv)
    assert digests == {n: hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for n, c in ends.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    fixed = conversation_repair.repair(none)
    assert fixed.report.count() == 0 and fixed.turns.count() == 0
    assert prefix_trie.build(none).nodes.count() == 0
