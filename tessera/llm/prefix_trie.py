"""A trie of the prefixes that conversations share.

Each distinct sequence of first turns is a node. What lies below a node is found by
the Euler-tour technique: every node has an arc that enters it and one that leaves
it, the tour links all arcs in depth-first order, and the difference of the running
sums at a node's two arcs is the sum over its subtree.

The tour is ranked as a list, without walking it. Nodes lie in blocks by their
smallest conversation, so that most links stay inside a block, where pointer
doubling ranks them; only the arcs where the tour changes blocks are left, and
these few are ranked by pointer doubling over joins. The sums travel with the ranks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import durable
from tessera.llm.ordered import in_order, joined_sha256, running_sums

NODE = ["id1", "id2"]
PARENT = ["up1", "up2"]
END = -1
MEMBERS_A_PIECE = 4096


class Trie(NamedTuple):
    """``nodes``: one row per node. ``ends``: (conv_id, depth, member), the node at
    which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, depth, id1, id2, up1, up2, bytes) per turn: its prefix and the one
    before it. An identity is two sums of hashes of (place, turn), so that it can be
    summed in parts; together they have 128 bits."""
    empty = F.lit("")
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), empty).alias("role"), F.coalesce(F.col(text).cast("string"), empty).alias("text"),
    )
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = in_order(rows.withColumns({"said": said, "bytes": F.octet_length("text").cast("long")}), "key", ["turn", "role", "text"], drop=["turn", "role", "text"])
    placed = durable(running_sums(rows, "key", {"depth": F.lit(1).cast("long")}))
    hashes = {n: F.xxhash64(F.lit(n), "depth", "said").cast("decimal(20,0)") for n in NODE}
    summed = running_sums(placed, "key", hashes)
    return durable(summed.select("key", "depth", "bytes", *NODE, *[(F.col(n) - hashes[n]).cast("decimal(38,0)").alias(u) for n, u in zip(NODE, PARENT, strict=True)]))


def _with_links(nodes: DataFrame) -> DataFrame:
    """Nodes with the rows of their parent, first child and next sibling."""
    up = nodes.select(*[F.col(n).alias(u) for n, u in zip(NODE, PARENT, strict=True)], F.col("at").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = durable(nodes.join(up, PARENT, "left"))
    # Children of one parent are linked block by block, then the blocks are.
    inside = Window.partitionBy("parent", "block").orderBy("at")
    groups = nodes.filter("parent is not null").groupBy("parent", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    groups = durable(groups)
    later = groups.select("parent", "block", F.lead("first").over(Window.partitionBy("parent").orderBy("block")).alias("later"))
    linked = nodes.withColumn("sibling", F.lead("at").over(inside)).join(later, ["parent", "block"], "left")
    children = groups.groupBy(F.col("parent").alias("at")).agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    linked = linked.withColumn("sibling", F.coalesce("sibling", "later")).drop("later")
    return linked.join(children, "at", "left").na.fill(0, ["n_children"])


def _rank_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """For both arcs of each node: the arc at which the tour leaves the block after
    it (``END`` at the end of the tour), and the sums up to there. An arc is named
    2 * row of its node, plus 1 if it leaves the node."""
    nodes = nodes.sort_values("at", ignore_index=True)
    at, n = nodes["at"].to_numpy(), len(nodes)
    child, sibling, parent = (nodes[c].fillna(END).to_numpy(np.int64) for c in ("child", "sibling", "parent"))
    down = np.where(child != END, 2 * child, 2 * at + 1)
    on = np.where(sibling != END, 2 * sibling, np.where(parent != END, 2 * parent + 1, END))
    to = np.concatenate([down, on])
    row = np.minimum(np.searchsorted(at, to // 2), n - 1)
    following = np.where((to != END) & (at[row] == to // 2), row + (to % 2) * n, 2 * n)
    sums = {c: np.concatenate([nodes[c].to_numpy(np.int64), np.zeros(n + 1, np.int64)]) for c in ("leaves", "saved")}
    following = np.append(following, 2 * n)
    to = np.append(to, END)
    while (going := np.flatnonzero(following != 2 * n)).size:
        ahead = following[going]
        to[going] = to[ahead]
        for s in sums.values():
            s[going] += s[ahead]
        following[going] = following[ahead]
    out = {"at": at, "to_in": to[:n], "to_out": to[n : 2 * n]}
    for c, s in sums.items():
        out |= {f"{c}_in": s[:n], f"{c}_out": s[n : 2 * n]}
    return pd.DataFrame(out)


RANKED = "at long, to_in long, to_out long, leaves_in long, leaves_out long, saved_in long, saved_out long"


def _rank_crossings(ranked: DataFrame) -> DataFrame:
    """(arc, leaves, saved) for each arc that the tour enters from another block:
    the sums from there to the end of the tour."""
    ways = F.explode(F.array(F.col("to_in"), F.col("to_out")))
    entered = ranked.select(ways.alias("arc")).filter(F.col("arc") != END).distinct()
    ends = ranked.select(F.explode(F.array(*[
        F.struct((2 * F.col("at") + i).alias("arc"), F.col(f"to_{w}").alias("to"), F.col(f"leaves_{w}").alias("leaves"), F.col(f"saved_{w}").alias("saved"))
        for i, w in enumerate(("in", "out"))
    ])).alias("a")).select("a.*")
    arcs = durable(ends.join(entered, "arc", "left_semi"))
    while arcs.filter(F.col("to") != END).limit(1).count():
        ahead = arcs.select(F.col("arc").alias("to"), F.struct("to", "leaves", "saved").alias("next"))
        on = arcs.join(ahead, "to", "left")
        sums = [(F.col(c) + F.coalesce(F.col(f"next.{c}"), F.lit(0))).alias(c) for c in ("leaves", "saved")]
        arcs = durable(on.select("arc", F.coalesce("next.to", F.lit(END)).alias("to"), *sums))
    return arcs.drop("to")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(at, n_leaves, saved_tokens) over each node's subtree, itself included."""
    weights = nodes.select(
        "at", "block", "child", "sibling", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    ranked = durable(weights.groupBy("block").applyInPandas(_rank_block, RANKED))
    crossings = _rank_crossings(ranked)
    here = ranked.select("at", "to_in", "to_out", *[(F.col(f"{c}_in") - F.col(f"{c}_out")).alias(c) for c in ("leaves", "saved")])
    # Where both arcs leave the block by the same way, what follows cancels out.
    apart = here.filter("to_in != to_out")
    for way, sign in (("in", 1), ("out", -1)):
        rest = crossings.select(F.col("arc").alias(f"to_{way}"), (sign * F.col("leaves")).alias("l"), (sign * F.col("saved")).alias("s"))
        apart = apart.join(rest, f"to_{way}", "left").na.fill(0, ["l", "s"])
        apart = apart.withColumns({"leaves": F.col("leaves") + F.col("l"), "saved": F.col("saved") + F.col("s")}).drop("l", "s")
    both = here.filter("to_in = to_out").unionByName(apart)
    return both.select("at", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))


def build(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Trie:
    """The trie of all conversations.

    ``nodes`` has conv_id (the smallest member) and depth, which name a node,
    parent_conv_id (null for the root), n_convs (conversations that start with the
    node's turns), n_children, n_leaves (childless nodes of the subtree) and
    saved_tokens (UTF-8 bytes of text that need not be processed again if the turns
    that conversations share are processed once, over the subtree).

    Turns count in the order of ``turn``, nulls first, ties by role and text. A null
    role or text is an empty one. Repeated rows are turns of their own. Rows with a
    null key are left out, other columns are ignored. ``conversations`` names
    conversations that may have no turn; these end at the root. Without any
    conversation there is no node.
    """
    prefixes = _prefixes(turns, key, turn, role, text)
    last = prefixes.groupBy("key").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("key", "last.*")
    if conversations is not None:
        ids = conversations.select(F.col(key).alias("key")).filter("key is not null").distinct()
        last = ids.join(last, "key", "full").na.fill(0, ["depth"])
    zero = F.lit(0).cast("decimal(38,0)")
    last = durable(last.withColumns({n: F.coalesce(n, zero) for n in NODE}))
    root = last.agg(F.min("key").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("bytes"),
        *[zero.alias(n) for n in NODE], *[F.lit(None).cast("decimal(38,0)").alias(u) for u in PARENT],
    )
    nodes = prefixes.groupBy("depth", *NODE, *PARENT).agg(F.min("key").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"))
    nodes = durable(_with_links(in_order(nodes.unionByName(root), "conv_id", ["depth"])))
    full = nodes.join(_subtree_sums(nodes), "at").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    ends = last.join(nodes.select("conv_id", F.col("depth").alias("at_depth"), *NODE), NODE)
    return Trie(full, ends.select("conv_id", "depth", F.col("key").alias("member")))


def ends_digest(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, sha256) over the integer ids of the conversations that end at
    a node, ascending and joined by commas."""
    piece = F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda m: m.cast("string")), ",")
    pieces = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / MEMBERS_A_PIECE).alias("part")).agg(piece.alias("ids"))
    return joined_sha256(pieces, ["conv_id", "depth"], ["part"], "ids", b",")
