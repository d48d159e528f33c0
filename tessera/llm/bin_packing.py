"""Sharding of documents by best-fit-decreasing bin packing.

Equal texts form a group that stays in one shard. Groups enter by decreasing
size, each into the shard whose remaining capacity fits it most tightly. A
search over capacities finds the smallest one that needs no more shards than
wanted, so the shards come out nearly equal. Groups too large for that get
shards of their own first.

Millions of small groups need not be placed one by one. Groups under a small
fraction of the corpus are first dealt by hash into a fixed number of bundles,
which are placed like groups. So at most ``2 * BUNDLES`` items are ever packed,
whatever the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from heapq import heapreplace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import durable

SHARDS = 16
BUNDLES = 4096
SLOT_CELL = 5_000


class RoomTree:
    """Shards by remaining room, in a balanced tree of two levels: sorted nodes
    that split when full, under a sorted list of their largest entries."""

    def __init__(self, width: int = 64):
        self.width = width
        self.nodes: list[list[tuple[int, int]]] = []
        self.tops: list[tuple[int, int]] = []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        if not self.nodes:
            self.nodes, self.tops = [[entry]], [entry]
            return
        at = min(bisect_left(self.tops, entry), len(self.nodes) - 1)
        node = self.nodes[at]
        insort(node, entry)
        if len(node) > self.width:
            half = len(node) // 2
            self.nodes[at : at + 1] = [node[:half], node[half:]]
            self.tops[at : at + 1] = [node[half - 1], node[-1]]
        else:
            self.tops[at] = node[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room that fits ``size``."""
        at = bisect_left(self.tops, (size, -1))
        if at == len(self.nodes):
            return None
        node = self.nodes[at]
        entry = node.pop(bisect_left(node, (size, -1)))
        if node:
            self.tops[at] = node[-1]
        else:
            del self.nodes[at], self.tops[at]
        return entry


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """A shard for each size, given in decreasing order; new shards open when no
    open one has room. A size over the capacity gets a shard of its own."""
    rooms, out, opened = RoomTree(), [], 0
    for size in sizes:
        found = rooms.take_tightest(size)
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        out.append(found[1])
        rooms.add(found[0] - size, found[1])
    return out


def emptiest_first(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size, given in decreasing order: the one that holds least."""
    loads, out = [(0, s) for s in range(shards)], []
    for size in sizes:
        load, shard = loads[0]
        heapreplace(loads, (load + size, shard))
        out.append(shard)
    return out


def smallest_capacity(sizes: list[int], shards: int) -> list[int]:
    """A shard below ``shards`` for each size, given in decreasing order, with
    the smallest capacity that best-fit-decreasing packing can do with."""
    low, high = max(sizes[0], -(-sum(sizes) // shards)), sizes[0] + -(-sum(sizes) // shards)
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried) < shards:
            best, high = tried, middle
        else:
            low = middle + 1
    return best


def balanced(sizes: list[int], shards: int) -> list[int]:
    """A shard below ``shards`` for each size, given in decreasing order, with
    sums as equal as whole sizes allow.

    Sizes above an even share of what is left get shards of their own. If the
    others cannot be split evenly, a capacity that fits them leaves shards
    empty; then each goes to the emptiest shard instead.
    """
    alone, left = 0, sum(sizes)
    while alone < len(sizes) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))

    def unevenness(placed: list[int]) -> int:
        loads = [0] * free
        for size, shard in zip(rest, placed, strict=True):
            loads[shard] += size
        return sum(load * load for load in loads)

    best = min(smallest_capacity(rest, free), emptiest_first(rest, free), key=unevenness)
    return [*range(alone), *[alone + s for s in best]]


def _bundle(group: Column) -> Column:
    return F.pmod(group, F.lit(BUNDLES))


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """(key, size, text_crc32, shard, slot) per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; shards have nearly equal sums
    of sizes. Equal texts share a shard, and null counts as the empty text. A
    group larger than an even share fills a shard by itself, and the others
    share the rest. ``slot`` numbers the rows of a shard from 0 without gaps.
    Repeated rows and null keys are placed like others; other columns are
    ignored.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(key).cast("long").alias("key"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("group"),
    )
    rows = durable(rows)
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * BUNDLES > total  # fewer than BUNDLES groups can be
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(_bundle(F.col("group"))).alias("item"))
    listed = items.agg(F.sum("size").alias("size")).collect()
    listed.sort(key=lambda r: (-r["size"], r["large"], r["item"]))
    placed = [(r["large"], r["item"], s) for r, s in zip(listed, balanced([r["size"] for r in listed], shards), strict=True)]
    table = docs.sparkSession.createDataFrame(placed, "large boolean, item long, shard int")
    alone = F.broadcast(table.filter("large").select(F.col("item").alias("group"), F.col("shard").alias("alone")))
    bundled = F.broadcast(table.filter("not large").select(F.col("item").alias("bundle"), F.col("shard").alias("bundled")))
    out = rows.withColumn("bundle", _bundle(F.col("group"))).join(alone, "group", "left").join(bundled, "bundle", "left")
    out = out.withColumn("shard", F.coalesce("alone", "bundled"))
    return _numbered(out).select("key", "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with slots: counts per cell of a shard give each cell its first
    slot, so no task orders a whole shard."""
    cells = max(1, rows.count() // SLOT_CELL)
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(cells)))
    counts = rows.groupBy("shard", "cell").count()
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "size")) - 1
    return rows.withColumn("within", within).join(first, ["shard", "cell"]).withColumn("slot", F.col("first") + F.col("within"))
