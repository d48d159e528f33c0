"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Its rate, target over size, says how
many copies of each document the mix should hold on average: the whole part is
taken of every document, and a sample takes the rest. For the sample, each
document draws a fixed random number; documents are ranked by its odds divided
by the document's inclusion odds, and taken in that order until the words fit
the target. So the sample's size is fixed up to half a document. Inclusion
chances within a source are in proportion to the documents' weights, or equal.

No source is ever sorted as a whole. Ranks fall into cells; sums of words per
cell show in which cell the target is reached, and only that cell is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import carried, durable, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
# Documents per cell, on average.
CELL_DOCUMENTS = 2_000


def share_out(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Targets that share ``budget`` by weight. No target exceeds ``most`` times
    its size; what a capped source leaves goes to the others by weight."""
    targets, free = [0.0] * len(sizes), list(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        full = [i for i in free if budget * weights[i] > most * sizes[i] * total]
        if not full:
            for i in free:
                targets[i] = budget * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
        budget -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def chance_factors(rows: DataFrame, wanted: dict[str | None, float]) -> dict[str | None, float]:
    """For each source the factor that turns weights into chances, at most 1,
    with which a sample of ``rows`` (source, size, weight) has the ``wanted`` words on average."""
    rows, factors = durable(rows), dict.fromkeys(wanted, 0.0)
    while True:
        table = F.broadcast(rows.sparkSession.createDataFrame(list(factors.items()), "at string, factor double"))  # one row per source
        certain = F.col("weight") * F.col("factor") >= 1
        sums = rows.join(table, F.col("source").eqNullSafe(F.col("at"))).groupBy("source").agg(
            F.sum(F.when(certain, F.col("size")).otherwise(0)).alias("certain"),
            F.sum(F.when(certain, 0.0).otherwise(F.col("weight") * F.col("size"))).alias("open"),
        )
        found = {r["source"]: (wanted[r["source"]] - r["certain"]) / r["open"] if r["open"] else factors[r["source"]] for r in sums.collect()}
        if all(found[s] <= factors[s] * (1 + 1e-9) for s in found):
            return factors
        factors = {s: max(f, factors[s]) for s, f in found.items()}


def mix(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    weight: str | None = None,
) -> DataFrame:
    """(row, source, size, source_size, target, copies, taken) per row of
    ``docs``, where ``row`` holds its columns named by ``carry``.

    Sources in code point order, null last, take ``weights`` in turn, over and
    over, and share ``share`` times all words. ``copies`` is how often the mix
    holds the document, ``taken`` its words times that. Null and empty texts
    have size 0. ``weight`` names a column of positive numbers: the chances of
    documents to be in their source's sample are in that proportion, up to
    certainty. Repeated rows are
    documents of their own. The same input gives
    the same mix. The table of sources, one row per
    source, is expected to fit the driver.
    """
    draw = F.xxhash64(F.col(key), F.col(text), F.lit("mix")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    given = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    positive = F.when((given > 0) & (given < float("inf")), given).otherwise(F.raise_error(F.lit("weights must be positive numbers")))
    rows = docs.select(
        carried(carry),
        F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size"),
        draw.alias("draw"),
        (given if weight is None else positive).alias("weight"),
    )
    sums = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sums.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in sums]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes), max_repeats)
    plan = [
        (r["source"], r["size"], t, int(rate), rate - int(rate), max(1, r["n"] // CELL_DOCUMENTS))
        for r, t in zip(sums, targets, strict=True)
        for rate in [t / r["size"] if r["size"] else 0.0]
    ]
    factors = {p[0]: p[4] for p in plan}
    if weight is not None and plan:
        factors = chance_factors(rows.select("source", "size", "weight"), {p[0]: p[4] * p[1] for p in plan})
    plan = [(*p, factors[p[0]]) for p in plan]
    schema = "source string, source_size long, target double, whole long, chance double, cells long, factor double"
    plan_table = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))  # one row per source

    same = rows["source"].eqNullSafe(plan_table["source"])
    ranked = rows.join(plan_table, same).drop(plan_table["source"])
    # The draw's odds over the document's, times the source's, turned from odds back into a share: without
    # weights that is the draw itself, so equal steps of it give cells of like size in rank order.
    own = F.least(F.lit(1.0), F.col("weight") * F.col("factor"))
    late, early = F.col("draw") * F.col("chance") * (1 - own), (1 - F.col("draw")) * own * (1 - F.col("chance"))
    rank = F.col("draw") if weight is None else F.when((F.col("chance") > 0) & (own > 0), late / (late + early)).otherwise(F.col("draw"))
    ranked = ranked.withColumn("rank", rank)
    # Documents that are certain to be in the sample come before all others.
    ranked = ranked.withColumn("cell", F.when((own >= 1) & (F.col("chance") > 0), F.lit(-1)).otherwise(F.floor(F.col("rank") * F.col("cells"))))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    cells = ranked.groupBy("source", "cell").agg(F.sum("size").alias("in_cell"), F.first(wanted).alias("wanted"))
    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("in_cell").over(running), F.lit(0)))
    edge = cells.filter("before < wanted and before + in_cell >= wanted").groupBy("source").agg(
        F.min(F.struct("cell", "before")).alias("edge")
    )
    edge = F.broadcast(edge.select(F.col("source").alias("at"), "edge.cell", "edge.before").toDF("at", "edge_cell", "before"))  # one row per source
    placed = ranked.join(edge, F.col("source").eqNullSafe(F.col("at")), "left")

    within = Window.partitionBy("source").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["row", "source", "size", "source_size", "target", "copies"]
    settled = placed.filter("edge_cell is null or cell != edge_cell")
    settled = settled.withColumn("copies", F.col("whole") + F.coalesce((F.col("cell") < F.col("edge_cell")).cast("long"), F.lit(0)))
    last = placed.filter("cell = edge_cell").withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    last = last.withColumn("copies", F.col("whole") + (F.col("before") + F.col("size") / 2 <= wanted).cast("long"))
    return settled.select(columns).unionByName(last.select(columns)).withColumn("taken", F.col("copies") * F.col("size"))
