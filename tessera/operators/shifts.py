"""The day on which the payload sizes of a URL changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.logs import utc_day
from tessera.session import checkpoint_root


def payload_shifts(valid: DataFrame) -> DataFrame:
    """Pettitt's change-point test per base URL: base_url, shift_day, requests_before,
    requests_after, u (later requests that are larger than earlier ones, less those that
    are smaller, over all pairs) and p_value. URLs with requests on one day only give no row.

    Pairs are never formed. A request's standing is the number of smaller requests to
    its URL less the number of larger ones; pairs within a day cancel out, so ``u`` is
    the sum of the standings from that day on. Standings come from running counts over
    ranges of (URL, size), so many tasks share a hot URL."""
    checkpoint_root(valid.sparkSession)
    counts = valid.where(F.col("request_ts").isNotNull()).groupBy("base_url", "bytes", utc_day("request_ts").alias("day")).agg(F.count("bytes").alias("c"))
    # The ranges are written once, so that a repeated task cannot draw them differently.
    ranged = counts.where(F.col("c") > 0).repartitionByRange("base_url", "bytes").withColumn("part", F.spark_partition_id()).checkpoint()
    by_url = Window.partitionBy("base_url")
    parts = ranged.groupBy("base_url", "part").agg(F.sum("c").alias("held")).select(
        "base_url", "part", F.sum("held").over(by_url).alias("total"),
        (F.sum("held").over(by_url.orderBy("part")) - F.col("held")).alias("before"))
    within = Window.partitionBy("base_url", "part")
    up_to = F.sum("c").over(within.orderBy("bytes").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.sum("c").over(Window.partitionBy("base_url", "part", "bytes"))
    placed = ranged.select("*", up_to.alias("up_to"), same.alias("same")).join(parts, ["base_url", "part"])
    standing = 2 * (F.col("before") + F.col("up_to")) - F.col("same") - F.col("total")
    days = placed.groupBy("base_url", "day").agg(
        F.sum("c").alias("requests"), F.sum(F.col("c").cast("decimal(18,0)") * standing.cast("decimal(19,0)")).alias("standing"))
    later = by_url.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    splits = days.select(
        "base_url", "day", F.sum("standing").over(later).cast("bigint").alias("u"), F.sum("requests").over(later).alias("after"),
        F.sum("requests").over(by_url).alias("n")).where(F.col("after") < F.col("n"))
    best = splits.groupBy("base_url").agg(F.min(F.struct((-F.abs("u")).alias("least"), "day", "u", "after", "n")).alias("s")).select("base_url", "s.*")
    u, n = F.col("u").cast("double"), F.col("n").cast("double")
    return best.select(
        "base_url", F.col("day").alias("shift_day"), (F.col("n") - F.col("after")).alias("requests_before"), F.col("after").alias("requests_after"), "u",
        F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n))).alias("p_value"))
