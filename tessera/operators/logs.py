"""Payload statistics over raw access-log lines.

Input: ``(log_id, source_file, line, request_ts)``. Rows sharing a log_id are
re-deliveries of one record and count once. Every aggregate is exact:
byte sums are decimal(38,0), and squares are summed in halves of 32 bits and
divided piece by piece, so no intermediate exceeds 38 digits.

Scale notes: de-duplication is one exchange hashed on log_id (uniform,
whatever the URL skew). Statistics are sums with a map-side partial step, so
a URL holding a third of all rows becomes one row per task before the exchange
keyed by URL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.logs import HOUR_MICROS, arrival_hour, hour_start, lateness_hours, log_fields, size_to_bytes, size_unit
from tessera.operators.common import broadcast_if_small

# Parts that a URL's requests are dealt to where its statistics are too many to broadcast.
URL_PARTS = 32


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per log_id. Copies of a record are identical rows, so a
    distinct over the selected columns keeps one of each: a hash aggregate
    with a map-side partial step, unlike a per-key ``first`` of strings,
    which would sort."""
    return log.distinct()


def parse_access_log(log: DataFrame) -> DataFrame:
    """Non-empty lines split into base URL (first field) and size text (last
    field), both as written. No non-empty field: both NULL."""
    fields = log_fields("line")
    return log.where(F.col("line") != "").select(
        "*",
        F.element_at(fields, 1).alias("base_url"),
        F.element_at(fields, -1).alias("size_text"),
    )


def with_bytes(parsed: DataFrame) -> DataFrame:
    """Adds the size's unit letters and its bytes (NULL when malformed)."""
    return parsed.select("*", size_unit("size_text").alias("unit"), size_to_bytes("size_text").alias("bytes"))


def valid_requests(log: DataFrame) -> DataFrame:
    """De-duplicated, well-formed requests: log_id, base_url, bytes,
    request_ts, source_file."""
    parsed = with_bytes(parse_access_log(dedup_log(log.select("log_id", "source_file", "line", "request_ts"))))
    return parsed.where(F.col("base_url").isNotNull() & F.col("bytes").isNotNull()).select(
        "log_id", "base_url", "bytes", "request_ts", "source_file"
    )


def parsed_requests(log: DataFrame, keep=("request_ts", "source_file")) -> DataFrame:
    """De-duplicated, parsed lines with ``bytes`` NULL when malformed, plus
    the ``keep`` columns.

    De-duplication is a distinct, which columns cannot be pruned through,
    so only log_id, line and ``keep`` enter it. The statistics below
    aggregate with NULL-ignoring aggregates and drop empty groups
    afterwards: a filter on ``bytes`` here would be pushed down to the scan,
    ahead of any repartitioning, and evaluated there with the whole parse
    inlined."""
    keep = list(keep)
    parsed = with_bytes(parse_access_log(dedup_log(log.select("log_id", "line", *keep))))
    return parsed.select("log_id", "base_url", "bytes", *keep)


def malformed_lines(log: DataFrame) -> DataFrame:
    """Non-empty lines that cannot be used, with the reason: ``no_fields``
    when no field is non-empty, else ``bad_size``."""
    return malformed(with_bytes(parse_access_log(dedup_log(log.select("log_id", "source_file", "line")))))


def malformed(parsed: DataFrame) -> DataFrame:
    """:func:`malformed_lines` of lines that are parsed already."""
    return parsed.where(F.col("base_url").isNull() | F.col("bytes").isNull()).select(
        "log_id", "source_file", "line",
        F.when(F.col("base_url").isNull(), F.lit("no_fields")).otherwise(F.lit("bad_size")).alias("reason"),
    )


def size_counts(requests: DataFrame) -> DataFrame:
    """(base_url, bytes, c) over the lines with a valid size; counts of
    several batches merge by addition."""
    return requests.groupBy("base_url", "bytes").agg(F.count("bytes").alias("c")).where(F.col("c") > 0)


def _floor_div_exact(y, n):
    """(floor(y / n), y mod n) for a decimal(38,0) ``y`` and a positive
    count ``n``, exact: a double estimate of the quotient is
    corrected with an exact decimal remainder."""
    nd = n.cast("decimal(20,0)")
    q0 = (y.cast("double") / n.cast("double")).cast("decimal(38,0)")
    e = (y - q0 * nd).cast("decimal(38,0)")
    rem = F.pmod(e, nd).cast("decimal(20,0)")
    q = (q0 + ((e - rem) / nd).cast("decimal(38,0)")).cast("decimal(38,0)")
    return q, rem


def payload_stats(valid: DataFrame) -> DataFrame:
    """Per base URL: min, max, truncated mean floor(S/n) and truncated
    population variance floor(sum((x - mean)^2) / n), all exact."""
    return _statistics(valid, F.when(F.col("bytes").isNotNull(), 1))


def payload_stats_from_counts(sizes: DataFrame) -> DataFrame:
    """Payload statistics from ``(base_url, bytes, c)`` size counts, which
    merge by addition (so partial counts from many batches combine)."""
    return _statistics(sizes, F.col("c"))


def _statistics(rows: DataFrame, times: Column) -> DataFrame:
    """Payload statistics of ``rows``, each counted ``times`` times.

    One aggregate sums the sizes x and the products of their halves, where
    x = high * 2^32 + low. With S = n * mean + r, the variance is
    floor((sum(x^2) - 2 * mean * r) / n) - mean^2, worked out on one row per URL.
    """
    c = times.cast("decimal(20,0)")
    high = F.shiftright("bytes", 32).cast("decimal(10,0)")
    low = F.col("bytes").bitwiseAND(F.lit(0xFFFFFFFF)).cast("decimal(10,0)")

    def total(value: Column) -> Column:
        return F.sum((value * c).cast("decimal(38,0)")).cast("decimal(38,0)")

    sums = rows.groupBy("base_url").agg(
        F.sum(times).cast("bigint").alias("n"), F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes"),
        total(F.col("bytes").cast("decimal(19,0)")).alias("s"),
        total(high * high).alias("hh"), total(high * low).alias("hl"), total(low * low).alias("ll"),
    ).where(F.col("n") > 0)
    parts = sums.select("base_url", "n", "min_bytes", "max_bytes", "ll", *[
        part.alias(f"{name}_{kind}")
        for name in ("s", "hh", "hl")
        for kind, part in zip("qr", _floor_div_exact(F.col(name), F.col("n")), strict=True)
    ])
    unit_hh, unit_hl = F.lit(Decimal(1 << 64)), F.lit(Decimal(1 << 33))
    mean = F.col("s_q").cast("decimal(19,0)")
    rest = F.col("hh_r") * unit_hh + F.col("hl_r") * unit_hl + F.col("ll") - mean * F.col("s_r") * 2
    quotient, _ = _floor_div_exact(rest.cast("decimal(38,0)"), F.col("n"))
    variance = F.col("hh_q") * unit_hh + F.col("hl_q") * unit_hl + quotient - mean * mean
    return parts.select(
        "base_url", "min_bytes", "max_bytes", mean.cast("bigint").alias("mean_bytes"),
        variance.cast("decimal(38,0)").alias("variance"),
    )


def format_stats_line(df: DataFrame) -> DataFrame:
    """``base_url,minB,maxB,meanB,varianceB`` report lines."""
    def b(c):
        return F.concat(F.col(c).cast("string"), F.lit("B"))

    return df.select(
        F.concat_ws(",", F.col("base_url"), b("min_bytes"), b("max_bytes"), b("mean_bytes"), b("variance")).alias("report_line")
    )


def payload_totals(requests: DataFrame) -> DataFrame:
    """Per base URL: valid requests and exact total bytes."""
    return requests.groupBy("base_url").agg(
        F.count("bytes").alias("requests"),
        F.sum(F.col("bytes").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_bytes"),
    ).where(F.col("requests") > 0)


def payload_sorted_sizes(valid: DataFrame) -> DataFrame:
    """Per base URL, every valid size ascending, repeats kept.

    Sizes are collected as (bytes, count) pairs, bounded by the distinct
    sizes of a URL rather than its requests, and expanded only at the end."""
    pairs = size_counts(valid).groupBy("base_url").agg(
        F.array_sort(F.collect_list(F.struct("bytes", "c"))).alias("pairs")
    )
    return pairs.select(
        "base_url",
        F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["bytes"], p["c"].cast("int")))).alias("sizes"),
    )


def payload_stats_hourly(valid: DataFrame) -> DataFrame:
    """Per base URL and UTC request hour: requests, total bytes, size range."""
    return (
        valid.where(F.col("request_ts").isNotNull())
        .groupBy("base_url", hour_start("request_ts").alias("hour"))
        .agg(
            F.count("bytes").alias("requests"),
            F.sum(F.col("bytes").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_bytes"),
            F.min("bytes").alias("min_bytes"),
            F.max("bytes").alias("max_bytes"),
        )
        .where(F.col("requests") > 0)
    )


def payload_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p95 and p99 per URL (rank error at most n /
    ``accuracy``) with exact request counts."""
    pct = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return valid.groupBy("base_url").agg(F.count("bytes").alias("requests"), pct.alias("p")).where(
        F.col("requests") > 0
    ).select(
        "base_url", "requests",
        F.col("p")[0].alias("p50_bytes"), F.col("p")[1].alias("p95_bytes"), F.col("p")[2].alias("p99_bytes"),
    )


def distinct_endpoints(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct endpoints (second field) per URL."""
    fields = log_fields("line")
    return (
        dedup_log(log.select("log_id", "line"))
        .where(F.col("line") != "")
        .select(fields.alias("f"))
        .where(F.size("f") >= 2)
        .groupBy(F.col("f")[0].alias("base_url"))
        .agg(F.approx_count_distinct(F.col("f")[1], rsd).cast("bigint").alias("endpoints_est"))
    )


def top_urls(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` URLs with the most bytes, ties by requests then URL."""
    order = [F.col("total_bytes").desc(), F.col("requests").desc(), F.col("base_url").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "base_url", "requests", "total_bytes")


def late_records(log: DataFrame, min_hours: int = 2) -> DataFrame:
    """Records that reached the collector ``min_hours`` or more after the
    hour they were served in."""
    fields = log_fields("line")
    return (
        dedup_log(log)
        .where(F.col("request_ts").isNotNull())
        .select(
            "log_id", F.element_at(fields, 1).alias("base_url"), "request_ts",
            arrival_hour("source_file").alias("arrival_hour"),
            lateness_hours("request_ts", "source_file").alias("lateness_hours"),
        )
        .where(F.col("lateness_hours") >= F.lit(min_hours))
    )


def access_log_quality(log: DataFrame, late_hours: int = 2) -> DataFrame:
    """Per log file: rows, distinct records, copies, and per record the
    empty, malformed, untimed and late counts."""
    # Copies are identical rows, so grouping on the whole record counts them
    # with a hash aggregate (a per-key first() of strings would sort).
    records = log.groupBy("source_file", "log_id", "line", "request_ts").agg(F.count(F.lit(1)).alias("copies"))
    parsed = with_bytes(
        records.select("*", F.element_at(log_fields("line"), 1).alias("base_url"),
                       F.element_at(log_fields("line"), -1).alias("size_text"))
    )
    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    nonempty = F.col("line") != ""
    return parsed.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        flag(F.col("line") == "").alias("empty_lines"),
        flag(nonempty & (F.col("base_url").isNull() | F.col("bytes").isNull())).alias("malformed_lines"),
        flag(F.col("request_ts").isNull()).alias("null_request_ts"),
        flag(lateness_hours("request_ts", "source_file") >= late_hours).alias("late_records"),
    )


def payload_outliers(valid: DataFrame) -> DataFrame:
    """Requests whose payload is more than three standard deviations from the mean of
    their base URL: log_id, base_url, request_ts, bytes, mean_bytes, variance.

    Statistics go to the requests as a broadcast if they are few. Otherwise both
    sides are dealt by URL and a part of the log id, so a hot URL spreads out."""
    stats = payload_stats(valid).select("base_url", "mean_bytes", "variance")
    small = broadcast_if_small(stats)
    requests, on = valid.where(F.col("bytes").isNotNull()), ["base_url"]
    if small is stats:
        requests = requests.withColumn("part", F.pmod("log_id", F.lit(URL_PARTS)))
        small, on = stats.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(URL_PARTS - 1)))), ["base_url", "part"]
    joined = requests.join(small, on)
    return joined.where(_beyond_three_deviations(F.col("bytes"), F.col("mean_bytes"), F.col("variance"))).select(
        "log_id", "base_url", "request_ts", "bytes", "mean_bytes", "variance"
    )


def _beyond_three_deviations(x: Column, mean: Column, variance: Column) -> Column:
    """(x - mean)^2 > 9 * variance, exact although 9 * variance may exceed 38 digits.

    With |x - mean| = 3q + r that is 6qr + r^2 > 9 * (variance - q^2). The left side
    has at most 20 digits, so larger differences on the right need not be exact."""
    distance = F.abs(x - mean)
    r = distance % 3
    q = F.call_function("div", distance, F.lit(3)).cast("decimal(19,0)")
    r = r.cast("decimal(1,0)")
    gap = F.greatest(F.least((variance - q * q).cast("decimal(38,0)"), F.lit(Decimal(10**21))), F.lit(Decimal(-1)))
    return q * r * 6 + r * r > gap.cast("decimal(22,0)") * 9


def collector_gaps(log: DataFrame) -> DataFrame:
    """Per edge server, each longest run of hours without a log file between its first
    and last one: edge, gap_start, gap_end (the next delivered hour), missing_hours.

    Hours are made distinct first, so a window holds an edge's hours, not its lines."""
    edge = F.regexp_extract("source_file", r"\A(edge-[0-9]{2})/[^/]*/[^/]*\z", 1)
    hours = log.select(edge.alias("edge"), arrival_hour("source_file").alias("hour")).where((F.col("edge") != "") & F.col("hour").isNotNull())
    following = F.lead("hour").over(Window.partitionBy("edge").orderBy("hour"))
    start = F.timestamp_micros(F.unix_micros("hour") + F.lit(HOUR_MICROS))
    missing = F.call_function("div", F.unix_micros("gap_end") - F.unix_micros("gap_start"), F.lit(HOUR_MICROS))
    gaps = hours.distinct().select("edge", start.alias("gap_start"), following.alias("gap_end"))
    return gaps.where(F.col("gap_end") > F.col("gap_start")).withColumn("missing_hours", missing)
