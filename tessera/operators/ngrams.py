"""Word n-gram indexing over a text corpus.

A corpus is a DataFrame of files ``(path, content)``. Lines never join: an
n-gram is ``n`` adjacent whitespace tokens of one line joined by one space.
Files are known by base name, so equal names in different folders merge.

Scale notes: splitting and n-gram generation are narrow array expressions in
the scan stage; every count is one hash aggregate with a map-side partial
step, so a hot n-gram costs one partial row per task before the exchange.
Source lists grow with the number of sources holding an n-gram, so
:func:`ngram_index_long` gives the long form for consumers of hot n-grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import base_name, split_lines, tokenize_legacy, tokenize_whitespace, word_ngrams


def corpus_lines(files: DataFrame) -> DataFrame:
    """One row per line: path, source (base name), line_no (1-based), line."""
    return files.select(
        "path",
        base_name("path").alias("source"),
        F.posexplode(split_lines("content")).alias("pos", "line"),
    ).select("path", "source", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def tokenize_lines(lines: DataFrame, legacy: bool = False) -> DataFrame:
    """Tokens of each line, in order. ``legacy`` keeps the empty
    tokens of the legacy form."""
    tok = tokenize_legacy("line") if legacy else tokenize_whitespace("line")
    return lines.select("path", "source", "line_no", tok.alias("tokens"))


def _with_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines with their tokens as a column of its own. The n-gram builders
    read the token array several times; as a separate column it is
    computed once per line instead of once per read."""
    return lines.select(*keep, tokenize_whitespace("line").alias("_t"))


def ngram_occurrences(lines: DataFrame, n: int) -> DataFrame:
    """One row per n-gram occurrence: path, source, line_no, pos (1-based
    index of its first token), ngram."""
    grams = word_ngrams(F.col("_t"), n)
    return _with_tokens(lines, "path", "source", "line_no").select(
        "path", "source", "line_no", F.posexplode(grams).alias("p", "ngram")
    ).select(
        "path", "source", "line_no", (F.col("p") + 1).alias("pos"), "ngram"
    )


def _grams(lines: DataFrame, n: int) -> DataFrame:
    """Occurrences with only the columns the aggregates need."""
    return _with_tokens(lines, "source").select("source", F.explode(word_ngrams(F.col("_t"), n)).alias("ngram"))


def ngram_counts(lines: DataFrame, n: int = 2) -> DataFrame:
    """Occurrences of every distinct n-gram (every occurrence counts)."""
    return _grams(lines, n).groupBy("ngram").agg(F.count(F.lit(1)).alias("occurrences"))


def ngram_sources(lines: DataFrame, n: int = 2) -> DataFrame:
    """Sorted distinct sources of every distinct n-gram."""
    return _grams(lines, n).groupBy("ngram").agg(F.array_sort(F.collect_set("source")).alias("sources"))


def ngram_index(lines: DataFrame, n: int = 2, min_support: int = 1) -> DataFrame:
    """Per n-gram occurring at least ``min_support`` times: occurrences and
    the sorted distinct sources. One exchange; the threshold is applied
    after the final aggregate."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    idx = _grams(lines, n).groupBy("ngram").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
    return idx.where(F.col("occurrences") >= F.lit(min_support)) if min_support > 1 else idx


def ngram_index_long(lines: DataFrame, n: int = 2) -> DataFrame:
    """Occurrences per (n-gram, source): the index without source arrays."""
    return _grams(lines, n).groupBy("ngram", "source").agg(F.count(F.lit(1)).alias("occurrences"))


def ngram_index_multi(lines: DataFrame, ns=(1, 2, 3), min_support: int = 10) -> DataFrame:
    """One index over several n: rows (n, ngram, occurrences, sources).

    All lengths are generated in one pass and aggregated in one exchange keyed
    by the n-gram, whose spaces tell its length."""
    grams = F.flatten(F.array(*[word_ngrams(F.col("_t"), k) for k in ns]))
    occ = _with_tokens(lines, "source").select("source", F.explode_outer(grams).alias("ngram")).where(F.col("ngram").isNotNull())
    return (
        occ.groupBy("ngram")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("source")).alias("sources"))
        .where(F.col("occurrences") >= F.lit(min_support))
        .select(F.size(F.split("ngram", " ")).alias("n"), "ngram", "occurrences", "sources")
    )


def ngram_document_frequency(lines: DataFrame, n: int = 2, min_sources: int = 2) -> DataFrame:
    """N-grams held by at least ``min_sources`` sources: source_count and
    total occurrences. Counts per (n-gram, source) first, so no source set
    is ever materialised."""
    per_source = ngram_index_long(lines, n)
    return (
        per_source.groupBy("ngram")
        .agg(F.count(F.lit(1)).alias("source_count"), F.sum("occurrences").alias("occurrences"))
        .where(F.col("source_count") >= F.lit(min_sources))
    )


def top_k_ngrams(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent n-grams, ties by n-gram; rank is 1-based.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one
    merge of at most ``k`` rows per task."""
    top = counts.orderBy(F.col("occurrences").desc(), F.col("ngram").asc()).limit(k)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("ngram").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ngram", "occurrences")


def format_ngram_line(ngram: Column, occurrences: Column, sources: Column) -> Column:
    """Report line: n-gram, TAB, count, two spaces, sources joined by one space."""
    return F.concat(ngram, F.lit("\t"), occurrences.cast("string"), F.lit("  "), F.array_join(sources, " "))


def ngram_report_lines(index: DataFrame) -> DataFrame:
    """The index as sorted report lines (a global sort by n-gram)."""
    return index.orderBy("ngram").select(
        format_ngram_line(F.col("ngram"), F.col("occurrences"), F.col("sources")).alias("report_line")
    )


def corpus_source_stats(files: DataFrame) -> DataFrame:
    """Per source name: files, lines, blank lines, tokens, distinct tokens.

    Per-file figures are computed in the scan stage, then one aggregate per
    source; distinct tokens come from a (source, token) aggregate joined
    back on the small per-source result."""
    per_file = files.select(
        base_name("path").alias("source"), split_lines("content").alias("lines")
    ).select(
        "source",
        F.size("lines").alias("n_lines"),
        F.transform("lines", lambda ln: tokenize_whitespace(ln)).alias("toks"),
    )
    base = per_file.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n_lines").cast("bigint").alias("lines"),
        F.sum(F.size(F.filter("toks", lambda t: F.size(t) == 0))).cast("bigint").alias("blank_lines"),
        F.sum(F.aggregate("toks", F.lit(0).cast("bigint"), lambda acc, t: acc + F.size(t))).cast("bigint").alias("tokens"),
    )
    distinct = (
        per_file.select("source", F.explode(F.flatten("toks")).alias("token"))
        .distinct()
        .groupBy("source").agg(F.count(F.lit(1)).alias("distinct_tokens"))
    )
    return base.join(distinct, "source", "left").select(
        "source", "files", "lines", "blank_lines", "tokens",
        F.coalesce("distinct_tokens", F.lit(0).cast("bigint")).alias("distinct_tokens"),
    )


def distinct_ngrams_approx(lines: DataFrame, ns=(1, 2, 3), rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct n-grams per n, one pass.

    With ``rsd=0.005`` the standard error is 0.5%, so a 2% bound holds with a
    wide margin; each task keeps one fixed-size sketch per n."""
    toks = F.col("_t")
    per_n = F.array(*[F.struct(F.lit(k).alias("n"), word_ngrams(toks, k).alias("g")) for k in ns])
    occ = _with_tokens(lines).select(F.explode(per_n).alias("s")).select(F.col("s.n").alias("n"), F.explode("s.g").alias("ngram"))
    return occ.groupBy("n").agg(F.approx_count_distinct("ngram", rsd).cast("bigint").alias("distinct_est")).select(
        F.col("n").cast("int").alias("n"), "distinct_est"
    )


def frequent_phrases(lines: DataFrame, min_support: int = 20) -> DataFrame:
    """Every n-gram, for any n, occurring at least ``min_support`` times: n, ngram,
    occurrences.

    Phrases double in length from round to round, so a frequent phrase of 5,000 words
    takes 13 rounds. A phrase is named by its first place in the corpus, and one of
    length 2n by the names of its halves. Lengths between n and 2n need no round: such a
    phrase is told by the names of its first and last n words, which overlap. Equal
    lines are counted together, and text is only built for phrases that are frequent."""
    from functools import reduce

    from tessera.session import checkpoint_root

    checkpoint_root(lines.sparkSession)
    place = F.struct("line", "pos")
    enough = F.col("occurrences") >= min_support
    distinct = lines.groupBy("line").agg(F.count("*").alias("copies"))
    # Written once, so that a repeated task cannot number the lines differently.
    texts = distinct.select(F.monotonically_increasing_id().alias("line"), tokenize_whitespace("line").alias("words"), "copies").checkpoint()

    def frequent(rows: DataFrame, *same: str) -> DataFrame:
        return rows.groupBy(*same).agg(F.sum("copies").alias("occurrences"), F.min(place).alias("name")).where(enough)

    def named(rows: DataFrame, *same: str) -> DataFrame:
        return rows.join(frequent(rows, *same), list(same)).select("line", "pos", "copies", "name", "occurrences").checkpoint()

    def pairs(level: DataFrame, distance) -> DataFrame:
        """Phrases of one length with those that begin ``distance`` words later."""
        starts = level.select("line", "pos", "copies", F.col("name").alias("first"), distance.alias("distance")).withColumn("end", F.col("pos") + F.col("distance"))
        return starts.join(level.select("line", F.col("pos").alias("end"), F.col("name").alias("last")), ["line", "end"])

    words = texts.select(F.explode("words").alias("ngram"), "copies").groupBy("ngram").agg(F.sum("copies").alias("occurrences")).where(enough)
    found, n = [], 2
    level = named(texts.select("line", "copies", F.posexplode(word_ngrams("words", 2)).alias("pos", "gram")), "gram")
    while not level.isEmpty():
        found.append(level.where(F.col("name") == place).select(F.lit(n).alias("n"), "name", "occurrences"))
        between = frequent(pairs(level, F.explode(F.sequence(F.lit(1), F.lit(n - 1)))), "distance", "first", "last")
        found.append(between.select((F.col("distance") + n).alias("n"), "name", "occurrences"))
        level = named(pairs(level, F.lit(n)), "first", "last")
        n *= 2
    words = words.select(F.lit(1).alias("n"), "ngram", "occurrences")
    if not found:
        return words
    phrases = reduce(DataFrame.unionByName, found).select("n", "name.line", "name.pos", "occurrences").join(texts.select("line", "words"), "line")
    return words.unionByName(phrases.select("n", F.array_join(F.slice("words", F.col("pos") + 1, F.col("n")), " ").alias("ngram"), "occurrences"))


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary with ``capacity`` counters, merged batch
    by batch (vectorised with pandas). Undercounts any item by at most
    N_task / (capacity + 1). Emits one extra row with a NULL key holding the
    task's item count."""
    import pandas as pd

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf["ngram"].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"ngram": summary.index.astype(object), "est": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"ngram": [None], "est": [total]})], ignore_index=True)

    return summarise


def ngram_heavy_hitters(lines: DataFrame, n: int = 2, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Approximate heavy hitters: n-grams whose share of all occurrences is
    at least ``share``, with estimated counts within ``error`` x N.

    Each task keeps a bounded Misra-Gries summary (``ceil(1/error)``
    counters); summaries merge by summing, which keeps the undercount below
    error x N overall. Reported: estimates of at least (share - error) x N,
    so every true heavy hitter is found and nothing below that line is.
    """
    import math

    capacity = int(math.ceil(1.0 / error))
    grams = _grams(lines, n).select("ngram")
    merged = (
        grams.mapInPandas(_misra_gries(capacity), "ngram string, est bigint")
        .groupBy("ngram").agg(F.sum("est").alias("est"))
    )
    total = merged.where(F.col("ngram").isNull()).select("est").alias("t")
    items = merged.where(F.col("ngram").isNotNull())
    # The one-row total is joined on a constant key, so each item compares
    # against N without a cross product.
    return (
        items.withColumn("_k", F.lit(1))
        .join(F.broadcast(total.withColumn("_k", F.lit(1)).withColumnRenamed("est", "total")), "_k")
        .where(F.col("est") >= F.col("total") * F.lit(share - error))
        .select("ngram", F.col("est").cast("bigint").alias("est_occurrences"))
    )
