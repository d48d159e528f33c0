"""Cases that are most like each other in content."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import nine_digits
from tessera.operators.common import broadcast_if_small
from tessera.operators.search import term_score
from tessera.session import checkpoint_root

# What one task holds at a time: terms of the cases searched, and cases that ask.
TERMS_A_BLOCK = 4_000_000
CASES_A_PART = 200_000


def related_cases(post: DataFrame, n_rows: int, top: int = 10, key_terms: int = 25, min_cases: int = 5) -> DataFrame:
    """For each case the ``top`` others with the highest relevance (BM25 over sentences)
    to its key terms: filename, rank, related, score. Scores that agree to nine digits
    tie; the first file name wins.

    Key terms occur twice or more in the case and in ``min_cases`` or more cases but not
    in all; the ``key_terms`` with the highest tf x ln(N / df) count. ``post`` are the
    postings of the ``n_rows`` cases.

    Common terms bring nearly all cases together, so pairs of cases are never rows. The
    cases are cut into blocks, every case meets each block inside a task, and only its
    best ``top`` of a block leave it. The result is exact."""
    spark = post.sparkSession
    checkpoint_root(spark)
    sentence = post.where(F.col("field") == "sentence").select("filename", "term", "tf")
    lengths = sentence.groupBy("filename").agg(F.sum("tf").alias("dl"))
    mean = lengths.agg((F.sum("dl") / F.lit(max(n_rows, 1))).alias("avgdl"))
    dfs = sentence.groupBy("term").agg(F.count("*").alias("df")).where((F.col("df") >= min_cases) & (F.col("df") < n_rows))
    # Numbers in the order of the terms, so that they break ties as the terms do.
    dfs = dfs.orderBy("term").select("term", "df", F.monotonically_increasing_id().alias("t")).checkpoint()

    held = sentence.join(broadcast_if_small(dfs), "term").groupBy("filename").agg(F.collect_list(F.struct("t", "tf", "df")).alias("held"))
    weight = F.transform("held", lambda h: term_score(n_rows, h.df, h.tf, F.col("dl"), F.col("avgdl")))
    value = F.transform(F.filter("held", lambda h: h.tf >= 2), lambda h: F.struct((-nine_digits(h.tf * F.log(F.lit(float(n_rows)) / h.df))).alias("v"), h.t.alias("t")))
    cases = held.join(lengths, "filename").join(F.broadcast(mean)).select(
        "filename", F.col("held.t").alias("terms"), weight.alias("weights"), F.slice(F.array_sort(value), 1, key_terms)["t"].alias("keys")).checkpoint()

    terms = dfs.agg(F.sum("df")).first()[0] or 0
    blocks = max(1, math.ceil(terms / TERMS_A_BLOCK))
    parts = max(math.ceil(n_rows / CASES_A_PART), math.ceil(spark.sparkContext.defaultParallelism / blocks))
    block, part = (F.pmod(F.xxhash64("filename", F.lit(salt)), F.lit(n)).cast("int") for salt, n in (("block", blocks), ("part", parts)))
    searched = cases.select(F.col("filename").alias("related"), "terms", "weights", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asking = cases.where(F.size("keys") > 0).select("filename", "keys", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = asking.groupBy("block", "part").cogroup(searched.groupBy("block", "part")).applyInArrow(_best(top), "filename string, related string, score double")
    order = Window.partitionBy("filename").orderBy(nine_digits(F.col("score")).desc(), "related")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("filename", "rank", "related", "score")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists of a column, and the row of each."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _best(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the ``top`` cases of a block for each case that asks."""

    def run(asking: pa.Table, searched: pa.Table) -> pa.Table:
        searched = searched.sort_by("related")
        names = searched["related"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        terms, case = _lists(searched["terms"])
        by_term = np.argsort(terms, kind="stable")
        terms, case, weights = terms[by_term], case[by_term], _lists(searched["weights"])[0][by_term]
        out: tuple[list, list, list] = ([], [], [])
        for name, keys in zip(asking["filename"].to_pylist(), asking["keys"]):
            keys = keys.values.to_numpy()
            scores = np.zeros(len(names))
            for start, end in zip(np.searchsorted(terms, keys), np.searchsorted(terms, keys, "right")):
                scores[case[start:end]] += weights[start:end]
            if name in place:
                scores[place[name]] = 0
            found = np.flatnonzero(scores)
            if len(found) > top:
                # Scores that may tie with the last one stay until the names decide.
                found = found[scores[found] >= np.partition(scores[found], -top)[-top] * (1 - 1e-8)]
            digits = 10.0 ** (8 - np.floor(np.log10(scores[found])))
            found = found[np.lexsort((found, -np.round(scores[found] * digits) / digits))[:top]]
            out[0].extend([name] * len(found))
            out[1].extend(names[i] for i in found)
            out[2].extend(scores[found])
        return pa.table([pa.array(out[0], "string"), pa.array(out[1], "string"), pa.array(out[2], "double")], names=["filename", "related", "score"])

    return run
