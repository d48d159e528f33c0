"""Questions against all vectors, in blocks: each block of the index meets each
block of queries, and the blocks' best rows are merged. Where there are fewer index
blocks than the cluster has cores, copies of a block share its queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import matrix

TASKS_A_CORE = 2

# Takes a row of the index, query keys and query vectors; gives query keys, keys and scores.
Search = Callable[[dict, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def in_blocks(df: DataFrame, column: str, size: int, salt: str) -> tuple[DataFrame, int]:
    """``df`` (key, vector) with blocks of about ``size`` rows, and their number."""
    n = max(1, math.ceil(df.count() / size))
    return df.withColumn(column, F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(n)).cast("int")), n


def nearest(
    index: DataFrame, blocks: int, queries: DataFrame, search: Search, k: int, query_block: int, score: str
) -> DataFrame:
    """(query_id, rank, vec_id, score): the best ``k`` rows for each query over
    all rows of ``index`` (block, ...), ties to the smaller id."""
    dealt, parts = in_blocks(queries, "part", query_block, "query")
    copies = min(parts, math.ceil(TASKS_A_CORE * queries.sparkSession.sparkContext.defaultParallelism / blocks))
    asked = dealt.groupBy("part").agg(F.collect_list(F.struct("key", "vector")).alias("asked"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("copy", F.col("part") % copies).drop("part")
    index = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    # A given number of tasks, so that small ones are not merged.
    asked, index = (side.repartition(2 * blocks * copies, "block", "copy") for side in (asked, index))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            for i in range(len(b)):
                one = b.slice(i, 1)
                keys, vectors = one.column("asked").flatten().flatten()
                row = one.drop_columns(["asked", "copy"]).to_pylist()[0]
                found = search(row, keys.to_numpy(), matrix(vectors))
                yield pa.record_batch([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    found = asked.join(index, ["block", "copy"]).mapInArrow(run, f"query_id long, vec_id long, score {score}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
