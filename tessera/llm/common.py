"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root

# Words are runs of anything but ASCII white space, as bytes.split() cuts them.
WORD = r"[^\x20\x09-\x0D]+"


def durable(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that several
    readers share one computation and lost executors cost nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; empty for null."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def block_count(docs: DataFrame, text: str, block_bytes: int) -> int:
    """Number of blocks of about ``block_bytes`` of text, at least one."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long") + 64)).first()[0]
    return max(1, math.ceil((total or 0) / block_bytes))


def carried(columns: Sequence[str]) -> Column:
    """Columns that an operator hands through unread, as one column ``row``, so
    that their names cannot clash with its own."""
    return F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")


def with_row(df: DataFrame, rest: str) -> T.StructType:
    """Schema of the carried column of ``df`` followed by the columns of ``rest``."""
    return T.StructType([df.schema["row"], *T.StructType.fromDDL(rest).fields])


def usable_vectors(df: DataFrame, key: str, vector: str, allow_zero: bool) -> DataFrame:
    """One (key, vector) row per non-null key.

    Vectors that are null, empty or hold a null or non-finite component are
    left out, zero vectors too unless allowed. Of rows with equal keys the
    smallest vector stays. Where lengths differ, the most frequent one counts.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = df.select(F.col(key).alias("key"), v.alias("vector")).filter(
        F.col("key").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite
    )
    if not allow_zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    if lengths:
        rows = rows.filter(F.size("vector") == lengths[0]["d"])
    return rows.groupBy("key").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as a two-dimensional double array."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
