"""Rows in order within groups of any size.

Rows are dealt by ranges of their order, so a large group spans many tasks.
What runs along a group (row numbers, running sums) is summed per task first; a
second sum over the tasks of the group, one row each, makes up the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import durable, text_bytes


def in_order(rows: DataFrame, key: str, order: Sequence[str], drop: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a non-null ``key``, written once without the columns ``drop``,
    with ``at``, a number that rises along (key, order), nulls first, and ``block``,
    the task that numbered the row. Texts in ``order`` decide between tasks by their
    first characters."""
    text = {f.name for f in rows.schema if f.dataType.typeName() == "string"}
    ranges = [F.substring(c, 1, 64) if c in text else F.col(c) for c in order]
    dealt = rows.filter(F.col(key).isNotNull()).repartitionByRange(key, *ranges).sortWithinPartitions(key, *ranges, *order)
    return durable(dealt.select("*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("block")).drop(*drop))


def running_sums(rows: DataFrame, key: str, values: Mapping[str, Column]) -> DataFrame:
    """``rows`` of :func:`in_order` with, by name, the sum of each value over the
    rows of the key up to each row."""
    along = Window.partitionBy(key, "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "block").agg(*[F.sum(v).alias(n) for n, v in values.items()])
    before = totals.select(key, "block", F.struct(*[F.sum(n).over(earlier).alias(n) for n in values]).alias("before"))
    summed = rows.withColumns({n: F.sum(v).over(along) for n, v in values.items()}).join(before, [key, "block"])
    full = {n: F.col(n) + F.coalesce(F.col("before")[n], F.lit(0)) for n in values}
    return summed.withColumns({n: c.cast(summed.schema[n].dataType) for n, c in full.items()}).drop("before")


def joined_sha256(pieces: DataFrame, key: Sequence[str], order: Sequence[str], piece: str, separator: bytes) -> DataFrame:
    """(key, sha256) per key: the digest of its pieces, in order, with a separator
    between them. Pieces are hashed as they stream by, so a key's text is never in
    memory as a whole."""
    width = len(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for b in batches:
            done = []
            keys = zip(*(b.column(i).to_pylist() for i in range(width)), strict=True)
            for k, text in zip(keys, text_bytes(b.column(width)), strict=True):
                if k == now:
                    digest.update(separator)
                else:
                    if digest:
                        done.append((*now, digest.hexdigest()))
                    now, digest = k, hashlib.sha256()
                digest.update(text)
            yield _batch(done, b, width)
        if digest:
            yield _batch([(*now, digest.hexdigest())], b, width)

    dealt = pieces.repartition(*key).sortWithinPartitions(*key, *order).select(*key, piece)
    names = ", ".join(f"`{k}` {pieces.schema[k].dataType.simpleString()}" for k in key)
    return dealt.mapInArrow(run, f"{names}, sha256 string")


def _batch(rows: list[tuple], like: pa.RecordBatch, width: int) -> pa.RecordBatch:
    types = [*like.schema.types[:width], pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * (width + 1)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*like.schema.names[:width], "sha256"])
