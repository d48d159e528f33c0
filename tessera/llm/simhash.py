"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits. Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form groups. Distances obey the
triangle inequality, so two fingerprints whose distances to any reference
fingerprint (pivot) differ by more than ``max_bits`` cannot be linked: the
precomputed distances discard most pairs, and only survivors are verified.

Pairs are met through shared bytes: fingerprints that differ in two bits agree
on at least six of their eight bytes, so each is dealt to the 28 groups named by
six of its bytes. A group holds at most 65,536 different fingerprints whatever
the corpus, and copies were merged before, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import carried, durable, text_bytes
from tessera.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Reference fingerprints; eight distances of seven bits fill one long.
PIVOTS = [xxhash.xxh64_intdigest(str(i)) - (1 << 63) for i in range(8)]
BYTE_BITS = np.array([[(v >> b) & 1 for b in range(8)] for v in range(256)], dtype=np.int64)
BYTE_OFFSETS = 256 * np.arange(8, dtype=np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text: a bit is set if it is set in over half
    of the shingles' hashes. A text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        cells = part.view(np.uint8).reshape(-1, 8) + BYTE_OFFSETS
        ones += (np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fp) per row of ``docs``; null texts count as empty."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            fps = [fingerprint(t, shingle_words) for t in text_bytes(b.column("text"))]
            yield pa.record_batch([b.column("key"), pa.array(fps, pa.int64())], names=["key", "fp"])
        pa.default_memory_pool().release_unused()  # workers stay after their task

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "key long, fp long")


def pivot_distances(fp: Column) -> Column:
    """The distances to all pivots, packed into one long."""
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(pivot))).cast("long"), 7 * i))
    return packed


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints in ``fps`` (one column ``fp``,
    without repeats) at a distance of at most ``max_bits``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    kept = [[i for i in range(8) if i not in free] for free in combinations(range(8), max_bits)]
    masks = [int(np.uint64(sum(0xFF << (8 * i) for i in part)).astype(np.int64)) for part in kept]
    dealt = fps.select(
        "fp",
        pivot_distances(F.col("fp")).alias("far"),
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "same"),
    )
    a, b = dealt.alias("a"), dealt.alias("b")
    near = F.col("a.fp") < F.col("b.fp")
    for i in range(len(PIVOTS)):
        x, y = (F.shiftright(F.col(f"{s}.far"), 7 * i).bitwiseAND(F.lit(127)) for s in "ab")
        near &= F.abs(x - y) <= max_bits
    near &= F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    keys = (F.col("a.part") == F.col("b.part")) & (F.col("a.same") == F.col("b.same"))
    return a.join(b.hint("merge"), keys & near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(key, fp, root, component) per row of ``docs``, where ``component`` is the
    smallest key that chains of links reach, and ``root`` the smallest fingerprint.

    Null and empty texts share fingerprint zero and are linked like others.
    Rows with a null key take part; a group of such rows only has a null
    component. Repeated rows come back as often as they went in. Other columns
    of ``docs`` are ignored. An empty table gives an empty result.

    Joins merge sorted rows: tables that grow with ``docs`` never pass the driver.
    """
    rows = durable(fingerprints(docs, key, text, shingle_words))
    firsts = rows.groupBy("fp").agg(F.min("key").alias("first"))
    roots = durable(components(links(firsts.select("fp"), max_bits)))
    linked = roots.join(firsts.hint("merge"), roots.node == firsts.fp).select("fp", "root", "first")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    alone = firsts.join(roots.hint("merge"), firsts.fp == roots.node, "left_anti")
    alone = alone.select("fp", F.col("fp").alias("root"), F.col("first").alias("component"))
    grouped = linked.join(smallest.hint("merge"), "root").select("fp", "root", F.col("smallest").alias("component"))
    return rows.join(alone.unionByName(grouped).hint("merge"), "fp").select("key", "fp", "root", "component")


def keep_one_of_each(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the
    smallest key. Where rows share that key or have none, any one of them."""
    near = durable(near_duplicates(docs, key, text, shingle_words, max_bits))
    counts = near.groupBy("key").agg(F.count("*").alias("n"), F.first("component").alias("component"))
    single = counts.filter("n = 1 and key = component").select(F.col("key").alias("kept_key"))
    plain = docs.join(single.hint("merge"), docs[key].cast("long") == single.kept_key, "left_semi")
    unclear = counts.filter("n > 1 or key is null").select(F.col("key").alias("unclear_key"))
    first = near.filter(F.col("key").eqNullSafe(F.col("component")))
    groups = first.join(unclear.hint("merge"), F.col("key").eqNullSafe(F.col("unclear_key")), "left_semi").select("fp", "root").distinct()

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint((t or "").encode("utf-8", "replace"), shingle_words) for t in texts], dtype="int64")

    rest = docs.join(unclear.hint("merge"), docs[key].cast("long").eqNullSafe(unclear.unclear_key), "left_semi")
    rest = rest.select(carried(docs.columns), F.col(key).cast("long").alias("key"), hashed(F.col(text).cast("string")).alias("fp"))
    smallest = near.select("root", "component").distinct()
    rest = rest.join(groups.hint("merge"), "fp").join(smallest.hint("merge"), "root").filter(F.col("key").eqNullSafe(F.col("component")))
    return plain.unionByName(rest.dropDuplicates(["root"]).select("row.*"))
