"""Removal of word passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Each word covered by
a window that also starts anywhere else, in the same document or another, goes.

Short anchors find the candidates. Anchors start only at positions whose
remainder by ``PERIOD`` lies in a difference cover: for any two start positions
of a repeated window, some shift below ``PERIOD`` takes both to such a position.
So two equal windows always share an anchor at the same place inside them.
Where an anchor is shared, it is extended to the whole windows around it, and
only those windows are compared in full.

Documents are dealt evenly into blocks of bounded text. A
block sends each different anchor or window once, so a passage that a third of
all documents share arrives once per block, not once per document. The blocks
of text are shuffled once; every pass reads that same shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import block_count, carried, text_bytes, with_row

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
BLOCK_BYTES = 6 << 20
# Odd multipliers of the two rolling hashes of a window.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Another 64-bit hash of the same word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class Block:
    """The words of some documents, one after another, with rolling hashes."""

    def __init__(self, texts: list[bytes], window: int):
        pa.default_memory_pool().release_unused()  # what the block before this one left
        self.window = window
        hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, t.split()), dtype=np.uint64) for t in texts]
        self.sizes = np.array([len(h) for h in hashes], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        n = len(self.hashes)
        self.at = np.arange(n) - np.repeat(self.ends - self.sizes, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.at

    def rolling(self, hashes: np.ndarray, base: int, width: int, starts: np.ndarray) -> np.ndarray:
        """Hash of the ``width`` words from each start, modulo 2**64."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        powers = np.full(len(hashes), base, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        powers *= hashes
        np.add.accumulate(powers, out=powers)
        # The sum up to the word before each start is that of none for the first.
        found = powers[starts + width - 1] - np.where(starts > 0, powers[starts - 1], np.uint64(0))
        powers[:] = pow(base, -1, 1 << 64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        return found * powers[starts]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and signed hashes of the anchors."""
        width = self.window - PERIOD + 1
        starts = np.flatnonzero(np.isin(self.at % PERIOD, COVER) & (self.left >= width))
        return starts, self.rolling(self.hashes, BASES[0], width, starts).view(np.int64)

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold one of the shared anchors."""
        starts, hashes = self.anchors()
        hit = starts[np.isin(hashes, shared)]
        marks = np.zeros(len(self.at) + 1, dtype=np.int64)
        np.add.at(marks, np.maximum(hit - PERIOD + 1, hit - self.at[hit]), 1)
        np.add.at(marks, hit + 1, -1)
        return np.flatnonzero((np.cumsum(marks[:-1]) > 0) & (self.left >= self.window))

    def windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signed hashes, 64 and 32 bits long, of the whole window from each start."""
        first = self.rolling(self.hashes, BASES[0], self.window, starts)
        second = self.rolling(_mixed(self.hashes), BASES[1], self.window, starts)
        return first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Marks the words of the windows from ``starts``."""
        marks = np.zeros(len(self.at) + 1, dtype=np.int64)
        marks[starts] += 1
        np.add.at(marks, starts + self.window, -1)
        return np.cumsum(marks[:-1]) > 0


def _table(columns: dict[str, np.ndarray]) -> pa.Table:
    return pa.table({k: pa.array(v) for k, v in columns.items()})


def _elsewhere(found: DataFrame, keys: list[str]) -> DataFrame:
    """Per block, the keys that occur twice in it or in another block too."""
    w = Window.partitionBy(*keys)
    return found.withColumn("blocks", F.count("*").over(w)).filter("again or blocks > 1").drop("again", "blocks")


def remove_repeats(
    docs: DataFrame, carry: Sequence[str] = ("doc_id",), text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(row, n_words, n_removed, kept, kept_sha256) per row of ``docs``, where
    ``row`` holds its columns named by ``carry``.

    ``kept`` holds the words left, joined by single spaces. Windows are judged
    on the input, so of two copies of a passage both go. Null and empty texts
    have no words. Repeated rows are copies of each other. An empty table
    gives an empty result.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    blocks = block_count(docs, text, block_bytes)
    # Numbering the rows spreads even rows that are all alike.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    dealt = docs.select(carried(carry), F.col(text).cast("string").alias("text"), block.alias("block"))
    dealt = dealt.repartition(blocks, "block")

    def anchors(group: pa.Table) -> pa.Table:
        b = Block(text_bytes(group["text"]), window)
        hashes, counts = np.unique(b.anchors()[1], return_counts=True)
        block = np.full(len(hashes), group["block"][0].as_py(), dtype=np.int32)
        return _table({"block": block, "anchor": hashes, "again": counts > 1})

    def windows(group: pa.Table, shared: pa.Table) -> pa.Table:
        b = Block(text_bytes(group["text"]), window)
        first, second = b.windows(b.candidates(shared["anchor"].to_numpy()))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = np.ones(len(first) + 1, dtype=bool)
        new[1:-1] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        at = np.flatnonzero(new[:-1])
        block = np.full(len(at), group["block"][0].as_py(), dtype=np.int32)
        return _table({"block": block, "first": first[at], "second": second[at], "again": ~new[at + 1]})

    def cut(group: pa.Table, shared: pa.Table) -> pa.Table:
        texts = text_bytes(group["text"])
        b = Block(texts, window)
        starts = np.flatnonzero(b.left >= window)
        hashes = b.rolling(b.hashes, BASES[0], window, starts).view(np.int64)
        starts = starts[np.isin(hashes, shared["first"].to_numpy())]
        gone = b.covered(starts)
        kept, removed = [], []
        for body, end, size in zip(texts, b.ends, b.sizes, strict=True):
            words, lost = body.split(), gone[end - size : end]
            removed.append(int(lost.sum()))
            kept.append(b" ".join(words if not removed[-1] else [w for w, x in zip(words, lost, strict=True) if not x]))
        return pa.table(
            {
                "row": group["row"],
                "n_words": pa.array(b.sizes),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            }
        )

    by_block = dealt.groupBy("block")
    found = by_block.applyInArrow(anchors, "block int, anchor long, again boolean")
    shared = _elsewhere(found, ["anchor"])
    found = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        windows, "block int, first long, second int, again boolean"
    )
    shared = _elsewhere(found, ["first", "second"]).select("block", "first")
    return by_block.cogroup(shared.groupBy("block")).applyInArrow(
        cut, with_row(dealt, "n_words long, n_removed long, kept string, kept_sha256 string")
    )
