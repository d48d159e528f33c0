"""Token-id files with constant-time access by document key.

A store is a folder of Parquet files whose rows are shards. A shard holds the
ids of some documents, in ascending key order, as raw little-endian bytes; the
keys and lengths of those documents; and an index from keys to their places.
The index is a minimal perfect hash: each key has a slot of its own, no slot is
empty, and the slot holds the document's place and a fingerprint of the key. So
a lookup costs a few hashes however many keys there are, and a key that the
shard does not hold is recognised.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder
from tessera.session import scratch_folder

SHARD_BYTES = 8 << 20
END_ID = 0
SHARD = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int32()),
        ("tokens_before", pa.int64()),
        ("tokens", pa.int64()),
        ("id_bytes", pa.int32()),
        ("first_key", pa.int64()),
        ("last_key", pa.int64()),
        ("keys", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("level_words", pa.list_(pa.int32())),
        ("bits", pa.binary()),
        ("slots", pa.binary()),
        ("payload", pa.binary()),
    ]
)
# Where a document's ids begin in its shard, how many they are, and the fingerprint of its key.
SLOT = np.dtype([("start", "<u4"), ("length", "<u4"), ("check", "<u8")])


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash over different integer keys.

    Level by level, the keys left are hashed into twice as many bits. A bit that
    one key alone takes is set and settles that key; the others go on. A key's
    slot is the number of set bits before its own. A slot's fingerprint is a hash
    that no two keys share, so a lookup needs neither the keys nor the lengths.
    """

    def __init__(self, level_words: list[int], bits: np.ndarray, slots: np.ndarray):
        self.level_words, self.bits, self.slots = level_words, bits, slots
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @classmethod
    def build(cls, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> KeyIndex:
        left, words, level_words = keys, [], []
        while len(left):
            n = (2 * len(left) + 63) // 64
            at = (_hash(left, len(words)) % np.uint64(64 * n)).astype(np.int64)
            alone = np.bincount(at, minlength=64 * n) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            level_words.append(n)
            left = left[~alone[at]]
        index = cls(level_words, np.concatenate([np.zeros(0, "<u8"), *words]), np.zeros(len(keys), SLOT))
        slot = index.slot(keys)
        index.slots["start"][slot], index.slots["length"][slot] = starts, lengths
        index.slots["check"][slot] = _hash(keys, 1000)
        return index

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 if no level settles it."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left, base = np.arange(len(keys)), 0
        for level, n in enumerate(self.level_words):
            at = _hash(keys[left], level) % np.uint64(64 * n)
            word, bit = (at >> np.uint64(6)).astype(np.int64) + base, at & np.uint64(63)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            lower = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (self.before[word] + np.bitwise_count(lower))[hit]
            left, base = left[~hit], base + n
        return out

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each key begin, and how many they are; -1 and 0 for keys
        that are not stored."""
        slot = self.slot(keys)
        if not len(self.slots):
            return slot, np.zeros(len(keys), np.int64)
        same = (slot >= 0) & (self.slots["check"][slot] == _hash(keys, 1000))
        return np.where(same, self.slots["start"][slot].astype(np.int64), -1), np.where(same, self.slots["length"][slot].astype(np.int64), 0)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID, shard_bytes: int = SHARD_BYTES
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending key
    order to a new folder ``path``.

    Null and empty texts are their end id alone. Documents with a null key come
    first and are stored, but no lookup finds them. Of repeated keys, every
    document is stored; the index leads to the first. Other columns are ignored.
    """

    def shards(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, shard, before = encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], dtype=enc.dtype).tobytes()
        keys: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal keys, ids, held, shard, before
            lengths = [len(i) // enc.dtype.itemsize for i in ids]
            named = np.array([k for k in keys if k is not None], dtype=np.int64)
            unique, first = np.unique(named, return_index=True)
            sizes = np.array(lengths, dtype=np.int64)
            places = first + len(keys) - len(named)
            index = KeyIndex.build(unique, (np.cumsum(sizes) - sizes)[places], sizes[places])
            row = [part, shard, before, sum(lengths), enc.dtype.itemsize, *([int(named[0]), int(named[-1])] if len(named) else [None] * 2)]
            row += [keys, lengths, index.level_words, index.bits.tobytes(), index.slots.tobytes(), b"".join(ids)]
            shard, before = shard + 1, before + sum(lengths)
            keys, ids, held = [], [], 0
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, SHARD, strict=True)], schema=SHARD)

        for b in rows:
            for k, i in zip(b.column("key").to_pylist(), enc.encode(b.column("text")), strict=True):
                keys.append(k)
                ids.append(i + end)
                held += len(ids[-1])
                if held >= shard_bytes:
                    yield flush()
        if keys:
            yield flush()

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = source.repartitionByRange("key").sortWithinPartitions("key")
    schema = "part int, shard int, tokens_before long, tokens long, id_bytes int, first_key long, last_key long, keys array<long>, lengths array<long>, level_words array<int>, bits binary, slots binary, payload binary"
    ordered.mapInArrow(shards, schema).write.option("compression", "zstd").parquet(path)


def _index(row: dict) -> KeyIndex:
    return KeyIndex(row["level_words"], np.frombuffer(row["bits"], "<u8"), np.frombuffer(row["slots"], SLOT))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every stored document, each found
    through its shard's index. ``start`` counts the ids of all documents before
    it. Raises if a stored key is not found."""
    shards = spark.read.parquet(path)
    begins, before = {}, 0
    for row in shards.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect():
        begins[row["part"]] = before
        before += row["n"]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            for row in (r for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
                lengths = np.array(row["lengths"], dtype=np.int64)
                starts = np.cumsum(lengths) - lengths
                # The index leads to the first document of a key; null keys come first and have no entry.
                keys = np.array([k for k in row["keys"] if k is not None], dtype=np.int64)
                firsts = len(lengths) - len(keys) + np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
                found, sizes = _index(row).find(np.unique(keys))
                if (found < 0).any():
                    raise ValueError("the index of a shard misses a stored key")
                starts[firsts], lengths[firsts] = found, sizes
                ids = np.frombuffer(row["payload"], dtype=f"<u{row['id_bytes']}")
                crc = [zlib.crc32(ids[s : s + n].astype("<u4")) for s, n in zip(starts, lengths, strict=True)]
                start = begins[row["part"]] + row["tokens_before"] + starts
                yield pa.record_batch(
                    [pa.array(row["keys"], pa.int64()), pa.array(start), pa.array(lengths), pa.array(crc, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    return shards.select("part", "tokens_before", "id_bytes", "keys", "lengths", "level_words", "bits", "slots", "payload").mapInArrow(
        run, "key long, start long, n_tokens long, ids_crc32 long"
    )


def fetch(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """(key, ids) of the stored documents with the given keys; of repeated keys
    the first document. Unknown keys give no row. Only the ids of shards whose key
    range holds a wanted key are read, and each document is cut out by its slot."""
    wanted = np.unique(np.array(keys, dtype=np.int64))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            for row in (r for i in range(len(b)) for r in b.slice(i, 1).to_pylist()):
                here = wanted[np.searchsorted(wanted, row["first_key"]) : np.searchsorted(wanted, row["last_key"], "right")]
                ids = np.frombuffer(row["payload"], dtype=f"<u{row['id_bytes']}")
                got = [(int(k), ids[s : s + n].tolist()) for k, s, n in zip(here, *_index(row).find(here), strict=True) if s >= 0]
                if got:
                    k, i = zip(*got, strict=True)
                    yield pa.record_batch([pa.array(k, pa.int64()), pa.array(i, pa.list_(pa.int64()))], names=["key", "ids"])

    # Key ranges are read first; they name the shards to open.
    shards = spark.read.parquet(path)
    asked = spark.createDataFrame([(int(k),) for k in wanted], "wanted long")
    ranges = shards.select("part", "shard", "first_key", "last_key").join(F.broadcast(asked), F.col("wanted").between(F.col("first_key"), F.col("last_key")))
    named = [(r["part"], r["shard"]) for r in ranges.select("part", "shard").distinct().collect()]
    chosen = spark.createDataFrame(named, "part int, shard int")
    shards = shards.filter(F.col("part").isin([p for p, _ in named])).join(F.broadcast(chosen), ["part", "shard"], "left_semi")
    rows = shards.select("first_key", "last_key", "id_bytes", "level_words", "bits", "slots", "payload").mapInArrow(run, "key long, ids array<long>")
    return rows.groupBy("key").agg(F.first("ids").alias("ids"))


def tokens_round_trip(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write a store to a new folder under the checkpoint folder and read it."""
    path = scratch_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer, key, text)
    return read_documents(docs.sparkSession, path)
