"""Packing of tokenised documents into sequences of a fixed length.

All documents form one stream of ids, cut every ``length`` ids. Each task first
numbers the ids of its own documents; a running sum over the tasks' totals, one
number per task, gives every document its place in the stream. The cuts follow
from the place alone. Only the last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import durable
from tessera.llm.tokens import encoder

LENGTH = 2048
END_ID = 1


def _encoded(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int) -> DataFrame:
    """(key, part, place, ids): ids with the end id, and where they begin among
    the ids of the same task."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, place = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=enc.dtype).tobytes()
        for b in rows:
            ids = [i + end for i in enc.encode(b.column("text"))]
            sizes = np.array([len(i) // enc.dtype.itemsize for i in ids], dtype=np.int64)
            places = place + np.cumsum(sizes) - sizes
            place += int(sizes.sum())
            parts = np.full(len(ids), part, dtype=np.int32)
            columns = [b.column("key"), pa.array(parts), pa.array(places), pa.array(sizes), pa.array(ids, pa.binary())]
            yield pa.record_batch(columns, names=["key", "part", "place", "size", "ids"])

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "key long, part int, place long, size long, ids binary")


def pack(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of a document: (key, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, ids).

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence. ``ids`` are little-endian, two bytes each if the vocabulary
    allows, else four; ``ids_crc32`` is taken over four-byte ids. A null or
    empty text is its end id alone. Repeated rows and null keys are packed like
    others; other columns are ignored; an empty table gives no piece.
    """
    encoded = durable(_encoded(docs, key, text, tokenizer, end_id))
    totals = encoded.groupBy("part").agg(F.sum("size").alias("total")).orderBy("part").collect()
    begins, before = {}, 0
    for row in totals:
        begins[row["part"]] = before
        before += row["total"]
    itemsize = encoder(tokenizer).dtype.itemsize

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            out: list[tuple] = []
            for doc, part, place, size, ids in zip(*(b.column(i).to_pylist() for i in range(5)), strict=True):
                at, start = begins[part] + place, 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    n = min(length - offset, size - start)
                    piece = ids[start * itemsize : (start + n) * itemsize]
                    wide = np.frombuffer(piece, dtype=f"<u{itemsize}").astype("<u4")
                    out.append((doc, start, n, zlib.crc32(wide), size, sequence, offset, piece))
                    start += n
            columns = zip(*out, strict=True)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 7, pa.binary()], strict=True)], names=PIECE)

    return encoded.mapInArrow(cut, "key long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


PIECE = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
