"""Exact top-k search with a bit-sliced index.

Components are quantised to integers, and each bit of each component becomes a
bitmap over the rows of a block: a slice. The inner product of all rows with a
query is a sum of slices, each shifted by the set bits of the query's component,
and is itself computed slice by slice with bitmap arithmetic. The best rows are
then selected from the most significant slice of the sum downward. Rows that
still tie at the boundary after the last slice have equal scores, and their ids
decide.

Components too large for a useful number of slices are scored apart, in limbs, so
that the order is exact for them too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import matrix, usable_vectors
from tessera.llm.vector_blocks import in_blocks, nearest

STEPS = 256
BLOCK_ROWS = 1 << 16
QUERY_BLOCK = 64
# Blocks and queries with quantised components of this size or more are scored in limbs.
LARGEST = 1 << 26
LIMB = 22


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    pad = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, pad)])).view("<u8")


def _longs(values: np.ndarray) -> np.ndarray:
    """Whole numbers held as doubles, as longs."""
    if np.abs(values).max(initial=0) >= 2.0**63:
        raise OverflowError(f"a vector component times {STEPS} does not fit a long")
    return values.astype(np.int64)


def _build_block(group: pa.Table) -> pa.Table:
    """One index row per block: rows ordered by id, and the slices of their
    components less the component's smallest value. A block with large
    components has no slices, and depth 0."""
    keys, values = group["key"].to_numpy(), _longs(matrix(group["vector"].combine_chunks()))
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    if np.abs(values).max() < LARGEST:
        above = values - values.min(axis=0)
        depth = max(1, int(above.max()).bit_length())
        slices = np.stack([_bitmaps((above.T >> b) & 1) for b in range(depth)], axis=1).tobytes()
        values = values.astype(np.int32)
    else:
        depth, slices = 0, b""
    return pa.table(
        {
            "block": group["block"].slice(0, 1),
            "depth": pa.array([depth], pa.int32()),
            "ids": pa.array([keys.tobytes()], pa.binary()),
            "rows": pa.array([values.tobytes()], pa.binary()),
            "slices": pa.array([slices], pa.binary()),
        }
    )


def add_slices(places: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps, each worth 2**place in every row, as one bitmap per
    place. Full adders turn three bitmaps of a place into one there and one
    carry to the next place, all adders of a round at once."""
    out, place = [], 0
    while places:
        here = places.pop(place, [])
        here = np.concatenate(here) if here else None
        while here is not None and len(here) > 1:
            third = len(here) // 3
            if third:
                a, b, c = here[:third], here[third : 2 * third], here[2 * third : 3 * third]
                odd = a ^ b
                carry = (a & b) | (odd & c)
                here = np.concatenate([odd ^ c, here[3 * third :]])
            else:
                carry = here[:1] & here[1:]
                here = here[:1] ^ here[1:]
            places.setdefault(place + 1, []).append(carry)
        out.append(here[0] if here is not None else None)
        place += 1
    return out


def select_top(total: list[np.ndarray], valid: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` rows of ``valid`` with the largest sums, ties to
    the smaller position."""
    above, level = np.zeros_like(valid), valid
    for bits in reversed(total):
        if bits is None:
            continue
        high = level & bits
        found = int(np.bitwise_count(above | high).sum())
        if found > k:
            level = high
        else:
            above, level = above | high, level & ~bits
        if found == k:
            level = np.zeros_like(level)
            break
    top = np.flatnonzero(np.unpackbits(above.view(np.uint8), bitorder="little"))
    equal = np.flatnonzero(np.unpackbits(level.view(np.uint8), bitorder="little"))
    return np.concatenate([top, equal[: k - len(top)]])


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    """Longs cut into three limbs, the least significant first; the last has the sign."""
    low = (1 << LIMB) - 1
    return [values & low, (values >> LIMB) & low, values >> 2 * LIMB]


def order_by_product(rows: list[np.ndarray], query: np.ndarray) -> np.ndarray:
    """Positions of rows, given in limbs, by decreasing inner product with
    ``query``, ties to the smaller position. No sum can overflow."""
    digits = [np.zeros(len(rows[0]), np.int64) for _ in range(5)]
    for i, row in enumerate(rows):
        for j, part in enumerate(_limbs(query)):
            digits[i + j] += row @ part
    for i in range(4):
        digits[i + 1] += digits[i] >> LIMB
        digits[i] &= (1 << LIMB) - 1
    return np.lexsort([-d for d in digits])


def _search_block(k: int):
    def search(row: dict, keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(row["ids"], np.int64)
        values = np.frombuffer(row["rows"], np.int32 if row["depth"] else np.int64).reshape(len(ids), -1)
        slices = np.frombuffer(row["slices"], "<u8").reshape(values.shape[1], row["depth"], -1) if row["depth"] else None
        all_rows = _bitmaps(np.ones((1, len(ids)), dtype=bool))[0]
        limbs: list[np.ndarray] = []
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for key, query in zip(keys, _longs(queries), strict=True):
            size = np.abs(query)
            at = np.searchsorted(ids, key)
            own = at < len(ids) and ids[at] == key
            if slices is None or size.max() >= LARGEST:
                limbs = limbs or _limbs(values.astype(np.int64))
                best = order_by_product(limbs, query)[: k + 1]
                best = best[best != at][:k] if own else best[:k]
            else:
                # A negative factor counts what the component lacks of its largest value: the complement of its slices.
                places: dict[int, list[np.ndarray]] = {}
                for bit in range(int(size.max()).bit_length()):
                    used = (size >> bit) & 1 == 1
                    for depth in range(row["depth"]):
                        here = places.setdefault(bit + depth, [])
                        here += [slices[used & (query > 0), depth], ~slices[used & (query < 0), depth]]
                valid = all_rows
                if own:
                    valid = all_rows.copy()
                    valid[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
                best = select_top(add_slices(places), valid, k)
            # As Python's integers, scores that do not fit a long raise an error here.
            scores = (values[best].astype(object) @ query.astype(object)).astype(np.int64)
            out.append((np.full(len(best), key), ids[best], scores))
        columns = list(zip(*out, strict=True)) or [[np.zeros(0, np.int64)]] * 3
        return tuple(np.concatenate(c) for c in columns)

    return search


def _quantised(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    steps = F.transform(vector, lambda x: F.floor(F.lit(STEPS) * x.cast("double")).cast("double"))
    rows = vectors.filter(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    return usable_vectors(rows.select(F.col(key).alias("key"), steps.alias("vector")), "key", "vector", allow_zero=True)


def search_top(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k``
    rows of ``vectors`` with the largest inner product of quantised components,
    other than the row with the query's own key; fewer if there are fewer.

    The result is exact and ties go to the smaller key. Null and non-finite
    vectors and null keys take no part; of repeated keys one vector counts.
    Quantised components and best scores of a block that do not fit a long are
    an error. Other columns are ignored.
    """
    dealt, blocks = in_blocks(_quantised(vectors, key, vector), "block", BLOCK_ROWS, "block")
    schema = "block int, depth int, ids binary, rows binary, slices binary"
    index = dealt.groupBy("block").applyInArrow(_build_block, schema)
    return nearest(index, blocks, _quantised(queries, key, vector), _search_block(k), k, QUERY_BLOCK, "long")
