"""Approximate nearest neighbours with navigable small-world graphs.

The vectors are dealt into shards of bounded size. Each shard gets its own
hierarchical graph, stored as flat arrays of neighbours, and each query searches
every shard; the shards' results are merged. The measure is the inner product.
An extra component makes all vectors of a shard equally long, so that the
largest inner product is also the smallest distance, which graphs need.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.common import matrix, usable_vectors
from tessera.llm.vector_blocks import in_blocks, nearest

SHARD_ROWS = 4_000
QUERY_BLOCK = 512
LINKS = 12
BUILD_WIDTH = 60
SEARCH_WIDTH = 100
# Nodes that a query visits at a time.
STEP_NODES = 4


class Graph:
    """A navigable small-world graph over the rows of ``points``. ``layers``
    holds one neighbour array per layer, the ground layer first, with -1 for no
    neighbour; nodes are ordered so that the first ones reach highest."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        self.points, self.layers = points, layers

    @classmethod
    def build(cls, points: np.ndarray) -> Graph:
        """Insert the points one by one; the k-th layer holds the first
        1/LINKS**k of them, so each starts from well-spread entry points."""
        n = len(points)
        sizes = [n]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        graph = cls(points, [np.full((s, LINKS * (2 if level == 0 else 1)), -1, dtype=np.int32) for level, s in enumerate(sizes)])
        for node in range(1, n):
            enter = [0]
            for level in range(len(sizes) - 1, -1, -1):
                if node >= sizes[level]:
                    enter = [i for _, i in graph.search_layer(points[node], enter, 1, level)]
                    continue
                found = graph.search_layer(points[node], enter, BUILD_WIDTH, level)
                graph._join(node, np.array([i for _, i in found]), level)
                enter = [i for _, i in found]
        return graph

    def search_layer(self, query: np.ndarray, enter: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """Up to ``width`` near nodes of one layer, nearest first, as (distance, node)."""
        points, layer = self.points, self.layers[level]
        seen = np.zeros(len(layer), dtype=bool)
        seen[enter] = True
        todo: list[tuple[float, int]] = []
        best: list[tuple[float, int]] = []
        for d, i in zip((-(points[enter] @ query)).tolist(), enter, strict=True):
            heappush(todo, (d, i))
            heappush(best, (-d, -i))
        while len(best) > width:
            heappop(best)
        while todo:
            d, i = heappop(todo)
            if len(best) == width and d > -best[0][0]:
                break
            near = layer[i]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for far, j in zip((-(points[near] @ query)).tolist(), near.tolist(), strict=True):
                if len(best) < width:
                    heappush(best, (-far, -j))
                    heappush(todo, (far, j))
                elif far < -best[0][0]:
                    heapreplace(best, (-far, -j))
                    heappush(todo, (far, j))
        return sorted((-d, -i) for d, i in best)

    def _spread(self, node: int, near: np.ndarray, most: int) -> np.ndarray:
        """Of nodes sorted by distance, those nearer to ``node`` than to any
        node already chosen; the nearest others fill up to half the places."""
        if len(near) <= most // 2:
            return near
        own = self.points[near]
        between, to_node = own @ own.T, own @ self.points[node]
        chosen: list[int] = []
        free = np.ones(len(near), dtype=bool)
        for i in range(len(near)):
            if free[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                free &= between[i] <= to_node
        left = [i for i in range(len(near)) if i not in set(chosen)]
        return near[sorted(chosen + left[: max(0, most // 2 - len(chosen))])]

    def _join(self, node: int, near: np.ndarray, level: int) -> None:
        layer = self.layers[level]
        near = self._spread(node, near, LINKS)
        layer[node, : len(near)] = near
        for other in near.tolist():
            row = layer[other]
            used = int((row >= 0).sum())
            if used < len(row):
                row[used] = node
                continue
            all_near = np.append(row, np.int32(node))
            order = np.argsort(-(self.points[all_near] @ self.points[other]), kind="stable")
            kept = self._spread(other, all_near[order], len(row))
            row[:] = -1
            row[: len(kept)] = kept

    def _search_layer_together(self, queries: np.ndarray, enter: np.ndarray, width: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` near nodes of one layer for each query, nearest first,
        and their distances, infinite where there are fewer. All queries take
        each step together, and visit their ``STEP_NODES`` nearest open nodes."""
        points, layer = self.points, self.layers[level]
        n, every = len(layer), np.arange(len(queries))
        nodes = np.zeros((len(queries), width), dtype=np.int64)
        away = np.full((len(queries), width), np.inf, dtype=np.float32)
        still_open = np.zeros((len(queries), width), dtype=bool)
        nodes[:, 0], still_open[:, 0] = enter, True
        away[:, 0] = -np.einsum("ij,ij->i", points[enter], queries)
        seen = np.zeros(len(queries) * n, dtype=bool)
        seen[every * n + enter] = True
        while still_open.any():
            # Nodes are sorted by distance, so the first open ones are the nearest.
            row, place = np.nonzero(still_open & (np.cumsum(still_open, axis=1) <= STEP_NODES))
            still_open[row, place] = False
            near = layer[nodes[row, place]]
            met = (row[:, None] * n + near)[near >= 0]
            met = np.unique(met[~seen[met]])
            seen[met] = True
            row, near = np.divmod(met, n)
            far = -np.einsum("ij,ij->i", points[near], queries[row])
            closer = far < away[row, -1]
            row, near, far = row[closer], near[closer], far[closer]
            counts = np.bincount(row, minlength=len(queries))
            place = width + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            more = ((0, 0), (0, int(counts.max())))
            nodes, still_open = np.pad(nodes, more), np.pad(still_open, more)
            away = np.pad(away, more, constant_values=np.inf)
            nodes[row, place], away[row, place], still_open[row, place] = near, far, True
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            nodes, away, still_open = (np.take_along_axis(x, order, axis=1) for x in (nodes, away, still_open))
        return nodes, away

    def search(self, queries: np.ndarray, width: int) -> list[np.ndarray]:
        """Near nodes of each query, nearest first."""
        enter = np.zeros(len(queries), dtype=np.int64)
        for level in range(len(self.layers) - 1, 0, -1):
            enter = self._search_layer_together(queries, enter, 1, level)[0][:, 0]
        nodes, away = self._search_layer_together(queries, enter, width, 0)
        return [row[np.isfinite(d)] for row, d in zip(nodes, away, strict=True)]


def _padded(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a component that makes them equally long."""
    squares = (vectors * vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _build_shard(group: pa.Table) -> pa.Table:
    """One index row per shard. Equal vectors share a node; its ids are sorted."""
    keys, vectors = group["key"].to_numpy(), matrix(group["vector"].combine_chunks())
    order = np.argsort(keys, kind="stable")
    points, node = np.unique(vectors[order], axis=0, return_inverse=True)
    shuffled = np.random.default_rng(len(points)).permutation(len(points))
    points, node = points[shuffled], np.argsort(shuffled)[node.ravel()]
    by_node = np.argsort(node, kind="stable")
    graph = Graph.build(_padded(points))
    return pa.table(
        {
            "block": group["block"].slice(0, 1),
            "dimensions": pa.array([points.shape[1]], pa.int32()),
            "points": pa.array([points.tobytes()], pa.binary()),
            "ids": pa.array([keys[order][by_node].tobytes()], pa.binary()),
            "ends": pa.array([np.cumsum(np.bincount(node, minlength=len(points))).tobytes()], pa.binary()),
            "widths": pa.array([[layer.shape[1] for layer in graph.layers]], pa.list_(pa.int32())),
            "sizes": pa.array([[len(layer) for layer in graph.layers]], pa.list_(pa.int32())),
            "neighbours": pa.array([b"".join(layer.tobytes() for layer in graph.layers)], pa.binary()),
        }
    )


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """One row per shard with its graph as flat arrays, and the number of shards."""
    dealt, shards = in_blocks(vectors, "block", shard_rows, "shard")
    schema = "block int, dimensions int, points binary, ids binary, ends binary, widths array<int>, sizes array<int>, neighbours binary"
    return dealt.groupBy("block").applyInArrow(_build_shard, schema), shards


def _search_shard(k: int, width: int):
    def search(row: dict, keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = np.frombuffer(row["points"]).reshape(-1, row["dimensions"])
        ids, ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64)
        flat, layers = np.frombuffer(row["neighbours"], np.int32), []
        for size, links in zip(row["sizes"], row["widths"], strict=True):
            layers.append(flat[: size * links].reshape(size, links))
            flat = flat[size * links :]
        graph = Graph(_padded(points), layers)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        reached = graph.search(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32), width)
        for key, query, found in zip(keys, queries, reached, strict=True):
            scores = (points[found] * query).sum(axis=1)
            # Each node gives its smallest ids: k, and one more for the query's own.
            near = [ids[(ends[i - 1] if i else 0) : ends[i]][: k + 1] for i in found]
            vec, score = np.concatenate(near), np.repeat(scores, [len(n) for n in near])
            other = vec != key
            vec, score = vec[other], score[other]
            best = np.lexsort((vec, -score))[:k]
            out.append((np.full(len(best), key), vec[best], score[best]))
        columns = list(zip(*out, strict=True)) or [[np.zeros(0, np.int64)]] * 2 + [[np.zeros(0)]]
        return tuple(np.concatenate(c) for c in columns)

    return search


def search_nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    width: int = SEARCH_WIDTH,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k``
    rows of ``vectors`` with the largest inner product that the graphs find,
    other than the row with the query's own key; fewer if there are fewer.

    Scores are exact, in double precision, and ties go to the smaller key. Null,
    zero and non-finite vectors and null keys take no part; of repeated keys one
    vector counts. Other columns are ignored.
    """
    index, shards = build_index(usable_vectors(vectors, key, vector, allow_zero=False), shard_rows)
    asked = usable_vectors(queries, key, vector, allow_zero=False)
    return nearest(index, shards, asked, _search_shard(k, max(width, 2 * k)), k, QUERY_BLOCK, "double")
