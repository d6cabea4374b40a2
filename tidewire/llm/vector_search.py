"""Exact search for the best inner products, with bounds from segment statistics.

Vectors are cut into segments at several resolutions, and each segment is known
by its mean m and deviation s.  The squared distance of two vectors is at least
the sum over segments of n * ((m1 - m2)^2 + (s1 - s2)^2), so their inner product,
(|a|^2 + |b|^2 - distance^2) / 2, is at most the sum of n * (m1*m2 + s1*s2).
Where some resolution leaves few pairs that can reach a query's best scores so
far, only these are computed; else a matrix product of all pairs is faster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = "dims int, part int, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"
# Most queries and vectors that meet in one group; a worker holds them in memory.
GROUP_QUERIES, GROUP_VECTORS = 1 << 17, 1 << 18
# Bounds pay when they leave at most one pair in so many.
FEW = 32


def _blocks(batches: Iterator[pa.RecordBatch], scale: float, parts: int) -> Iterator[pa.RecordBatch]:
    """Vectors as integers, packed by length and by part, which the id decides; unusable vectors are left out."""
    for batch in batches:
        there = pc.and_(batch.column(0).is_valid(), batch.column(1).is_valid())
        ids, lists = batch.column(0).filter(there).to_numpy(), batch.column(1).filter(there)
        sizes = pc.list_value_length(lists).to_numpy()
        starts = np.cumsum(sizes) - sizes
        values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        rows = []
        for dims in np.unique(sizes[sizes > 0]).tolist():
            held = np.flatnonzero(sizes == dims)
            vectors = values[starts[held, None] + np.arange(dims)]
            finite = np.isfinite(vectors).all(axis=1)
            own, vectors = ids[held[finite]], vectors[finite]
            vectors = vectors.astype(np.int16 if np.abs(vectors).max(initial=0) < 1 << 15 else np.int64)
            part = (own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(some):
                    rows.append((dims, int(part[some[0]]), own[some].tobytes(), vectors[some].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                ["dims", "part", "ids", "vectors"])


def _unpacked(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors."""
    ids, vectors = [], []
    for dims, own, packed in zip(*(blocks[c].to_pylist() for c in ("dims", "ids", "vectors")), strict=True):
        ids.append(np.frombuffer(own, np.int64))
        vectors.append(np.frombuffer(packed, f"i{len(packed) // (len(ids[-1]) * dims)}").reshape(-1, dims))
    order = np.argsort(ids := np.concatenate(ids), kind="stable")
    return ids[order], np.concatenate(vectors)[order]


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that their inner product is the bound."""
    vectors = vectors.astype(np.float64)
    cuts = np.linspace(0, vectors.shape[1], segments + 1).astype(int)[:-1]
    sizes = np.diff(np.append(cuts, vectors.shape[1]))
    means = np.add.reduceat(vectors, cuts, axis=1) / sizes
    squares = np.add.reduceat(vectors * vectors, cuts, axis=1) / sizes
    return np.hstack([means, np.sqrt(np.maximum(squares - means * means, 0))]) * np.sqrt(np.tile(sizes, 2))


def _exact_kind(*sides: np.ndarray) -> type:
    """The fastest number type in which every sum of products of the two sides' vectors is exact.

    No such sum, in whatever order it is added up, exceeds the product of the vectors' lengths.
    """
    reach = math.prod(math.sqrt(np.einsum("ij,ij->i", v, v, dtype=np.float64).max()) for v in sides)
    return np.float32 if reach < 1 << 23 else np.float64 if reach < 1 << 52 else np.int64


class _Best:
    """The best ``k`` scores so far of one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, resolutions: tuple[int, ...]):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = sorted({min(r, vectors.shape[1]) for r in resolutions})
        self.found, self.waiting = [], 0
        self.floor = np.full(len(ids), -np.inf if vectors.dtype.kind == "f" else np.iinfo(np.int64).min, vectors.dtype)

    def see(self, ids: np.ndarray, vectors: np.ndarray, bounded: bool) -> None:
        """Takes in vectors whose ids are no smaller than those seen before, so that equal scores come too late."""
        near = self._near(vectors) if bounded else None
        if near is None:
            scores = self.vectors @ vectors.T
            queries, others = np.divmod(np.flatnonzero(scores > self.floor[:, None]), len(ids))
            scores = scores[queries, others]
        else:
            queries, others = near
            scores = np.einsum("ij,ij->i", self.vectors[queries], vectors[others])
        good = (scores > self.floor[queries]) & (self.ids[queries] != ids[others])
        self.found.append((queries[good], ids[others[good]], scores[good].astype(np.int64)))
        self.waiting += int(good.sum())
        if self.waiting >= self.k * len(self.ids):
            self.settle()

    def _near(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """The pairs that can still count, by the coarsest resolution that leaves few; None if none does."""
        for r in self.levels:
            bound = _statistics(self.vectors, r) @ _statistics(vectors, r).T
            # The slack covers rounding.
            possible = bound + 1e-9 * np.abs(bound) + 1e-3 > self.floor[:, None]
            if np.count_nonzero(possible) * FEW <= possible.size:
                self.levels = [r]
                return np.nonzero(possible)
        self.levels = []
        return None

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keeps the best of what was found: places of queries, ids and scores."""
        queries, ids, scores = map(np.concatenate, zip(*self.found, strict=True))
        order = np.lexsort((ids, -scores, queries))
        nth = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order, nth = order[nth < self.k], nth[nth < self.k]
        self.found, self.waiting = [(queries[order], ids[order], scores[order])], 0
        last = order[nth == self.k - 1]
        self.floor[queries[last]] = scores[last]
        return self.found[0]


def _search(asked: pa.Table, dealt: pa.Table, k: int, resolutions: tuple[int, ...], block_rows: int) -> pa.Table:
    """The best ``k`` of the dealt vectors for each query."""
    rows = [(np.empty(0, np.int64),) * 3]
    if asked.num_rows and dealt.num_rows:
        (query_ids, queries), (ids, vectors) = _unpacked(asked), _unpacked(dealt)
        kind = _exact_kind(queries, vectors)
        vectors = vectors.astype(kind)
        for a in range(0, len(queries), block_rows):
            own = query_ids[a:a + block_rows]
            best = _Best(own, queries[a:a + block_rows].astype(kind), k, resolutions)
            # Each step takes as many vectors as came before, so few of them beat the best so far.
            begin, end = 0, min(64, block_rows)
            while begin < len(ids):
                best.see(ids[begin:end], vectors[begin:end], bounded=begin >= block_rows)
                begin, end = end, end + min(end, block_rows)
            places, found, scores = best.settle()
            rows.append((own[places], found, scores))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], ["query_id", "vec_id", "score"])


def best_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: float = 256.0,
                        resolutions: tuple[int, ...] = (1, 4, 16), block_rows: int = 512) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, ties to the smaller id.

    Both inputs have ``vec_id`` and ``embedding``.  A component x counts as the
    integer floor(scale * x).  Returns ``query_id, rank, vec_id, score``; fewer
    than k rows where there are fewer other vectors.  A query never finds its
    own id.  Vectors that are null or empty, hold a null or non-finite component
    or have no id take no part, and vectors are compared with those of equal
    length only.  Scores are exact up to 63 bits.

    Queries are dealt to parts and vectors to lanes, and each part meets each lane
    in a group of bounded size.  Counts of both sides set how many there are, so
    that little is copied and no side is ever sent whole to one place.
    """
    def blocks(df: DataFrame, parts: int) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
            lambda batches: _blocks(batches, scale, parts), BLOCK)

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked, dealt = max(1, queries.count()), max(1, vectors.count())
    groups = 8 * vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(asked / GROUP_QUERIES), round(math.sqrt(groups * asked / dealt)), 1)
    lanes = max(math.ceil(dealt / GROUP_VECTORS), math.ceil(groups / parts))
    key = ["dims", "part", "lane"]
    left = blocks(queries.select("vec_id", "embedding").distinct(), parts).withColumn("lane", every(lanes))
    right = blocks(vectors, lanes).withColumnRenamed("part", "lane").withColumn("part", every(parts))
    partial = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(
        lambda a, b: _search(a, b, k, resolutions, block_rows), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
