"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots.  Vectors are
posted, with the place of the pivot in that order, in one inverted file per
pivot; a query adds up the footrule distance over the files of its own
pivots and compares itself exactly with the vectors that rank best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class PermutationIndex:
    """The inverted files of one block of vectors, whose ids ascend."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, posted: int):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.posted = min(posted, len(pivots))
        orders = self.order(vectors)
        rows = np.repeat(np.arange(len(ids)), self.posted)
        place = np.tile(np.arange(self.posted, dtype=np.int32), len(ids))
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(orders.ravel(), minlength=len(pivots)))[:-1]
        self.files = list(zip(np.split(rows[by_pivot], ends), np.split(place[by_pivot], ends)))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.posted]

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the best ``k`` vectors found."""
        # A pivot that only one of two vectors has counts as if it came last in
        # the other, so each common pivot brings the pair nearer by this much.
        nearer = np.zeros(len(self.ids), dtype=np.int32)
        for place, pivot in enumerate(order):
            rows, places = self.files[pivot]
            nearer[rows] += 2 * (self.posted - np.maximum(place, places))
        wanted = min(len(nearer), max(10 * k, int(np.ceil(share * len(nearer)))))
        least = np.partition(nearer, len(nearer) - wanted)[len(nearer) - wanted]
        near = np.flatnonzero((nearer >= least) & (self.ids != query_id))
        rough = self.vectors[near] @ query
        if len(near) > k:
            near = near[rough >= np.partition(rough, len(near) - k)[len(near) - k] - 1e-9 * (1 + np.abs(rough).max())]
        # summed row by row, so that equal vectors have equal products
        exact = (self.vectors[near] * query).sum(axis=1)
        best = np.lexsort((self.ids[near], -exact))[:k]
        return self.ids[near][best], exact[best]


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    *,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = 128,
    posted: int = 32,
    share: float = 0.35,
    block_rows: int = 16_384,
) -> DataFrame:
    """For each row where the column ``is_query`` holds, the ``k`` other rows
    found with the largest inner product: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller id.

    ``pivots`` vectors, those with the smallest hash of their id, serve as
    pivots.  A vector is posted under its ``posted`` nearest pivots; of each
    block of some ``block_rows`` vectors, the ``share`` nearest to the query by
    footrule is compared exactly.  Ties at that limit all count.  Blocks are
    cut by hash, so equal vectors, however many, spread over all of them.

    Vectors that are null, all zero, or hold a null or non-finite component
    take no part.  Others are compared with those of their own length.  A
    repeated id counts once, and an empty table has no neighbours.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & usable).dropDuplicates(["id"]).withColumn("width", F.size("v"))
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    lengths = {r[0]: (r[1], r[2]) for r in rows.groupBy("width").agg(F.count(F.lit(1)), F.max(norm)).collect()}
    # Some ten times as many as are needed are ranked, whatever the size of the table.
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(2**53))
    few = F.lit(False)
    for width, (n, _) in lengths.items():
        few |= (F.col("width") == width) & (draw < 10 * pivots / n)
    drawn = Window.partitionBy("width").orderBy(draw, "id")
    ranked = rows.where(few).withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= pivots)
    sample = ranked.orderBy("width", "place").select("width", "v").collect()
    blocks = max(1, -(-sum(n for n, _ in lengths.values()) // block_rows))
    query_blocks = max(1, -(-blocks // 20))

    def lifted(v: np.ndarray) -> np.ndarray:
        """On one sphere, where the nearest have the largest inner products."""
        rest = np.sqrt(np.maximum(0, lengths[v.shape[1]][1] - (v * v).sum(axis=1, keepdims=True)))
        return np.hstack([v, rest])

    high = {width: lifted(np.array([r.v for r in sample if r.width == width])) for width in lengths}

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        asks = table["asks"].to_numpy(zero_copy_only=False)
        found: list[tuple] = []
        if not asks.all() and asks.any():
            index = PermutationIndex(ids[~asks], lifted(values[~asks]), high[values.shape[1]], posted)
            query = np.hstack([values[asks], np.zeros((asks.sum(), 1))])
            for q, v, order in zip(ids[asks], query, index.order(query)):
                best, score = index.search(q, v, order, k, share)
                found.append((np.full(len(best), q), best, score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    # Every block of vectors meets every block of queries once.
    side = lambda name, n: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("id", "v", F.lit(False).alias("asks"), side("vectors", blocks).alias("b"), every(query_blocks).alias("qb"))
    asking = rows.where("q").select("id", "v", F.lit(True).alias("asks"), every(blocks).alias("b"), side("queries", query_blocks).alias("qb"))
    found = held.unionByName(asking).groupBy(F.size("v"), "b", "qb").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
