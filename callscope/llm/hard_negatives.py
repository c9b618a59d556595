"""Hard negatives for contrastive training, with Fagin's threshold algorithm.

The candidates lie in one sorted list per dimension.  An anchor reads each list
from the end that its own component prefers, so the sum of what it reads at one
depth bounds the score of every row it has not met.  Rows are scored in full
when a list first shows them, and an anchor stops once that bound falls below
what it already has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.tables import stored

#: Entries that an anchor reads of each list at first; every further step doubles the depth.
FIRST_STEP = 32


class SortedLists:
    """The rows of one block, with a list per dimension from its least value up."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rows = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(vectors.T, self.rows, axis=1)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows among ``wanted`` and their scores, with the first ``k`` of each
        window and all that tie with them.  A window is a least and a greatest
        score."""
        up, down = np.flatnonzero(anchor >= 0), np.flatnonzero(anchor < 0)
        seen = np.zeros(len(self.ids), dtype=bool)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        depth, size = 0, len(self.ids)
        while depth < size:
            to = min(size, max(FIRST_STEP, 2 * depth))
            met = np.zeros(size, dtype=bool)
            met[self.rows[up, size - to : size - depth]] = True
            met[self.rows[down, depth:to]] = True
            fresh = np.flatnonzero(met & ~seen & wanted)
            seen |= met
            found = self.vectors[fresh] @ anchor
            inside = (found >= windows[:, 0].min()) & (found <= windows[:, 1].max())
            rows, scores = np.concatenate([rows, fresh[inside]]), np.concatenate([scores, found[inside]])
            bound = self.values[up, size - to] @ anchor[up] + self.values[down, to - 1] @ anchor[down]
            depth = to
            if all(bound < self._least(scores, *window, k) for window in windows):
                break
        return rows, scores

    @staticmethod
    def _least(scores: np.ndarray, low: int, high: int, k: int) -> int:
        """What a row must reach to count in a window."""
        held = scores[(scores >= low) & (scores <= high)]
        return np.partition(held, len(held) - k)[len(held) - k] if len(held) >= k else low


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    k: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = 16_384,
    block_anchors: int = 8_192,
) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` best rows of other
    labels whose score is from ``low`` to ``high`` percent of the positive's:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Anchors are the rows where ``is_anchor`` holds.  A score is the inner product
    with the anchor, after each component x has become the integer
    floor(``scale`` * x).  Higher scores come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label.
    Where fewer rows qualify, all of them are returned; a positive without any,
    as with a negative score, has none.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part.  Vectors are compared with those of their own length.  Of rows
    with one id, the least by label and vector counts.  Labels are integers, and
    scores stay below 2^53.

    Every block of rows meets every block of anchors once, in a task of its own;
    ids decide the blocks, so a crowded label or vector spreads over all.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    taken = taken.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
    whole = F.transform("v", lambda x: F.floor(F.lit(scale) * x).cast("int"))
    one_each = taken.groupBy("id").agg(F.min(F.struct("label", whole.alias("v"))).alias("row"), F.max("asks").alias("asks"))
    rows = stored(one_each.select("id", "row.*", "asks"), "vectors")
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, parts = max(1, -(-count // block_rows)), max(1, -(-asking // block_anchors))

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(anchors: DataFrame, same_label: bool, first: int) -> DataFrame:
        """The first rows of each anchor's windows in each block."""
        held = rows.select("id", "label", "v", F.lit(None).cast("array<struct<id:long,score:long,low:long,high:long>>").alias("windows"), dealt("rows", blocks).alias("b"), every(parts).alias("p"))
        asks = anchors.select("id", "label", "v", "windows", every(blocks).alias("b"), dealt("anchors", parts).alias("p"))

        def meet(table: pa.Table) -> pa.Table:
            asks = table["windows"].is_valid().to_numpy()
            ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
            values = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
            found = []
            if not asks.all() and asks.any():
                lists = SortedLists(ids[~asks], labels[~asks], values[~asks])
                windows = table["windows"].combine_chunks().filter(pa.array(asks)).to_pylist()
                for anchor, label, vector, asked in zip(ids[asks], labels[asks], values[asks], windows):
                    wanted = (lists.labels == label) == same_label
                    wanted &= lists.ids != anchor
                    bounds = np.array([(w["low"], w["high"]) for w in asked])
                    met, scores = lists.best(vector, wanted, bounds, first)
                    for window in asked:
                        inside = (scores >= window["low"]) & (scores <= window["high"])
                        near, score = lists.ids[met[inside]], scores[inside]
                        kept = _first(near, score, first)
                        fixed = [np.full(len(kept), x) for x in (anchor, window["id"], window["score"])]
                        found.append((*fixed, near[kept], score[kept].astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
            return pa.table(dict(zip(("anchor_id", "of", "of_score", "id", "score"), columns)))

        met = held.unionByName(asks).groupBy(F.size("v"), "b", "p").applyInArrow(meet, "anchor_id long, of long, of_score long, id long, score long")
        order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "id")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)

    def window(of: Column, score: Column, least: Column, most: Column) -> Column:
        return F.struct(*[x.cast("long").alias(n) for x, n in ((of, "id"), (score, "score"), (least, "low"), (most, "high"))])

    anything = F.array(window(F.lit(-1), F.lit(0), F.lit(-(2**53)), F.lit(2**53)))
    near = search(rows.where("asks").withColumn("windows", anything), True, positives)
    # Integers n with low * score <= 100 * n <= high * score.
    least, most = -F.floor(-low * F.col("score") / 100), F.floor(high * F.col("score") / 100)
    open_windows = near.withColumn("least", least).withColumn("most", most).where("least <= most")
    asked = open_windows.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(F.col("id"), F.col("score"), F.col("least"), F.col("most"))).alias("windows"))
    found = search(rows.join(stored(asked, "windows"), "id"), False, k)
    return found.select("anchor_id", F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("of_score").alias("positive_score"), F.col("score").alias("negative_score"))
