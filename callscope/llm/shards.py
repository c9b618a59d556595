"""Shuffling a corpus into shards with a two-pass external shuffle.

The first pass scatters the rows by a seeded hash into buckets that fit in a
task's memory.  The second shuffles every bucket with a Fisher-Yates shuffle
and writes it.  The buckets, one after the other, are a uniformly random order
of the corpus; the shards are equal stretches of that order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.tables import unused


def shuffle_into_shards(
    docs: DataFrame,
    path: str,
    *,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write ``docs`` to the new folder ``path`` and return them as stored.

    Two columns are added, in place of any of that name: ``shard``, from 0 to
    ``shards`` - 1, and ``slot``, the row's place in its shard, without gaps
    from 0.  The numbers of rows of two shards differ by one at most.  Seed,
    ids and texts decide the order, so reruns agree.  Rows with a null id or
    text and repeated rows are rows like any other; only rows that agree in both
    share a bucket.  An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    rows, total = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, -(-total // bucket_bytes))
    number, begin = unused(docs, "bucket"), unused(docs, "start")
    # Ids are hashed twice: the texts may have been chosen by the same hash before.
    scattered = docs.withColumn(number, F.pmod(F.xxhash64(F.lit(seed), F.xxhash64(F.lit("shards"), F.col(id_col)), F.col(text_col)), F.lit(buckets)))
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy(number).agg(F.count(F.lit(1)).alias("n")).select(number, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(begin))
    ends = np.array([s * rows // shards for s in range(1, shards + 1)])

    def shuffled(bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(pa.compute.sort_indices(bucket, [(id_col, "ascending"), (text_col, "ascending")]))
        place = bucket[begin][0].as_py() + np.arange(len(bucket))
        order = np.random.default_rng([seed, bucket[number][0].as_py()]).permutation(len(bucket))
        bucket = bucket.drop_columns([number, begin]).take(order)
        shard = np.searchsorted(ends, place, side="right")
        slot = place - np.concatenate([[0], ends])[shard]
        return bucket.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    # one row per bucket: some megabytes for a hundred terabytes
    placed = scattered.join(F.broadcast(starts), number)
    schema = docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    placed.groupBy(number).applyInArrow(shuffled, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
