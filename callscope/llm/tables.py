"""Intermediate tables in the shared folder, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.workspace import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder that all executors share, and read back.

    This cuts the lineage: a lost executor costs no work done before it.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unused(rows: DataFrame, name: str) -> str:
    """A name for a passing column that ``rows`` does not have yet."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is connected with, for
    every id in the columns ``a`` and ``b`` of ``links``.

    Every round hangs the larger neighbours of each node, then the smaller ones,
    on the smallest of them, until nothing moves.  A node with very many links is
    aggregated before it is shuffled.  The aggregate is stored, as Spark splits a
    crowded key in a join of two tables, but not in one with a table's own sums.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        near = both.join(least, "a")
        moved = near.where(F.col("b") > F.col("a")).select("b", "m") if larger else near.select("b", "m").union(least.select("a", "m"))
        return moved.toDF("a", "b").where(F.col("a") > F.col("b")).distinct()

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b")).distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        pairs, before = stored(hang(hang(pairs, True), False), "links"), now
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
