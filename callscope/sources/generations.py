"""Lasting tables that jobs change without ever showing half a change.

A table lies in generations.  Each change writes a new one, with the table's
partition folders below it, and Spark marks it as finished once all of it is
there.  Readers take finished generations only, so an interrupted job leaves the
table as it was and can simply run again.

A table is read in one of two ways: with every generation adding rows, or with
the newest generation of each partition folder in place of all before it.
Nothing is deleted; ``superseded_folders`` lists what is no longer read, for the
storage's own clean-up.  One job at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GENERATION = "generation"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern, on whatever storage it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(s.getPath()) for s in where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where) or []]


def _number(path: str) -> int:
    return int(path.rsplit(f"{GENERATION}=", 1)[1].split("/")[0])


def finished_generations(spark: SparkSession, path: str) -> list[str]:
    """The folders of all finished generations, oldest first."""
    marks = _found(spark, f"{path}/{GENERATION}=*/_SUCCESS")
    return sorted((mark.rsplit("/", 1)[0] for mark in marks), key=_number)


def next_generation(spark: SparkSession, path: str) -> int:
    """A number above all generations begun at ``path``, which may be a pattern
    that names several tables."""
    return max((_number(p) for p in _found(spark, f"{path}/{GENERATION}=*")), default=0) + 1


def add_generation(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write ``rows`` as the next generation, partitioned by ``keys``.

    A large partition is spread over several tasks and files; small ones get one
    file each.
    """
    (
        rows.hint("rebalance", *keys)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*keys)
        .parquet(f"{path}/{GENERATION}={next_generation(rows.sparkSession, path)}")
    )


def _partition_folders(spark: SparkSession, path: str, keys: Sequence[str]) -> tuple[dict[str, str], list[str]]:
    """The newest folder of each partition, and all older ones."""
    newest, older = {}, []
    below = "/".join(f"{key}=*" for key in keys)
    for generation in finished_generations(spark, path):
        for folder in _found(spark, f"{generation}/{below}"):
            partition = folder.removeprefix(generation)
            if partition in newest:
                older.append(newest[partition])
            newest[partition] = folder
    return newest, older


def superseded_folders(spark: SparkSession, path: str, keys: Sequence[str]) -> list[str]:
    """Folders that a newer generation has replaced and no reader needs."""
    return _partition_folders(spark, path, keys)[1]


def _read(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop(GENERATION)


def read_added(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table whose generations add up."""
    return _read(spark, path, finished_generations(spark, path), schema)


def read_newest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The table whose partition folders are replaced whole."""
    return _read(spark, path, list(_partition_folders(spark, path, keys)[0].values()), schema)
