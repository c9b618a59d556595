"""Loading named tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``.

    The read is lazy; Catalyst prunes columns and pushes filters into the
    Parquet scan of whatever query is built on top.
    """
    return spark.read.parquet(table_path(base_dir, name))
