"""Storage of a rollup as Parquet partitioned by window date and metric.

The batch writer and the streaming sink store the same layout: one folder
per ``window_date`` and ``metric``, with ``window_start`` and ``window_end``
kept as columns.  Reading with the fixed schema keeps the partition values'
types (a date and text) and lets filters on them prune folders.  A folder
cannot tell an empty metric from a null one, so the exact text is also stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITIONED_ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("countryCode", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("total", T.LongType()),
        T.StructField("exact_metric", T.StringType()),
        T.StructField("window_date", T.DateType()),
        T.StructField("metric", T.StringType()),
    ]
)
PARTITIONED_ROLLUP_COLUMNS = [
    "metric", "countryCode", "window_start", "window_end", "window_date", "min", "mean", "max", "total",
]


def with_exact_metric(windows: DataFrame) -> DataFrame:
    """Add the column that keeps the metric's text beside its folder."""
    return windows.withColumn("exact_metric", F.col("metric"))


def write_partitioned_rollup(windows: DataFrame, path: str) -> None:
    """Store a rollup with ``window_date`` as Parquet partitioned by
    ``window_date`` and ``metric`` (one file per partition folder)."""
    (
        with_exact_metric(windows).repartition("window_date", "metric")
        .write.mode("errorifexists")
        .partitionBy("window_date", "metric")
        .parquet(path)
    )


def read_partitioned_rollup(spark: SparkSession, path: str, folders: Column | None = None) -> DataFrame:
    """Read a partitioned rollup with its fixed schema, columns in rollup order.

    ``folders`` is a condition on ``window_date`` and ``metric``; only folders
    that meet it are read.
    """
    stored = spark.read.schema(PARTITIONED_ROLLUP_SCHEMA).parquet(path)
    if folders is not None:
        stored = stored.where(folders)
    return stored.withColumn("metric", F.col("exact_metric")).select(*PARTITIONED_ROLLUP_COLUMNS)
