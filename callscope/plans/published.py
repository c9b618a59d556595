"""The published rollup store: what dashboards read, corrected and kept small.

The rollup stream appends each window once, in many small files, and never sees
the rows that came too late.  The published store takes these windows over, a
file per window date and metric, puts late rows back and merges old windows into
longer ones.  The stream's own folder is only read, so it runs on undisturbed.

Every job here writes the folders that it changes anew and shows them all at
once (see ``sources.generations``).  An interrupted job has changed nothing, and
a second run of a finished one changes nothing more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.time import utc_date, utc_floor
from callscope.operators.lateness import mark_late_rows
from callscope.sources.generations import add_generation, read_newest
from callscope.sources.rollup_store import PARTITIONED_ROLLUP_COLUMNS, PARTITIONED_ROLLUP_SCHEMA
from callscope.workspace import written


def _window() -> Column:
    """What tells windows apart.  Within a struct, nulls are equal."""
    return F.struct("exact_metric", "countryCode", "window_start").alias("window")


def _folder() -> Column:
    """A window's folder in the store; a null metric and an empty one share theirs."""
    return F.struct("window_date", F.coalesce("metric", F.lit("")).alias("metric")).alias("folder")


def _stored(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_newest(spark, store_dir, ["window_date", "metric"], PARTITIONED_ROLLUP_SCHEMA)


def _of_dates(windows: DataFrame, dated: DataFrame) -> DataFrame:
    """The windows of the dates that ``dated`` has; other folders are not read."""
    return windows.where(F.col("window_date").isin([row[0] for row in dated.select("window_date").distinct().collect()]))


def _replace(windows: DataFrame, store_dir: str) -> None:
    add_generation(windows.select(PARTITIONED_ROLLUP_SCHEMA.fieldNames()), store_dir, ["window_date", "metric"])


def _merge(windows: DataFrame, store_dir: str) -> None:
    """Put windows into the store, in place of any that it has of them."""
    spark = windows.sparkSession
    touched = written(windows.select(_folder()).distinct(), "touched_folders")
    held = _of_dates(_stored(spark, store_dir), windows).withColumns({"folder": _folder(), "window": _window()})
    kept = held.join(touched, "folder", "left_semi").join(windows.select(_window()), "window", "left_anti")
    _replace(kept.select(windows.columns).unionByName(windows), store_dir)


def read_published(spark: SparkSession, store_dir: str) -> DataFrame:
    """All published windows."""
    return _stored(spark, store_dir).withColumn("metric", F.col("exact_metric")).select(*PARTITIONED_ROLLUP_COLUMNS)


def _files(windows: DataFrame) -> DataFrame:
    """``folder`` and ``file`` of the data files that hold the windows."""
    return windows.select(_folder(), F.input_file_name().alias("file")).distinct()


def compact_rollup(spark: SparkSession, stream_dir: str, store_dir: str) -> DataFrame:
    """Take the windows that the stream has emitted since the last time into the
    published store, where each folder holds them in few files.

    Returned is one row per ``window_date`` and ``metric`` of the store:
    ``windows``, the ``total`` of their rows, and the data files of the folder,
    ``files_before`` (new ones of the stream included) and ``files_after``.

    The stream emits windows as its watermark closes them, so new ones end after
    all in the store; of the stream's folders, only the latest dates are read.
    """
    before = _stored(spark, store_dir)
    reached = before.agg(F.max(F.unix_micros("window_end")).alias("end"), F.max("window_date").alias("date")).first()
    emitted = spark.read.schema(PARTITIONED_ROLLUP_SCHEMA).parquet(stream_dir)
    if reached["end"] is not None:
        emitted = emitted.where((F.col("window_date") >= F.lit(reached["date"])) & (F.unix_micros("window_end") > F.lit(reached["end"])))
    files = _files(before).unionByName(_files(emitted)).groupBy("folder").agg(F.count(F.lit(1)).alias("files_before"))
    files = written(files, "files_before")
    if not emitted.isEmpty():
        _merge(emitted, store_dir)
    after = _stored(spark, store_dir)
    windows = after.groupBy(_folder(), F.col("exact_metric").alias("metric")).agg(F.count(F.lit(1)).alias("windows"), F.sum("total").alias("total"))
    files_after = _files(after).groupBy("folder").agg(F.count(F.lit(1)).alias("files_after"))
    report = windows.join(files, "folder").join(files_after, "folder")
    return report.select("folder.window_date", "metric", "windows", "total", "files_before", "files_after")


def restate_late_windows(metrics: DataFrame, store_dir: str, *, window: str = "10 minutes", delay: str = "30 minutes") -> DataFrame:
    """Put the rows that the stream dropped as too late back into the published
    windows.

    ``metrics`` holds the rows that the stream has taken so far, late ones
    included; window length and watermark delay are the stream's.  Returned are
    the windows changed or added, with their ``late_rows``, the ``old_total``
    published before (null for a new window) and the figures over all their rows.
    All other windows stay as they are.
    """
    spark = metrics.sparkSession
    marked = mark_late_rows(metrics, window=window, delay=delay).where(F.col("timestamp").isNotNull())
    figures = [F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"), F.count(F.lit(1)).alias("total")]
    rolled = marked.groupBy("metric", "countryCode", F.window("timestamp", window).alias("w")).agg(F.count_if("late").alias("late_rows"), *figures)
    late = rolled.where("late_rows > 0").withColumns({"exact_metric": F.col("metric"), "window_start": F.col("w.start"), "window_end": F.col("w.end"), "window_date": utc_date(F.col("w.start"))})
    late = written(late.drop("w").withColumn("window", _window()), "late_windows")
    published = _of_dates(_stored(spark, store_dir), late).select(_window(), F.col("total").alias("old_total"))
    changed = late.join(published, "window", "left").where(~F.col("old_total").eqNullSafe(F.col("total")))
    changed = written(changed, "restated_windows")
    if not changed.isEmpty():
        _merge(changed.select(PARTITIONED_ROLLUP_SCHEMA.fieldNames()), store_dir)
    return changed.select("metric", "countryCode", "window_start", "window_end", "late_rows", "old_total", "min", "mean", "max", "total")


def downsample_rollup(spark: SparkSession, store_dir: str, before: dt.date) -> None:
    """Merge the published windows of all UTC days before a date into hourly ones.

    The mean is weighted by rows.  Days that hold nothing shorter than an hour
    are left alone.
    """
    hour = 3600
    old = _stored(spark, store_dir).where(F.col("window_date") < F.lit(before))
    short = old.where(F.unix_seconds("window_end") - F.unix_seconds("window_start") < hour)
    if short.isEmpty():
        return
    start = utc_floor(F.col("window_start"), hour)
    figures = [F.min("min").alias("min"), (F.sum(F.col("mean") * F.col("total")) / F.sum("total")).alias("mean"), F.max("max").alias("max"), F.sum("total").alias("total")]
    hourly = _of_dates(old, short).groupBy("window_date", "metric", "exact_metric", "countryCode", start.alias("window_start")).agg(*figures)
    _replace(hourly.withColumn("window_end", F.timestamp_seconds(F.unix_seconds("window_start") + hour)), store_dir)
