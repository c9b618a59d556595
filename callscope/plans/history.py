"""The lasting history of call metrics, one folder per day.

Landed rows come in loads of any size and order, and collectors deliver some
rows more than once.  A row enters the history once, however often and in
whichever load it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.time import utc_date
from callscope.sources.generations import add_generation, read_added
from callscope.sources.metrics import METRIC_COLUMNS, METRIC_SCHEMA
from callscope.sources.tables import read_table
from callscope.workspace import run_dir

DAY_KEYS = ["year", "month", "day"]
HISTORY_SCHEMA = T.StructType([*METRIC_SCHEMA.fields, *[T.StructField(key, T.IntegerType()) for key in DAY_KEYS]])
#: Unusable rows lie by the day of their arrival, as they may have no other.
QUARANTINE_SCHEMA = T.StructType([*METRIC_SCHEMA.fields, T.StructField("problem", T.StringType()), T.StructField("arrived", T.DateType())])


def _among(column: Column, values: list) -> Column:
    """Whether the column holds one of the values; null is one too."""
    return column.isin([v for v in values if v is not None]) | (F.lit(None in values) & column.isNull())


def _add_new(rows: DataFrame, path: str, keys: list[str], schema: T.StructType, folder: Column) -> None:
    """Add the rows that the table at ``path`` does not have yet, each once.

    Equal rows lie in the same folder and arrived at the same time.  So only the
    folders that ``rows`` touch are compared (``folder`` is their date), and of
    these only what arrived in the same span.
    """
    micros = F.unix_micros("received_at")
    load = rows.agg(
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        F.count_if(F.col("received_at").isNull()).alias("unknown"),
        F.collect_set(folder).alias("days"),
        F.count_if(folder.isNull()).alias("no_day"),
    ).first()
    span = F.col("received_at").between(*(F.timestamp_micros(F.lit(load[edge]).cast("long")) for edge in ("first", "last")))
    arrived = F.coalesce(span, F.lit(load["unknown"] > 0))
    held = read_added(rows.sparkSession, path, schema).where(_among(folder, [*load["days"], *[None] * (load["no_day"] > 0)]) & arrived)
    names = schema.fieldNames()
    add_generation(rows.select(names).subtract(held.select(names)), path, keys)


def load_metrics(rows: DataFrame, history_dir: str, quarantine_dir: str) -> None:
    """Load landed metric rows into the history.

    Rows with a null timestamp, or a value that is null or NaN, go to the
    quarantine with their ``problem``; all others to the folder of their UTC day.
    Of rows equal in all columns, either table keeps one, whatever loads they
    come in.  Nothing else is changed: repeated loads and loads in another order
    give the same tables.  A load that is cut off is loaded again.
    """
    problem = (
        F.when(F.col("timestamp").isNull(), "null_timestamp").when(F.col("value").isNull(), "null_value").when(F.isnan("value"), "nan_value")
    )
    judged = rows.select(*METRIC_COLUMNS, problem.alias("problem"))
    day = utc_date(F.col("timestamp"))
    good = judged.where(F.col("problem").isNull()).withColumns({"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)})
    bad = judged.where(F.col("problem").isNotNull()).withColumn("arrived", utc_date(F.col("received_at")))
    _add_new(bad, quarantine_dir, ["arrived"], QUARANTINE_SCHEMA, F.col("arrived"))
    _add_new(good, history_dir, DAY_KEYS, HISTORY_SCHEMA, F.make_date(*DAY_KEYS))


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All rows of the history with their ``day``.  A condition on ``timestamp``
    is best joined by one on ``day``, which spares the other folders."""
    return read_added(spark, history_dir, HISTORY_SCHEMA).select(*METRIC_COLUMNS, F.make_date(*DAY_KEYS).alias("day"))


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The unusable rows with their ``problem``."""
    return read_added(spark, quarantine_dir, QUARANTINE_SCHEMA)


# Reference SQL for the history after all loads.  NaN is told by its text, as
# DuckDB leaves out a filter that the files' statistics, without NaN, decide.
METRIC_HISTORY_SQL = """
SELECT DISTINCT "timestamp", uuid, metric, value, countryCode, callDirection, received_at,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM call_metrics WHERE "timestamp" IS NOT NULL AND lower(CAST(value AS VARCHAR)) <> 'nan'
"""


def metric_history_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the table ``call_metrics`` into the history below ``output_dir`` (by
    default a new one); returns the whole history."""
    path = output_dir or run_dir(spark, "metric_history")
    load_metrics(read_table(spark, data_dir, "call_metrics"), f"{path}/history", f"{path}/quarantine")
    return read_history(spark, f"{path}/history")
