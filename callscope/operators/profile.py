"""Column profiles: distinct and missing counts for every column.

Each profile reads the table once.  Exact distinct counts spread the rows over
many small tasks, turn each row into one (column, value) pair per column and
count equal pairs, so that a task only ever holds the distinct values of its
small share.  Very wide tables are profiled a chunk of columns per scan to bound
the expansion.  The one-row result is turned into one row per column, in schema
order, with ``inline``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.sketch import approx_distinct
from callscope.operators.reshape import quote


def _missing_expr(df: DataFrame, name: str) -> Column:
    col = F.col(quote(name))
    if isinstance(df.schema[name].dataType, T.StringType):
        return F.count_if(col.isNull() | (col == F.lit("")))
    return F.count_if(col.isNull())


def _as_rows(agg_row: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn one row of ``<field><i>`` columns into one row per column name."""
    structs = [
        F.struct(
            F.lit(name).alias("name"),
            *[F.col(f"{prefix}{i}").alias(field) for field, prefix in fields.items()],
        )
        for i, name in enumerate(names)
    ]
    return agg_row.select(F.inline(F.array(*structs)))


# Exact distinct counts expand every row once per counted column before equal
# values are put together; wide tables are profiled this many columns per scan.
DISTINCT_CHUNK = 32

# Tasks that the rows are spread over before their values are put together.  A
# scan's own tasks are up to 128 MB of Parquet, whose distinct values take GBs.
SPREAD = 200


def _value_counts(df: DataFrame) -> DataFrame:
    """Rows per distinct value of every column: the column's ``position``, the
    value, in the one of the columns ``v<k>`` that has its type, and ``rows``."""
    types = list(dict.fromkeys(f.dataType for f in df.schema))

    def pair(position: int, field: T.StructField) -> Column:
        values = [
            (F.col(quote(field.name)) if kind == field.dataType else F.lit(None).cast(kind)).alias(f"v{k}")
            for k, kind in enumerate(types)
        ]
        return F.struct(F.lit(position).alias("position"), *values)

    pairs = df.repartition(SPREAD).select(F.inline(F.array(*[pair(i, f) for i, f in enumerate(df.schema)])))
    return pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("rows"))


def _exact_profile(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``name`` and, of ``distinct`` and ``missing``, the given fields."""
    counts = _value_counts(df)
    values = [f for f in counts.schema if f.name.startswith("v")]
    null = reduce(and_, [F.col(f.name).isNull() for f in values])
    empty = [F.col(f.name) == F.lit("") for f in values if isinstance(f.dataType, T.StringType)]
    missing = reduce(or_, [null, *[F.coalesce(e, F.lit(False)) for e in empty]])
    aggs = []
    for i in range(len(df.columns)):
        own = F.col("position") == i
        aggs.append(F.count_if(own & ~null).alias(f"d{i}"))
        aggs.append(F.coalesce(F.sum(F.when(own & missing, F.col("rows"))), F.lit(0)).alias(f"m{i}"))
    return _as_rows(counts.agg(*aggs), df.columns, fields)


def _chunked(df: DataFrame, chunk: int, profile_chunk) -> DataFrame:
    """Profile the columns ``chunk`` at a time and stack the results."""
    names = df.columns
    if len(names) <= chunk:
        return profile_chunk(df)
    parts = [profile_chunk(df.select(*[F.col(quote(c)) for c in names[i:i + chunk]])) for i in range(0, len(names), chunk)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_column_values(df: DataFrame, *, chunk: int = DISTINCT_CHUNK) -> DataFrame:
    """``(name, distinct)``: exact count of distinct non-null values per column.

    Arrays and structs compare whole; a struct with all fields null is a
    value.  Spark normalises NaN and -0.0 in grouping keys, so NaN equals
    NaN and -0.0 equals 0.0.  Up to ``chunk`` columns share one scan.
    """

    return _chunked(df, chunk, lambda part: _exact_profile(part, {"distinct": "d"}))


def missing_column_values(df: DataFrame) -> DataFrame:
    """``(name, missing)``: nulls per column, plus ``''`` in string columns.

    Blank strings, NaN, empty arrays and structs whose fields are null are
    values, not missing.
    """
    names = df.columns
    aggs = [_missing_expr(df, c).alias(f"m{i}") for i, c in enumerate(names)]
    return _as_rows(df.agg(*aggs), names, {"missing": "m"})


def column_profile(df: DataFrame, *, chunk: int = DISTINCT_CHUNK) -> DataFrame:
    """``(name, distinct, missing)`` for every column, one pass per ``chunk``
    columns (one pass in all for ordinary tables)."""

    return _chunked(df, chunk, lambda part: _exact_profile(part, {"distinct": "d", "missing": "m"}))


def approx_distinct_column_values(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(name, distinct)`` estimated with HyperLogLog sketches in one pass.

    ``rsd`` is the relative standard error of each estimate.  Each
    partition keeps one fixed-size sketch per column, so memory and shuffle
    do not grow with the data.
    """
    names = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [approx_distinct(F.col(quote(c)), types[c], rsd).alias(f"d{i}") for i, c in enumerate(names)]
    return _as_rows(df.agg(*aggs), names, {"distinct": "d"})
