"""Reshaping nested columns: multi-hot array expansion and struct flattening.

Both operators keep every input column and append new ones in a single
``select``, so Catalyst sees one projection whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default fill per leaf type when flattening: '' for strings, 0 for integral
# types, 0.0 for floating types and false for booleans.  Other types
# (timestamps, dates, decimals, arrays, maps, binary) are not filled.
DEFAULT_FILLS: dict[type, object] = {
    T.StringType: "",
    T.ShortType: 0,
    T.IntegerType: 0,
    T.LongType: 0,
    T.FloatType: 0.0,
    T.DoubleType: 0.0,
    T.BooleanType: False,
}


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def _fill_for(data_type: T.DataType, fills: Mapping) -> object | None:
    for key, value in fills.items():
        if isinstance(key, type) and isinstance(data_type, key):
            return value
        if isinstance(key, T.DataType) and key == data_type:
            return value
        if isinstance(key, str) and key == data_type.simpleString():
            return value
    return None


def _fill_column(value: object, data_type: T.DataType) -> Column:
    col = value if isinstance(value, Column) else F.lit(value)
    return col.cast(data_type)


def _unique_names(df_columns: Sequence[str], new: Sequence[str], on_collision: str) -> list[str]:
    """Names for appended columns.

    A new name equal to an input column replaces it.  Two new names that
    differ only in letter case (Spark resolves names case-insensitively)
    either raise or, with ``on_collision="suffix"``, get ``__2``, ``__3``...
    """
    taken: dict[str, str] = {}
    out = []
    for name in new:
        key = name.lower()
        if key in taken:
            if on_collision != "suffix":
                raise ValueError(f"generated columns {taken[key]!r} and {name!r} differ only in case")
            k = 2
            while f"{key}__{k}" in taken:
                k += 1
            name = f"{name}__{k}"
            key = name.lower()
        taken[key] = name
        out.append(name)
    return out


def _append(df: DataFrame, new_cols: list[tuple[str, Column]]) -> DataFrame:
    """Append columns; a new column named like an input column replaces it."""
    new_names = {n.lower() for n, _ in new_cols}
    kept = [F.col(quote(c)) for c in df.columns if c.lower() not in new_names]
    return df.select(*kept, *[c.alias(n) for n, c in new_cols])


def array_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null elements of an array column, one row each.

    ``explode`` and ``distinct`` run on the executors with a map-side
    partial dedup, so the shuffle carries only distinct values.
    """
    return (
        df.select(F.explode(F.col(quote(column))).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def discover_array_values(df: DataFrame, column: str, max_values: int | None = None) -> list:
    """The sorted distinct values of an array column, fetched to the driver.

    The values become column names, so the driver must know them.  A caller
    who expects few can set ``max_values``; more than that raise an error
    before they are all fetched.
    """
    found = array_values(df, column)
    rows = (found if max_values is None else found.limit(max_values + 1)).collect()
    if max_values is not None and len(rows) > max_values:
        raise ValueError(f"column {column!r} holds more than {max_values} distinct values")
    return sorted((r["value"] for r in rows), key=lambda v: (str(type(v)), v))


def expand_array(
    df: DataFrame,
    column: str,
    values: Iterable | None = None,
    *,
    max_values: int | None = None,
    on_collision: str = "raise",
) -> DataFrame:
    """Append one 0/1 ``INT`` column ``<column>_<value>`` per value.

    With ``values`` given, columns follow that list and nothing is scanned
    (this also works on streams); values outside the list are ignored.
    Without it, the distinct values found in the data are used, sorted.
    A flag records presence, never frequency, and is 0 for a null or empty
    array.
    """
    vocab = list(values) if values is not None else discover_array_values(df, column, max_values)
    arr = F.col(quote(column))
    names = _unique_names(df.columns, [f"{column}_{v}" for v in vocab], on_collision)
    flags = [
        (name, F.coalesce(F.array_contains(arr, F.lit(v)), F.lit(False)).cast("int"))
        for name, v in zip(names, vocab)
    ]
    return _append(df, flags)


def value_counts_of_array(df: DataFrame, column: str, value_name: str = "value") -> DataFrame:
    """Rows carrying each distinct non-null element of an array column.

    ``array_distinct`` makes a repeated element count once per row; the
    count is a partial-then-final hash aggregate, so a hot value costs one
    row per partition in the shuffle.
    """
    return (
        df.select(F.explode(F.array_distinct(F.col(quote(column)))).alias(value_name))
        .where(F.col(value_name).isNotNull())
        .groupBy(value_name)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _struct_leaves(
    struct_type: T.StructType, path: tuple[str, ...], depth: int, max_depth: int | None
) -> list[tuple[tuple[str, ...], T.DataType]]:
    leaves = []
    for field in struct_type.fields:
        p = path + (field.name,)
        if isinstance(field.dataType, T.StructType):
            if max_depth is None or depth < max_depth:
                leaves.extend(_struct_leaves(field.dataType, p, depth + 1, max_depth))
        else:
            leaves.append((p, field.dataType))
    return leaves


def flatten_struct(
    df: DataFrame,
    column: str,
    fill: Mapping | None = None,
    *,
    max_depth: int | None = 1,
    separator: str = "_",
) -> DataFrame:
    """Append ``<column>_<field>`` for every leaf field of a struct column.

    ``fill`` maps a data type (a ``DataType`` class or instance, or its
    simple name such as ``"string"``) to the value that replaces a null;
    it defaults to ``DEFAULT_FILLS``.  Types missing from the map are not
    filled, so an empty map flattens without filling.  A leaf under a null
    struct counts as null.  Fills are cast to the leaf's own type.

    ``max_depth=1`` flattens one level (inner structs get no column);
    ``max_depth=None`` descends into inner structs, naming a leaf by its
    path, ``account_limits_burst_size``.  A column that does not exist
    leaves the table unchanged; a column that is not a struct is an error.
    """
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"column {column!r} is {dtype.simpleString()}, not a struct")
    fills = DEFAULT_FILLS if fill is None else fill
    new_cols = []
    for path, leaf_type in _struct_leaves(dtype, (column,), 1, max_depth):
        leaf = F.col(quote(path[0]))
        for part in path[1:]:
            leaf = leaf.getField(part)
        value = _fill_for(leaf_type, fills)
        expr = leaf if value is None else F.coalesce(leaf, _fill_column(value, leaf_type))
        new_cols.append((separator.join(path), expr))
    return _append(df, new_cols)
