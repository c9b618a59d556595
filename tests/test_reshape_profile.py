"""Reshaping and profiling operators on small built rows and on the tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from _support import assert_same, data_dir
from callscope.functions import epoch_millis_to_timestamp, percentile_label, rate_to_long
from callscope.operators import profile, quantiles, reshape
from callscope.plans import profiles as P


def callers(spark):
    """Callers with the networks that they were seen on."""
    rows = [(11, ["wifi", "5g", "roaming-eu"]), (12, ["cable"]), (13, ["5g", "cable"])]
    return spark.createDataFrame(rows, "caller int, seen array<string>")


def handsets(spark):
    """Calls with the handset they were made on, parts of it unknown."""
    rows = [(1, "in", ("h-7", "north", 3)), (2, "out", ("h-7", "north", 3)), (3, "out", ("h-9", "", 1)), (4, "in", ("h-9", "", 1)), (5, "in", ("h-4", None, 8))]
    return spark.createDataFrame(rows, "call int, direction string, handset struct<serial: string, region: string, age: int>")


def test_expand_discovered_keeps_inputs(spark):
    out = reshape.expand_array(callers(spark), "seen")
    assert out.columns == ["caller", "seen", "seen_5g", "seen_cable", "seen_roaming-eu", "seen_wifi"]
    assert {r[0]: tuple(r)[2:] for r in out.collect()} == {11: (1, 0, 1, 1), 12: (0, 1, 0, 0), 13: (1, 1, 0, 0)}


def test_expand_given_list(spark):
    out = reshape.expand_array(callers(spark), "seen", ["wifi", "satellite"])
    assert out.columns == ["caller", "seen", "seen_wifi", "seen_satellite"]
    assert sorted((r[0], r[2], r[3]) for r in out.collect()) == [(11, 1, 0), (12, 0, 0), (13, 0, 0)]


def test_expand_takes_every_value_found(spark):
    df = spark.range(1200).select(F.array(F.concat(F.lit("v"), "id")).alias("t"))
    assert len(reshape.expand_array(df, "t").columns) == 1201


def test_expand_odd_arrays(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, "a"]), (4, ["a", "a"]), (5, ["A", "a.b"])], "id int, t array<string>"
    )
    with pytest.raises(ValueError):
        reshape.expand_array(df, "t")
    out = reshape.expand_array(df, "t", on_collision="suffix")
    assert out.columns == ["id", "t", "t_A", "t_a__2", "t_a.b"]
    got = {r["id"]: (r["t_A"], r[3], r[4]) for r in out.collect()}
    assert got == {1: (0, 0, 0), 2: (0, 0, 0), 3: (0, 1, 0), 4: (0, 1, 0), 5: (1, 0, 1)}
    with pytest.raises(ValueError):
        reshape.expand_array(df, "t", max_values=1)


def test_expand_integer_elements(spark):
    df = spark.createDataFrame([(1, [3, 1]), (2, [2])], "id int, t array<int>")
    out = reshape.expand_array(df, "t")
    assert out.columns == ["id", "t", "t_1", "t_2", "t_3"]


def test_flattened_columns_are_open_to_sql(spark):
    flat = reshape.flatten_struct(handsets(spark), "handset")
    assert flat.columns == ["call", "direction", "handset", "handset_serial", "handset_region", "handset_age"]
    flat.createOrReplaceTempView("calls_by_handset")
    oldest = spark.sql("select direction, max(handset_age) from calls_by_handset where handset_serial <> 'h-7' group by 1")
    assert sorted(map(tuple, oldest.collect())) == [("in", 8), ("out", 1)]


def test_profile_of_flattened_calls(spark):
    flat = reshape.flatten_struct(handsets(spark), "handset").drop("handset")
    distinct = {r["name"]: r["distinct"] for r in profile.distinct_column_values(flat).collect()}
    missing = {r["name"]: r["missing"] for r in profile.missing_column_values(flat).collect()}
    assert distinct == {"call": 5, "direction": 2, "handset_serial": 3, "handset_region": 2, "handset_age": 3}
    assert missing == {"call": 0, "direction": 0, "handset_serial": 0, "handset_region": 3, "handset_age": 0}


def test_flatten_types_and_fills(spark):
    schema = T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField(
                "s",
                T.StructType(
                    [
                        T.StructField("sh", T.ShortType()),
                        T.StructField("fl", T.FloatType()),
                        T.StructField("ts", T.TimestampType()),
                        T.StructField("inner", T.StructType([T.StructField("deep", T.StructType([T.StructField("x", T.StringType())]))])),
                    ]
                ),
            ),
        ]
    )
    df = spark.createDataFrame([(1, None), (2, (None, None, None, None)), (3, (7, 1.5, dt.datetime(2024, 1, 1), (("v",),)))], schema)
    one = reshape.flatten_struct(df, "s")
    types = dict(one.dtypes)
    assert types["s_sh"] == "smallint" and types["s_fl"] == "float" and types["s_ts"] == "timestamp"
    assert "s_inner" not in types
    rows = {r["id"]: r for r in one.collect()}
    assert (rows[1]["s_sh"], rows[1]["s_fl"], rows[1]["s_ts"]) == (0, 0.0, None)
    full = reshape.flatten_struct(df, "s", max_depth=None)
    assert full.columns[-1] == "s_inner_deep_x"
    assert {r["id"]: r["s_inner_deep_x"] for r in full.collect()} == {1: "", 2: "", 3: "v"}
    no_fill = reshape.flatten_struct(df, "s", {})
    assert {r["id"]: r["s_sh"] for r in no_fill.collect()} == {1: None, 2: None, 3: 7}
    assert reshape.flatten_struct(df, "missing").columns == df.columns
    with pytest.raises(TypeError):
        reshape.flatten_struct(df, "id")


def test_profiles_of_odd_columns(spark):
    df = spark.createDataFrame(
        [
            (None, " ", float("nan"), {"k": 1}, -0.0),
            ("", "", float("nan"), {"k": 1}, 0.0),
            ("x", None, 1.0, None, None),
        ],
        "`a.b` string, c string, d double, m map<string,int>, z double",
    )
    d = {r["name"]: r["distinct"] for r in profile.distinct_column_values(df).collect()}
    assert d == {"a.b": 2, "c": 2, "d": 2, "m": 1, "z": 1}
    m = {r["name"]: r["missing"] for r in profile.missing_column_values(df).collect()}
    assert m == {"a.b": 2, "c": 2, "d": 0, "m": 1, "z": 1}
    empty = spark.createDataFrame([], "a int, b string")
    assert [tuple(r) for r in profile.column_profile(empty).collect()] == [("a", 0, 0), ("b", 0, 0)]


def test_exact_profile_keeps_columns_of_one_type_apart(spark):
    df = spark.createDataFrame(
        [("x", "", 1, [1], (None,)), ("x", "x", 1, [1], (None,)), (None, "", 2, None, None), ("y", None, None, [], (1,))] * 3,
        "a string, b string, n long, l array<int>, s struct<k: int>",
    )
    got = [tuple(r) for r in profile.column_profile(df).collect()]
    assert got == [("a", 2, 3), ("b", 2, 9), ("n", 2, 3), ("l", 2, 3), ("s", 2, 3)]


def test_percentiles_are_values_of_their_rank(spark):
    """Values in a scattered order, each third one repeated and some missing."""
    values = [float(n * 7919 % 4001 // 3) for n in range(4001)]
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "value double")
    ranked = sorted(values)
    exact = {"p10": ranked[400], "p50": ranked[2000], "p90": ranked[3600]}
    for error in (0, 1e-4):
        got = quantiles.percentiles(df, "value", [0.9, 0.1, 0.5], error).collect()
        assert {r["percentile"]: r["value"] for r in got} == exact


def test_percentile_edges(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "v int")
    got = quantiles.percentiles(df, "v", [0.999, 0.29, 0.0], 0).collect()
    assert [(r["percentile"], r["value"]) for r in got] == [("p0", 1.0), ("p29", 1.0), ("p99.9", 3.0)] or sorted(
        (r["percentile"], r["value"]) for r in got
    ) == [("p0", 1.0), ("p29", 1.0), ("p99.9", 3.0)]
    nan_only = spark.createDataFrame([(float("nan"),)], "v double")
    assert quantiles.percentiles(nan_only, "v").count() == 0
    assert quantiles.percentiles(nan_only, "v", relative_error=0).count() == 0
    mixed = spark.createDataFrame([(1.0,), (float("nan"),)], "v double")
    assert [r["value"] for r in quantiles.percentiles(mixed, "v", [0.5]).collect()] == [1.0]


@pytest.mark.parametrize("bracket", [0.2, 0.01, 1e-4])
def test_exact_percentiles_against_sorting(spark, bracket):
    import random

    rng = random.Random(7)
    vals = [rng.choice([rng.random(), 5.0, -1.0]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.0, 0.01, 0.33, 0.5, 0.9, 1.0]
    got = {r["percentile"]: r["value"] for r in quantiles.exact_percentiles(df, "v", probs, bracket=bracket).collect()}
    s = sorted(vals)
    for p in probs:
        assert got[percentile_label(p)] == s[max(1, math.ceil(p * len(s))) - 1]


def test_exact_percentiles_scan_three_times(spark):
    df = spark.range(5000).select((F.col("id") % 1000).cast("double").alias("v"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # one job per scan
    spark.sparkContext.setJobGroup("exact", "exact percentiles")
    try:
        quantiles.exact_percentiles(df, "v", [0.25, 0.5, 0.75])
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("exact")) == 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_labels():
    assert [percentile_label(p) for p in (0.25, 0.29, 0.57, 0.999, 0.5, 1.0)] == [
        "p25", "p29", "p57", "p99.9", "p50", "p100",
    ]


def test_epoch_and_rates(spark):
    df = spark.createDataFrame([(-1,), (1556668800123,), (None,), (0,)], "ms long")
    got = [r[0] for r in df.select(epoch_millis_to_timestamp("ms")).collect()]
    assert got[1].replace(tzinfo=None) == dt.datetime(2019, 5, 1, 0, 0, 0, 123000)
    assert got[0].replace(tzinfo=None) == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert got[2] is None
    rates = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (float("inf"),), (float("nan"),), (None,)], "r double")
    assert [r[0] for r in rates.select(rate_to_long("r")).collect()] == [2, 4, -2, 0, 0, None]


PROFILE_SQL = [
    (P.account_flatten, P.ACCOUNT_FLATTEN_SQL),
    (P.account_flatten_custom_fill, P.ACCOUNT_FLATTEN_CUSTOM_FILL_SQL),
    (P.account_flatten_nested, P.ACCOUNT_FLATTEN_NESTED_SQL),
    (P.flattened_plan_count, P.FLATTENED_PLAN_COUNT_SQL),
    (P.distinct_column_values, P.DISTINCT_COLUMN_VALUES_SQL),
    (P.missing_column_values, P.MISSING_COLUMN_VALUES_SQL),
    (P.flattened_missing_profile, P.FLATTENED_MISSING_PROFILE_SQL),
    (P.tag_counts, P.TAG_COUNTS_SQL),
    (P.profile_created_time, P.PROFILE_CREATED_TIME_SQL),
    (P.profiles_created_daily, P.PROFILES_CREATED_DAILY_SQL),
    (P.tags_onehot_vocabulary, P.TAGS_ONEHOT_VOCABULARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PROFILE_SQL, ids=[j.__name__ for j, _ in PROFILE_SQL])
def test_profile_jobs_match_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    if job.__name__.startswith(("account_flatten", "tags_onehot")):
        assert df.columns[:6] == ["profile_id", "display_name", "country_code", "tags", "account", "created_ms"]
    assert_same(df, sql, folder)


def test_onehot_discovered_covers_every_tag(spark):
    folder = data_dir("odd")
    out = P.tags_onehot_discovered(spark, folder)
    tags = [r["tag"] for r in P.tag_counts(spark, folder).collect()]
    new_cols = out.columns[6:]
    assert len(new_cols) == len(tags)
    sums = out.agg(*[F.sum(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(new_cols)]).first()
    assert sorted(sums) == sorted(r["profiles"] for r in P.tag_counts(spark, folder).collect())


def test_plan_count_uses_a_view(spark):
    folder = data_dir("sf0.01")
    P.flattened_plan_count(spark, folder, "plans_view")
    assert "plans_view" in [t.name for t in spark.catalog.listTables()]


def test_grouped_exact_stats_against_sorting(spark):
    import random

    rng = random.Random(11)
    rows = [("hot" if i % 3 else f"g{i % 7}", rng.choice([rng.randint(-50, 10**6), 0, 7, None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v long")
    for q in (0.5, 0.9, 0.0, 1.0):
        got = {r["g"]: r for r in quantiles.grouped_exact_stats(df, ["g"], "v", q, "at").collect()}
        groups = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault(g, []).append(v)
        assert set(got) == set(groups)
        for g, vals in groups.items():
            vals.sort()
            r = got[g]
            assert (r["n"], r["min"], r["max"], r["sum"]) == (len(vals), vals[0], vals[-1], sum(vals))
            assert r["at"] == vals[max(1, math.ceil(q * len(vals))) - 1]


def test_wide_profiles_in_chunks(spark):
    df = spark.createDataFrame([(i, i % 2, None, str(i % 3), "") for i in range(10)], "a int, b int, c string, d string, e string")
    whole = sorted(tuple(r) for r in profile.column_profile(df).collect())
    chunked = sorted(tuple(r) for r in profile.column_profile(df, chunk=2).collect())
    assert whole == chunked == [("a", 10, 0), ("b", 2, 0), ("c", 0, 10), ("d", 3, 0), ("e", 1, 10)]
    assert sorted(tuple(r) for r in profile.distinct_column_values(df, chunk=3).collect()) == [
        ("a", 10), ("b", 2), ("c", 0), ("d", 3), ("e", 1),
    ]
