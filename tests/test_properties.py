"""Property tests: operators against plain-Python versions on random rows."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callscope.functions import percentile_label, rate_to_long
from callscope.operators.rollup import rollup_summary, window_rollup

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

values = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.just(float("nan")),
    st.just(-1.0),
    st.just(-0.0),
)
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=180)),
        st.sampled_from(["mos", "MOS", "mos ", None]),
        values,
        st.sampled_from(["US", "us", "", None]),
    ),
    max_size=40,
)


def brute_rollup(data):
    groups = defaultdict(list)
    for minute, metric, value, country in data:
        if minute is None:
            continue
        groups[(metric, country, minute // 10 * 10)].append(value)
    out = {}
    for key, vals in groups.items():
        nan = any(math.isnan(v) for v in vals)
        nums = [v for v in vals if not math.isnan(v)]
        out[key] = (
            min(nums) if nums else float("nan"),
            float("nan") if nan else sum(vals) / len(vals),
            float("nan") if nan else max(vals),
            len(vals),
        )
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_window_rollup_matches_brute_force(spark, data):
    df = spark.createDataFrame(
        [(None if m is None else T0 + dt.timedelta(minutes=m), k, v, c) for m, k, v, c in data],
        "timestamp timestamp, metric string, value double, countryCode string",
    )
    got = {}
    for r in window_rollup(df).collect():
        start = r["window_start"].replace(tzinfo=dt.timezone.utc)
        got[(r["metric"], r["countryCode"], int((start - T0).total_seconds() // 60))] = (
            r["min"], r["mean"], r["max"], r["total"],
        )
    want = brute_rollup(data)
    assert set(got) == set(want)
    for key in want:
        assert all(same(a, b) for a, b in zip(got[key], want[key])), (key, got[key], want[key])
    summary = {(r["metric"], r["countryCode"]): r for r in rollup_summary(window_rollup(df)).collect()}
    per_key = defaultdict(list)
    for (metric, country, _), stats in want.items():
        per_key[(metric, country)].append(stats)
    assert set(summary) == set(per_key)
    for key, windows in per_key.items():
        assert summary[key]["total"] == sum(w[3] for w in windows)
        assert summary[key]["windows"] == len(windows)
        assert same(summary[key]["mean"], sum(w[1] for w in windows) / len(windows))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e15, max_value=1e15),
            st.sampled_from([float("nan"), float("inf"), float("-inf")]),
            st.integers(-1000, 1000).map(lambda i: i + 0.5),
        ),
        max_size=30,
    )
)
def test_rate_to_long_rounds_half_to_even(spark, rates):
    df = spark.createDataFrame([(r,) for r in rates], "r double")
    got = [r[0] for r in df.select(rate_to_long("r")).collect()]
    want = [0 if (math.isnan(r) or math.isinf(r)) else int(round(r)) for r in rates]
    assert got == want


@given(st.integers(min_value=0, max_value=1000))
def test_percentile_label_is_plain_decimal(permille):
    q = permille / 1000
    label = percentile_label(q)
    assert label.startswith("p") and "e" not in label
    assert math.isclose(float(label[1:]), q * 100, abs_tol=1e-9)
    assert not label.endswith(".") and not (("." in label) and label.endswith("0"))
