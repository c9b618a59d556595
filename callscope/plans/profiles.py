"""Jobs over the caller-profile table: reshaping, profiling, creation times.

``caller_profiles`` holds one row per profile with a ``tags`` array, a
nested ``account`` struct (three levels deep) and an epoch-millisecond
creation time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.time import epoch_millis_to_timestamp, utc_date
from callscope.operators import profile, reshape
from callscope.sources.tables import read_table

TABLE = "caller_profiles"
PLAIN_COLUMNS = ["profile_id", "display_name", "country_code", "created_ms"]


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def account_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``account`` one level with type defaults; input columns stay."""
    return reshape.flatten_struct(_profiles(spark, data_dir), "account")


# The caller-supplied fill map of the custom flattening: strings become
# 'n/a', doubles -1.0 and booleans false; other types are left unfilled.
CUSTOM_FILL = {T.StringType: "n/a", T.DoubleType: -1.0, T.BooleanType: False}


def account_flatten_custom_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``account`` one level with a caller-supplied fill per type."""
    return reshape.flatten_struct(_profiles(spark, data_dir), "account", CUSTOM_FILL)


def account_flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``account`` fully, naming leaves by their path."""
    return reshape.flatten_struct(_profiles(spark, data_dir), "account", max_depth=None)


# Reference SQL: plain flattening of account, one level, type defaults.
ACCOUNT_FLATTEN_SQL = """
SELECT profile_id, display_name, country_code, tags, account, created_ms,
       coalesce(account.sid, '') AS account_sid, coalesce(account.plan, '') AS account_plan,
       coalesce(account.balance, 0.0) AS account_balance, coalesce(account.in_credit, false) AS account_in_credit,
       coalesce(account.seats, 0)::INTEGER AS account_seats, coalesce(account.max_minutes, 0)::SMALLINT AS account_max_minutes,
       coalesce(account.rate, 0.0)::FLOAT AS account_rate, account.opened_at AS account_opened_at
FROM caller_profiles
"""

# Reference SQL: one-level flattening with the custom fill map.
ACCOUNT_FLATTEN_CUSTOM_FILL_SQL = """
SELECT profile_id, display_name, country_code, tags, account, created_ms,
       coalesce(account.sid, 'n/a') AS account_sid, coalesce(account.plan, 'n/a') AS account_plan,
       coalesce(account.balance, -1.0) AS account_balance, coalesce(account.in_credit, false) AS account_in_credit,
       account.seats AS account_seats, account.max_minutes AS account_max_minutes,
       account.rate AS account_rate, account.opened_at AS account_opened_at
FROM caller_profiles
"""

# Reference SQL: full flattening, leaves named by path, type defaults.
ACCOUNT_FLATTEN_NESTED_SQL = """
SELECT profile_id, display_name, country_code, tags, account, created_ms,
       coalesce(account.sid, '') AS account_sid, coalesce(account.plan, '') AS account_plan,
       coalesce(account.balance, 0.0) AS account_balance, coalesce(account.in_credit, false) AS account_in_credit,
       coalesce(account.seats, 0)::INTEGER AS account_seats, coalesce(account.max_minutes, 0)::SMALLINT AS account_max_minutes,
       coalesce(account.rate, 0.0)::FLOAT AS account_rate, account.opened_at AS account_opened_at,
       coalesce(account.limits.daily_calls, 0)::INTEGER AS account_limits_daily_calls,
       coalesce(account.limits.region, '') AS account_limits_region,
       coalesce(account.limits.burst.size, 0)::INTEGER AS account_limits_burst_size,
       coalesce(account.limits.burst.window_s, 0)::SMALLINT AS account_limits_burst_window_s
FROM caller_profiles
"""

# Name of the view the plan count is answered from.
FLATTENED_VIEW = "flattened_profiles"

# The plan count, answered with SQL over the flattened view.
PLAN_COUNT_VIEW_SQL = f"""
SELECT account_plan, count(*) AS profiles
FROM {FLATTENED_VIEW}
GROUP BY account_plan
"""

# Reference SQL (DuckDB) for the plan count over the raw table.
FLATTENED_PLAN_COUNT_SQL = """
SELECT coalesce(account.plan, '') AS account_plan, count(*) AS profiles
FROM caller_profiles
GROUP BY 1
"""


def flattened_plan_count(spark: SparkSession, data_dir: str, view_name: str = FLATTENED_VIEW) -> DataFrame:
    """Flatten ``account``, register it as a temporary view and count
    profiles per plan with SQL.  A null plan and a null account both fill
    to ``''`` and count together with plans stored as ``''``."""
    account_flatten(spark, data_dir).createOrReplaceTempView(view_name)
    return spark.sql(PLAN_COUNT_VIEW_SQL.replace(FLATTENED_VIEW, view_name))


def distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per top-level profile column."""
    return profile.distinct_column_values(_profiles(spark, data_dir))


# Reference SQL for distinct counts per column of the profile table.
DISTINCT_COLUMN_VALUES_SQL = """
SELECT * FROM (VALUES
  ('profile_id', (SELECT count(DISTINCT profile_id) FROM caller_profiles)),
  ('display_name', (SELECT count(DISTINCT display_name) FROM caller_profiles)),
  ('country_code', (SELECT count(DISTINCT country_code) FROM caller_profiles)),
  ('tags', (SELECT count(DISTINCT tags) FROM caller_profiles)),
  ('account', (SELECT count(DISTINCT account) FROM caller_profiles)),
  ('created_ms', (SELECT count(DISTINCT created_ms) FROM caller_profiles))
) t(name, "distinct")
"""


def missing_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per top-level profile column: nulls, plus '' in strings."""
    return profile.missing_column_values(_profiles(spark, data_dir))


# Reference SQL for missing counts per column of the profile table.
MISSING_COLUMN_VALUES_SQL = """
SELECT * FROM (VALUES
  ('profile_id', (SELECT count(*) FILTER (WHERE profile_id IS NULL) FROM caller_profiles)),
  ('display_name', (SELECT count(*) FILTER (WHERE display_name IS NULL OR display_name = '') FROM caller_profiles)),
  ('country_code', (SELECT count(*) FILTER (WHERE country_code IS NULL OR country_code = '') FROM caller_profiles)),
  ('tags', (SELECT count(*) FILTER (WHERE tags IS NULL) FROM caller_profiles)),
  ('account', (SELECT count(*) FILTER (WHERE account IS NULL) FROM caller_profiles)),
  ('created_ms', (SELECT count(*) FILTER (WHERE created_ms IS NULL) FROM caller_profiles))
) t(name, missing)
"""


def flattened_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profile of the fully flattened profile table: filled
    strings still count as missing, filled numbers and booleans do not."""
    return profile.missing_column_values(account_flatten_nested(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles carrying each distinct tag value (exact text)."""
    counts = reshape.value_counts_of_array(_profiles(spark, data_dir), "tags", "tag")
    return counts.select("tag", F.col("rows").alias("profiles"))


# Reference SQL for profiles per tag value.
TAG_COUNTS_SQL = """
SELECT tag, count(*) AS profiles
FROM (SELECT DISTINCT profile_id, unnest(tags) AS tag FROM caller_profiles)
WHERE tag IS NOT NULL
GROUP BY tag
"""


def tags_onehot_discovered(spark: SparkSession, data_dir: str, max_values: int | None = None) -> DataFrame:
    """One 0/1 column per distinct tag value found in the data, input
    columns kept.  Tags that differ only in case (``vip``, ``VIP``) each get
    a column; the later one is suffixed ``__2`` because Spark resolves
    column names case-insensitively."""
    return reshape.expand_array(_profiles(spark, data_dir), "tags", max_values=max_values, on_collision="suffix")


def profile_created_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time of every profile as a timestamp, from epoch millis."""
    return _profiles(spark, data_dir).select(
        "profile_id", "created_ms", epoch_millis_to_timestamp("created_ms").alias("created_at")
    )


# Reference SQL for the epoch conversion.
PROFILE_CREATED_TIME_SQL = """
SELECT profile_id, created_ms, make_timestamp(created_ms * 1000) AS created_at FROM caller_profiles
"""


def profiles_created_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles created per UTC day; profiles without a time form one row
    with a null date."""
    created = epoch_millis_to_timestamp("created_ms")
    return (
        _profiles(spark, data_dir)
        .groupBy(utc_date(created).alias("created_date"))
        .agg(F.count(F.lit(1)).alias("profiles"))
    )


# Reference SQL for profiles created per UTC day.
PROFILES_CREATED_DAILY_SQL = """
SELECT CAST(make_timestamp(created_ms * 1000) AS DATE) AS created_date, count(*) AS profiles
FROM caller_profiles GROUP BY 1
"""


# Reference SQL for the missing profile of the fully flattened table.
FLATTENED_MISSING_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('profile_id', (SELECT count(*) FILTER (WHERE profile_id IS NULL) FROM caller_profiles)),
  ('display_name', (SELECT count(*) FILTER (WHERE display_name IS NULL OR display_name = '') FROM caller_profiles)),
  ('country_code', (SELECT count(*) FILTER (WHERE country_code IS NULL OR country_code = '') FROM caller_profiles)),
  ('tags', (SELECT count(*) FILTER (WHERE tags IS NULL) FROM caller_profiles)),
  ('account', (SELECT count(*) FILTER (WHERE account IS NULL) FROM caller_profiles)),
  ('created_ms', (SELECT count(*) FILTER (WHERE created_ms IS NULL) FROM caller_profiles)),
  ('account_sid', (SELECT count(*) FILTER (WHERE coalesce(account.sid, '') = '') FROM caller_profiles)),
  ('account_plan', (SELECT count(*) FILTER (WHERE coalesce(account.plan, '') = '') FROM caller_profiles)),
  ('account_balance', 0),
  ('account_in_credit', 0),
  ('account_seats', 0),
  ('account_max_minutes', 0),
  ('account_rate', 0),
  ('account_opened_at', (SELECT count(*) FILTER (WHERE account.opened_at IS NULL) FROM caller_profiles)),
  ('account_limits_daily_calls', 0),
  ('account_limits_region', (SELECT count(*) FILTER (WHERE coalesce(account.limits.region, '') = '') FROM caller_profiles)),
  ('account_limits_burst_size', 0),
  ('account_limits_burst_window_s', 0)
) t(name, missing)
"""


# Tags a support team tracks, in the order their flag columns should appear.
TRACKED_TAGS = ["vip", "verified", "spam-risk", "robocaller", "do-not-call", "churn-risk"]


def tags_onehot_vocabulary(spark: SparkSession, data_dir: str, vocabulary=TRACKED_TAGS) -> DataFrame:
    """One 0/1 column per tag of a given list, in list order, input columns
    kept; tags outside the list are ignored.  Nothing is scanned to build
    the columns, so the same expansion runs on streams."""
    return reshape.expand_array(_profiles(spark, data_dir), "tags", list(vocabulary))


# Reference SQL for the tracked-tag flags.
TAGS_ONEHOT_VOCABULARY_SQL = (
    "SELECT profile_id, display_name, country_code, tags, account, created_ms, "
    + ", ".join(
        f"CASE WHEN list_contains(tags, '{t}') THEN 1 ELSE 0 END AS \"tags_{t}\"" for t in TRACKED_TAGS
    )
    + " FROM caller_profiles"
)
