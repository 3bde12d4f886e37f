"""Approximate aggregations using sketches, which stay small regardless of input size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from tarn.functions.clock import HOURS_PER_DAY, landing_hour_number, utc_date
from tarn.model import DAY_COLUMNS, HOUR_COLUMNS, TableSpec
from tarn.operators.bloom import FILTER_COLUMNS, build_bloom_filter, with_membership
from tarn.plans.vault import hub_rows
from tarn.sources.lake import Lake
from tarn.users import HUB, MART, USER_MART

DAILY_USER_SKETCHES = TableSpec.at(
    "sketches/daily_users",
    {**dict.fromkeys(DAY_COLUMNS, "int"), **MART.columns, "users": "binary"},
    DAY_COLUMNS,
)
HUB_KEY_FILTER = TableSpec.at("sketches/hub_keys", FILTER_COLUMNS)

FREQUENT_VALUE_COLUMNS = ("uuid", "email", "first_name", "last_name", "city")
AGE_PERCENTS = (10, 25, 50, 75, 90, 99)

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The rank error of an approximate percentile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 500
_MERGE_GROUPS = 1024


def build_daily_sketches(lake: Lake, silver: DataFrame) -> None:
    """Write an HLL sketch of users per day and mart group. `silver` must hold full landing days."""
    sketches = silver.groupBy(*DAY_COLUMNS, *USER_MART.dimensions).agg(
        count("*").alias("users_count"), _user_sketch().alias("users")
    )
    lake.table(DAILY_USER_SKETCHES).overwrite_partitions(sketches)


def distinct_users(lake: Lake) -> DataFrame:
    """Return row counts and approximate distinct users per mart group from the stored sketches."""
    sketches = lake.read(DAILY_USER_SKETCHES)
    return sketches.groupBy(*USER_MART.dimensions).agg(
        F.sum("users_count").alias("users_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def rolling_users(silver: DataFrame) -> DataFrame:
    """Estimate rolling 24-hour and cumulative distinct users for each landing hour.

    The windows merge one sketch per hour, so their cost does not grow with the row count.
    """
    hourly = silver.groupBy(*HOUR_COLUMNS).agg(
        count("*").alias("n_rows"), _user_sketch().alias("users")
    )
    cumulative_window = Window.orderBy("number")
    rolling_window = cumulative_window.rangeBetween(1 - HOURS_PER_DAY, 0)
    return hourly.withColumn("number", landing_hour_number()).select(
        *HOUR_COLUMNS,
        "n_rows",
        hll_sketch_estimate(hll_union_agg("users").over(rolling_window)).alias(
            "approx_users_24h"
        ),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "approx_users_total"
        ),
    )


def _user_sketch() -> Column:
    # Hash the uuid first: the sketch ignores empty strings, which count as valid uuids here.
    return hll_sketch_agg(
        when(col("uuid").isNotNull(), xxhash64("uuid")), _REGISTER_BITS
    )


def frequent_values(
    rows: DataFrame,
    columns: Sequence[str] = FREQUENT_VALUE_COLUMNS,
    share: float = 0.002,
) -> DataFrame:
    """Return string column values found in at least `share` of the rows, with approximate counts.

    There are no false negatives, and no value below half that share is reported. Each task
    shuffles one frequent-items sketch per column, with an error under an eighth of `share` for
    any data distribution. Sketches are merged in two stages so no single task receives them all.
    """
    report_threshold = 0.75 * share
    n_reported = ceil(2 / share)
    n_tracked = ceil(32 / share)
    sketch_exprs = (
        f"approx_top_k_accumulate(`{name}`, {n_tracked}) AS `{name}`"
        for name in columns
    )
    top_k = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {n_reported})")
    value_counts = (
        rows.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(count("*").alias("n_rows"), *map(expr, sketch_exprs))
        .unpivot("n_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("n_rows").alias("n_rows"), top_k.alias("top"))
        .select("*", inline("top"))
    )
    is_frequent = isnotnull("item") & (col("count") >= col("n_rows") * report_threshold)
    return value_counts.where(is_frequent).select(
        "column_name",
        col("item").alias("frequent_value"),
        col("count").alias("approx_rows"),
    )


def age_quantiles(
    silver: DataFrame, percents: Sequence[int] = AGE_PERCENTS
) -> DataFrame:
    """Estimate percentiles of age at registration, in days, over each country's rows."""
    age_days = datediff(utc_date("registered_date"), utc_date("dob_date"))
    quantiles = percentile_approx(
        age_days, [pct / 100 for pct in percents], _QUANTILE_ACCURACY
    )
    country_quantiles = (
        silver.where(col("dob_date") <= col("registered_date"))
        .groupBy("country")
        .agg(count("*").alias("n_rows"), quantiles.alias("age_days"))
    )
    percentile_pairs = inline(arrays_zip(lit(list(percents)).alias("pct"), "age_days"))
    exploded = country_quantiles.select("country", "n_rows", percentile_pairs)
    return exploded.select("country", "pct", "n_rows", "age_days")


def build_hub_bloom_filter(lake: Lake) -> None:
    """Write a Bloom filter of the hub keys, about 1/30 the size of the keys themselves."""
    lake.table(HUB_KEY_FILTER).overwrite(build_bloom_filter(lake.read(HUB), "user_hk"))


def screen_new_users(lake: Lake, silver: DataFrame) -> DataFrame:
    """Check each user in `silver` against the hub's Bloom filter.

    `maybe_stored` is false only if the user was not in the hub when the filter was built.
    """
    users = hub_rows(silver.dropna(subset="uuid")).select(
        col("user_bk").alias("uuid"), "user_hk"
    )
    return with_membership(users, "user_hk", lake.read(HUB_KEY_FILTER), "maybe_stored")
