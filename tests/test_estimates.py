"""Tests that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from tarn import Hour
from tarn.model import HOUR_COLUMNS
from tarn.plans import estimates as plans
from tarn.queries import estimates
from tarn.users import HUB, SILVER
from tests.support.compare import to_multiset, collect_records
from tests.support.exports import get_sample_export, write_export
from tests.support.rows import (
    write_corrupt_file,
    create_df,
    sha256_hex,
    hub_row,
    write_partition_files,
    silver_row,
    utc,
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty", "crowded"])
def export(request, exports, tmp_path_factory):
    if request.param == "sample":
        return get_sample_export("sf0.1")
    if request.param in exports:
        return exports[request.param]
    # Put enough distinct users in one group to exceed the capacity of every sketch.
    rng = Random(4)
    rows = [
        silver_row(
            offset,
            rng.choice(["", f"u-{offset}", f"u-{rng.randrange(20_000)}"]),
            Hour(2026, 9, rng.choice([1, 2, 5]), rng.randrange(0, 24, 6)),
            email=f"{int(rng.paretovariate(0.3))}@example.com",
            dob_date=utc(2015, 1, 1) - timedelta(rng.expovariate(1 / 5000)),
        )
        for offset in range(90_000)
    ]
    hub_rows = [hub_row(f"u-{i}") for i in range(0, 60_000, 2)]
    return write_export(
        tmp_path_factory.mktemp("crowded"), {SILVER.name: rows, HUB.name: hub_rows}
    )


@pytest.fixture(scope="module")
def silver(export):
    return pq.read_table(f"{export}/{SILVER.name}.parquet").to_pylist()


def group_uuids_by(silver, *columns):
    groups = defaultdict(list)
    for row in silver:
        groups[tuple(row[name] for name in columns)].append(row["uuid"])
    return groups


def expected_distinct_count(*uuid_lists):
    return pytest.approx(len(set().union(*uuid_lists) - {None}), rel=0.05, abs=2)


def test_distinct_users_are_within_five_percent(spark, export, silver):
    groups = group_uuids_by(silver, "country", "gender")
    actual = {
        row[:2]: row[2:]
        for row in to_multiset(estimates.approx_distinct_users(spark, export))
    }
    assert actual == {
        group: (len(uuids), expected_distinct_count(uuids))
        for group, uuids in groups.items()
    }


def test_rolling_users_are_within_five_percent(spark, export, silver):
    uuids_by_hour = group_uuids_by(silver, *HOUR_COLUMNS)

    def expected_users(end_hour, window):
        ages = {hour: utc(*end_hour) - utc(*hour) for hour in uuids_by_hour}
        return expected_distinct_count(
            *(
                uuids_by_hour[hour]
                for hour in uuids_by_hour
                if timedelta() <= ages[hour] < window
            )
        )

    actual = {
        row[:4]: row[4:]
        for row in to_multiset(estimates.approx_rolling_users(spark, export))
    }
    assert actual == {
        hour: (
            len(uuids),
            expected_users(hour, timedelta(1)),
            expected_users(hour, timedelta.max),
        )
        for hour, uuids in uuids_by_hour.items()
    }


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, export, silver
):
    items = (
        (name, row[name]) for row in silver for name in plans.FREQUENT_VALUE_COLUMNS
    )
    exact_counts = Counter(item for item in items if item[1] is not None)
    approx_counts = {
        row[:2]: row[2]
        for row in to_multiset(estimates.approx_frequent_values(spark, export))
    }
    assert {
        item for item, n in exact_counts.items() if n >= 0.002 * len(silver)
    } <= set(approx_counts)
    for item, n in approx_counts.items():
        assert exact_counts[item] >= 0.001 * len(silver) >= abs(n - exact_counts[item])


def test_age_quantiles_are_within_one_percent_rank_error(spark, export, silver):
    ages_by_country = defaultdict(list)
    for row in silver:
        dob = row["dob_date"]
        registered_at = row["registered_date"]
        if dob and registered_at and dob <= registered_at:
            ages_by_country[row["country"]].append(
                (registered_at.date() - dob.date()).days
            )
    actual = to_multiset(estimates.approx_age_quantiles(spark, export))
    assert actual.total() == len(ages_by_country) * len(plans.AGE_PERCENTS)
    for country, percent, n_rows, age in actual:
        sorted_ages = sorted(ages_by_country[country])
        assert n_rows == len(sorted_ages) and age in sorted_ages
        assert bisect_right(sorted_ages, age) * 100 >= (percent - 1) * n_rows
        assert bisect_left(sorted_ages, age) * 100 <= (percent + 1) * n_rows


def test_new_key_screen_has_no_false_negatives_and_few_false_positives(
    spark, export, silver
):
    hub_keys = set(pq.read_table(f"{export}/{HUB.name}.parquet")["user_hk"].to_pylist())
    actual = collect_records(estimates.approx_new_key_screen(spark, export))
    silver_keys = {sha256_hex(row["uuid"]) for row in silver} - {None}
    assert sorted(row["user_hk"] for row in actual) == sorted(silver_keys)
    positive_keys = {row["user_hk"] for row in actual if row["maybe_stored"]}
    assert positive_keys >= silver_keys & hub_keys
    assert len(positive_keys - hub_keys) <= max(5, 0.02 * len(silver_keys - hub_keys))


def test_frequent_values_stay_accurate_when_merged_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "CAST(IF(id % 499 = 0, -1, id) AS STRING) v"
    )
    ((_, value, n),) = to_multiset(plans.frequent_values(df, ["v"]))
    assert (value, n) == ("-1", pytest.approx(802, abs=400))


def test_daily_sketches_are_built_incrementally(spark, lake):
    for day, uuids in [(1, "ab"), (2, "x"), (2, "bc")]:
        rows = [
            silver_row(n, uuid, Hour(2026, 9, day, 0)) for n, uuid in enumerate(uuids)
        ]
        plans.build_daily_sketches(lake, create_df(spark, SILVER, rows))
    assert to_multiset(plans.distinct_users(lake)) == {("Norway", "female", 4, 3): 1}


def test_screen_new_users_does_not_reread_hub(spark, lake):
    write_partition_files(lake, HUB, [hub_row("known")])
    plans.build_hub_bloom_filter(lake)
    write_corrupt_file(lake, HUB)
    silver_df = create_df(spark, SILVER, [silver_row(1, "known"), silver_row(2, "new")])
    actual = to_multiset(
        plans.screen_new_users(lake, silver_df), "uuid", "maybe_stored"
    )
    assert actual == Counter([("known", True), ("new", False)])
