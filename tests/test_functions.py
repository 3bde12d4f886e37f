"""Tests for column expressions and the table model."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from tarn import Hour
from tarn.functions import clock, hashing, paths, payload, text
from tarn.model import Field, format_hours
from tarn.operators.shaping import create_small_df
from tarn.users import ATTRIBUTES, RAW, SILVER, USER_FEED
from tests.support.rows import NINE, create_df, sha256_hex, silver_row, utc
from tests.support.spark import settings

TIME_ZONES = ["UTC", "America/St_Johns", "Pacific/Kiritimati"]


@pytest.fixture(params=TIME_ZONES)
def any_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def apply_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = create_small_df(spark, [(value,) for value in values], {"x": data_type})
    return dict(zip(values, df.select(column_fn(col("x"))).toArrow()[0].to_pylist()))


def evaluate_on_profiles(spark, expression, *profile_overrides):
    df = create_df(
        spark, SILVER, [silver_row(1, **overrides) for overrides in profile_overrides]
    )
    return [row[0] for row in df.select(expression).collect()]


def test_parse_timestamp_returns_utc_for_iso_input_and_null_otherwise(spark, any_zone):
    expected = {
        "2015-03-04": utc(2015, 3, 4),
        "2015-03-04+02:00": utc(2015, 3, 3, 22),
        "2015-03-08T02:30:00": utc(2015, 3, 8, 2, 30),
        "2015-03-04T05:06:07.120Z": utc(2015, 3, 4, 5, 6, 7, 120_000),
        "2015-03-04T05:06:07.123456789Z": utc(2015, 3, 4, 5, 6, 7, 123_456),
        "2015-03-04T05:06:07-02:30": utc(2015, 3, 4, 7, 36, 7),
        "1500-01-01T00:00:00Z": utc(1500, 1, 1),
    }
    invalid_inputs = [
        "2015-02-30",
        "2015-03-04T25:00:00Z",
        "04.03.2015",
        "1425445567",
        "2015",
        "now",
    ]
    expected |= dict.fromkeys(
        [*invalid_inputs, "05:06:07", "2015-03-04 or so", "", None]
    )
    assert (
        apply_column_function(spark, payload.parse_timestamp, list(expected))
        == expected
    )


def test_datetime_functions_use_utc_before_and_after_epoch(spark, any_zone):
    timestamps = [utc(1969, 12, 31, 23, 59, 59, 999_000), utc(2026, 3, 8, 5, 30)]

    def evaluate(column_fn):
        return list(
            apply_column_function(spark, column_fn, timestamps, "timestamp").values()
        )

    assert evaluate(clock.utc_text) == [
        "1969-12-31 23:59:59.999",
        "2026-03-08 05:30:00",
    ]
    assert evaluate(clock.utc_date) == [date(1969, 12, 31), date(2026, 3, 8)]
    hour_starts = evaluate(
        lambda timestamp: clock.hour_start(clock.hour_number(timestamp))
    )
    assert hour_starts == [utc(1969, 12, 31, 23), utc(2026, 3, 8, 5)]


def test_naive_run_time_is_treated_as_utc():
    assert clock.resolve_run_time(datetime(2026, 10, 3, 6)) == utc(2026, 10, 3, 6)


def test_hash_key_does_not_normalize_input(spark):
    keys = ["u-1", "U-1", " u-1", "ü", "", None]
    assert apply_column_function(spark, hashing.hash_key, keys) == {
        key: sha256_hex(key) for key in keys
    }


def test_composite_hash_key_preserves_column_boundaries(spark):
    locations = (
        {"country": "ab", "city": "c"},
        {"country": "a", "city": "bc"},
        {"city": None},
    )
    hash_a, hash_b, null_city_hash = evaluate_on_profiles(
        spark, hashing.hash_key("country", "city"), *locations
    )
    assert hash_a == sha256_hex(sha256_hex("ab") + sha256_hex("c")) != hash_b
    assert null_city_hash is None


def test_hashdiff_is_compatible_with_existing_vaults(spark, any_zone):
    concatenated = "female|Ada|Stone|ada@example.com|Norway|Oslo|2015-03-04 05:06:07.12|1950-01-02 03:04:05"
    hashes = evaluate_on_profiles(
        spark, hashing.hashdiff(ATTRIBUTES), {}, dict.fromkeys(ATTRIBUTES)
    )
    assert hashes == [sha256_hex(concatenated), sha256_hex("")]


@pytest.mark.parametrize(
    "profiles",
    [
        ({"country": "X", "city": None}, {"country": None, "city": "X"}),
        ({"country": "a|b", "city": "c"}, {"country": "a", "city": "b|c"}),
    ],
)
def test_only_exact_hashdiff_detects_values_shifted_between_columns(spark, profiles):
    assert (
        len(set(evaluate_on_profiles(spark, hashing.hashdiff(ATTRIBUTES), *profiles)))
        == 1
    )
    assert (
        len(
            set(
                evaluate_on_profiles(
                    spark, hashing.exact_hashdiff(ATTRIBUTES), *profiles
                )
            )
        )
        == 2
    )


def test_hour_partition_uses_leftmost_match_and_requires_trailing_slash(spark):
    expected = {
        "raw/year=2026/month=04/day=01/hour=09/a": [2026, 4, 1, 9],
        "year=2026/month=13/day=1/hour=9/year=1/month=1/day=1/hour=1/": [
            2026,
            13,
            1,
            9,
        ],
        "year=2147483648/month=1/day=1/hour=1/": [None, 1, 1, 1],
        "raw/year=2026/month=04/day=01/hour=09": [None] * 4,
    }

    def parse_partition_values(path):
        return array(
            *paths.parse_hour_partition(paths.extract_hour_partition(path)).values()
        )

    assert (
        apply_column_function(spark, parse_partition_values, list(expected)) == expected
    )


def test_folder_of_returns_prefix_through_last_slash(spark):
    expected = {"a/b/c": "a/b/", "a/b/": "a/b/", "c": "", "😀//é": "😀//"}
    assert apply_column_function(spark, paths.folder_of, list(expected)) == expected


def test_folded_only_trims_spaces_and_lowercases_ascii(spark):
    expected = {
        " Ada@QA.example ": "ada@qa.example",
        "\tÄ\N{KELVIN SIGN}": "\tÄ\N{KELVIN SIGN}",
    }
    assert apply_column_function(spark, text.folded, list(expected)) == expected


def test_payload_schema_rejects_field_used_as_both_scalar_and_struct():
    with pytest.raises(ValueError, match="login"):
        payload.payload_schema(["login", "login.uuid"])


def test_only_raw_partition_folders_are_zero_padded():
    assert RAW.partition_folder(NINE) == "year=2026/month=09/day=30/hour=09"
    assert SILVER.partition_folder(NINE) == "year=2026/month=9/day=30/hour=9"


def test_hour_parses_digit_strings_and_its_string_representation():
    assert Hour.checked(2026, "09", "30", 9) == Hour.parse(str(NINE)) == NINE


def test_format_hours_collapses_consecutive_hours_within_day_into_range():
    hours = [
        Hour(2026, 9, day, hour) for day, hour in [(29, 5), (29, 7), (30, 8), (30, 9)]
    ]
    assert format_hours(hours) == "2026-09-29T05 2026-09-29T07 2026-09-30T08-09"


@pytest.mark.parametrize("hour", [None, "nine", "", 9.0, -1, True])
def test_hour_must_be_non_negative_integer(hour):
    with pytest.raises(ValueError, match="hour"):
        Hour.checked(2026, 9, 30, hour)


def test_widened_feed_adds_new_columns_and_rejects_existing_names():
    widened_feed = USER_FEED.widened([Field.parse("postcode=location.postcode")])
    assert widened_feed.silver.columns == {**SILVER.columns, "postcode": "string"}
    with pytest.raises(ValueError, match="city"):
        USER_FEED.widened([Field("city", "location.town")])
