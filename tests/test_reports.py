"""Compare reports on small datasets with manually calculated results."""

from collections import Counter
from datetime import date

import pytest

from tarn import Hour
from tarn.queries import health, history, marts, people, silver, storage, vault
from tarn.sources.listing import LISTING
from tarn.users import HUB, RAW, SATELLITE, SILVER
from tests.support.compare import to_multiset
from tests.support.exports import write_export
from tests.support.rows import (
    ELEVEN,
    NINE,
    PROFILE,
    TEN,
    sha256_hex,
    compute_hashdiff,
    hub_row,
    make_payload,
    raw_row,
    satellite_row,
    silver_row,
    utc,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, raw=(), silver=(), hub=(), satellite=(), listing=()):
        names = (spec.name for spec in (RAW, SILVER, HUB, SATELLITE, LISTING))
        tables = dict(zip(names, (raw, silver, hub, satellite, listing)))
        return query(spark, write_export(tmp_path, tables))

    return run_query


def assert_rows(result, columns, *expected):
    assert to_multiset(result, *columns.split()) == Counter(expected)


def september(day, *time):
    return utc(2026, 9, day, *time)


def stored_object(path, size, minute=0):
    return {"path": path, "size_bytes": size, "last_modified": utc(*NINE, minute)}


def test_age_bands_increment_age_on_birthday(run):
    dates = [
        utc(1996, 10, 3, 23, 59),
        utc(1996, 10, 4),
        utc(2026, 10, 3),
        utc(2026, 10, 4),
        None,
    ]
    rows = [silver_row(n, f"u{n}", dob_date=dob) for n, dob in enumerate(dates)]
    rows += [
        silver_row(7, "moved"),
        silver_row(8, "moved", country=None, dob_date=utc(1900, 1, 1)),
    ]
    assert_rows(
        run(marts.age_bands, silver=[*rows, silver_row(9, None)]),
        "country age_from n_users",
        *[("Norway", 30, 1), ("Norway", 20, 1), ("Norway", 0, 1), ("Norway", None, 2)],
        (None, 120, 1),
    )


def test_registration_cohorts_use_utc_month_from_latest_row(run):
    days = [utc(2020, 1, 31, 23, 59), utc(2020, 2, 1), utc(2020, 2, 29), None]
    rows = [
        silver_row(n + 1, f"u{n}", registered_date=day) for n, day in enumerate(days)
    ]
    rows += [
        silver_row(8, "u3", kafka_timestamp=None),
        silver_row(9, "nowhere", country=None),
    ]
    assert_rows(
        run(marts.registration_cohorts, silver=rows),
        "country cohort_month n_users total_users",
        ("Norway", date(2020, 1, 1), 1, 1),
        ("Norway", date(2020, 2, 1), 2, 3),
        (None, date(2015, 3, 1), 1, 1),
    )


def test_returning_users_are_counted_once_per_day(run):
    later = Hour(2026, 10, 2, 0)
    events = [
        ("a", NINE),
        ("a", TEN),
        ("b", NINE),
        ("a", later),
        ("c", later),
        (None, later),
    ]
    assert_rows(
        run(
            marts.returning_users,
            silver=[silver_row(n, *row) for n, row in enumerate(events)],
        ),
        "first_day days_later n_users user_share",
        (date(2026, 9, 30), 0, 2, 1.0),
        (date(2026, 9, 30), 2, 1, 0.5),
        (date(2026, 10, 2), 0, 1, 1.0),
    )


def test_no_volume_alert_at_exactly_double_or_quarter_of_baseline(run):
    counts = enumerate([8, 16, 3, 0, 14, 2])
    rows = [
        raw_row(n, None, Hour(2026, 9, 30, h))
        for h, count in counts
        for n in range(count)
    ]
    silver_rows = [silver_row(0, landed=Hour(2026, 9, 30, 0))]
    assert_rows(
        run(health.hourly_volume_alerts, raw=rows + rows[:3], silver=silver_rows),
        "n_messages baseline alert",
        *[(8, None, "none"), (16, 8.0, "none"), (3, 12.0, "none")],
        *[(0, 9.0, "empty"), (14, 6.75, "surge"), (2, 8.2, "drop")],
    )


def test_redelivery_report_separates_same_hour_and_later_hour_duplicates(run):
    rows = (
        [raw_row(1)] * 3
        + [raw_row(1, landed=TEN)] * 2
        + [raw_row(1, landed=ELEVEN), raw_row(2)]
    )
    assert_rows(
        run(health.redelivery_report, raw=[*rows, raw_row(1, kafka_partition=1)]),
        "n_deliveries n_messages n_same_hour_copies n_later_hour_copies max_deliveries",
        (7, 2, 3, 2, 6),
        (1, 1, 0, 0, 1),
    )


def test_landing_delays_use_whole_hours_and_deduplicate_messages(run):
    times = [
        None,
        september(30, 10),
        september(30, 9, 59),
        september(30, 8, 59),
        september(29, 9),
    ]
    rows = [raw_row(n, kafka_timestamp=time) for n, time in enumerate(times)]
    rows += [rows[4], raw_row(9, None, TEN, kafka_timestamp=None)]
    assert_rows(
        run(health.landing_delays, raw=rows),
        "hour n_messages n_unknown n_early n_late p50_delay p99_delay max_delay",
        (9, 5, 1, 1, 2, 0, 24, 24),
        (10, 1, 1, 0, 0, None, None, None),
    )


def test_column_profile_breaks_ties_by_code_point(run):
    cities = ["oslo", "Oslo", "oslo", "Oslo", "", None, "😀" * 5]
    rows = [silver_row(n, city=city, email=None) for n, city in enumerate(cities)]
    assert_rows(
        run(health.silver_column_profile, silver=rows).where(
            "column_name IN ('city', 'email')"
        ),
        "column_name n_null n_empty n_distinct max_length top_value top_count",
        ("city", 1, 1, 4, 5, "Oslo", 2),
        ("email", 7, 0, 0, None, None, 0),
    )


def test_rule_checks_fail_on_nulls_and_dates_at_end_of_landing_hour(run):
    uuid = "0123abcd-0000-4000-8000-0123456789ab"
    cases = [
        {},
        {"registered_date": PROFILE["dob_date"]},
        {"registered_date": utc(*TEN)},
    ]
    cases += [{"email": email} for email in ("a@b@c", "@b", "a @b")]
    cases += [{"country": "  ", "dob_date": None}, {"country": None}]
    rows = [silver_row(n, uuid, **overrides) for n, overrides in enumerate(cases)]
    rows += [
        silver_row(20, uuid.upper()),
        silver_row(21, f"{uuid}\n"),
        silver_row(22, None),
    ]
    assert_rows(
        run(health.silver_rule_checks, silver=rows),
        "n_rows bad_uuid bad_email bad_country bad_dates n_clean",
        (11, 3, 3, 2, 2, 2),
    )


VAULT_TABLES = {
    "hub": [
        hub_row("a", september(1, 23, 59)),
        hub_row("a", september(2)),
        hub_row("b", september(2)),
        hub_row(None, september(4)),
    ],
    "satellite": [
        satellite_row("a", september(2, 1), hashdiff="1", city="First"),
        satellite_row("a", september(3, 23), hashdiff="2", city="Tied"),
        satellite_row("a", september(3, 23), hashdiff="3", city="Greatest"),
        satellite_row("a", september(3), hashdiff="1", city="First"),
        satellite_row("orphan", september(3), hashdiff="4"),
    ],
}


def test_vault_growth_counts_records_on_first_load_date(run):
    assert_rows(
        run(vault.vault_growth, **VAULT_TABLES),
        "load_date new_users new_versions changed_users total_users total_versions",
        (date(2026, 9, 1), 1, 0, 0, 1, 0),
        (date(2026, 9, 2), 1, 1, 0, 2, 1),
        (date(2026, 9, 3), 0, 3, 1, 2, 4),
    )


def test_point_in_time_table_references_latest_version_as_of_each_load_date(run):
    expected = [(1, "a", None), (2, "a", "1"), (3, "a", "3"), (4, "a", "3")]
    expected += [(day, "b", None) for day in (2, 3, 4)]
    assert_rows(
        run(vault.point_in_time_table, **VAULT_TABLES),
        "snapshot_date user_hk hashdiff",
        *(
            (date(2026, 9, day), sha256_hex(uuid), hashdiff)
            for day, uuid, hashdiff in expected
        ),
    )


def test_current_profiles_break_load_time_ties_by_greatest_hashdiff(run):
    assert_rows(
        run(vault.current_profiles, **VAULT_TABLES),
        "user_bk hub_load_dts city sat_load_dts n_tied",
        ("a", september(1, 23, 59), "Greatest", september(3, 23), 2),
        ("b", september(2), None, None, 0),
    )


def test_golden_records_use_latest_non_null_value_per_column(run):
    rows = [
        silver_row(1, "c", email="one@example.com", city="Bergen"),
        silver_row(2, "b", email="two@example.com", city="Bodø"),
        silver_row(3, "a", email=" TWO@example.com", city=None, first_name="Ida"),
        silver_row(4, "alone", email="", first_name=None),
        silver_row(5, "apart", email="", first_name=None),
        silver_row(6, None, city="Ignored"),
    ]
    assert_rows(
        run(people.golden_records, silver=rows),
        "master_uuid n_users n_rows first_name email city",
        ("a", 3, 3, "Ida", " TWO@example.com", "Bodø"),
        ("alone", 1, 1, None, "", "Oslo"),
        ("apart", 1, 1, None, "", "Oslo"),
    )


def test_skipped_nulls_and_embedded_delimiters_cause_hashdiff_collisions(run):
    locations = [("a", "X", None), ("a", None, "X"), ("a", None, "X"), ("a", "", "X")]
    locations += [("b", "X", None), (None, "X|Y", "Z"), (None, "X", "Y|Z")]
    rows = [
        silver_row(n, uuid, country=a, city=b)
        for n, (uuid, a, b) in enumerate(locations)
    ]
    assert_rows(
        run(vault.hashdiff_collisions, silver=rows),
        "uuid hashdiff n_profiles n_rows",
        ("a", compute_hashdiff(rows[0]), 2, 3),
        (None, compute_hashdiff(rows[-1]), 2, 2),
    )


def test_cube_distinguishes_null_groups_from_subtotals(run):
    rows = [silver_row(1), silver_row(2), silver_row(3, country=None)]
    rows.append(silver_row(4, None, gender=None))
    assert_rows(
        run(marts.mart_distinct_users_cube, silver=rows),
        "grain country gender users_count distinct_users",
        ("country_gender", "Norway", "female", 2, 1),
        ("country_gender", None, "female", 1, 1),
        ("country_gender", "Norway", None, 1, 0),
        *[("country", "Norway", None, 3, 1), ("country", None, None, 1, 1)],
        *[("gender", None, "female", 3, 1), ("gender", None, None, 1, 0)],
        ("all", None, None, 4, 1),
    )


def test_folder_sizes_are_aggregated_recursively(run):
    sizes = {"top": 1, "a/": 0, "a/b/_hidden": 2**20 - 1, "a/b/large": 2**20, "ab/x": 5}
    assert_rows(
        run(
            storage.folder_sizes,
            listing=[stored_object(*entry) for entry in sizes.items()],
        ),
        "folder depth n_objects n_bytes n_small",
        ("", 0, 5, 2**21 + 5, 3),
        ("a/", 1, 3, 2**21 - 1, 1),
        ("a/b/", 2, 2, 2**21 - 1, 1),
        ("ab/", 1, 1, 5, 1),
    )


def test_partition_is_unfinished_if_raw_is_strictly_newer_or_silver_has_no_data(run):
    objects = [(RAW, hour, "a", 10, 5) for hour in (NINE, TEN, ELEVEN)]
    objects += [
        (RAW, NINE, "late", 7, 6),
        (RAW, NINE, ".hidden", 9, 9),
        (SILVER, NINE, "a", 1, 5),
    ]
    objects += [(SILVER, NINE, "_SUCCESS", 0, 9), (SILVER, TEN, "_temporary/a", 9, 9)]
    listing = [
        stored_object(
            f"{spec.folder}/{spec.partition_folder(hour)}/{name}", size, minute
        )
        for spec, hour, name, size, minute in objects
    ]
    assert_rows(
        run(storage.unfinished_partitions, listing=listing),
        "hour reason silver_written n_files n_bytes",
        (9, "late_files", utc(*NINE, 5), 1, 7),
        (10, "leftovers_only", None, 1, 10),
    )


def test_key_variants_are_detected_in_silver_and_hub(run):
    rows = [
        silver_row(n, uuid) for n, uuid in enumerate(["k", "k", " K ", "é", "É", None])
    ]
    assert_rows(
        run(
            vault.key_variants,
            silver=rows,
            hub=[hub_row("k"), hub_row("K"), hub_row(None)],
        ),
        "plain_key uuid n_rows in_hub n_spellings",
        *[("k", "k", 2, True, 3), ("k", " K ", 1, False, 3), ("k", "K", 0, True, 3)],
    )


def test_content_differences_compares_only_messages_in_both_tables(run):
    silver_rows = [
        silver_row(1),
        silver_row(2, city=None, email=""),
        silver_row(3, city="X"),
    ]
    raw_rows = [raw_row(1), raw_row(2), raw_row(2), raw_row(3), raw_row(4)]
    assert_rows(
        run(
            health.content_differences,
            raw=raw_rows,
            silver=[*silver_rows, silver_row(5, city="X")],
        ),
        "n_compared n_different n_city n_email n_uuid",
        (3, 2, 2, 1, 0),
    )


def test_profiles_are_unwrapped_from_results_field_and_top_level_arrays(run):
    payloads = [f'{{"results": [{make_payload("a")}, {{}}, {make_payload("b")}]}}']
    payloads += [f"[{make_payload('c')}]", make_payload()]
    assert_rows(
        run(
            silver.unwrapped_profiles,
            raw=[raw_row(*row) for row in enumerate(payloads)] * 2,
        ),
        "kafka_offset item_no uuid dob_date",
        *(
            (*row, PROFILE["dob_date"])
            for row in [(0, 0, "a"), (0, 2, "b"), (1, 0, "c")]
        ),
    )


def test_return_to_previous_location_adds_second_effectivity_period_for_same_link(run):
    cities = ["Oslo", "Oslo", None, "Bodø", "Oslo"]
    rows = [silver_row(n, city=city) for n, city in enumerate(cities)]
    periods = run(history.location_effectivity, silver=rows)
    start, moved, returned = (utc(*NINE, 0, second) for second in (0, 3, 4))
    assert_rows(
        periods,
        "version_no valid_from valid_to is_current",
        *[
            (1, start, moved, False),
            (2, moved, returned, False),
            (3, returned, None, True),
        ],
    )
    assert sorted(to_multiset(periods, "link_hk").values()) == [1, 2]
