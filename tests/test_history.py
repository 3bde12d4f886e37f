"""Tests for user history jobs, covering hot-key slicing and late-arriving data."""

from collections import Counter

import pytest

from tarn.filesystem import Location
from tarn.plans import current_users, feed_health, history, vault_views
from tarn.queries import health_sql, history_sql, vault_sql
from tarn.sources.export import read_export
from tarn.users import RAW, SATELLITE, SILVER
from tests.support.compare import assert_same_rows, to_multiset, run_sql
from tests.support.faults import stopped_at
from tests.support.rows import (
    NINE,
    TEN,
    create_df,
    write_partition_files,
    make_payload,
    raw_row,
    silver_row,
    utc,
)

SLICED_QUERIES = {
    history.profile_history: ([SILVER], history_sql.PROFILE_HISTORY),
    history.attribute_changes: ([SILVER], history_sql.ATTRIBUTE_CHANGES),
    history.country_moves: ([SILVER], history_sql.COUNTRY_MOVES),
    vault_views.messages_as_of_vault: (
        [SILVER, SATELLITE],
        vault_sql.MESSAGES_AS_OF_VAULT,
    ),
    feed_health.offset_gaps: ([RAW, SILVER], health_sql.OFFSET_GAPS),
}


@pytest.mark.parametrize("slice_rows", [1, 4])
@pytest.mark.parametrize("report", SLICED_QUERIES, ids=lambda report: report.__name__)
def test_slicing_hot_keys_does_not_change_results(spark, exports, report, slice_rows):
    specs, reference_sql = SLICED_QUERIES[report]
    input_dfs = (read_export(spark, exports["odd"], spec) for spec in specs)
    result = report(*input_dfs, slice_rows=slice_rows).toArrow()
    assert_same_rows(result, run_sql(exports["odd"], reference_sql))


def test_offset_gaps_are_detected_within_and_across_bitmap_words(spark):
    offsets = [-2, *range(0, 128), 129, 191, 192, 2**62]
    raw_df = create_df(spark, RAW, [raw_row(offset) for offset in offsets])
    gaps_df = feed_health.offset_gaps(
        raw_df, create_df(spark, SILVER, [silver_row(160)])
    )
    expected = [(-1, -1), (128, 128), (130, 159), (161, 190), (193, 2**62 - 1)]
    assert to_multiset(gaps_df, "first_missing", "last_missing") == Counter(expected)


def collect_versions(df):
    return sorted(
        to_multiset(df, "uuid", "version_no", "city", "is_current").elements()
    )


def test_late_message_splits_existing_version_when_failed_merge_is_retried(spark, lake):
    write_partition_files(
        lake, SILVER, [silver_row(1), silver_row(5), silver_row(6, "other")]
    )
    initial_versions = collect_versions(history.rebuild_history(lake))
    assert initial_versions == [("other", 1, "Oslo", True), ("u-1", 1, "Oslo", True)]

    late_row = raw_row(
        3, make_payload(city="Bodø"), TEN, kafka_timestamp=utc(*NINE, 0, 3)
    )
    batch_df = create_df(
        spark,
        RAW,
        [late_row, late_row, raw_row(5, make_payload(city="Silver has this one"))],
    )
    with stopped_at(Location, "mark"):
        history.merge_into_history(lake, batch_df)
    assert collect_versions(lake.versioned(history.HISTORY).read()) == initial_versions

    split_versions = [
        initial_versions[0],
        ("u-1", 1, "Oslo", False),
        ("u-1", 2, "Bodø", False),
    ]
    for _ in range(2):
        merged_df = history.merge_into_history(lake, batch_df)
        assert collect_versions(merged_df) == [
            *split_versions,
            ("u-1", 3, "Oslo", True),
        ]
    updated_df = history.merge_into_history(
        lake, create_df(spark, RAW, [raw_row(9, make_payload(city=None))])
    )
    assert collect_versions(updated_df) == [
        *split_versions,
        ("u-1", 3, "Oslo", False),
        ("u-1", 4, None, True),
    ]


def test_merge_requires_existing_history_table(spark, lake):
    with pytest.raises(FileNotFoundError):
        history.merge_into_history(lake, create_df(spark, RAW, [raw_row(1)]))


def test_upsert_keeps_latest_message_regardless_of_batch_order(spark, lake):
    write_partition_files(
        lake,
        SILVER,
        [silver_row(10, "tied"), silver_row(11, "old"), silver_row(12, "newer")],
    )
    initial_rows = to_multiset(current_users.reset_current_users(lake))
    messages = [
        (10, "tied", "B"),
        (1, "old", "B"),
        (14, "newer", "C"),
        (13, "newer", "B"),
    ]
    messages += [(16, "unknown", "C"), (15, "unknown", "B"), (17, None, "B")]
    rows = [
        raw_row(offset, make_payload(uuid, city=city))
        for offset, uuid, city in messages
    ]

    with stopped_at(Location, "mark"):
        current_users.upsert_current_users(lake, create_df(spark, RAW, rows))
    assert (
        to_multiset(lake.versioned(current_users.CURRENT_USERS).read()) == initial_rows
    )

    for batch in (rows[::2], rows[1::2], rows):
        merged_df = current_users.upsert_current_users(
            lake, create_df(spark, RAW, batch)
        )
    expected = [("tied", "Oslo", "kept"), ("old", "Oslo", "kept")]
    expected += [("newer", "C", "updated"), ("unknown", "C", "inserted")]
    assert to_multiset(merged_df, "uuid", "city", "outcome") == Counter(expected)
