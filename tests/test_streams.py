"""Stream output is the same regardless of how files are batched or where a batch fails."""

import os
import time
from collections import Counter
from contextlib import contextmanager
from itertools import count
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tarn import Hour
from tarn.plans import refine, vault
from tarn.queries import streams_sql
from tarn.sources.table import Table
from tarn.sources.versioned import VersionedTable
from tarn.streaming import counts, ingest, users
from tarn.streaming.runner import Pace, run_stream
from tarn.users import HUB, MART, RAW, SATELLITE, SILVER
from tests.support.compare import assert_same_rows, to_multiset, run_sql
from tests.support.exports import generate_edge_case_tables
from tests.support.faults import stopped_at
from tests.support.rows import (
    EIGHT,
    NINE,
    TEN,
    write_corrupt_file,
    folder,
    write_partition_files,
    make_payload,
    raw_row,
    silver_row,
    utc,
)


def shuffled(rows):
    """Split rows into two random batches, with all hours in each and duplicates across them."""
    rows = Random(0).sample(rows, len(rows))
    return rows[::2], rows[1::2]


def by_hour(rows):
    def is_early(row):
        return (row["month"], row["day"], row["hour"]) <= NINE[1:]

    return [row for row in rows if is_early(row)], [
        row for row in rows if not is_early(row)
    ]


# Stream -> (source table, batch splitter, output table, SQL for the expected output).
STREAM_CASES = {
    ingest.stream_to_silver: (
        RAW,
        shuffled,
        SILVER,
        streams_sql.SILVER_WITHOUT_LOAD_TIMES,
    ),
    ingest.stream_first_deliveries: (
        RAW,
        by_hour,
        ingest.FIRST_DELIVERIES,
        streams_sql.FIRST_DELIVERIES,
    ),
    counts.stream_to_mart: (RAW, shuffled, MART, streams_sql.MART_FROM_RAW),
    counts.stream_event_hours: (
        RAW,
        shuffled,
        counts.EVENT_HOUR_COUNTS.table,
        streams_sql.EVENT_HOUR_COUNTS,
    ),
    users.stream_user_state: (
        SILVER,
        shuffled,
        users.USER_STATE,
        streams_sql.USER_STATE,
    ),
    users.stream_profile_changes: (
        SILVER,
        by_hour,
        users.PROFILE_CHANGES,
        streams_sql.PROFILE_CHANGE_EVENTS,
    ),
}


@contextmanager
def lost_after_the_work_of_a_batch():
    """Fail the stream after a micro-batch is processed but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(*batch_args):
            process_batch(*batch_args)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(Exception, match="stopped by"):
            yield


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.__name__)
def test_batch_replay_after_restart_is_idempotent(lake, exports, stream):
    source, split_batches, output, expected_sql = STREAM_CASES[stream]
    first_batch, second_batch = split_batches(generate_edge_case_tables()[source.name])
    write_partition_files(lake, source, first_batch)
    stream(lake, Pace(period="month"))
    write_partition_files(lake, source, second_batch)
    with lost_after_the_work_of_a_batch():
        stream(lake, Pace(period="month"))
    stream(lake, Pace(period="month"))

    actual_df = lake.versioned(output).read() if output.key else lake.read(output)
    actual_df = actual_df.drop("ingest_dts", "last_sent")
    assert_same_rows(actual_df.toArrow(), run_sql(exports["odd"], expected_sql))


def test_trigger_skips_retired_days_and_sweep_processes_late_file_once(lake):
    days = [Hour(2026, 9, day, 9) for day in (8, 9, 10, 11)]
    offsets = []

    def record_offsets(batch_df):
        offsets.append(to_multiset(batch_df, "kafka_offset"))

    def run_and_get_listed_days(trigger):
        with patch.object(
            Table, "data_files", autospec=True, side_effect=Table.data_files
        ) as spy:
            run_stream(lake, "test", RAW, record_offsets, trigger)
        return [call.args[1][-2:] for call in spy.call_args_list]

    write_partition_files(lake, RAW, [raw_row(hour.day, landed=hour) for hour in days])
    assert run_and_get_listed_days(Pace(sweep_every=0)) == ["08", "09", "10", "11"]
    write_partition_files(
        lake, RAW, [raw_row(80, landed=days[0]), raw_row(100, landed=days[2])]
    )
    assert run_and_get_listed_days(Pace(sweep_every=0)) == ["10", "11"]
    assert (
        run_and_get_listed_days(Pace())
        == run_and_get_listed_days(Pace())
        == ["08", "09", "10", "11"]
    )
    assert offsets == [{offset: 1} for offset in (8, 9, 10, 11, 100, 80)]


def test_user_state_counts_messages_once_after_hour_rebuild_and_batch_failure(lake):
    write_partition_files(lake, RAW, [raw_row(1), raw_row(2)])
    refine.refine_hour(lake, *NINE)
    users.stream_user_state(lake)
    write_partition_files(lake, RAW, [raw_row(3, make_payload(city="Bodø"))])
    refine.refine_hour(lake, *NINE)
    with stopped_at(VersionedTable, "upsert"):
        users.stream_user_state(lake)
    write_partition_files(lake, SILVER, [silver_row(0, landed=Hour(2026, 9, 1, 0))])
    users.stream_user_state(lake)
    assert to_multiset(lake.versioned(users.USER_STATE).read(), "n_rows", "city") == {
        (4, "Bodø"): 1
    }


def test_vault_batch_failure_after_hub_load_creates_no_duplicates(lake):
    write_partition_files(lake, RAW, [raw_row(1), raw_row(2, None)])
    with stopped_at(vault, "load_satellite"):
        ingest.stream_to_vault(lake)
    write_partition_files(
        lake, RAW, [raw_row(3, make_payload(city="Bodø")), raw_row(4, None)]
    )
    ingest.stream_to_vault(lake)
    assert to_multiset(lake.read(HUB), "user_bk") == Counter(["u-1", None])
    assert to_multiset(lake.read(SATELLITE), "city") == Counter(["Oslo", "Bodø", None])


def test_profile_changes_emitted_before_failure_are_not_duplicated(lake):
    write_partition_files(
        lake, SILVER, [silver_row(1), silver_row(2, city="Bodø", gender=None)]
    )
    with stopped_at(VersionedTable, "upsert"):
        users.stream_profile_changes(lake)
    write_partition_files(
        lake, SILVER, [silver_row(3, landed=TEN, city="Bodø", gender=None)]
    )
    users.stream_profile_changes(lake)
    events = to_multiset(
        lake.read(users.PROFILE_CHANGES),
        "kafka_offset",
        "change_kind",
        "changed_columns",
    )
    assert events == Counter([(1, "new", ""), (2, "changed", "gender,city")])


def test_first_delivery_lookup_reads_only_hours_with_overlapping_offsets(lake):
    write_partition_files(
        lake, RAW, [raw_row(1, landed=EIGHT), raw_row(50), raw_row(60)]
    )
    with stopped_at(Table, "append"):
        ingest.stream_first_deliveries(lake)
    ingest.stream_first_deliveries(lake)

    corrupt_file = write_corrupt_file(lake, ingest.FIRST_DELIVERIES, EIGHT)
    write_partition_files(
        lake, RAW, [raw_row(offset, "later", TEN) for offset in (55, 60, 70)]
    )
    ingest.stream_first_deliveries(lake)
    corrupt_file.unlink()
    first_deliveries = to_multiset(
        lake.read(ingest.FIRST_DELIVERIES), "kafka_offset", "hour"
    )
    assert first_deliveries == Counter([(1, 8), (50, 9), (60, 9), (55, 10), (70, 10)])


def test_bad_timestamps_are_quarantined_without_affecting_valid_messages(lake):
    event_times = [
        utc(2099, 1, 1),
        None,
        utc(2026, 9, 30, 6, 59, 59),
        utc(2026, 9, 30, 7),
    ]
    for offset, event_time in enumerate(event_times):
        write_partition_files(lake, RAW, [raw_row(offset, kafka_timestamp=event_time)])
    counts.stream_event_hours(lake, Pace(max_files=2))
    assert to_multiset(lake.read(counts.EVENT_HOUR_COUNTS.table)) == {
        (event_times[-1], "Norway", 1): 1
    }
    expected_reasons = Counter(
        enumerate(["landed_before_sent", "no_timestamp", "too_late"])
    )
    assert (
        to_multiset(lake.read(counts.MISTIMED_MESSAGES), "kafka_offset", "reason")
        == expected_reasons
    )


def test_running_stream_processes_files_regardless_of_mtime(lake):
    write_partition_files(lake, RAW, [raw_row(1, landed=TEN)])
    ingest.stream_to_silver(lake)
    write_partition_files(lake, RAW, [raw_row(2)])
    one_year_ago = time.time() - 365 * 86400
    os.utime(next(folder(lake, RAW, NINE).iterdir()), (one_year_ago, one_year_ago))

    trigger = Pace(interval=0.01)
    trigger_counter = count(1)

    def write_file_between_triggers(_):
        write_partition_files(lake, RAW, [raw_row(3, landed=TEN)])
        return next(trigger_counter) == 2

    with patch.object(trigger.stop, "wait", write_file_between_triggers):
        ingest.stream_to_silver(lake, trigger)
    assert to_multiset(lake.read(SILVER), "kafka_offset") == Counter([1, 2, 3])
