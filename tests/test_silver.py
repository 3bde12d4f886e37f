"""Tests for the raw-to-silver pipeline: parsing, refinement, catch-up and validation."""

import logging
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest

from tarn import Hour, Lake
from tarn.model import HOUR_COLUMNS, Feed, Field, TableSpec
from tarn.plans import catch_up, copies, housekeeping, messages, quarantine, refine
from tarn.sources.hours import list_stored_hours
from tarn.streaming import ingest
from tarn.users import PROFILE_TYPES, RAW, RECORD_SOURCE, SILVER
from tests.support.compare import to_multiset, collect_records
from tests.support.exports import generate_edge_case_tables
from tests.support.rows import (
    EARLIER_RUN,
    EIGHT,
    ELEVEN,
    FIRST_RUN,
    NINE,
    PROFILE,
    SECOND_RUN,
    TEN,
    write_corrupt_file,
    get_file_mtimes,
    folder,
    create_df,
    write_partition_files,
    make_payload,
    raw_row,
    silver_row,
    utc,
)


def read_silver_rows(lake, *extra_columns):
    return to_multiset(lake.read(SILVER), "hour", "kafka_offset", *extra_columns)


def test_parsing_extracts_present_fields_and_returns_nulls_for_malformed_payloads(
    spark,
):
    # Synthetic test data: most of these payloads are intentionally invalid.
    expected = {
        make_payload(extra={"undeclared": "x" * 200_000}): {"uuid": "u-1", **PROFILE},
        '{"Gender": "male", "email": "\\u0041\\n"}': {"email": "A\n"},
        '{"gender": 5, "email": {"a":[true]}}': {
            "gender": "5",
            "email": '{"a":[true]}',
        },
        '{"name": "Ada", "login": [1], "gender": "male"}': {"gender": "male"},
        '{"dob": {"date": "soon"}, "gender": ""}': {"gender": ""},
        '{"gender": "male", "name": {"first": "Ada"': {},
        '{"gender": "male", "name": {"first": oops}}': {},
        '{"gender": "male", "email": NaN}': {},
        f"[{make_payload()}]": {},
        "no answer": {},
        "": {},
        None: {},
    }
    parsed = messages.parse_messages(
        create_df(spark, RAW, [raw_row(1, text) for text in expected])
    )
    actual = {
        row["payload"]: {
            name: row[name] for name in PROFILE_TYPES if row[name] is not None
        }
        for row in collect_records(parsed)
    }
    assert actual == expected


def test_refine_hour_overwrites_only_target_partition(lake):
    write_partition_files(
        lake, RAW, [raw_row(1), raw_row(1), raw_row(2, landed=ELEVEN)]
    )
    write_corrupt_file(lake, RAW, TEN)
    write_partition_files(lake, SILVER, [silver_row(7), silver_row(8, landed=TEN)])
    mtimes_before = get_file_mtimes(folder(lake, SILVER, TEN))
    for _ in range(2):
        refine.refine_hour(lake, "2026", "09", "30", "09", at=FIRST_RUN)
    expected = silver_row(1, ingest_dts=FIRST_RUN, record_source=RECORD_SOURCE)
    assert collect_records(lake.table(SILVER).read_folders([NINE])) == [expected]
    assert list_stored_hours(lake.table(SILVER)) == [NINE, TEN]
    assert get_file_mtimes(folder(lake, SILVER, TEN)) == mtimes_before


def test_refine_hour_without_raw_data_fails_and_writes_nothing(lake):
    write_partition_files(lake, SILVER, [silver_row(7)])
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(FileNotFoundError, match="hour=09"):
        refine.refine_hour(lake, *NINE)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_messages_are_deduplicated_within_each_landing_hour(lake):
    null_payload_row = raw_row(
        1, None, kafka_partition=1, kafka_timestamp=utc(1970, 1, 1)
    )
    write_partition_files(
        lake, RAW, [raw_row(1), raw_row(1, landed=TEN), null_payload_row]
    )
    write_partition_files(lake, RAW, [raw_row(1)])
    assert catch_up.catch_up(lake) == [NINE, TEN]
    expected = [(9, 1, 0, "u-1"), (10, 1, 0, "u-1"), (9, 1, 1, None)]
    assert read_silver_rows(lake, "kafka_partition", "uuid") == Counter(expected)


@pytest.mark.parametrize("per_write", [2, 100])
def test_catch_up_matches_refining_each_hour_separately(
    spark, lake, tmp_path, monkeypatch, per_write
):
    monkeypatch.setattr("tarn.sources.hours.MAX_WRITE_HOURS", per_write)
    reference_lake = Lake(spark, str(tmp_path / "other"))
    for target_lake in (lake, reference_lake):
        write_partition_files(target_lake, RAW, generate_edge_case_tables()[RAW.name])
    for hour in reversed(catch_up.catch_up(lake, FIRST_RUN)):
        refine.refine_hour(reference_lake, *hour, at=FIRST_RUN)
    assert to_multiset(lake.read(SILVER)) == to_multiset(reference_lake.read(SILVER))


def test_catch_up_processes_and_logs_only_pending_hours(lake, caplog):
    write_partition_files(lake, SILVER, [silver_row(1, landed=EIGHT), silver_row(2)])
    write_corrupt_file(lake, RAW, NINE)
    write_partition_files(lake, RAW, [raw_row(3, landed=TEN)])
    mtimes_before = get_file_mtimes(lake.root)
    with caplog.at_level(logging.INFO, "tarn"):
        assert catch_up.catch_up(lake) == [TEN]
    assert "1 pending hour(s): 2026-09-30T10" in caplog.messages
    mtimes_after = get_file_mtimes(lake.root)
    assert mtimes_before.items() < mtimes_after.items()
    assert catch_up.catch_up(lake) == [] and get_file_mtimes(lake.root) == mtimes_after


def test_corrupt_file_fails_catch_up_and_leaves_hour_pending(lake):
    write_partition_files(lake, RAW, [raw_row(1)])
    write_corrupt_file(lake, RAW, NINE)
    with pytest.raises(Exception, match="damaged.parquet"):
        catch_up.catch_up(lake)
    assert catch_up.find_backlog(lake).pending == [NINE]


def test_catch_up_per_hour_fails_only_hours_with_corrupt_files(lake):
    write_partition_files(
        lake, RAW, [raw_row(1, landed=hour) for hour in (EIGHT, NINE, TEN, ELEVEN)]
    )
    corrupt_file = write_corrupt_file(lake, RAW, EIGHT)
    write_corrupt_file(lake, RAW, TEN)
    outcomes = collect_records(catch_up.catch_up_per_hour(lake).orderBy("task_no"))
    assert [row["outcome"] for row in outcomes] == ["failed", "done", "failed", "done"]
    assert "hour=10/damaged.parquet" in outcomes[2]["cause"]
    assert read_silver_rows(lake) == Counter([(9, 1), (11, 1)])

    corrupt_file.unlink()
    retry_outcomes = catch_up.catch_up_per_hour(lake)
    assert to_multiset(retry_outcomes, "hour", "task_no", "outcome") == Counter(
        [(8, 1, "done"), (10, 2, "failed")]
    )


@pytest.mark.parametrize("per_write", [1, 3, 100])
def test_catch_up_writes_valid_hours_and_reports_failed_hours(
    lake, monkeypatch, per_write
):
    monkeypatch.setattr("tarn.sources.hours.MAX_WRITE_HOURS", per_write)
    hours = [Hour(2026, 9, 30, hour) for hour in range(7)]
    write_partition_files(lake, RAW, [raw_row(1, landed=hour) for hour in hours])
    unpadded, *corrupt_hours = failing_hours = hours[1::2]
    folder(lake, RAW, unpadded).rename(folder(lake, RAW, unpadded).with_name("hour=1"))
    for hour in corrupt_hours:
        write_corrupt_file(lake, RAW, hour)

    with patch.object(
        refine, "_refine_together", wraps=refine._refine_together
    ) as refine_spy:
        with pytest.raises(refine.HoursFailed) as exc_info:
            catch_up.catch_up(lake)
    assert sorted(exc_info.value.causes) == failing_hours
    assert list_stored_hours(lake.table(SILVER)) == hours[::2]
    assert (
        sorted(hour for call in refine_spy.call_args_list for hour in call.args[1])
        == hours
    )


def test_corrupt_parquet_data_with_valid_footer_fails_only_affected_hour(lake):
    write_partition_files(
        lake, RAW, [raw_row(1, landed=hour) for hour in (EIGHT, NINE, TEN)]
    )
    (path,) = folder(lake, RAW, NINE).iterdir()
    path.write_bytes(b"PAR1" + bytes(100) + path.read_bytes()[104:])
    outcomes = to_multiset(catch_up.catch_up_per_hour(lake), "hour", "outcome")
    assert outcomes == Counter([(8, "done"), (9, "failed"), (10, "done")])


@pytest.mark.parametrize("n_moved", [0, 1])
def test_hour_is_reprocessed_after_interrupted_write(spark, lake, n_moved):
    write_partition_files(
        lake,
        RAW,
        [raw_row(offset, landed=hour) for hour in (NINE, TEN) for offset in (1, 2)],
    )
    assert catch_up.catch_up(lake, FIRST_RUN, max_hours=1) == [NINE]

    # Simulate a write killed after committing zero or one of its two staged files.
    staging_dir = (
        folder(lake, SILVER) / ".spark-staging-w1" / SILVER.partition_folder(TEN)
    )
    output_dirs = [folder(lake, SILVER, TEN)] * n_moved + [staging_dir] * (2 - n_moved)
    content = next(folder(lake, SILVER, NINE).glob("*.parquet")).read_bytes()
    for index, output_dir in enumerate(output_dirs):
        output_dir.mkdir(parents=True, exist_ok=True)
        (output_dir / f"part-{index}-w1.parquet").write_bytes(content)

    assert catch_up.catch_up(lake, SECOND_RUN) == [TEN]
    expected = [
        (9, 1, FIRST_RUN),
        (9, 2, FIRST_RUN),
        (10, 1, SECOND_RUN),
        (10, 2, SECOND_RUN),
    ]
    assert read_silver_rows(lake, "ingest_dts") == Counter(expected)
    assert catch_up.catch_up(lake) == []


def test_only_hours_with_late_arriving_messages_are_refreshed(lake):
    write_partition_files(lake, SILVER, [silver_row(1), silver_row(2, landed=TEN)])
    write_partition_files(
        lake,
        RAW,
        [raw_row(1), raw_row(2), raw_row(2, landed=TEN), raw_row(3, landed=ELEVEN)],
    )
    assert catch_up.refresh_late_hours(lake, FIRST_RUN) == [NINE]
    expected = [(9, 1, FIRST_RUN), (9, 2, FIRST_RUN), (10, 2, EARLIER_RUN)]
    assert read_silver_rows(lake, "ingest_dts") == Counter(expected)
    assert catch_up.refresh_late_hours(lake) == []


def test_backfill_leaves_older_partitions_readable_without_rewriting_them(lake):
    write_partition_files(lake, SILVER, [silver_row(1, landed=EIGHT), silver_row(2)])
    write_partition_files(
        lake, RAW, [raw_row(2, make_payload(extra={"phone": 5550100}))]
    )
    mtimes_before = get_file_mtimes(folder(lake, SILVER, EIGHT))
    evolved_feed = catch_up.backfill_fields(lake, [Field("phone", "phone")])
    assert to_multiset(lake.read(evolved_feed.silver), "hour", "phone") == Counter(
        [(8, None), (9, "5550100")]
    )
    assert get_file_mtimes(folder(lake, SILVER, EIGHT)) == mtimes_before
    assert read_silver_rows(lake) == Counter([(8, 1), (9, 2)])


def test_jobs_that_write_or_copy_silver_preserve_backfilled_columns(
    spark, lake, tmp_path
):
    def read_phone_counts(table):
        return to_multiset(spark.read.parquet(table.uri, mergeSchema=True), "phone")

    phone_payload = make_payload(extra={"phone": "0"})
    write_partition_files(lake, RAW, [raw_row(1, phone_payload)])
    for _ in range(2):
        catch_up.backfill_fields(lake, [Field("phone", "phone")])
    for invalid_field in (
        Field("phone", "cell"),
        Field("Email", "cell"),
        Field("whole_name", "name"),
    ):
        with pytest.raises(ValueError):
            catch_up.backfill_fields(lake, [invalid_field])

    refine.refine_hour(lake, *NINE)
    write_partition_files(lake, RAW, [raw_row(2, phone_payload, TEN)])
    catch_up.catch_up(lake)
    write_partition_files(lake, RAW, [raw_row(3, phone_payload, TEN)])
    ingest.stream_to_silver(lake)
    assert read_phone_counts(lake.table(SILVER)) == {"0": 3}

    quarantine.refine_with_quarantine(lake)
    target_lake = Lake(spark, str(tmp_path / "other"))
    copies.copy_table(lake, target_lake)
    copies.dedup_across_hours(target_lake)
    copies.refile_by_event_hour(target_lake)
    for spec in (SILVER, copies.SILVER_DEDUPLICATED, copies.SILVER_BY_EVENT_HOUR):
        assert (
            read_phone_counts(target_lake.table(spec))
            == to_multiset(target_lake.read(spec), "phone")
            == {"0": 3}
        )


def test_catch_up_supports_custom_feed(lake):
    fields = (Field("sku", "item.sku"), Field("placed", "placed", is_timestamp=True))
    lineage = {
        name: dtype
        for name, dtype in SILVER.columns.items()
        if name not in PROFILE_TYPES
    }
    columns = {"sku": "string", "placed": "timestamp", **lineage}
    orders = TableSpec.at("silver/orders", columns, HOUR_COLUMNS)
    feed = Feed(replace(RAW, folder="raw/orders"), orders, fields, "shop")
    write_partition_files(
        lake, feed.raw, [raw_row(1, '{"item": {"sku": 7}, "placed": "2026-09-29"}')]
    )
    assert catch_up.catch_up(lake, feed=feed) == [NINE]
    refined = to_multiset(lake.read(orders), "sku", "placed", "record_source")
    assert refined == {("7", utc(2026, 9, 29), "shop"): 1}


def test_invalid_messages_are_quarantined_with_first_validation_error(lake):
    # Synthetic test data: each payload is intentionally invalid.
    verdicts = {
        None: "empty",
        " \t\n": "empty",
        "\N{NO-BREAK SPACE}": "malformed",
        "[]": "malformed",
        make_payload()[:-1]: "malformed",
        make_payload("", dob_date="soon"): "no_uuid",
        make_payload(dob_date="soon"): "bad_date",
        make_payload(registered_date=""): "bad_date",
    }
    payloads = [make_payload(dob_date=None, email=None), *verdicts]
    write_partition_files(
        lake, RAW, [raw_row(offset, text) for offset, text in enumerate(payloads)] * 2
    )
    for _ in range(2):
        quarantine.refine_with_quarantine(lake)
    assert read_silver_rows(lake) == {(9, 0): 1}
    assert to_multiset(
        lake.read(quarantine.QUARANTINE), "payload", "verdict"
    ) == Counter(verdicts.items())


def test_revalidating_hour_moves_invalid_messages_from_silver_to_quarantine(lake):
    write_partition_files(lake, RAW, [raw_row(1, "{}")])
    catch_up.catch_up(lake)
    quarantine.refine_with_quarantine(lake, hours=[NINE])
    assert read_silver_rows(lake) == {}
    assert to_multiset(lake.read(quarantine.QUARANTINE), *HOUR_COLUMNS) == {NINE: 1}


def test_all_jobs_use_quarantine_table_once_it_exists(lake):
    write_partition_files(lake, RAW, [raw_row(1), raw_row(2, "{}")])
    quarantine.refine_with_quarantine(lake)
    assert catch_up.refresh_late_hours(lake) == []

    write_partition_files(
        lake,
        RAW,
        [raw_row(3), raw_row(4, None), raw_row(5, landed=TEN), raw_row(6, "", TEN)],
    )
    assert (catch_up.refresh_late_hours(lake), catch_up.catch_up(lake)) == (
        [NINE],
        [TEN],
    )
    write_partition_files(lake, RAW, [raw_row(7), raw_row(8, "[]")])
    ingest.stream_to_silver(lake)
    assert to_multiset(lake.read(SILVER), "kafka_offset") == Counter([1, 3, 5, 7])
    assert to_multiset(lake.read(quarantine.QUARANTINE), "kafka_offset") == Counter(
        [2, 4, 6, 8]
    )
    retention_plan = housekeeping.expire_raw_hours(
        lake, utc(*ELEVEN), remove=lambda uri: None
    )
    assert to_multiset(retention_plan, "outcome") == {"expired": 2}
