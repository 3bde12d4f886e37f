"""Tests for maintenance jobs that rewrite or delete rows: compaction, retention and erasure."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarn.filesystem import Location
from tarn.plans import erasure, housekeeping, quarantine, rollback
from tarn.sources.hours import list_stored_hours
from tarn.sources.rewrite import StagedRewrite, recover_table
from tarn.sources.table import UnfinishedRewrite
from tarn.users import HUB, RAW, SATELLITE, SILVER
from tests.support.compare import to_multiset
from tests.support.faults import just_before, stopped_at
from tests.support.owner import erase_and_verify
from tests.support.rows import (
    EIGHT,
    ELEVEN,
    NINE,
    TEN,
    get_file_mtimes,
    folder,
    hub_row,
    write_partition_files,
    make_payload,
    raw_row,
    satellite_row,
    silver_row,
    utc,
)


def data_files(lake, spec, partition=()):
    return sorted(folder(lake, spec, partition).glob("*.parquet"))


@pytest.fixture
def scattered(lake):
    """Create two hourly raw partitions of four files each, with duplicates and null payloads."""
    for file_index in range(4):
        rows = [
            (offset, payload)
            for offset in (0, file_index)
            for payload in (None, make_payload())
        ]
        write_partition_files(
            lake,
            RAW,
            [raw_row(*row, hour) for row in rows for hour in (NINE, TEN)] * 10,
        )
    return lake


def test_compaction_merges_files_in_closed_hours_and_preserves_rows(scattered):
    lake = scattered
    rows_before = to_multiset(lake.read(RAW))
    assert housekeeping.compact_hours(lake, before=utc(*TEN, 59)) == [NINE]
    assert [len(data_files(lake, RAW, hour)) for hour in (NINE, TEN)] == [1, 4]
    assert housekeeping.compact_hours(lake) == [TEN]
    assert housekeeping.compact_hours(lake) == []
    assert to_multiset(lake.read(RAW)) == rows_before
    assert get_file_mtimes(Path(lake.root, "_rewrites")) == {}


def test_compaction_splits_large_partition_into_evenly_sized_files(lake):
    for _ in range(6):
        write_partition_files(lake, RAW, [raw_row(1)] * 500)
    total_bytes = sum(path.stat().st_size for path in data_files(lake, RAW, NINE))
    housekeeping.compact_hours(lake, target_bytes=total_bytes // 3)
    row_counts = [
        pq.read_metadata(path).num_rows for path in data_files(lake, RAW, NINE)
    ]
    assert len(row_counts) == 3 and sum(row_counts) == 3000 and min(row_counts) > 800


def test_compaction_merges_schemas_across_files(spark, lake):
    write_partition_files(lake, RAW, [raw_row(1)])
    write_partition_files(
        lake, RAW.with_columns({"trace": "string"}), [raw_row(2, trace="t")]
    )
    housekeeping.compact_hours(lake)
    compacted_df = spark.read.parquet(lake.table(RAW).uri)
    assert to_multiset(compacted_df, "kafka_offset", "trace") == Counter(
        [(1, None), (2, "t")]
    )


def test_compaction_archives_replaced_files(scattered):
    original_contents = {
        path.name: path.read_bytes()
        for path in folder(scattered, RAW).rglob("*.parquet")
    }
    housekeeping.compact_hours(scattered)
    archived_files = Path(scattered.root, "_replaced").rglob("*.parquet")
    assert {
        path.name: path.read_bytes() for path in archived_files
    } == original_contents


def test_compaction_preserves_concurrently_written_file(scattered):
    offsets_before = to_multiset(scattered.read(RAW), "kafka_offset")
    with just_before(
        StagedRewrite,
        "switch",
        lambda: write_partition_files(scattered, RAW, [raw_row(99)]),
    ):
        housekeeping.compact_hours(scattered)
    assert to_multiset(scattered.read(RAW), "kafka_offset") == offsets_before + Counter(
        [99]
    )


@pytest.mark.parametrize(
    "step, call",
    [("mark", 1), ("move_to", 1), ("move_to", 2), ("move_to", 6), ("mark", 2)],
)
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    scattered, step, call
):
    lake = scattered
    rows_before = to_multiset(lake.read(RAW), "hour", "kafka_offset", "payload")
    with stopped_at(Location, step, call):
        housekeeping.compact_hours(lake)
    if (step, call) == ("mark", 1):
        assert (
            to_multiset(lake.read(RAW), "hour", "kafka_offset", "payload")
            == rows_before
        )
    else:
        raw_table = lake.table(RAW)
        for read in (
            raw_table.read,
            lambda: raw_table.read_partitions([NINE]),
            lambda: list_stored_hours(raw_table),
        ):
            with pytest.raises(UnfinishedRewrite):
                read()
    write_partition_files(lake, RAW, [raw_row(99, "landed since")])

    housekeeping.compact_hours(lake)
    rows_after = to_multiset(lake.read(RAW), "hour", "kafka_offset", "payload")
    assert rows_after == rows_before + Counter([(9, 99, "landed since")])
    assert [len(data_files(lake, RAW, hour)) for hour in (NINE, TEN)] == [1, 1]


def test_recovery_completes_file_swap_interrupted_between_copy_and_delete(lake):
    write_partition_files(lake, RAW, [raw_row(1)])
    write_partition_files(lake, RAW, [raw_row(2)])
    with stopped_at(Location, "move_to"):
        housekeeping.compact_hours(lake)
    # Simulate a partial move on an object store, where a move is a copy followed by a delete.
    (run_dir,) = Path(lake.root, "_rewrites", RAW.name).iterdir()
    shutil.copytree(
        folder(lake, RAW), Path(lake.root, "_replaced", RAW.name, run_dir.name)
    )
    shutil.copytree(run_dir / "new", folder(lake, RAW), dirs_exist_ok=True)

    assert list_stored_hours(recover_table(lake, RAW)) == [NINE]
    assert to_multiset(lake.read(RAW), "kafka_offset") == Counter([1, 2])


def test_vault_compaction_writes_sorted_key_ranges(lake):
    for file_index in range(6):
        write_partition_files(
            lake,
            HUB,
            [hub_row(f"{file_index} {row_index}") for row_index in range(100)],
        )
    rows_before = to_multiset(lake.read(HUB))
    total_bytes = sum(path.stat().st_size for path in data_files(lake, HUB))
    assert housekeeping.compact_vault(lake, total_bytes // 2 + 1) == [HUB.name]
    first_keys, second_keys = (
        pq.read_table(path)["user_hk"].to_pylist() for path in data_files(lake, HUB)
    )
    assert first_keys + second_keys == sorted(first_keys + second_keys)
    assert to_multiset(lake.read(HUB)) == rows_before


def test_retention_expires_only_old_hours_fully_loaded_into_silver(lake):
    write_partition_files(
        lake,
        RAW,
        [raw_row(1, landed=hour) for hour in (EIGHT, NINE, TEN, ELEVEN)] + [raw_row(2)],
    )
    write_partition_files(
        lake, SILVER, [silver_row(1, landed=hour) for hour in (EIGHT, NINE, ELEVEN)]
    )
    write_partition_files(lake, SILVER, [silver_row(2, landed=ELEVEN)])
    mtimes_before = get_file_mtimes(lake.root)
    expired_paths = []
    plan_df = housekeeping.expire_raw_hours(lake, utc(*ELEVEN), expired_paths.append)
    expected_outcomes = [
        (8, "expired"),
        (9, "blocked"),
        (10, "blocked"),
        (11, "recent"),
    ]
    assert to_multiset(plan_df, "hour", "outcome") == Counter(expected_outcomes)
    assert expired_paths == [str(folder(lake, RAW, EIGHT))]
    assert get_file_mtimes(lake.root) == mtimes_before


@pytest.fixture
def personal(lake):
    """Seed a lake where only raw links "gone", the sole user in hour 10, to the target domain."""
    matching_email = " Ada@QA.example "
    payloads = [
        make_payload("gone"),
        make_payload("stays", email="a@not-qa.example"),
        None,
        None,
    ]
    payloads += [make_payload(None, email=matching_email), make_payload(None)]
    write_partition_files(
        lake, RAW, [raw_row(offset, payload) for offset, payload in enumerate(payloads)]
    )
    write_partition_files(
        lake,
        RAW,
        [
            raw_row(7, make_payload("gone", email=matching_email), TEN),
            raw_row(8, landed=EIGHT),
        ],
    )
    write_partition_files(
        lake,
        SILVER,
        [silver_row(0, "gone"), silver_row(1, "stays"), silver_row(7, "gone", TEN)],
    )
    write_partition_files(lake, HUB, [hub_row("gone"), hub_row("stays"), hub_row(None)])
    write_partition_files(
        lake,
        SATELLITE,
        [satellite_row("gone"), satellite_row(None, email=matching_email)],
    )
    return lake


def assert_erased(lake):
    assert to_multiset(lake.read(RAW), "kafka_offset") == Counter([1, 2, 3, 5, 8])
    assert to_multiset(lake.read(SILVER), "uuid") == Counter(["stays"])
    assert to_multiset(lake.read(HUB), "user_bk") == Counter(["stays", None])
    assert lake.read(SATELLITE).isEmpty()


def assert_no_trace(lake):
    for path in Path(lake.root).rglob("*.parquet"):
        content = str(pq.ParquetFile(path).read().to_pylist())
        assert "gone" not in content and "@QA" not in content


def test_erasure_removes_all_matching_rows_and_skips_unaffected_partitions(personal):
    lake = personal
    mtimes_before = get_file_mtimes(folder(personal, RAW, EIGHT))
    counts = [
        tuple(row_counts) for _, *row_counts in erase_and_verify(lake, "qa.example")
    ]
    assert counts == [(8, 3, 5), (3, 2, 1), (3, 1, 2), (2, 2, 0)]
    assert_erased(lake)
    assert get_file_mtimes(folder(lake, RAW, EIGHT)) == mtimes_before
    assert_no_trace(lake)


def test_erasure_covers_quarantine_and_rollback_archives(personal):
    write_partition_files(
        personal, RAW, [raw_row(9, make_payload("gone", dob_date="soon"))]
    )
    quarantine.refine_with_quarantine(personal)
    rollback.rollback_vault(personal, utc(2020, 1, 1))
    erase_and_verify(personal, "qa.example")
    assert_no_trace(personal)
    assert to_multiset(personal.read(quarantine.QUARANTINE), "kafka_offset") == Counter(
        [2, 3, 5]
    )
    assert rollback.classify_rolled_back_rows(personal, utc(2020, 1, 1)).count() == 2


def test_erasure_raises_when_orphan_files_may_contain_erased_rows(personal):
    (data_file,) = data_files(personal, RAW, TEN)
    staging_dir = folder(personal, RAW) / ".spark-staging-1"
    abandoned_rewrite_dir = f"_rewrites/{RAW.name}/run-1/new"
    orphan_paths = [
        staging_dir,
        folder(personal, SILVER, TEN) / "_temporary",
        Path(personal.root, abandoned_rewrite_dir),
    ]
    for path in orphan_paths:
        shutil.copytree(data_file.parent, path)
    orphan_paths.append(
        Path(shutil.copy(data_file, data_file.with_name(".in-progress")))
    )
    (folder(personal, HUB) / "_temporary").mkdir()

    with pytest.raises(erasure.ErasureIncomplete) as exc_info:
        erasure.erase_email_domain(personal, "nobody.example")
    assert sorted(exc_info.value.copies) == sorted(
        f"file:{path}" for path in orphan_paths
    )
    assert all(path.exists() for path in orphan_paths)


def test_erasure_preserves_concurrently_written_file(lake):
    write_partition_files(
        lake, RAW, [raw_row(1, make_payload("gone", email="a@qa.example")), raw_row(2)]
    )
    with just_before(
        StagedRewrite, "switch", lambda: write_partition_files(lake, RAW, [raw_row(99)])
    ):
        erase_and_verify(lake, "qa.example")
    assert to_multiset(lake.read(RAW), "kafka_offset") == Counter([2, 99])


def test_interrupted_erasure_resumes_after_matching_emails_are_deleted(
    personal, monkeypatch
):
    original_erase = erasure._erase

    def erase_only_raw(lake, target, *args):
        if target.spec != RAW:
            raise RuntimeError("stopped by the test")
        return original_erase(lake, target, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(erasure, "_erase", erase_only_raw)
        erasure.erase_email_domain(personal, "qa.example")
    assert personal.read(RAW).count() == 5
    erase_and_verify(personal, "qa.example")
    assert_erased(personal)
