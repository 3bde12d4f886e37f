"""Tests for the marts and the end-to-end pipeline from raw to marts."""

import shutil
from collections import Counter

import pytest

from tarn import Lake
from tarn.plans import chain, marts, refine
from tarn.users import HUB, MART, RAW, SATELLITE, SILVER
from tests.support.compare import to_multiset
from tests.support.exports import generate_edge_case_tables
from tests.support.faults import stopped_at
from tests.support.rows import (
    FIRST_RUN,
    NINE,
    SECOND_RUN,
    TEN,
    write_corrupt_file,
    folder,
    create_df,
    write_partition_files,
    make_payload,
    raw_row,
    silver_row,
)


def snapshot_tables(lake):
    return [to_multiset(lake.read(spec)) for spec in (SILVER, HUB, SATELLITE, MART)]


def test_refresh_counts_rows_and_overwrites_existing_mart(lake, capsys):
    write_partition_files(
        lake, MART, [{"country": "Gone", "gender": "male", "users_count": 5}]
    )
    write_partition_files(
        lake,
        SILVER,
        [silver_row(1), silver_row(2), silver_row(3, None, country=None, gender="")],
    )
    assert to_multiset(marts.refresh_mart(lake)) == Counter(
        [("Norway", "female", 2), (None, "", 1)]
    )
    assert "Norway" in capsys.readouterr().out


def test_refresh_preserves_existing_mart_when_silver_is_corrupt(lake):
    write_partition_files(
        lake, MART, [{"country": "Peru", "gender": "male", "users_count": 5}]
    )
    write_corrupt_file(lake, SILVER, NINE)
    with pytest.raises(Exception, match="damaged.parquet"):
        marts.refresh_mart(lake)
    assert to_multiset(lake.read(MART)) == {("Peru", "male", 5): 1}


def test_mart_update_does_not_read_unchanged_partitions(spark, lake):
    write_partition_files(
        lake, SILVER, [silver_row(1), silver_row(2, landed=TEN, country="Peru")]
    )
    marts.update_mart(lake)
    write_corrupt_file(lake, SILVER, NINE)
    lake.table(SILVER).overwrite_partitions(
        create_df(spark, SILVER, [silver_row(2, landed=TEN)])
    )
    for _ in range(2):
        assert to_multiset(marts.update_mart(lake, [TEN])) == {
            ("Norway", "female", 2): 1
        }


def test_pipeline_is_idempotent(lake):
    write_partition_files(lake, RAW, generate_edge_case_tables()[RAW.name])
    mart = chain.run_pipeline(lake, FIRST_RUN)
    assert sum(to_multiset(mart, "users_count").elements()) == lake.read(SILVER).count()
    first_snapshot = snapshot_tables(lake)
    chain.run_pipeline(lake, SECOND_RUN)
    assert snapshot_tables(lake) == first_snapshot


def test_failed_stage_blocks_downstream_stages_and_rerun_recovers(lake):
    write_partition_files(lake, RAW, [raw_row(1)])
    corrupt_file = write_corrupt_file(lake, HUB)
    with pytest.raises(Exception, match="damaged.parquet"):
        chain.run_pipeline(lake)
    assert [lake.table(spec).exists() for spec in (SILVER, SATELLITE, MART)] == [
        True,
        False,
        False,
    ]
    corrupt_file.unlink()
    chain.run_pipeline(lake)
    assert to_multiset(chain.table_sizes(lake), "n_rows") == {1: 4}


def test_incremental_runs_match_full_run_without_rereading_partitions(
    spark, lake, tmp_path
):
    rows = generate_edge_case_tables()[RAW.name]
    reference_lake = Lake(spark, str(tmp_path / "other"))
    write_partition_files(reference_lake, RAW, rows)
    chain.run_pipeline(reference_lake, FIRST_RUN)

    write_partition_files(lake, RAW, [row for row in rows if row["month"] == 9])
    assert len(chain.run_incremental_pipeline(lake, FIRST_RUN).hours) == 3
    # Corrupt a processed file without changing its name or size, so rereading it would fail.
    processed_file = next(folder(lake, SILVER, NINE).glob("*.parquet"))
    original_bytes = processed_file.read_bytes()
    processed_file.write_bytes(bytes(len(original_bytes)))
    write_partition_files(lake, RAW, [row for row in rows if row["month"] == 10])
    assert len(chain.run_incremental_pipeline(lake, FIRST_RUN).hours) == 2
    assert chain.run_incremental_pipeline(lake) == ([], 0, 0)
    processed_file.write_bytes(original_bytes)
    assert snapshot_tables(lake) == snapshot_tables(reference_lake)


def test_incremental_run_retries_new_and_rebuilt_partitions_after_failure(lake):
    write_partition_files(lake, RAW, [raw_row(1)])
    chain.run_incremental_pipeline(lake)
    write_partition_files(
        lake,
        RAW,
        [raw_row(2, make_payload("late")), raw_row(3, make_payload("next"), TEN)],
    )
    refine.refine_hour(lake, *NINE)
    with stopped_at(chain, "merge_hours"):
        chain.run_incremental_pipeline(lake)
    assert chain.run_incremental_pipeline(lake) == ([NINE, TEN], 0, 0)
    assert to_multiset(lake.read(MART)) == {("Norway", "female", 3): 1}
    assert to_multiset(lake.read(HUB), "user_bk") == Counter(["u-1", "late", "next"])


def test_incremental_run_detects_appended_files_and_deleted_partitions(lake):
    write_partition_files(
        lake, SILVER, [silver_row(1), silver_row(2, landed=TEN, country="Peru")]
    )
    chain.pass_on_hours(lake)
    write_partition_files(lake, SILVER, [silver_row(3, "appended")])
    shutil.rmtree(folder(lake, SILVER, TEN))
    assert chain.pass_on_hours(lake) == ([NINE, TEN], 1, 1)
    assert to_multiset(lake.read(MART)) == {("Norway", "female", 2): 1}
