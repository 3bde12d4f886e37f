"""Tests for the command-line interface, run against a small data lake."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from tarn import Lake
from tarn.catalog import PUBLICATIONS, REPORTS
from tarn.cli import main
from tarn.session import map_concurrently
from tarn.users import HUB, MART, RAW, SILVER
from tests.support.compare import to_multiset
from tests.support.rows import (
    ELEVEN,
    FIRST_RUN,
    NINE,
    TEN,
    write_corrupt_file,
    get_file_mtimes,
    folder,
    write_partition_files,
    make_payload,
    raw_row,
)

MESSAGES = [
    raw_row(1),
    raw_row(2, make_payload("u-2", extra={"phone": "0"}, first_name="Bo"), TEN),
]


def tarn(lake, command, *extra_args):
    return main(
        ["--lake", lake.root, "--at", "2026-10-03T06:00", *command.split(), *extra_args]
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    write_partition_files(lake, RAW, MESSAGES)
    assert tarn(lake, "run-full-chain") == tarn(lake, "sketch") == 0
    return lake


def test_pipeline_stages_run_individually(lake, capsys):
    write_partition_files(lake, RAW, MESSAGES)
    assert tarn(lake, "refine-hour --year 2026 --month 09 --day 30 --hour 09") == 0
    assert to_multiset(lake.read(SILVER), "uuid", "ingest_dts") == {
        ("u-1", FIRST_RUN): 1
    }
    assert (
        tarn(lake, "catch-up")
        == tarn(lake, "load-vault")
        == tarn(lake, "refresh-mart")
        == 0
    )
    assert to_multiset(lake.read(HUB), "user_bk") == Counter(["u-1", "u-2"])
    assert to_multiset(lake.read(MART)) == {("Norway", "female", 2): 1}
    capsys.readouterr()
    assert tarn(lake, "name-frequency Norway --rows 1") == 0
    output = capsys.readouterr().out
    assert "Ada" in output and "Bo" not in output


@pytest.mark.parametrize(
    "command",
    [
        "refine-hour --year 2026 --month 9 --day 30",
        "refine-hour --year 2026 --month 9 --day 30 --hour nine",
        "refine-with-quarantine --hours yesterday",
        "backfill-new-fields --fields phone",
        "report unknown",
    ],
)
def test_rejects_invalid_arguments(lake, command):
    with pytest.raises(SystemExit, match="2"):
        tarn(lake, command)


def test_corrupt_partition_causes_nonzero_exit_code(lake):
    write_partition_files(lake, RAW, MESSAGES)
    corrupt_file = write_corrupt_file(lake, RAW, NINE)
    assert tarn(lake, "catch-up-per-hour") == 1
    corrupt_file.unlink()
    assert tarn(lake, "catch-up-per-hour") == 0


def test_expired_partitions_are_printed_but_not_deleted(built, capsys):
    assert tarn(built, "expire-raw-hours 2026-09-30T10:00") == 0
    assert capsys.readouterr().out.splitlines() == [str(folder(built, RAW, NINE))]
    assert built.read(RAW).count() == 2


def test_erase_users_fails_until_replaced_files_are_deleted(lake, capsys):
    write_partition_files(lake, RAW, MESSAGES)
    assert tarn(lake, "erase-users example.com") == 1
    (replaced_path,) = capsys.readouterr().out.splitlines()
    assert (
        replaced_path.startswith(f"file:{lake.root}/_replaced/")
        and lake.read(RAW).isEmpty()
    )
    shutil.rmtree(Path(lake.root, "_replaced"))
    assert tarn(lake, "finish-rewrites") == tarn(lake, "erase-users example.com") == 0


def test_file_reports_cover_all_objects_without_inventory(lake):
    write_partition_files(lake, RAW, [*MESSAGES, raw_row(3, landed=ELEVEN)])
    tarn(lake, "refine-hour --year 2026 --month 9 --day 30 --hour 9")
    folder(lake, SILVER, TEN).mkdir()
    (folder(lake, SILVER, TEN) / "_SUCCESS").touch()

    sizes = [Path(path).stat().st_size for path in get_file_mtimes(lake.root)]
    root_stats_df = REPORTS["folder-sizes"](lake).where("folder = ''")
    assert to_multiset(root_stats_df, "n_objects", "n_bytes") == {
        (len(sizes), sum(sizes)): 1
    }
    unfinished_df = REPORTS["unfinished-partitions"](lake)
    assert to_multiset(unfinished_df, "hour", "reason") == {(10, "leftovers_only"): 1}
    assert to_multiset(REPORTS["discover-partitions"](lake), "hour") == {
        9: 2,
        10: 2,
        11: 1,
    }
    assert to_multiset(REPORTS["pending-partitions"](lake), "hour") == {11: 1}


def test_report_supports_filtering_and_sorting(built, capsys):
    tarn(built, "report preview-silver --order-by uuid --rows 1")
    assert "u-1" in capsys.readouterr().out
    tarn(built, "report preview-silver", "--where", "first_name = 'Bo'")
    assert "u-1" not in capsys.readouterr().out


def test_all_reports_write_output_without_modifying_lake(spark, built, tmp_path):
    mtimes_before = get_file_mtimes(built.root)
    commands = [f"report {name} --output {tmp_path / name}" for name in REPORTS]
    map_concurrently(spark, lambda command: tarn(built, command), commands)
    assert {path.parent.name for path in tmp_path.glob("*/_SUCCESS")} == set(REPORTS)
    assert get_file_mtimes(built.root) == mtimes_before


def test_write_commands_modify_lake(spark, built, tmp_path):
    command_sequences = [[f"publish {name}"] for name in PUBLICATIONS] + [
        ["publish profile-history", "merge-profile-history --hours 2026-09-30T09"],
        ["publish current-users", "upsert-current-users"],
        ["refresh-late-hours", "run-incremental-chain", "compact-vault"],
        ["backfill-new-fields --fields phone=phone", "refine-with-quarantine"],
        ["load-hub", "load-satellite", "compact-raw-hours 2026-10-01"],
        ["mart-incremental-merge", "mart-incremental-merge 2026-09-30T09"],
        [
            "load-location-link",
            "split-satellite",
            "repair-vault",
            "replay-vault-by-day",
        ],
        ["rollback-vault 2026-10-01", f"copy-silver {built.root}"],
        ["stream refine --max-files 5"],
    ]

    def run_sequence(index):
        lake = Lake(spark, str(shutil.copytree(built.root, tmp_path / str(index))))
        write_partition_files(lake, RAW, [raw_row(3, make_payload("late"))])
        for command in command_sequences[index]:
            mtimes_before = get_file_mtimes(lake.root)
            assert (
                tarn(lake, command) == 0 and get_file_mtimes(lake.root) != mtimes_before
            ), command

    map_concurrently(spark, run_sequence, range(len(command_sequences)))
