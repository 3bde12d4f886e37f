"""Tests for loading, repairing and querying the Data Vault."""

from collections import Counter

import pytest

from tarn import Hour, Lake
from tarn.filesystem import Location
from tarn.plans import rollback, vault, vault_upkeep, vault_views
from tarn.sources.table import Table, UnfinishedRewrite
from tarn.users import (
    GENERAL_SATELLITE,
    HUB,
    LOCATION_HUB,
    PERSONAL_SATELLITE,
    RECORD_SOURCE,
    SATELLITE,
    SILVER,
)
from tests.support.compare import to_multiset, collect_records
from tests.support.exports import generate_edge_case_tables
from tests.support.faults import stopped_at
from tests.support.rows import (
    EARLIER_RUN,
    FIRST_RUN,
    SECOND_RUN,
    write_corrupt_file,
    get_file_mtimes,
    folder,
    create_df,
    hub_row,
    write_partition_files,
    satellite_row,
    silver_row,
    utc,
)


def test_initial_load_creates_both_tables_and_prints_untruncated_rows(
    spark, lake, capsys
):
    write_partition_files(lake, SILVER, [silver_row(1), silver_row(2)])
    assert vault.load_vault(lake, FIRST_RUN) == [
        (HUB.name, 1, 1),
        (SATELLITE.name, 1, 1),
    ]
    hub_record = hub_row("u-1", FIRST_RUN)
    satellite_record = satellite_row("u-1", FIRST_RUN)
    assert collect_records(lake.read(HUB)) == [
        hub_record | {"record_source": RECORD_SOURCE}
    ]
    assert collect_records(lake.read(SATELLITE)) == [satellite_record]
    for spec in (HUB, SATELLITE):
        assert spark.read.parquet(lake.table(spec).uri).dtypes == list(
            spec.columns.items()
        )
    assert satellite_record["hashdiff"] in capsys.readouterr().out


def test_hub_load_matches_keys_exactly_and_inserts_null_key_once(spark, lake):
    write_partition_files(
        lake, HUB, [hub_row("u-1"), hub_row("u-1", SECOND_RUN), hub_row("gone")]
    )
    mtimes_before = get_file_mtimes(lake.root)
    uuids = ["u-1", "U-1", "u-1 ", "", None, None]
    silver_df = create_df(
        spark, SILVER, [silver_row(offset, uuid) for offset, uuid in enumerate(uuids)]
    )
    assert [vault.load_hub(lake, silver_df) for _ in range(2)] == [4, 0]
    assert to_multiset(lake.read(HUB), "user_bk") == Counter(
        ["u-1", "gone", *uuids[:-1]]
    )
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()


def test_satellite_load_skips_previously_seen_profile(spark, lake):
    batches = (
        create_df(spark, SILVER, [silver_row(1, None, city=city)]) for city in "ABA"
    )
    assert [vault.load_satellite(lake, batch_df) for batch_df in batches] == [1, 1, 0]


def test_hashdiff_collision_stores_one_intact_profile(spark, lake):
    rows = [
        silver_row(1, country="X", city=None),
        silver_row(2, country=None, city="X"),
    ]
    assert vault.load_satellite(lake, create_df(spark, SILVER, rows)) == 1
    assert to_multiset(lake.read(SATELLITE), "country", "city") == {(None, "X"): 1}


def test_incremental_and_full_loads_produce_same_keys(spark, lake, tmp_path):
    rows = generate_edge_case_tables()[SILVER.name]
    incremental_lake = Lake(spark, str(tmp_path / "other"))
    write_partition_files(lake, SILVER, rows)
    vault.load_vault(lake, show=0)
    for batch in (rows[:120], rows[80:]):
        vault.load_batch(incremental_lake, create_df(spark, SILVER, batch))
    hub_keys = to_multiset(lake.read(HUB), "user_hk")
    satellite_keys = to_multiset(lake.read(SATELLITE), "user_hk", "hashdiff")
    assert to_multiset(incremental_lake.read(HUB), "user_hk") == hub_keys
    assert (
        to_multiset(incremental_lake.read(SATELLITE), "user_hk", "hashdiff")
        == satellite_keys
    )
    assert {hash_key for hash_key, _ in satellite_keys} == set(hub_keys)


@pytest.mark.parametrize("spec", [HUB, SATELLITE], ids=["hub", "satellite"])
def test_load_fails_on_corrupt_vault_table_without_modifying_it(lake, spec):
    write_partition_files(lake, SILVER, [silver_row(1)])
    write_partition_files(lake, spec, [hub_row("old") | satellite_row("old")])
    write_corrupt_file(lake, spec)
    mtimes_before = get_file_mtimes(folder(lake, spec))
    with pytest.raises(Exception, match="damaged.parquet"):
        vault.load_vault(lake)
    assert get_file_mtimes(folder(lake, spec)) == mtimes_before


def test_rerun_completes_load_interrupted_after_hub(lake):
    write_partition_files(lake, SILVER, [silver_row(1), silver_row(2, None)])
    with stopped_at(vault, "load_satellite"):
        vault.load_vault(lake, FIRST_RUN)
    assert vault.load_vault(lake, SECOND_RUN) == [
        (HUB.name, 0, 2),
        (SATELLITE.name, 2, 2),
    ]
    joined_df = vault_views.join_hub_and_satellite(lake.read(HUB), lake.read(SATELLITE))
    assert to_multiset(joined_df, "hub_load_dts", "sat_load_dts") == {
        (FIRST_RUN, SECOND_RUN): 2
    }


def test_replay_matches_daily_incremental_loads(spark, lake, tmp_path):
    incremental_lake = Lake(spark, str(tmp_path / "other"))
    daily_profiles = [[("a", "A")], [("a", "B"), (None, "A")], [("a", "A")]]
    for day, profiles in enumerate(daily_profiles, start=1):
        landing_hour = Hour(2026, 9, day, 23)
        rows = [
            silver_row(offset, uuid, landing_hour, city=city)
            for offset, (uuid, city) in enumerate(profiles)
        ]
        write_partition_files(lake, SILVER, rows)
        vault.load_batch(
            incremental_lake, create_df(spark, SILVER, rows), utc(2026, 9, day + 1)
        )
    vault.replay_vault(lake)
    for spec in (HUB, SATELLITE):
        assert to_multiset(lake.read(spec)) == to_multiset(incremental_lake.read(spec))


def test_location_hub_and_link_load_is_idempotent(spark, lake):
    rows = [silver_row(1), silver_row(2), silver_row(3, "u-2"), silver_row(4, city="")]
    silver_df = create_df(
        spark, SILVER, [*rows, silver_row(5, None, city="X"), silver_row(6, city=None)]
    )
    assert [vault.load_locations(lake, silver_df) for _ in range(2)] == [(2, 3), (0, 0)]
    assert to_multiset(lake.read(LOCATION_HUB.table), "city") == Counter(["Oslo", ""])


@pytest.fixture
def faulty_vault(lake):
    write_partition_files(
        lake, SILVER, [silver_row(1, "lost"), silver_row(2, "unloaded")]
    )
    duplicates = [
        (uuid, load_dts)
        for uuid in ("u-1", None)
        for load_dts in (FIRST_RUN, EARLIER_RUN)
    ]
    write_partition_files(lake, HUB, [hub_row(*row) for row in duplicates])
    write_partition_files(
        lake,
        SATELLITE,
        [satellite_row(*row) for row in [*duplicates, ("lost", FIRST_RUN)]],
    )
    return lake


def test_repair_keeps_earliest_rows_and_restores_missing_hub_keys(faulty_vault):
    lake = faulty_vault
    assert to_multiset(vault_upkeep.repair_vault(lake), "user_bk") == {"lost": 1}
    assert vault_upkeep.repair_vault(lake).isEmpty()
    hub_df = lake.read(HUB)
    satellite_df = lake.read(SATELLITE)
    expected = [("u-1", EARLIER_RUN), (None, EARLIER_RUN), ("lost", FIRST_RUN)]
    assert to_multiset(hub_df, "user_bk", "load_dts") == Counter(expected)
    assert to_multiset(satellite_df, "user_hk", "load_dts") == to_multiset(
        hub_df, "user_hk", "load_dts"
    )
    findings = to_multiset(
        vault_upkeep.audit_vault(hub_df, satellite_df), "finding", "n_rows"
    )
    assert findings == Counter([("hub_null_key", 1), ("sat_null_key", 1)])


def test_repair_keeps_original_tables_until_both_replacements_are_staged(faulty_vault):
    mtimes_before = get_file_mtimes(f"{faulty_vault.root}/dv")
    with stopped_at(Table, "overwrite", call=2):
        vault_upkeep.repair_vault(faulty_vault)
    assert get_file_mtimes(f"{faulty_vault.root}/dv") == mtimes_before


@pytest.mark.parametrize(
    "step, call", [("move_to", 1), ("move_to", 2), ("mark", 2), ("mark", 4)]
)
def test_interrupted_repair_never_exposes_partially_rewritten_table(
    faulty_vault, step, call
):
    with stopped_at(Location, step, call):
        vault_upkeep.repair_vault(faulty_vault)
    interrupted_spec, readable_spec, expected_count = (
        (HUB, SATELLITE, 5) if call <= 2 else (SATELLITE, HUB, 3)
    )
    with pytest.raises(UnfinishedRewrite):
        faulty_vault.read(interrupted_spec)
    assert faulty_vault.read(readable_spec).count() == expected_count
    vault_upkeep.repair_vault(faulty_vault)
    assert [faulty_vault.read(spec).count() for spec in (HUB, SATELLITE)] == [3, 3]


@pytest.mark.parametrize("step", [(Table, "overwrite"), (Location, "move_to")])
def test_interrupted_rollback_archives_each_removed_row_once(faulty_vault, step):
    lake = faulty_vault
    write_partition_files(lake, HUB, [hub_row("forgotten", SECOND_RUN)] * 2)
    rows_before = [to_multiset(lake.read(spec)) for spec in (HUB, SATELLITE)]
    with stopped_at(*step):
        rollback.rollback_vault(lake, FIRST_RUN)
    for _ in range(2):
        rollback.rollback_vault(lake, FIRST_RUN)

    for spec, rows in zip((HUB, SATELLITE), rows_before):
        assert to_multiset(lake.read(spec), "load_dts") == {EARLIER_RUN: 2}
        assert (
            to_multiset(lake.read(spec))
            + to_multiset(lake.read(rollback.get_archive_spec(spec, FIRST_RUN)))
            == rows
        )
    assert to_multiset(
        rollback.classify_rolled_back_rows(lake, FIRST_RUN), "table_name", "outcome"
    ) == {
        (HUB.name, "still_stored"): 2,
        (HUB.name, "not_in_silver"): 2,
        (SATELLITE.name, "still_stored"): 2,
        (SATELLITE.name, "reloadable"): 1,
    }


def test_migrations_do_not_modify_source_satellite(spark, lake):
    rows = [
        satellite_row("u-1"),
        satellite_row("u-1", FIRST_RUN, hashdiff="in local time"),
    ]
    write_partition_files(
        lake, SATELLITE, [*rows, satellite_row("u-1", SECOND_RUN, city="Bergen")]
    )
    mtimes_before = get_file_mtimes(lake.root)
    target_satellites = [PERSONAL_SATELLITE, GENERAL_SATELLITE]
    rehashed_df = vault_upkeep.rehash_satellite(lake)
    assert to_multiset(rehashed_df, "load_dts", "n_merged") == Counter(
        [(EARLIER_RUN, 2), (SECOND_RUN, 1)]
    )
    assert vault_upkeep.split_satellite(lake, target_satellites) == [1, 2]
    assert get_file_mtimes(folder(lake, SATELLITE)) == mtimes_before

    city_change_df = create_df(spark, SILVER, [silver_row(1, city="Bodø")])
    assert [
        vault.load_satellite(lake, city_change_df, satellite=satellite)
        for satellite in target_satellites
    ] == [0, 1]
