"""Tests that jobs work on a lake accessed only through a Hadoop URI rather than a local path."""

from collections import Counter

import pytest

from tarn import Lake
from tarn.plans import chain, housekeeping, inventory
from tarn.users import HUB, MART, RAW
from tests.support.compare import to_multiset
from tests.support.owner import erase_and_verify
from tests.support.rows import NINE, write_partition_files, make_payload, raw_row


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a lake with two raw files, mounted through Hadoop ViewFs."""
    local_lake = Lake(spark, str(tmp_path))
    write_partition_files(local_lake, RAW, [raw_row(1)])
    write_partition_files(
        local_lake, RAW, [raw_row(2, make_payload("u-2", email="bo@qa.example"))]
    )
    mount_config_key = "fs.viewfs.mounttable.bucket.link./lake"
    spark._jsc.hadoopConfiguration().set(mount_config_key, tmp_path.as_uri())
    return Lake(spark, "viewfs://bucket/lake")


def test_jobs_list_write_and_rewrite_through_hadoop_uri(mounted, tmp_path):
    folder_stats = to_multiset(
        inventory.get_folder_stats(mounted, RAW.folder), "folder", "n_rows", "n_files"
    )
    assert folder_stats == {("raw/topic1/year=2026/month=09/day=30/hour=09/", 2, 2): 1}
    assert housekeeping.compact_hours(mounted) == [NINE]
    assert chain.run_incremental_pipeline(mounted) == ([NINE], 2, 2)

    erase_and_verify(mounted, "qa.example", tmp_path)
    assert chain.run_incremental_pipeline(mounted) == ([NINE], 0, 0)
    assert to_multiset(mounted.read(HUB), "user_bk") == Counter(["u-1"])
    assert to_multiset(mounted.read(MART)) == {("Norway", "female", 1): 1}
