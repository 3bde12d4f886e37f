"""Tests for the physical plan properties that jobs need to scale to a large data lake."""

import re
from unittest.mock import patch

import pytest

from tarn.model import TableSpec
from tarn.operators import joins
from tarn.operators.joins import distinct_new_rows, lookup_join
from tarn.plans import messages, refine, vault
from tarn.queries import health, marts, steps
from tarn.sources.export import read_export
from tarn.sources.table import Table
from tarn.users import HUB, PROFILE_SATELLITE, RAW, SATELLITE, SILVER
from tests.support.compare import to_multiset
from tests.support.rows import NINE, TEN, folder, write_partition_files, raw_row
from tests.support.spark import get_query_plan, settings


@pytest.fixture
def export(exports):
    return exports["sample"]


@pytest.fixture(autouse=True)
def no_table_looks_small(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield


def get_scanned_columns(df):
    scans = re.findall("ReadSchema: struct<(.*)>", get_query_plan(df))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


def test_name_frequency_pushes_down_country_filter_and_prunes_columns(spark, export):
    name_counts = marts.name_frequency(spark, export)
    assert "EqualTo(country,Ukraine)" in get_query_plan(name_counts)
    assert get_scanned_columns(name_counts) == [{"first_name", "country"}]


def test_top_n_queries_avoid_global_sort(spark, export):
    for query in (marts.top_first_names, marts.preview_silver, steps.top_n):
        plan = get_query_plan(query(spark, export))
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_delivery_reports_do_not_scan_payload_column(spark, export):
    for query in (
        health.reconcile_raw_silver,
        health.redelivery_report,
        health.landing_delays,
    ):
        assert not any(
            "payload" in scan for scan in get_scanned_columns(query(spark, export))
        )


def test_refine_parses_once_and_deduplicates_before_single_shuffle(spark, export):
    refined = refine.refine_messages(read_export(spark, export, RAW))
    plan = get_query_plan(refined)
    assert count_shuffles(refined) == 1
    assert plan.index("Exchange") < plan.index("partial_first")
    assert "payload" not in plan[: plan.index("partial_first")]
    filtered = messages.parse_messages(read_export(spark, export, RAW)).where(
        "uuid IS NOT NULL"
    )
    downstream_plan, reparse_plan, initial_parse_plan = get_query_plan(filtered).split(
        "Generate"
    )
    assert (
        downstream_plan.count("from_json"),
        initial_parse_plan.count("from_json"),
    ) == (0, 1)
    assert reparse_plan.index("WHEN RLIKE") < reparse_plan.index("from_json")


def test_multi_hour_write_shuffles_once_and_splits_skewed_hour_across_files(
    spark, lake
):
    write_partition_files(
        lake,
        RAW,
        [raw_row(n % 30_000) for n in range(31_000)] + [raw_row(1, landed=TEN)],
    )
    with (
        settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}),
        settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        ),
        patch.object(
            Table, "_writer", autospec=True, side_effect=Table._writer
        ) as writer_spy,
    ):
        refine.refine_hours(lake, [NINE, TEN])
    (write_call,) = writer_spy.call_args_list
    assert count_shuffles(write_call.args[1]) == 1
    n_files = [
        len(list(folder(lake, SILVER, hour).glob("*.parquet"))) for hour in (NINE, TEN)
    ]
    assert n_files[0] > 1 == n_files[1] and lake.read(SILVER).count() == 30_001


def test_satellite_load_shuffles_once_and_scans_only_target_key_columns(spark, export):
    versions = vault.build_satellite_rows(read_export(spark, export, SILVER))
    new_rows = distinct_new_rows(
        versions, read_export(spark, export, SATELLITE), PROFILE_SATELLITE.key
    )
    assert count_shuffles(new_rows) == 1 and "partial_min" in get_query_plan(new_rows)
    assert {"user_hk", "hashdiff"} in get_scanned_columns(new_rows)


@pytest.mark.parametrize(
    "max_digests, max_filter_keys", [(1000, 1000), (10, 1000), (10, 200)]
)
def test_batch_keys_prefilter_scan_without_shuffle_at_any_batch_size(
    spark, monkeypatch, max_digests, max_filter_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_digests)
    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", max_filter_keys)
    existing = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    batch = existing.where("key IS NULL OR key % 100 = 0")
    with joins.rows_near(existing, batch, ["key"]) as candidates:
        assert count_shuffles(candidates) == 0
        assert (
            to_multiset(batch) <= to_multiset(candidates) and candidates.count() < 600
        )


def test_join_with_missing_table_is_optimized_away(spark, lake, export):
    hub = read_export(spark, export, HUB)
    plan = get_query_plan(
        lookup_join(hub, lake.table(HUB).read_or_empty(), ["user_hk"], "left_anti")
    )
    assert "Join" not in plan and "Exchange" not in plan


def test_lookup_join_handles_skew_when_lookup_table_is_aggregated(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) key", "xxhash64(id) v"
    )
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_conf):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 300_000
        assert "skew=true" in get_query_plan(joined)


def test_overwrite_splits_skewed_partition_and_writes_small_partition_as_one_file(
    spark, lake
):
    spec = TableSpec.at(
        "numbers", {"v": "bigint", "hour": "int"}, partition_by=("hour",)
    )
    ids = spark.range(0, 300_000, 1, 8)
    df = ids.selectExpr("xxhash64(id) v", "IF(id % 3 = 0, 0, id % 50) hour")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}):
        lake.table(spec).overwrite(df)
    n_files = [
        len(list(folder(lake, spec, (hour,)).glob("*.parquet"))) for hour in range(50)
    ]
    assert n_files[0] > 1 == min(n_files)
