"""Compare each deterministic query with its reference SQL on sample, edge-case and empty data."""

import re

import pytest

from tarn.queries import (
    health,
    health_sql,
    history,
    history_sql,
    marts,
    marts_sql,
    people,
    people_sql,
    silver,
    silver_sql,
    steps,
    steps_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    vault,
    vault_sql,
)
from tarn.session import map_concurrently
from tests.support.compare import assert_same_rows, run_sql
from tests.support.spark import get_query_plan

REFERENCE_SQL = {
    silver.catch_up: silver_sql.SILVER_CAUGHT_UP,
    silver.refresh_late_hours: silver_sql.SILVER_WITH_LATE_HOURS_REBUILT,
    silver.backfill_new_fields: silver_sql.BACKFILLED_FIELDS,
    silver.refine_with_quarantine: silver_sql.MESSAGE_VERDICTS,
    silver.unwrapped_profiles: silver_sql.UNWRAPPED_PROFILES,
    silver.run_full_chain: silver_sql.MART_AFTER_CATCH_UP,
    silver.run_incremental_chain: silver_sql.MART_AFTER_CATCH_UP,
    silver.bootstrap_lake: silver_sql.TABLE_SIZES_FROM_RAW,
    silver.lake_uri_roundtrip: silver_sql.SILVER_UNCHANGED,
    silver.dedup_across_hours: silver_sql.EARLIEST_SILVER_COPIES,
    silver.refile_by_event_hour: silver_sql.EVENT_HOUR_SIZES,
    silver.upsert_current_users: silver_sql.CURRENT_USERS,
    vault.load_hub: vault_sql.LOADED_HUB,
    vault.load_satellite: vault_sql.LOADED_SATELLITE,
    vault.load_vault: vault_sql.ROWS_ADDED_BY_TWO_LOADS,
    vault.load_vault_resume: vault_sql.VAULT_LOADED_IN_TWO_RUNS,
    vault.replay_vault_by_day: vault_sql.VAULT_LOADED_EVERY_MIDNIGHT,
    vault.load_location_link: vault_sql.LOCATION_LINKS,
    vault.unmatched_vault_candidates: vault_sql.UNMATCHED_CANDIDATES,
    vault.vault_integrity_audit: vault_sql.VAULT_FINDINGS,
    vault.hashdiff_collisions: vault_sql.HASHDIFF_COLLISIONS,
    vault.key_variants: vault_sql.KEY_VARIANTS,
    vault.rehash_satellite: vault_sql.REHASHED_SATELLITE,
    vault.split_satellite: vault_sql.SPLIT_SATELLITES,
    vault.repair_vault: vault_sql.REPAIRED_HUB,
    vault.rollback_vault: vault_sql.ROLLED_BACK_ROWS,
    vault.compact_vault: vault_sql.LOADED_SATELLITE,
    vault.current_profiles: vault_sql.CURRENT_PROFILES,
    vault.point_in_time_table: vault_sql.POINT_IN_TIME,
    vault.messages_as_of_vault: vault_sql.MESSAGES_AS_OF_VAULT,
    vault.vault_growth: vault_sql.VAULT_GROWTH,
    marts.refresh_mart: marts_sql.ROWS_BY_COUNTRY_AND_GENDER,
    marts.mart_distinct_users_cube: marts_sql.USERS_WITH_SUBTOTALS,
    marts.mart_from_vault: marts_sql.VAULT_USERS_BY_COUNTRY_AND_GENDER,
    marts.mart_incremental_merge: marts_sql.MART_WITH_CHANGES,
    marts.name_frequency: marts_sql.NAME_FREQUENCY,
    marts.top_first_names: marts_sql.TOP_FIRST_NAMES,
    marts.top_names_per_country: marts_sql.TOP_NAMES_PER_COUNTRY,
    marts.preview_silver: marts_sql.NEWEST_SILVER_ROWS,
    marts.age_bands: marts_sql.AGE_BANDS,
    marts.registration_cohorts: marts_sql.REGISTRATION_COHORTS,
    marts.returning_users: marts_sql.RETURNING_USERS,
    history.profile_history: history_sql.PROFILE_HISTORY,
    history.merge_profile_history: history_sql.MERGED_PROFILE_HISTORY,
    history.location_effectivity: history_sql.LOCATION_EFFECTIVITY,
    history.attribute_changes: history_sql.ATTRIBUTE_CHANGES,
    history.country_moves: history_sql.COUNTRY_MOVES,
    storage.parse_partition_paths: storage_sql.HOURS_FROM_PATHS,
    storage.discover_partitions: storage_sql.LISTED_HOURS,
    storage.pending_partitions: storage_sql.PENDING_HOURS,
    storage.unfinished_partitions: storage_sql.UNFINISHED_HOURS,
    storage.folder_sizes: storage_sql.FOLDER_SIZES,
    storage.expire_raw_hours: storage_sql.RETENTION_OUTCOMES,
    storage.erase_users: storage_sql.ERASED_ROW_COUNTS,
    health.reconcile_raw_silver: health_sql.RAW_SILVER_RECONCILIATION,
    health.content_differences: health_sql.CONTENT_DIFFERENCES,
    health.redelivery_report: health_sql.REDELIVERIES,
    health.offset_gaps: health_sql.OFFSET_GAPS,
    health.landing_delays: health_sql.LANDING_DELAYS,
    health.hourly_volume_alerts: health_sql.VOLUME_ALERTS,
    health.payload_schema_drift: health_sql.PAYLOAD_MEMBERS,
    health.silver_column_profile: health_sql.COLUMN_PROFILE,
    health.silver_rule_checks: health_sql.RULE_FAILURES,
    streams.stream_dedup_messages: streams_sql.FIRST_DELIVERIES,
    streams.stream_load_vault: streams_sql.VAULT_ROWS_ADDED_FROM_RAW,
    streams.stream_mart: streams_sql.MART_FROM_RAW,
    streams.stream_event_hour_counts: streams_sql.EVENT_HOUR_COUNTS,
    streams.stream_user_state: streams_sql.USER_STATE,
    streams.stream_profile_changes: streams_sql.PROFILE_CHANGE_EVENTS,
    people.similar_users: people_sql.SIMILAR_USERS,
    people.identity_clusters: people_sql.IDENTITY_CLUSTERS,
    people.golden_records: people_sql.GOLDEN_RECORDS,
    steps.scan_hour: steps_sql.RAW_UNCHANGED,
    steps.scan_table: silver_sql.SILVER_UNCHANGED,
    steps.scan_if_exists: steps_sql.HUB_ONLY_KEYS,
    steps.sink_overwrite_partitions: steps_sql.SILVER_WITH_RAW_HOURS_REBUILT,
    steps.sink_append: steps_sql.HUB_WITH_KEYS_OF_RAW,
    steps.sink_overwrite: steps_sql.HUB_FROM_SILVER_ONLY,
    steps.parse_json: steps_sql.READABLE_PAYLOADS,
    steps.flatten_payload: steps_sql.PAYLOAD_STRINGS,
    steps.parse_timestamp: steps_sql.PAYLOAD_DATES,
    steps.project_columns: steps_sql.VAULT_COLUMNS,
    steps.stamp_partition: steps_sql.RAW_UNCHANGED,
    steps.stamp_audit: steps_sql.DELIVERIES_WITH_AUDIT_COLUMNS,
    steps.conform_schema: steps_sql.SILVER_IN_SATELLITE_FORM,
    steps.filter_equals: steps_sql.ROWS_FILTERED_BY_COUNTRY,
    steps.hash_key: steps_sql.HASH_KEYS,
    steps.hashdiff: steps_sql.HASHDIFFS,
    steps.dedup_messages: steps_sql.DISTINCT_DELIVERIES,
    steps.distinct_hub_keys: steps_sql.DISTINCT_KEYS,
    steps.distinct_sat_versions: steps_sql.DISTINCT_VERSIONS,
    steps.anti_join_key: steps_sql.KEYS_NOT_IN_HUB,
    steps.anti_join_composite: steps_sql.VERSIONS_NOT_IN_SATELLITE,
    steps.count_new_rows: steps_sql.UNSEEN_ROW_COUNTS,
    steps.count_by_country_gender: marts_sql.ROWS_BY_COUNTRY_AND_GENDER,
    steps.count_by_first_name: steps_sql.FIRST_NAME_COUNTS,
    steps.sort_by_count: steps_sql.FIRST_NAME_COUNTS,
    steps.top_n: steps_sql.MOST_COMMON_FIRST_NAMES,
    steps.preview: steps_sql.NEWEST_SATELLITE_ROWS,
    steps.sort_partitions: steps_sql.NUMBERED_HOURS,
    steps.format_partition_path: steps_sql.DELIVERY_PARTITION_PATHS,
}

SORT_COLUMNS = {
    marts.name_frequency: "first_name",
    marts.top_first_names: "name_rank",
    marts.preview_silver: "kafka_offset",
    storage.pending_partitions: "task_no",
    steps.sort_by_count: "first_name",
    steps.top_n: "first_name",
    steps.preview: "hashdiff",
    steps.sort_partitions: "task_no",
}


def name_of(query):
    return query.__name__


def run_query_on_exports(spark, query, exports):
    """Return (export, result) pairs, asserting that no plan has a cross join or Python UDF."""

    def run(export):
        df = query(spark, export)
        result = df.toArrow()
        assert not re.search("Cartesian|NestedLoop|Python", get_query_plan(df))
        return export, result

    return map_concurrently(spark, run, exports)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, exports, query):
    for export, result in run_query_on_exports(spark, query, exports.values()):
        assert_same_rows(result, run_sql(export, REFERENCE_SQL[query]), export)


@pytest.mark.parametrize("query", SORT_COLUMNS, ids=name_of)
def test_query_sort_order_matches_reference_sql(spark, exports, query):
    for export, result in run_query_on_exports(spark, query, exports.values()):
        expected = run_sql(export, REFERENCE_SQL[query])
        assert (
            result[SORT_COLUMNS[query]].to_pylist()
            == expected[SORT_COLUMNS[query]].to_pylist()
        )


def test_refine_hour_matches_reference_sql_and_raises_on_missing_partition(
    spark, exports
):
    for export, result in run_query_on_exports(
        spark, silver.refine_hour, [exports["sample"], exports["odd"]]
    ):
        assert_same_rows(
            result, run_sql(export, silver_sql.SILVER_WITH_ONE_HOUR_REBUILT), export
        )
    with pytest.raises(FileNotFoundError):
        silver.refine_hour(spark, exports["empty"])


def test_stream_refine_matches_reference_sql_and_sets_ingest_timestamp(spark, exports):
    for export, result in run_query_on_exports(
        spark, streams.stream_refine, exports.values()
    ):
        expected = run_sql(export, streams_sql.SILVER_WITHOUT_LOAD_TIMES)
        assert_same_rows(result.drop_columns("ingest_dts"), expected, export)
        assert result["ingest_dts"].null_count == 0


def test_list_files_matches_reference_sql_and_reports_positive_sizes(spark, exports):
    size_columns = ["n_files", "n_bytes"]
    for export, result in run_query_on_exports(
        spark, storage.list_files, exports.values()
    ):
        expected = run_sql(export, storage_sql.ROWS_PER_RAW_FOLDER)
        assert_same_rows(result.drop_columns(size_columns), expected, export)
        assert all(
            size > 0 for name in size_columns for size in result[name].to_pylist()
        )
