"""Registry of a lake's reports, published tables and streams, keyed by CLI name.

The names match those in `tarn.queries`, which runs the same code against an export.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tarn.functions.clock import resolve_run_time
from tarn.model import TableSpec
from tarn.plans import (
    audience,
    catch_up,
    chain,
    copies,
    current_users,
    estimates,
    feed_health,
    history,
    identity,
    imputation,
    inventory,
    marts,
    matching,
    quality,
    quarantine,
    vault,
    vault_upkeep,
    vault_views,
)
from tarn.sources.lake import Lake
from tarn.sources.listing import get_lake_listing
from tarn.streaming import counts, ingest, users
from tarn.streaming.runner import Pace
from tarn.users import HUB, RAW, SATELLITE, SILVER

LakeQuery = Callable[[Lake], DataFrame]


def _query_from_tables(
    report: Callable[..., DataFrame], *tables: TableSpec
) -> LakeQuery:
    return lambda lake: report(*map(lake.read, tables))


def _query_from_listing(report: Callable[[DataFrame], DataFrame]) -> LakeQuery:
    return lambda lake: report(get_lake_listing(lake))


# Read-only queries that do not modify any table.
REPORTS: dict[str, LakeQuery] = {
    "preview-silver": _query_from_tables(audience.newest_rows, SILVER),
    "silver-hours": _query_from_tables(catch_up.silver_hours, SILVER),
    "table-sizes": chain.table_sizes,
    "list-files": lambda lake: inventory.get_folder_stats(lake, RAW.folder),
    "discover-partitions": _query_from_listing(inventory.listed_hours),
    "pending-partitions": _query_from_listing(inventory.work_list),
    "unfinished-partitions": _query_from_listing(inventory.unfinished_hours),
    "folder-sizes": _query_from_listing(inventory.folder_sizes),
    "reconcile-raw-silver": _query_from_tables(feed_health.reconcile, RAW, SILVER),
    "content-differences": _query_from_tables(
        feed_health.content_differences, RAW, SILVER
    ),
    "redelivery-report": _query_from_tables(feed_health.redeliveries, RAW),
    "offset-gaps": _query_from_tables(feed_health.offset_gaps, RAW, SILVER),
    "landing-delays": _query_from_tables(feed_health.landing_delays, RAW),
    "hourly-volume-alerts": _query_from_tables(feed_health.volume_alerts, RAW, SILVER),
    "payload-schema-drift": _query_from_tables(feed_health.schema_drift, RAW),
    "unwrapped-profiles": _query_from_tables(quarantine.unwrapped_profiles, RAW),
    "silver-column-profile": _query_from_tables(quality.column_profile, SILVER),
    "silver-rule-checks": _query_from_tables(quality.rule_failures, SILVER),
    "unmatched-vault-candidates": _query_from_tables(
        vault.unmatched_candidates, SILVER, HUB, SATELLITE
    ),
    "vault-integrity-audit": _query_from_tables(
        vault_upkeep.audit_vault, HUB, SATELLITE
    ),
    "vault-growth": _query_from_tables(vault_views.vault_growth, HUB, SATELLITE),
    "hashdiff-collisions": _query_from_tables(vault_upkeep.hashdiff_collisions, SILVER),
    "key-variants": _query_from_tables(vault_upkeep.key_variants, SILVER, HUB),
    "messages-as-of-vault": _query_from_tables(
        vault_views.messages_as_of_vault, SILVER, SATELLITE
    ),
    "attribute-changes": _query_from_tables(history.attribute_changes, SILVER),
    "country-moves": _query_from_tables(history.country_moves, SILVER),
    "top-names-per-country": _query_from_tables(audience.top_names_per_country, SILVER),
    "age-bands": _query_from_tables(
        lambda silver: audience.age_bands(silver, resolve_run_time().date()), SILVER
    ),
    "registration-cohorts": _query_from_tables(audience.registration_cohorts, SILVER),
    "returning-users": _query_from_tables(audience.returning_users, SILVER),
    "approx-distinct-users": estimates.distinct_users,
    "approx-new-key-screen": lambda lake: estimates.screen_new_users(
        lake, lake.read(SILVER)
    ),
    "approx-rolling-users": _query_from_tables(estimates.rolling_users, SILVER),
    "approx-frequent-values": _query_from_tables(estimates.frequent_values, SILVER),
    "approx-age-quantiles": _query_from_tables(estimates.age_quantiles, SILVER),
    "similar-users": _query_from_tables(identity.similar_users, SILVER),
    "golden-records": _query_from_tables(identity.golden_records, SILVER),
    "learn-user-matching": _query_from_tables(
        lambda *tables: matching.learn_user_matching(*tables).links, SILVER, SATELLITE
    ),
    "impute-gender": _query_from_tables(
        lambda silver: imputation.impute_gender(silver).predictions, SILVER
    ),
    "impute-country": _query_from_tables(
        lambda silver: imputation.impute_country(silver).predictions, SILVER
    ),
}

# Each of these creates or replaces one table, and returns it.
PUBLICATIONS: dict[str, LakeQuery] = {
    "mart-distinct-users-cube": marts.publish_cube,
    "mart-from-vault": marts.publish_vault_mart,
    "current-profiles": vault_views.publish_user_dimension,
    "point-in-time-table": vault_views.publish_point_in_time,
    "rehash-satellite": vault_upkeep.rehash_satellite,
    "identity-clusters": identity.publish_same_as,
    "profile-history": history.rebuild_history,
    "location-effectivity": history.publish_location_effectivity,
    "current-users": current_users.reset_current_users,
    "dedup-across-hours": copies.dedup_across_hours,
    "refile-by-event-hour": copies.refile_by_event_hour,
}

STREAMS: dict[str, Callable[[Lake, Pace], None]] = {
    "refine": ingest.stream_to_silver,
    "load-vault": ingest.stream_to_vault,
    "dedup-messages": ingest.stream_first_deliveries,
    "mart": counts.stream_to_mart,
    "event-hour-counts": counts.stream_event_hours,
    "user-state": users.stream_user_state,
    "profile-changes": users.stream_profile_changes,
}
