"""The end-to-end pipeline from raw to the mart, run in one Spark application.

A failure stops downstream stages. Every stage is idempotent, so a rerun completes the pipeline.
"""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull, lit

from tarn.functions.clock import resolve_run_time
from tarn.model import HOUR_TYPES, Feed, Hour, TableSpec
from tarn.operators.shaping import create_small_df
from tarn.plans.catch_up import catch_up
from tarn.plans.marts import merge_hours, refresh_mart
from tarn.plans.vault import load_batch, load_vault
from tarn.sources.hours import get_hour_fingerprints
from tarn.sources.lake import Lake
from tarn.users import HUB, MART, SATELLITE, SILVER, USER_FEED, USER_MART

log = logging.getLogger(__name__)

# Silver hours loaded into both the vault and the mart, with their fingerprints at load time.
PROCESSED_HOURS = TableSpec.at(
    "progress/passed_hours", {**HOUR_TYPES, "stamp": "string"}
)


class Increment(NamedTuple):
    """The silver hours that a run processed and the number of rows they added to the vault."""

    hours: list[Hour]
    n_new_keys: int
    n_new_versions: int


def run_pipeline(
    lake: Lake, at: datetime | None = None, feed: Feed = USER_FEED
) -> DataFrame:
    """Process pending hours, then load the vault and rebuild the mart from all of silver.

    Returns the mart. Missing tables are created, so this also bootstraps a lake from raw alone.
    """
    at = resolve_run_time(at)
    catch_up(lake, at, feed=feed)
    silver = lake.table(SILVER)
    if not silver.exists():  # No data has landed yet
        silver.append(silver.read_or_empty())
    load_vault(lake, at, show=0)
    return refresh_mart(lake, show=0)


def run_incremental_pipeline(
    lake: Lake, at: datetime | None = None, feed: Feed = USER_FEED
) -> Increment:
    """Like `run_pipeline`, but read only new and changed silver hours instead of all history."""
    at = resolve_run_time(at)
    catch_up(lake, at, feed=feed)
    return pass_on_hours(lake, at)


def pass_on_hours(lake: Lake, at: datetime | None = None) -> Increment:
    """Load the silver hours whose files changed since the last run into the vault and the mart.

    Progress is committed last, so the hours of a failed run are retried by the next one.
    """
    silver = lake.table(SILVER)
    progress = lake.versioned(PROCESSED_HOURS)
    current = get_hour_fingerprints(silver)
    processed = {
        Hour(*hour): fingerprint for *hour, fingerprint in progress.read().collect()
    }
    changed = sorted(
        hour for hour in current | processed if current.get(hour) != processed.get(hour)
    )
    log.info("passing on %d hour(s)", len(changed))
    if not changed:
        return Increment(changed, 0, 0)

    batch = silver.read_folders(hour for hour in changed if hour in current)
    n_new_keys, n_new_versions = load_batch(lake, batch, at)
    merge_hours(lake, USER_MART, batch, changed)
    progress_rows = ((*hour, fingerprint) for hour, fingerprint in current.items())
    progress.publish(
        create_small_df(lake.spark, progress_rows, PROCESSED_HOURS.columns)
    )
    return Increment(changed, n_new_keys, n_new_versions)


def table_sizes(lake: Lake) -> DataFrame:
    """Return row counts and null-key counts for silver, the vault tables and the mart."""
    table_keys = [
        (SILVER, "uuid"),
        (HUB, "user_hk"),
        (SATELLITE, "user_hk"),
        (MART, "country"),
    ]
    sizes = (
        lake.read(spec).select(
            lit(spec.name).alias("table_name"),
            count("*").alias("n_rows"),
            count_if(isnull(key)).alias("n_null_key"),
        )
        for spec, key in table_keys
    )
    return reduce(DataFrame.union, sizes)
