"""Build the mart of user record counts by country and gender, and its variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, get, grouping_id, lit

from tarn.model import HOUR_COLUMNS, HOUR_TYPES, Hour, Mart, TableSpec
from tarn.operators.counting import count_by
from tarn.operators.shaping import create_small_df
from tarn.plans.vault_views import get_current_attributes
from tarn.sources.lake import Lake
from tarn.users import HUB, MART, SATELLITE, SILVER, USER_MART

CUBE = TableSpec.at(
    f"{MART.folder}_cube",
    {"grain": "string", **MART.columns, "distinct_users": "bigint"},
)
VAULT_MART = TableSpec.at("marts/current_users_by_country_gender", MART.columns)


def refresh_mart(lake: Lake, mart: Mart = USER_MART, show: int = 20) -> DataFrame:
    """Fully refresh a mart from silver, print up to `show` rows and return the mart.

    The measure counts silver rows, so a user who sent three messages is counted three times.
    """
    counts_df = count_by(lake.read(SILVER), list(mart.dimensions), mart.measure)
    published_df = lake.publish(mart.table, counts_df)
    if show:
        published_df.show(show, truncate=False)
    return published_df


def update_mart(
    lake: Lake, changed_hours: Sequence[Hour] = (), mart: Mart = USER_MART
) -> DataFrame:
    """Incrementally update a mart from the silver partitions in `changed_hours` and return it.

    Only the first call aggregates the full silver table.
    """
    if lake.versioned(mart.hourly_table).version() is None:
        return merge_hours(lake, mart, lake.read(SILVER), ())
    return merge_hours(
        lake, mart, lake.source(SILVER).read_partitions(changed_hours), changed_hours
    )


def merge_hours(
    lake: Lake, mart: Mart, df: DataFrame, hours: Sequence[Hour]
) -> DataFrame:
    """Replace a mart's counts for `hours` with counts from `df` and return the published mart.

    The mart is the sum of stored counts per landing hour. Unlike applying a delta, replacing an
    hour's counts is idempotent and does not require the previous state of that hour.
    """
    hourly_table = lake.versioned(mart.hourly_table)
    counts_df = count_by(df, [*HOUR_COLUMNS, *mart.dimensions], mart.measure)
    # A row with a null count acts as a tombstone, clearing the counts of an hour that is now empty.
    hourly_table.upsert(
        counts_df.unionByName(create_small_df(lake.spark, hours, HOUR_TYPES), True)
    )
    hourly_df = hourly_table.read().dropna(subset=mart.measure)
    totals_df = hourly_df.groupBy(*mart.dimensions).agg(
        F.sum(mart.measure).alias(mart.measure)
    )
    return lake.publish(mart.table, totals_df)


def publish_cube(lake: Lake) -> DataFrame:
    """Publish and return a cube of the mart with distinct user counts and all subtotals.

    `grain` distinguishes a subtotal from a group whose country or gender is null in the data.
    """
    user_counts_df = count_by(
        lake.read(SILVER), ["country", "gender", "uuid"], "n_rows"
    )
    grain_labels = lit(["country_gender", "country", "gender", "all"])
    cube_df = user_counts_df.cube("country", "gender").agg(
        get(grain_labels, grouping_id().cast("int")).alias("grain"),
        F.sum("n_rows").alias("users_count"),
        count_distinct("uuid").alias("distinct_users"),
    )
    return lake.publish(CUBE, cube_df)


def publish_vault_mart(lake: Lake) -> DataFrame:
    """Publish and return a mart that counts each hub user once, by their latest profile."""
    dimensions = list(USER_MART.dimensions)
    users_df = get_current_attributes(lake.read(HUB), lake.read(SATELLITE), dimensions)
    return lake.publish(VAULT_MART, count_by(users_df, dimensions, USER_MART.measure))
