"""Identity resolution: link user keys that belong to the same person and merge their profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tarn.functions.clock import event_time_order, utc_date
from tarn.functions.text import folded, is_non_empty
from tarn.model import TableSpec
from tarn.operators.components import connected_components, star_edges
from tarn.operators.joins import lookup_join, tiled_join
from tarn.operators.near_texts import find_similar_text_pairs
from tarn.plans.current_users import get_latest_records
from tarn.sources.lake import Lake
from tarn.users import ATTRIBUTES, SILVER
from tarn.workspace import checkpoint

SAME_AS = TableSpec.at(
    "dv/same_as_user",
    {"uuid": "string", "master_uuid": "string", "cluster_size": "bigint"},
)


def similar_users(silver: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return all pairs of users with the same country and birth date and similar full names.

    Fuzzy matching runs on distinct names first. Users are joined back only for matching pairs.
    """
    latest = get_latest_records(
        silver, ["first_name", "last_name", "country", "dob_date"]
    ).dropna()
    full_name = concat_ws(" ", "first_name", "last_name").alias("name")
    users = checkpoint(
        latest.select("uuid", "country", utc_date("dob_date").alias("born"), full_name)
    )

    blocking_keys = ["country", "born"]
    duplicate_names = (
        users.groupBy(*blocking_keys, "name").count().where(col("count") > 1)
    )
    name_pairs = find_similar_text_pairs(
        users, blocking_keys, "name", max_distance
    ).union(duplicate_names.select(*blocking_keys, "name", "name", lit(0)))
    users_a, users_b = (
        users.withColumnsRenamed({"uuid": side, "name": f"text_{side}"})
        for side in "ab"
    )
    user_pairs = tiled_join(
        lookup_join(users_a, name_pairs, [*blocking_keys, "text_a"]),
        users_b,
        [*blocking_keys, "text_b"],
    )
    return user_pairs.where((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("uuid_a"),
        greatest("a", "b").alias("uuid_b"),
        col("distance").alias("name_distance"),
    )


def find_linked_users(silver: DataFrame) -> DataFrame:
    """Return (uuid, component) for users linked to another user, directly or transitively.

    Two users are linked if they ever had the same email, or the same names and birth timestamp.
    """
    email = folded("email")
    has_name_and_dob = (
        is_non_empty(col("first_name"))
        & is_non_empty(col("last_name"))
        & isnotnull("dob_date")
    )
    match_keys = array(
        when(is_non_empty(email), array(email)),
        when(
            has_name_and_dob,
            array("first_name", "last_name", unix_micros("dob_date").cast("string")),
        ),
    )
    user_match_keys = (
        silver.select("uuid", explode(match_keys).alias("trait")).dropna().distinct()
    )
    edges = star_edges(checkpoint(user_match_keys), "uuid", "trait")
    return connected_components(edges).withColumnRenamed("node", "uuid")


def build_identity_clusters(silver: DataFrame) -> DataFrame:
    """Return each user with their identity cluster's smallest uuid (`master_uuid`) and size."""
    linked_users = checkpoint(find_linked_users(silver))
    clusters = linked_users.groupBy("component").agg(
        F.min("uuid").alias("master_uuid"), count("*").alias("cluster_size")
    )
    users = silver.select("uuid").dropna().distinct()
    return users.join(
        lookup_join(linked_users, clusters, ["component"]), "uuid", "left"
    ).select(
        "uuid",
        coalesce("master_uuid", "uuid").alias("master_uuid"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def publish_same_as(lake: Lake) -> DataFrame:
    """Create or replace the same-as table from `build_identity_clusters` and return it."""
    return lake.publish(SAME_AS, build_identity_clusters(lake.read(SILVER)))


def golden_records(silver: DataFrame) -> DataFrame:
    """Build one golden record per person from the latest non-null value of each attribute.

    Messages are pre-aggregated to one row per user before the join with the identity clusters.
    """
    event_order = struct(*event_time_order()).alias("sent")
    latest_values = (
        F.max(when(isnotnull(name), struct("sent", col(name).alias("value")))).alias(
            name
        )
        for name in ATTRIBUTES
    )
    users = (
        silver.dropna(subset="uuid")
        .select("uuid", event_order, *ATTRIBUTES)
        .groupBy("uuid")
        .agg(count("*").alias("n_rows"), *latest_values)
    )
    users_by_person = users.join(find_linked_users(silver), "uuid", "left").groupBy(
        coalesce("component", "uuid").alias("person")
    )
    return users_by_person.agg(
        F.min("uuid").alias("master_uuid"),
        count("*").alias("n_users"),
        F.sum("n_rows").alias("n_rows"),
        *(F.max(name)["value"].alias(name) for name in ATTRIBUTES),
    ).drop("person")
