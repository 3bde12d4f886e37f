"""Unsupervised probabilistic record linkage for user profiles.

The vault provides the training data. Versions of the same key are known matches, which give each
field's agreement rate (m-probability). Pairs of different keys give its chance agreement rate
(u-probability).
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    xxhash64,
)

from tarn.functions.clock import utc_date
from tarn.functions.text import folded, normalize_text
from tarn.operators.counting import total
from tarn.operators.dedup import max_row_per_key
from tarn.operators.joins import lookup_join
from tarn.operators.linkage import LinkageResult, link_records, smoothed_share
from tarn.plans.current_users import get_latest_records
from tarn.plans.vault import key_of
from tarn.users import ATTRIBUTES, USER_HUB
from tarn.workspace import checkpoint

log = logging.getLogger(__name__)

COMPARED_FIELDS = ("first_name", "last_name", "email", "city", "birth_date")

# Prior pseudo-counts: without evidence from the vault, assume a 9 in 10 agreement rate per field.
_ASSUMED_AGREEING, _ASSUMED_USERS = 9, 10


def learn_user_matching(silver: DataFrame, satellite: DataFrame) -> LinkageResult:
    """Estimate each field's match weight and score pairs of user keys by their latest profiles.

    Links are ordered so that `user_hk_a` < `user_hk_b`. Any two keys that agree strongly enough are
    either linked directly or both linked to a third key that shares that agreement.
    """
    versions_df = satellite.where(isnotnull("user_hk"))
    profiles_df = checkpoint(
        _normalize_profiles(_get_latest_profiles(silver, versions_df))
    )
    m_probabilities = _estimate_agreement_rates(
        profiles_df, _normalize_profiles(versions_df)
    )
    linkage = link_records(profiles_df, "user_hk", m_probabilities)
    for name, model in linkage.fields.items():
        weights = model.bits_if_equal, model.bits_if_different
        log.info(
            "%s: %+.1f bits on average if it agrees, %+.1f if it differs",
            name,
            *weights,
        )

    key_columns = col("b").alias("user_hk_a"), col("a").alias("user_hk_b")
    return replace(
        linkage, links=linkage.links.select(*key_columns, "*").drop("a", "b")
    )


def _get_latest_profiles(silver: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return each user's latest silver record, falling back to their latest vault version."""
    attributes = list(ATTRIBUTES)
    latest_silver_df = get_latest_records(silver, attributes).select(
        key_of(USER_HUB), *attributes
    )
    profiles_df = latest_silver_df.unionByName(versions_df, allowMissingColumns=True)
    order_by = [isnull("load_dts"), "load_dts", "hashdiff"]
    return max_row_per_key(profiles_df, ["user_hk"], order_by, keep=attributes)


def _normalize_profiles(profiles_df: DataFrame) -> DataFrame:
    """Normalize case and whitespace in the compared fields; hash the full profile as `version`."""
    return profiles_df.select(
        "user_hk",
        xxhash64(*ATTRIBUTES).alias("version"),
        *(
            normalize_text(name).alias(name)
            for name in ("first_name", "last_name", "city")
        ),
        nullif(folded("email"), lit("")).alias("email"),
        utc_date("dob_date").alias("birth_date"),
    )


def _estimate_agreement_rates(
    profiles_df: DataFrame, versions_df: DataFrame
) -> dict[str, float]:
    """Estimate how often each field agrees between a user's latest and other versions.

    Users are weighted equally so that an account with many versions cannot dominate the model.
    """

    def agreement_rate(name: str) -> Column:
        return avg((col(name) == col(f"latest.{name}")).cast("int")).alias(name)

    latest_df = profiles_df.select(
        "user_hk", struct("version", *COMPARED_FIELDS).alias("latest")
    )
    pairs_df = lookup_join(versions_df, latest_df, ["user_hk"]).where(
        "version <> latest.version"
    )
    rates_df = pairs_df.groupBy("user_hk").agg(*map(agreement_rate, COMPARED_FIELDS))
    sums = rates_df.agg(
        *(struct(total(name), count(name)) for name in COMPARED_FIELDS)
    ).first()
    return {
        name: smoothed_share(rate_sum + _ASSUMED_AGREEING, n_users + _ASSUMED_USERS)
        for name, (rate_sum, n_users) in zip(COMPARED_FIELDS, sums)
    }
