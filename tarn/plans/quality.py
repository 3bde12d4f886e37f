"""Data quality reports for the silver layer."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from tarn.functions.clock import hour_start, landing_hour_number
from tarn.model import HOUR_COLUMNS
from tarn.operators.counting import count_by, total
from tarn.operators.shaping import create_small_df
from tarn.users import PROFILE_FIELDS

TEXT_COLUMNS = tuple(field.name for field in PROFILE_FIELDS if not field.is_timestamp)


def column_profile(rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Profile string columns: null, empty and distinct counts, maximum length and mode.

    All statistics are exact and are derived from a single count by column and value.
    """
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "value")
    counts_df = count_by(unpivoted_df, ["column_name", "value"], "n")
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = [(name, None, 0) for name in columns]
    counts_df = counts_df.union(
        create_small_df(rows.sparkSession, zero_counts, dict(counts_df.dtypes))
    )
    value = col("value")
    mode = F.min(when(value.isNotNull(), struct((-col("n")).alias("negated"), value)))
    return counts_df.groupBy("column_name").agg(
        total("n", value.isNull()).alias("n_null"),
        total("n", value == "").alias("n_empty"),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        zeroifnull(-mode["negated"]).alias("top_count"),
    )


def profile_rules() -> dict[str, Column]:
    """Return the predicates a valid silver row must satisfy, keyed by failure count column."""
    registered_date = col("registered_date")
    return {
        "bad_uuid": col("uuid").rlike(r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"),
        "bad_email": col("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
        "bad_country": trim("country") != "",
        "bad_dates": (col("dob_date") <= registered_date)
        & (registered_date < hour_start(landing_hour_number() + 1)),
    }


def rule_failures(silver: DataFrame) -> DataFrame:
    """Count rows failing each of the `profile_rules` per landing hour. Null counts as a failure."""
    checks = {
        name: coalesce(rule, lit(False)) for name, rule in profile_rules().items()
    }
    return (
        silver.withColumns(checks)
        .groupBy(*HOUR_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            *(count_if(~col(name)).alias(name) for name in checks),
            count_if(reduce(and_, map(col, checks))).alias("n_clean"),
        )
    )
