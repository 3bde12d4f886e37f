"""User reports: name frequencies, age bands, registration cohorts and retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    datediff,
    day,
    desc,
    explode,
    trunc,
    when,
    year,
)

from tarn.functions.clock import landing_day, utc_date
from tarn.model import HOUR_COLUMNS, MESSAGE_KEY
from tarn.operators.counting import (
    count_by,
    preview,
    sort_by_measure,
    top_n,
    top_ranks_per_group,
)
from tarn.operators.shaping import where_equals
from tarn.plans.current_users import get_latest_records


def name_frequency(silver: DataFrame, country: str) -> DataFrame:
    """Count rows per first name in `country`, sorted by descending count and then by name."""
    return sort_by_measure(
        _count_first_names(silver, country), "name_count", ["first_name"]
    )


def top_first_names(silver: DataFrame, country: str, n: int = 100) -> DataFrame:
    """Return the top `n` rows of `name_frequency` with a `name_rank` column."""
    return top_n(
        _count_first_names(silver, country),
        "name_count",
        ["first_name"],
        n,
        "name_rank",
    )


def _count_first_names(silver: DataFrame, country: str) -> DataFrame:
    return count_by(
        where_equals(silver, "country", country), ["first_name"], "name_count"
    )


def top_names_per_country(silver: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return each country's top first names, including ties, with their share of its rows."""
    counts = count_by(silver, ["country", "first_name"], "name_count")
    return top_ranks_per_group(counts, "country", "name_count", max_rank).select(
        *counts.columns,
        col("rank").cast("int").alias("name_rank"),
        col("share").alias("name_share"),
    )


def newest_rows(silver: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most recently landed rows."""
    return preview(
        silver,
        n,
        [desc(name) for name in (*HOUR_COLUMNS, "kafka_timestamp", *MESSAGE_KEY)],
    )


def age_bands(silver: DataFrame, as_of: date, band_years: int = 10) -> DataFrame:
    """Count users by the country, gender and age band of their latest profile.

    `age_from` is null if the birth date is unknown or later than `as_of`.
    """
    birth_date = utc_date("dob_date")
    before_birthday = (
        F.month(birth_date) * 100 + day(birth_date) > as_of.month * 100 + as_of.day
    )
    age = as_of.year - year(birth_date) - before_birthday.cast("int")
    band = when(age >= 0, age - age % band_years).alias("age_from")
    users = get_latest_records(silver, ["country", "gender", "dob_date"])
    return count_by(users, ["country", "gender", band], "n_users")


def registration_cohorts(silver: DataFrame) -> DataFrame:
    """Count users by country and registration month, with a running total per country."""
    users = get_latest_records(silver, ["country", "registered_date"]).dropna(
        subset="registered_date"
    )
    month = trunc(utc_date("registered_date"), "month").alias("cohort_month")
    running_total = F.sum("n_users").over(
        Window.partitionBy("country").orderBy("cohort_month")
    )
    return count_by(users, ["country", month], "n_users").withColumn(
        "total_users", running_total
    )


def returning_users(silver: DataFrame) -> DataFrame:
    """Compute day-N retention, with users grouped into cohorts by their first landing day."""
    # The set is bounded at one entry per day, regardless of how many rows a user has.
    active_days = collect_set(landing_day())
    users = (
        silver.dropna(subset="uuid")
        .groupBy("uuid")
        .agg(active_days.alias("days"), array_min(active_days).alias("first_day"))
    )
    visits = users.select("first_day", explode("days").alias("day"))
    days_later = datediff("day", "first_day").alias("days_later")
    cohort_size = F.max("n_users").over(Window.partitionBy("first_day"))
    return count_by(visits, ["first_day", days_later], "n_users").withColumn(
        "user_share", col("n_users") / cohort_size
    )
