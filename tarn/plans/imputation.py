"""Impute a missing gender or country from the rest of a user's latest profile.

A holdout set of 3/16 of the labelled users, selected by hash key, is excluded from training. The
model's accuracy on that set is reported alongside that of a simple lookup baseline.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, left, lit, right, when

from tarn.functions.hashing import hash_key
from tarn.functions.text import is_non_empty, normalize_text
from tarn.operators import voting
from tarn.operators.counting import count_by, sort_by_measure
from tarn.plans.current_users import get_latest_records
from tarn.workspace import checkpoint

log = logging.getLogger(__name__)

GENDERS = ("female", "male")


class ImputationResult(NamedTuple):
    """Predictions for all users, with holdout metrics. Accuracies are None for an empty holdout."""

    predictions: DataFrame
    n_held_out: int
    accuracy: float | None
    baseline_accuracy: float | None


def impute_gender(silver: DataFrame) -> ImputationResult:
    """Predict gender from names and their suffixes.

    The baseline is a lookup on the last two letters of the first name.
    """
    first_name = normalize_text("first_name")
    last_name = normalize_text("last_name")
    features = {
        "first_name": first_name,
        "first_name_ending_1": right(first_name, lit(1)),
        "first_name_ending_2": right(first_name, lit(2)),
        "first_name_ending_3": right(first_name, lit(3)),
        "last_name_ending": right(last_name, lit(2)),
    }
    users = _split(
        silver, "gender", ["first_name", "last_name"], col("gender").isin(*GENDERS)
    )
    baseline_features = {"ending": right("first_name", lit(2))}
    return _impute(users, "gender", features, baseline_features, default=GENDERS[0])


def impute_country(silver: DataFrame) -> ImputationResult:
    """Predict country from city and names. The baseline is a lookup on city."""
    input_columns = ["city", "first_name", "last_name"]
    features = {name: normalize_text(name) for name in input_columns}
    users = _split(silver, "country", input_columns, is_non_empty(col("country")))
    country_counts = count_by(users.where("user_set = 'train'"), ["country"], "n")
    most_frequent = sort_by_measure(country_counts, "n", ["country"]).first()
    default = most_frequent.country if most_frequent else None
    return _impute(users, "country", features, {"city": col("city")}, default)


def _split(
    silver: DataFrame, label: str, input_columns: list[str], is_labelled: Column
) -> DataFrame:
    """Return each user's latest values with a `user_set` of 'train', 'held_out' or 'unlabelled'."""
    is_held_out = left(hash_key("uuid"), lit(1)).isin("0", "1", "2")
    user_set = (
        when(is_labelled & is_held_out, "held_out")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    return checkpoint(
        get_latest_records(silver, [label, *input_columns]).withColumn(
            "user_set", user_set
        )
    )


def _impute(
    users: DataFrame,
    label: str,
    features: Mapping[str, Column],
    baseline_features: Mapping[str, Column],
    default: str | None,
) -> ImputationResult:
    """Fit, predict and evaluate, falling back to `default` when no feature yields a prediction."""

    def with_prediction(
        df: DataFrame, model_features: Mapping[str, Column], output_column: str
    ) -> DataFrame:
        model = voting.fit(users.where("user_set = 'train'"), label, model_features)
        scored = df.join(
            voting.predict(df, "uuid", model_features, model), "uuid", "left"
        )
        return scored.withColumn(output_column, coalesce("label", lit(default))).drop(
            "label"
        )

    def accuracy(column: str) -> Column:
        return avg((col(column) == col(label)).cast("int"))

    prediction_column = f"predicted_{label}"
    predictions = checkpoint(with_prediction(users, features, prediction_column))
    held_out = with_prediction(
        predictions.where("user_set = 'held_out'"), baseline_features, "baseline"
    )
    metrics = held_out.agg(
        count("*"), accuracy(prediction_column), accuracy("baseline")
    ).first()
    log.info("%s of %d held-out user(s): accuracy %s, baseline %s", label, *metrics)
    return ImputationResult(
        predictions.select("uuid", "user_set", prediction_column), *metrics
    )
