"""A weighted voting classifier in which each feature value votes for its most frequent label.

Labels and feature values have unbounded cardinality: every misspelt country is a label and every
name is a value. A dense model would hold their cross product in one process, so this model is a
table with one row per value. It is fitted by aggregation and applied with a join that yields one
row per feature.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from tarn.operators.counting import count_by
from tarn.operators.dedup import min_row_per_key
from tarn.operators.joins import lookup_join

_FEATURE_VALUE_COLUMNS = ("feature", "value")


def fit(
    training_df: DataFrame, label_column: str, features: Mapping[str, Column]
) -> DataFrame:
    """Return (feature, value, label, weight) with the most frequent label for each string value.

    Ties go to the smallest label. The weight grows with the odds that the label is correct, so a
    value seen only once, or with many different labels, gets a low weight.
    """
    feature_values = _unpivot_features(
        training_df.withColumnRenamed(label_column, "label"), "label", features
    )
    counts = count_by(feature_values, [*_FEATURE_VALUE_COLUMNS, "label"], "n")
    top_labels = min_row_per_key(
        counts, _FEATURE_VALUE_COLUMNS, [-col("n"), "label"], n_all=F.sum("n")
    )
    odds = col("n") / (col("n_all") - col("n") + 1)
    # Decimal sums are order-independent, which keeps predictions deterministic across task retries.
    return top_labels.select(
        *_FEATURE_VALUE_COLUMNS,
        "label",
        log1p(odds).cast("decimal(8, 6)").alias("weight")
    )


def predict(
    df: DataFrame, key: str, features: Mapping[str, Column], model: DataFrame
) -> DataFrame:
    """Return (key, label) with the top-scoring label for each row with a known feature value."""
    votes = lookup_join(
        _unpivot_features(df, key, features), model, _FEATURE_VALUE_COLUMNS
    )
    # A key has one vote per feature, so both aggregations can share one shuffle by key.
    scores = (
        votes.repartition(key)
        .groupBy(key, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    return min_row_per_key(scores, [key], [-col("weight"), "label"]).drop("weight")


def _unpivot_features(
    df: DataFrame, id_column: str, features: Mapping[str, Column]
) -> DataFrame:
    values = df.select(
        id_column, *(value.alias(name) for name, value in features.items())
    )
    return values.unpivot(id_column, None, *_FEATURE_VALUE_COLUMNS).dropna(
        subset="value"
    )
