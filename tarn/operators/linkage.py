"""Probabilistic record linkage (Fellegi and Sunter, 1969) without enumerating all pairs.

Each field contributes a match weight, measured in bits. Weights are adjusted for term frequency, so
agreement on a rare value counts for more than agreement on a common value or a placeholder
(Winkler, 1988). Each record's blocking keys are the combinations of its own values that reach the
match threshold, and it is only compared with records that share one of those keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tarn.operators.components import star_edges
from tarn.operators.counting import count_by
from tarn.operators.joins import lookup_join
from tarn.workspace import checkpoint

_MAX_FIELDS = 8
_EM_STEPS = 100


@dataclass(frozen=True)
class FieldModel:
    """The probability that a field agrees for a true match (m) and for a random pair (u)."""

    m: float
    u: float

    @property
    def bits_if_equal(self) -> float:
        """The agreement weight for a value of average frequency."""
        return log2(self.m / self.u)

    @property
    def bits_if_different(self) -> float:
        """The disagreement weight, capped at zero so that it never favours a match."""
        return min(0.0, log2((1 - self.m) / (1 - self.u)))


@dataclass(frozen=True)
class LinkageResult:
    """A fitted linkage model and its scored links.

    `prior_odds` are the odds that a random pair of records is a match. `links` contains the record
    keys `a` > `b`, their `agreeing_fields`, a `<field>_weight` for each field, the sum of those
    weights as `match_weight` and the resulting `match_probability`.
    """

    fields: Mapping[str, FieldModel]
    prior_odds: float
    links: DataFrame


def link_records(
    records: DataFrame, key: str, m_probs: Mapping[str, float]
) -> LinkageResult:
    """Find and score likely matches. `m_probs` maps each compared field to its m probability.

    Records in a block are each linked to the one with the smallest key, which connects the block
    with one link per record. There are thus fewer links to find than records, which bounds the
    prior odds. Blocking uses this upper bound and so errs towards too many candidates; the actual
    odds are then estimated from the links.
    """
    if len(m_probs) > _MAX_FIELDS:
        raise ValueError(
            f"every subset of the fields is weighed, so give at most {_MAX_FIELDS}"
        )
    n_records = max(records.count(), 2)
    n_pairs = n_records * (n_records - 1) / 2
    max_odds = n_records / n_pairs

    field_values = _unpivot_fields(records, key, list(m_probs))
    frequencies = checkpoint(count_by(field_values, ["field", "value"], "n"))
    fields = _estimate_field_models(frequencies, m_probs)
    profiles = checkpoint(
        _build_weighted_profiles(field_values, frequencies, key, fields, n_records)
    )

    blocks = _build_blocking_keys(profiles, key, fields, min_bits=-log2(max_odds))
    links = checkpoint(
        _score_links(star_edges(blocks, key, "block").distinct(), profiles, key, fields)
    )
    odds = _estimate_prior_odds(links, n_pairs, max_odds)
    probability = match_probability(col("match_weight"), odds)
    return LinkageResult(
        fields, odds, links.withColumn("match_probability", probability)
    )


def match_probability(
    match_weight: float | Column, prior_odds: float
) -> float | Column:
    """Convert a match weight in bits to a match probability."""
    return 1 / (1 + 2.0**-match_weight / prior_odds)


def smoothed_share(count: float, total: float) -> float:
    """Return a proportion smoothed away from 0 and 1, so that no single field decides a match."""
    return (count + 0.5) / (total + 1)


def _unpivot_fields(records: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Unpivot non-null fields to (key, field, value) rows, replacing each value with its hash."""
    hashes = (when(isnotnull(name), xxhash64(name)).alias(name) for name in fields)
    return records.select(key, *hashes).unpivot(key, None, "field", "value").dropna()


def _estimate_field_models(
    frequencies: DataFrame, m_probs: Mapping[str, float]
) -> dict[str, FieldModel]:
    """Estimate u over all record pairs: n records sharing a value form n(n-1)/2 agreeing pairs."""
    n = col("n").cast("double")
    totals = (
        frequencies.groupBy("field").agg(F.sum(n * (n - 1) / 2), F.sum(n)).collect()
    )
    u_probs = {
        name: smoothed_share(n_agreeing, n_values * (n_values - 1) / 2)
        for name, n_agreeing, n_values in totals
    }
    return {
        name: FieldModel(m_probs[name], u_probs.get(name, m_probs[name]))
        for name in m_probs
    }


def _build_weighted_profiles(
    field_values: DataFrame,
    frequencies: DataFrame,
    key: str,
    fields: Mapping[str, FieldModel],
    n_records: int,
) -> DataFrame:
    """Return one row per record, with a struct of `value` and agreement weight `bits` per field.

    `bits` is null if the value is unique to the record.
    """
    with_counts = lookup_join(
        field_values, frequencies.where(col("n") > 1), ["field", "value"], "left"
    )

    def build_field_struct(name: str) -> Column:
        value, n = (
            F.max(when(col("field") == name, col(column))) for column in ("value", "n")
        )
        weight = F.log2(fields[name].m * n_records / (n - 1))
        return struct(value.alias("value"), weight.alias("bits")).alias(name)

    return with_counts.groupBy(key).agg(*map(build_field_struct, fields))


def _build_blocking_keys(
    profiles: DataFrame, key: str, fields: Mapping[str, FieldModel], min_bits: float
) -> DataFrame:
    """Return (key, block) for each minimal subset of a record's values that reaches `min_bits`.

    The subset must reach the threshold even if all other fields disagree.
    """
    subsets = explode(sequence(lit(1), lit(2 ** len(fields) - 1)))
    in_subset = {
        name: expr(f"bit_get(subset, {bit}) = 1") for bit, name in enumerate(fields)
    }
    weights, gains, values = [], [], []
    for name, model in fields.items():
        agreement_weight = col(f"{name}.bits")
        weights.append(
            when(in_subset[name], agreement_weight).otherwise(model.bits_if_different)
        )
        gains.append(when(in_subset[name], agreement_weight - model.bits_if_different))
        values.append(when(in_subset[name], col(f"{name}.value")))
    margin = reduce(add, weights) - min_bits
    return (
        profiles.withColumn("subset", subsets)
        .where((margin >= 0) & (margin < least(lit(float("inf")), *gains)))
        .select(key, xxhash64("subset", *values).alias("block"))
    )


def _score_links(
    links: DataFrame, profiles: DataFrame, key: str, fields: Mapping[str, FieldModel]
) -> DataFrame:
    """Sum the field weights of each link. A field that is null on either side contributes zero."""
    for side in "ab":
        side_profiles = profiles.select(
            col(key).alias(side), struct(*fields).alias(f"of_{side}")
        )
        links = lookup_join(links, side_profiles, [side])
    weights, agreeing_fields = {}, []
    for name, model in fields.items():
        is_equal = col(f"of_a.{name}.value") == col(f"of_b.{name}.value")
        weight = when(is_equal, col(f"of_a.{name}.bits")).when(
            ~is_equal, model.bits_if_different
        )
        weights[f"{name}_weight"] = weight.otherwise(0.0)
        agreeing_fields.append(when(is_equal, name))
    return links.withColumns(weights).select(
        "a",
        "b",
        concat_ws(",", *agreeing_fields).alias("agreeing_fields"),
        *weights,
        reduce(add, map(col, weights)).alias("match_weight"),
    )


def _estimate_prior_odds(links: DataFrame, n_pairs: float, max_odds: float) -> float:
    """Estimate the prior odds by expectation maximisation over match weights in 0.1-bit bins."""
    histogram = count_by(links, [F.round("match_weight", 1)], "n").collect()
    odds = max_odds
    for _ in range(_EM_STEPS):
        n_matches = sum(
            n * match_probability(weight, odds) for weight, n in sorted(histogram)
        )
        odds = min(max_odds, smoothed_share(n_matches, n_pairs))
    return odds
