"""Erase users from the raw, silver, vault, quarantine and rollback archive tables.

Derived tables, such as the history or the user dimension, are not modified and must be rebuilt
afterwards. A raw file that lands during the run is left intact until the next run.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tarn.functions.hashing import hash_key
from tarn.functions.text import folded
from tarn.model import Hour, TableSpec
from tarn.operators.counting import count_by, total
from tarn.plans.messages import with_document
from tarn.plans.quarantine import QUARANTINE, has_quarantine
from tarn.plans.rollback import list_archive_specs
from tarn.plans.vault import insert_if_absent
from tarn.session import map_concurrently
from tarn.sources.hours import plan_write_batches
from tarn.sources.lake import Lake
from tarn.sources.rewrite import recover_table, rewrite_files, list_leftover_folders
from tarn.users import HUB, RAW, SATELLITE, SILVER, USER_FEED
from tarn.workspace import checkpoint

log = logging.getLogger(__name__)

ERASED_KEYS = TableSpec.at("dv/erased_keys", {"domain": "string", "user_hk": "string"})


class ErasureResult(NamedTuple):
    """A table's row counts before and after erasure, and the number of rows removed."""

    table_name: str
    n_before: int
    n_removed: int
    n_after: int


class ErasureIncomplete(Exception):
    """The rows were erased from the tables, but may remain in the leftover files in `copies`."""

    def __init__(self, erased: list[ErasureResult], copies: list[str]):
        super().__init__(
            f"erased rows may remain until these are removed: {', '.join(copies)}"
        )
        self.erased, self.copies = erased, copies


@dataclass(frozen=True)
class _ErasureTarget:
    """A table with personal data, and expressions for a row's user key and email domain match."""

    spec: TableSpec
    owner: Column
    matches: Column
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def marked(self, rows: DataFrame) -> DataFrame:
        prepared = self.prepare(rows) if self.prepare else rows
        marker_columns = self.owner.alias("_owner"), self.matches.alias("_matches")
        return prepared.select(*rows.columns, *marker_columns)


def erase_email_domain(lake: Lake, domain: str) -> list[ErasureResult]:
    """Erase all rows of users who ever had an email address at `domain`.

    A row without a user key is erased if its own email matches. The users' hash keys are persisted
    before anything is erased; otherwise an interrupted run could remove the only rows that
    identify those users to the next run.

    The library never deletes files it did not create. While replaced files or leftovers from
    interrupted writes exist, this raises `ErasureIncomplete` and lists them for the lake's owner.
    """
    if not domain.strip():
        raise ValueError("name the domain whose users are to be erased")

    def matches_domain(email_column: str) -> Column:
        suffix = folded(lit(f"@{domain}"))
        return coalesce(folded(email_column).endswith(suffix), lit(False))

    parse = partial(with_document, feed=USER_FEED.narrowed(["uuid", "email"]))
    raw_target = _ErasureTarget(
        RAW, hash_key("document.login.uuid"), matches_domain("document.email"), parse
    )
    vault_targets = [
        _ErasureTarget(HUB, col("user_hk"), lit(False)),
        _ErasureTarget(SATELLITE, col("user_hk"), matches_domain("email")),
    ]
    targets = [
        raw_target,
        _ErasureTarget(SILVER, hash_key("uuid"), matches_domain("email")),
        *vault_targets,
    ]
    targets += [
        replace(target, spec=spec)
        for target in vault_targets
        for spec in list_archive_specs(lake, target.spec)
    ]
    if has_quarantine(lake):
        targets.append(replace(raw_target, spec=QUARANTINE))
    counts_per_table = map_concurrently(
        lake.spark, lambda target: _count_rows_by_owner(lake, target), targets
    )
    erased_keys = _record_erased_keys(lake, counts_per_table, domain)
    targets_with_counts = zip(targets, counts_per_table)
    results = map_concurrently(
        lake.spark, lambda pair: _erase(lake, *pair, erased_keys), targets_with_counts
    )
    leftover_paths = []
    for target in targets:
        leftover_paths += lake.table(target.spec).leftovers() + list_leftover_folders(
            lake, target.spec
        )
    if leftover_paths:
        raise ErasureIncomplete(results, leftover_paths)
    return results


def _count_rows_by_owner(lake: Lake, target: _ErasureTarget) -> DataFrame:
    """Count rows by partition, owner and match flag, so planning needs only one table scan."""
    marked = target.marked(recover_table(lake, target.spec).read_or_empty())
    return checkpoint(
        count_by(marked, [*target.spec.partition_by, "_owner", "_matches"], "n")
    )


def _record_erased_keys(
    lake: Lake, counts_per_table: Sequence[DataFrame], domain: str
) -> DataFrame:
    """Persist the matched user keys and return all keys for `domain`, including earlier runs'."""
    matched_owners = (
        counts.where("_matches").select("_owner") for counts in counts_per_table
    )
    keys = reduce(DataFrame.union, matched_owners).dropna().toDF("user_hk")
    domain_keys = keys.withColumn("domain", lit(domain))
    insert_if_absent(lake, ERASED_KEYS, domain_keys, list(ERASED_KEYS.columns))
    recorded_keys = lake.read(ERASED_KEYS).where(col("domain") == domain)
    return recorded_keys.select(
        col("user_hk").alias("_owner"), lit(True).alias("_listed")
    )


def _with_erased_flag(marked: DataFrame, erased_keys: DataFrame) -> DataFrame:
    """Replace the `_owner` and `_matches` columns with an `_erased` flag."""
    should_erase = col("_matches") | isnotnull("_listed")
    flagged = marked.join(erased_keys, "_owner", "left").withColumn(
        "_erased", should_erase
    )
    return flagged.drop("_owner", "_matches", "_listed")


def _erase(
    lake: Lake, target: _ErasureTarget, owner_counts: DataFrame, erased_keys: DataFrame
) -> ErasureResult:
    """Rewrite a table that has rows to erase. If partitioned, rewrite only the affected hours."""
    spec, table = target.spec, lake.table(target.spec)
    aggregates = total("n").alias("n_before"), total("n", col("_erased")).alias(
        "n_erased"
    )
    partition_counts = (
        _with_erased_flag(owner_counts, erased_keys)
        .groupBy(*spec.partition_by)
        .agg(*aggregates)
        .collect()
    )
    affected_partitions = [row for row in partition_counts if row.n_erased]

    def drop_erased_rows(hours: Sequence[Hour]) -> None:
        stored = table.read_every_column(hours)
        retained = _with_erased_flag(target.marked(stored), erased_keys).where(
            "NOT _erased"
        )
        rewrite_files(lake, spec, stored, retained.drop("_erased"))

    if spec.partition_by:
        hours = sorted(Hour(*hour) for *hour, _, _ in affected_partitions)
        map_concurrently(lake.spark, drop_erased_rows, plan_write_batches(table, hours))
    elif affected_partitions:
        drop_erased_rows(())

    n_before = sum(row.n_before for row in partition_counts)
    n_erased = sum(row.n_erased for row in partition_counts)
    log.info("erased %d of %d row(s) from %s", n_erased, n_before, spec.name)
    return ErasureResult(spec.name, n_before, n_erased, table.read_or_empty().count())
