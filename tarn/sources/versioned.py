"""A versioned table that stays readable during writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tarn.operators.joins import lookup_join, rows_near
from tarn.operators.shaping import create_empty_df
from tarn.sources.table import Table

# Upserts are compacted when there are this many, or when they exceed the base snapshot in size.
MAX_UPSERTS = 100

_SLOTS = ("a", "b")
_MARKER = "_version_"
_UPSERTS = "_upserts"
_VERSION = "version"


class VersionedTable:
    """A table whose snapshots alternate between two folders (slots).

    A version is committed only once its numbered marker exists. It can therefore be computed from
    the current version, and failed writes are invisible to readers. A DataFrame read from the table
    stays valid until the version after next is written.
    """

    def __init__(self, table: Table):
        self._table = table
        self._location = table.location

    def version(self) -> int | None:
        """Return the current version number, or None if nothing has been committed."""
        return max(self._current()[1], default=None)

    def next_version(self) -> int:
        return self._following(self._current()[1], None)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been committed."""
        slot, versions = self._current()
        if slot is None:
            return create_empty_df(self._table.spark, self._table.spec.columns)
        if len(versions) == 1:
            return self._base(slot).read()
        return self._newest(self._all_versions(slot, versions), versions[0])

    @contextmanager
    def rows_for(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the current rows for the keys in `batch_df`, which must be materialized.

        The result may include a few other keys. The table is scanned but not shuffled.
        """
        slot, versions = self._current()
        has_upserts = len(versions) > 1
        existing_df = self._all_versions(slot, versions) if has_upserts else self.read()
        with rows_near(existing_df, batch_df, self._table.spec.key) as candidates_df:
            yield (
                self._newest(candidates_df, versions[0])
                if has_upserts
                else candidates_df
            )

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Commit `df` as a full snapshot, at the next version or at a given higher `version`."""
        slot, versions = self._current()
        new_version = self._following(versions, version)
        inactive_slot = next(name for name in _SLOTS if name != slot)
        self._base(inactive_slot).overwrite(df)
        (self._location / inactive_slot).mark(f"{_MARKER}{new_version}")

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert `updates_df`, replacing all existing rows with matching keys.

        Usually only the updates are written, as a delta that is merged on read, so the cost of a
        small batch does not grow with the table.
        """
        if not self._table.spec.key:
            raise ValueError(f"{self._table.spec.name} has no key")
        slot, versions = self._current()
        new_version = self._following(versions, version)
        if slot is None:
            self.publish(updates_df, new_version)
            return
        needs_compaction = len(versions) > MAX_UPSERTS or self._is_mostly_upserts(slot)
        replace(
            self._table, uri=self._upserts(slot).partition_uri([new_version])
        ).overwrite(updates_df)
        if needs_compaction:
            all_versions_df = self._all_versions(slot, [*versions, new_version])
            self.publish(self._newest(all_versions_df, versions[0]), new_version)
        else:
            (self._location / slot).mark(f"{_MARKER}{new_version}")

    def _current(self) -> tuple[str | None, list[int]]:
        """Return the active slot and its versions in order: the base snapshot, then its upserts."""
        markers = (
            path.split(f"/{_MARKER}") for path in self._location.glob(f"?/{_MARKER}*")
        )
        commits = sorted((int(version), slot) for slot, version in markers)
        active_slot = commits[-1][1] if commits else None
        return active_slot, [
            version for version, slot in commits if slot == active_slot
        ]

    def _following(self, versions: list[int], requested_version: int | None) -> int:
        next_version = versions[-1] + 1 if versions else 0
        if requested_version is not None and requested_version < next_version:
            raise ValueError(
                f"{self._table.spec.name} is already at version {next_version - 1}"
            )
        return next_version if requested_version is None else requested_version

    def _is_mostly_upserts(self, slot: str) -> bool:
        folder = self._location / slot
        return 2 * (folder / _UPSERTS).size() > folder.size()

    def _all_versions(self, slot: str, versions: list[int]) -> DataFrame:
        base_df = self._base(slot).read().withColumn(_VERSION, lit(versions[0]))
        return base_df.union(
            self._upserts(slot).read_folders((version,) for version in versions[1:])
        )

    def _newest(self, df: DataFrame, base_version: int) -> DataFrame:
        spec, version = self._table.spec, col(_VERSION)
        upserts_by_key = df.where(version > base_version).groupBy(*spec.key)
        joined_df = lookup_join(
            df, upserts_by_key.agg(F.max(version).alias("_newest")), spec.key, "left"
        )
        return joined_df.where(version == coalesce("_newest", version)).select(
            *spec.columns
        )

    def _base(self, slot: str) -> Table:
        return replace(self._table, uri=f"{self._table.uri}/{slot}")

    def _upserts(self, slot: str) -> Table:
        versioned_spec = self._table.spec.with_columns({_VERSION: "bigint"})
        spec = replace(versioned_spec, partition_by=(_VERSION,))
        return replace(
            self._table, spec=spec, uri=f"{self._table.uri}/{slot}/{_UPSERTS}"
        )
