"""A data lake of Parquet tables under a single root URI."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tarn.filesystem import Location
from tarn.model import Feed, Field, TableSpec
from tarn.sources.store import ObjectStore
from tarn.sources.table import Source, Table
from tarn.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class Lake:
    """Provides access to the tables under `root`, a path or any Hadoop-compatible URI."""

    def __init__(
        self, spark: SparkSession, root: str, store: ObjectStore | None = None
    ):
        if urlsplit(root).password is not None:
            raise ValueError(
                "a root URI ends up in logs; pass credentials in an ObjectStore"
            )
        if store is not None:
            store.attach(spark, root)
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, including columns added by schema evolution in this lake."""
        spec = spec.with_columns(
            {field.name: field.type for field in self.added_fields(spec)}
        )
        rewrites_uri = f"{self.root}/_rewrites/{spec.name}"
        return Table(self.spark, spec, f"{self.root}/{spec.folder}", rewrites_uri)

    def feed(self, feed: Feed) -> Feed:
        """Return `feed` extended with the fields added to its silver table in this lake."""
        return feed.widened(self.added_fields(feed.silver))

    def added_fields(self, spec: TableSpec) -> list[Field]:
        """Return the payload fields registered for a table by `add_fields`, in order."""
        folder = self._schema_folder(spec)
        migrations = (
            json.loads((folder / name).read_text())
            for name in sorted(folder.glob("*.json"))
        )
        return [Field(**field) for migration in migrations for field in migration]

    def add_fields(self, spec: TableSpec, fields: Sequence[Field]) -> None:
        """Register new fields in a table's schema so later reads and writes preserve them."""
        existing_fields = self.added_fields(spec)
        folder = self._schema_folder(spec)
        if new_fields := [field for field in fields if field not in existing_fields]:
            if conflicts := {field.name for field in new_fields} & {
                field.name for field in existing_fields
            }:
                raise ValueError(
                    f"{spec.name} fills {sorted(conflicts)} from other members"
                )
            temp_file = folder / f".{uuid4().hex}"
            temp_file.write_text(json.dumps(list(map(asdict, new_fields))))
            temp_file.move_to(folder / f"{len(existing_fields):05d}.json")

    def _schema_folder(self, spec: TableSpec) -> Location:
        return Location(self.spark, f"{self.root}/_schemas/{spec.name}")

    def source(self, spec: TableSpec) -> Source:
        """Return the table as a source for jobs that read it in full without modifying it."""
        return self.table(spec)

    def versioned(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.table(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.source(spec).read()

    def release(self, uri: str) -> None:
        """Notify the lake owner that a folder is no longer needed and can be deleted."""
        log.warning("%s holds replaced files and can be removed", uri)

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Create or fully overwrite a table, then read it back."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()
