"""Lake exports and the working copies created from them.

An export is a directory with one `<table name>.parquet` per table. Reports read it directly. Jobs
that write use a working copy, so they can be tested on real data without modifying it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.model import TableSpec
from tarn.session import map_concurrently
from tarn.sources.lake import Lake
from tarn.sources.table import Source
from tarn.workspace import Workspace


def get_export_source(spark: SparkSession, export: str, spec: TableSpec) -> Source:
    return Source(spark, spec, f"{export}/{spec.name}.parquet")


def read_export(spark: SparkSession, export: str, spec: TableSpec) -> DataFrame:
    """Read a full table from an export."""
    return get_export_source(spark, export, spec).read()


class WorkingCopy(Lake):
    """A temporary lake in the cluster's shared directory, seeded with tables from an export.

    Tables in `copy` are written to their standard paths. Tables in `link` are read directly from
    the export, which avoids copying tables that a job does not modify.
    """

    def __init__(
        self,
        spark: SparkSession,
        export: str,
        copy: Sequence[TableSpec] = (),
        link: Sequence[TableSpec] = (),
    ):
        self.workspace = Workspace(spark, "lake")
        self.workspace.discard_on_exit()
        super().__init__(spark, self.workspace.location.uri)
        self._linked = {
            spec.name: get_export_source(spark, export, spec) for spec in link
        }
        map_concurrently(
            spark,
            lambda spec: self.table(spec).overwrite(read_export(spark, export, spec)),
            copy,
        )

    def release(self, uri: str) -> None:
        """Delete the directory, which is safe because this run created the entire working copy."""
        self.workspace.remove(uri)

    def source(self, spec: TableSpec) -> Source:
        return self._linked.get(spec.name) or self.table(spec)
