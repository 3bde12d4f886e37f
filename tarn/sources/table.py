"""Read and write a single Parquet table."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql.functions import count, format_string, lit

from tarn.filesystem import Location
from tarn.model import TableSpec
from tarn.operators.shaping import conform_to_schema, create_empty_df

Partition = Sequence[int]

# A corrupt or missing file must fail the job, regardless of the session configuration.
STRICT_READS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Spark stages new partitions in a folder named with this prefix followed by the write ID.
STAGING_PREFIX = ".spark-staging-"

# Marker files that a rewrite creates in its run folder before and after switching a table's files.
SWITCH_BEGUN = "_SWITCH_BEGUN"
SWITCH_ENDED = "_SWITCH_ENDED"


class UnfinishedRewrite(Exception):
    """Raised when a table has a mix of old and new files, so a read would be inconsistent."""


@dataclass(frozen=True)
class Source:
    """A read-only table.

    Reads use the declared schema, which avoids inferring it from Parquet footers. Columns added
    after a file was written are read as null for that file.
    """

    spark: SparkSession
    spec: TableSpec
    uri: str

    @property
    def location(self) -> Location:
        return Location(self.spark, self.uri)

    def exists(self) -> bool:
        return self.location.exists()

    def read(self) -> DataFrame:
        """Read the full table. Raises if the table does not exist."""
        return self._in_order(self._scan(self._reader(), self.uri))

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate."""
        return (
            self.read()
            if self.exists()
            else create_empty_df(self.spark, self.spec.columns)
        )

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, skipping any that do not exist."""
        values = ", ".join(
            f"({', '.join(map(str, partition))})" for partition in partitions
        )
        columns = ", ".join(self.spec.partition_by)
        return self.read().where(f"({columns}) IN ({values})" if values else "false")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.spec.ddl).options(**STRICT_READS)

    def _scan(self, reader: DataFrameReader, *uris: str) -> DataFrame:
        return reader.parquet(*uris)

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.spec.columns))


@dataclass(frozen=True)
class Table(Source):
    """A writable lake table. Plain Parquet has no locking, so only one job may write at a time.

    `rewrites` is the folder where rewrites of this table stage their files.
    """

    rewrites: str

    def unfinished_switches(self) -> list[str]:
        """Return the run IDs of rewrites whose file switch has started but not completed."""
        markers = Location(self.spark, self.rewrites).glob("*/_SWITCH_*")
        run_ids = {marker.partition("/")[0] for marker in markers}
        return sorted(
            run_id for run_id in run_ids if f"{run_id}/{SWITCH_ENDED}" not in markers
        )

    def require_settled(self) -> None:
        """Raise if an unfinished rewrite may have made the preceding file listing inconsistent."""
        if self.unfinished_switches():
            raise UnfinishedRewrite(
                f"{self.spec.name} is being rewritten; if that job has stopped, run finish-rewrites"
            )

    def _scan(self, reader: DataFrameReader, *uris: str) -> DataFrame:
        df = reader.parquet(*uris)
        self.require_settled()
        return df

    def partition_uri(self, partition: Partition) -> str:
        return f"{self.uri}/{self.spec.partition_folder(partition)}"

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in `df`, sorted: one small tuple per partition."""
        return sorted(
            map(tuple, df.select(*self.spec.partition_by).distinct().collect())
        )

    def existing(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Filter `partitions` to those whose folder exists."""
        root = self.location
        return [
            partition
            for partition in partitions
            if (root / self.spec.partition_folder(partition)).exists()
        ]

    def leftovers(self) -> list[str]:
        """List non-empty hidden files and folders, e.g. from failed writes, which readers ignore."""
        root = self.location
        depths = range(len(self.spec.partition_by) + 1)
        hidden_paths = [
            root / name
            for depth in depths
            for name in root.glob("*=*/" * depth + "[._]*")
        ]
        return [path.uri for path in hidden_paths if path.holds_bytes()]

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, skipping missing ones. No other folders are listed."""
        return self.read_folders(self.existing(partitions))

    def read_folders(self, partitions: Iterable[Partition]) -> DataFrame:
        """Like `read_partitions`, but raise if a partition folder is missing."""
        folders = [
            self.partition_uri(partition) for partition in dict.fromkeys(partitions)
        ]
        if not folders:
            return create_empty_df(self.spark, self.spec.columns)
        return self._in_order(
            self._scan(self._reader().option("basePath", self.uri), *folders)
        )

    def read_every_column(self, partitions: Iterable[Partition] = ()) -> DataFrame:
        """Read the table or the given partitions, merging schemas to include undeclared columns.

        Jobs that rewrite files use this to avoid dropping those columns.
        """
        folders = [self.partition_uri(partition) for partition in partitions] or [
            self.uri
        ]
        reader = self.spark.read.options(
            mergeSchema=True, basePath=self.uri, **STRICT_READS
        )
        df = self._scan(reader, *folders)
        missing_columns = self.spec.columns.keys() - set(df.columns)
        filled_df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
        return conform_to_schema(filled_df, self.with_columns_of(df).spec.columns)

    def data_files(self, folder: str) -> list[str]:
        """Return the sorted URIs of the files visible to readers under one folder of the table."""
        reader = self._reader().option("recursiveFileLookup", True)
        return sorted(self._scan(reader, f"{self.uri}/{folder}").inputFiles())

    def read_stream(self, folder: str, max_files: int | None = None) -> DataFrame:
        """Stream a folder such as year=2026/month=09, with at most `max_files` per micro-batch."""
        # By default, Spark skips files more than a week older than the newest one.
        reader = self.spark.readStream.options(maxFileAge="36500d", **STRICT_READS)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        partition_literals = {
            name: lit(int(value))
            for name, value in re.findall("([^/=]+)=([^/]*)", folder)
        }
        # Micro-batches put partition columns last, even if the stream started on an empty folder.
        column_names = sorted(
            self.spec.columns, key=lambda name: name in self.spec.partition_by
        )
        read_columns = {
            name: self.spec.columns[name]
            for name in column_names
            if name not in partition_literals
        }
        reader = reader.schema(replace(self.spec, columns=read_columns).ddl)
        return self._in_order(
            reader.parquet(f"{self.uri}/{folder}").withColumns(partition_literals)
        )

    def with_columns_of(self, df: DataFrame) -> Table:
        """Return a copy whose schema includes the extra columns of `df`, so writes preserve them."""
        extra_columns = {
            name: dtype for name, dtype in df.dtypes if name not in self.spec.columns
        }
        return replace(self, spec=self.spec.with_columns(extra_columns))

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the row count observed during the write."""
        observation = Observation()
        observed_df = self._arranged(df).observe(
            observation, count("*").alias("n_rows")
        )
        # Hadoop commits every finished task it finds under the job's attempt ID. With the default
        # ID, 0, task output left by a killed append would be committed as extra rows.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        self._writer(observed_df).options(**attempt_options).mode("append").parquet(
            self.uri
        )
        return observation.get["n_rows"]

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Create or fully overwrite the table. See `overwrite_partitions` for `arranged`."""
        self._replace(df if arranged else self._arranged(df), "static")

    def overwrite_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark writes to a staging folder and moves the partitions into place once all are complete.
        Set `arranged` if `df` is already partitioned for writing, to skip the rebalance.
        """
        if not self.spec.partition_by:
            raise ValueError(f"{self.spec.name} has no partitions")
        self._replace(df if arranged else self._arranged(df), "dynamic")

    def overwrite_with_nothing(self, partitions: Iterable[Partition]) -> None:
        """Truncate the given partitions, which `overwrite_partitions` cannot do."""
        empty_df = create_empty_df(self.spark, self.spec.columns).drop(
            *self.spec.partition_by
        )
        for partition in partitions:
            empty_df.write.mode("overwrite").parquet(self.partition_uri(partition))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files and split skewed partitions."""
        return (
            df.hint("rebalance", *self.spec.partition_by)
            if self.spec.partition_by
            else df
        )

    def _replace(self, df: DataFrame, mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", mode)
        writer.mode("overwrite").parquet(self.uri)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        padded_columns = {
            name: format_string("%02d", name) for name in self.spec.padded
        }
        df = conform_to_schema(df, self.spec.columns).withColumns(padded_columns)
        return df.write.partitionBy(*self.spec.partition_by)
