"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tarn.filesystem import Location

# Workspace subdirectory that `save` writes to.
SAVED_ROWS = "rows"

# Saved data is read back immediately; small row groups allow the files to be split evenly.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session in local mode may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is not None:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tarn-")


class Workspace:
    """A new, uniquely named directory. The library never deletes anything outside a workspace."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self.location = Location(
            spark, f"{parent or get_shared_folder(spark)}/{label}-{uuid4().hex}"
        )
        self.location.filesystem.mkdirs(self.location.hadoop_path)

    def save(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write `df` to the workspace as Parquet and return a DataFrame backed by those files."""
        path = (self.location / SAVED_ROWS).uri
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self, uri: str) -> None:
        """Delete this workspace or a subdirectory. Raise `PermissionError` for any other path."""
        target = Location(self._spark, uri)
        if not f"{target.uri}/".startswith(f"{self.location.uri}/"):
            raise PermissionError(
                f"{target.uri} was not made by this run and is left alone"
            )
        target.filesystem.delete(target.hadoop_path, True)

    def discard(self) -> None:
        self.remove(self.location.uri)

    def discard_on_exit(self) -> None:
        """Delete the workspace on application exit, since DataFrames may read it until then."""
        self.location.filesystem.deleteOnExit(self.location.hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` in the shared directory for reuse, truncating its lineage.

    Writing it as a table gives the optimizer accurate size statistics. `DataFrame.checkpoint`
    would propagate an estimate, which grows across iterative joins until query planning stalls.
    """
    workspace = Workspace(df.sparkSession, "checkpoint")
    workspace.discard_on_exit()
    return workspace.save(df)


@contextmanager
def scratch_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Like `checkpoint`, but deleted on context exit so long-running streams don't leak copies."""
    workspace = Workspace(df.sparkSession, "scratch")
    try:
        yield workspace.save(df)
    finally:
        workspace.discard()
