"""Helpers for running NumPy on Spark partitions in bounded memory and checkpointing long jobs."""

from collections.abc import Callable, Iterable, Iterator, Sized
from contextlib import ExitStack, contextmanager
from itertools import islice, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarn.workspace import Workspace

Built = TypeVar("Built")
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields batches as one sequence per `schema` column."""
    return _map_in_arrow(df, func, StructType.fromDDL(schema))


def with_batch_columns(
    df: DataFrame,
    input_cols: list[str],
    func: Callable[..., Iterable[tuple]],
    added_schema: str,
) -> DataFrame:
    """Add the columns in `added_schema`, replacing any with the same name, like `withColumns`.

    `func` receives each batch as one list per input column and yields one tuple per row.
    """
    added_fields = StructType.fromDDL(added_schema)
    fields = [*df.schema, *added_fields]
    added_index_by_name = {
        name.lower(): len(df.columns) + i for i, name in enumerate(added_fields.names)
    }
    output_indices = [
        added_index_by_name.get(field.name.lower(), i) for i, field in enumerate(fields)
    ]
    output_indices = list(dict.fromkeys(output_indices))
    input_indices = [
        [column.lower() for column in df.columns].index(name) for name in input_cols
    ]

    def add_columns(batches: Batches) -> Iterator[list]:
        for batch in filter(len, batches):
            results = func(*(batch.column(i).to_pylist() for i in input_indices))
            columns = [*batch.columns, *zip(*results)]
            yield [columns[i] for i in output_indices]

    # Rename columns by position, since Spark would parse a dot in a name as a nested field path.
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return _map_in_arrow(
        renamed, add_columns, StructType([fields[i] for i in output_indices])
    )


def _map_in_arrow(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    # Spark's default is too large: Python objects and NumPy temporaries multiply a batch's size.
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, "2m")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def broadcast_resource(
    spark: SparkSession, data: Any, factory: Callable[..., Built]
) -> Callable[[], Built]:
    """Broadcast bounded-size `data` and return a getter that lazily builds `factory(data)` in tasks.

    The resource is stored on the broadcast value, so all tasks in a Python worker share its caches.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_resource() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["data"])
        return state["built"]

    return get_resource


class BoundedCache(dict):
    """Memoizes a function for at most `capacity` keys. Long keys are not cached."""

    MAX_ARGUMENT_LENGTH = 48

    def __init__(self, func: Callable, capacity: int):
        self._function, self._capacity = func, capacity

    def __missing__(self, key: Sized):
        result = self._function(key)
        if len(self) >= self._capacity:
            # Frequent keys tend to appear early, so evict the newer half.
            oldest_entries = dict(islice(self.items(), self._capacity // 2))
            self.clear()
            self.update(oldest_entries)
        if len(key) <= self.MAX_ARGUMENT_LENGTH:
            self[key] = result
        return result


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by `key` so that no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal keys."""
    return pairwise(run_bounds(keys).tolist())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query in this context finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, until: ExitStack | None = None) -> DataFrame:
    """Checkpoint `df` to shared storage, where it survives executor loss, and read it back.

    Its shuffle files are cleaned up, so a job only needs enough disk for its largest step. The data
    is retained until the `until` stack closes or, by default, until the application exits.
    """
    workspace = Workspace(df.sparkSession, "step")
    workspace.discard_on_exit()
    if until is not None:
        until.callback(workspace.discard)
    with shuffles_freed(df.sparkSession):
        return workspace.save(df, "zstd")
