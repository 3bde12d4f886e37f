"""Shared streaming utilities: per-period file streams and idempotent message processing.

Spark's file source lists its entire directory on every trigger and tracks every file it has seen.
To bound that cost, each landing period has its own stream and checkpoint, and only one stream runs
at a time.

After a failure, the incomplete batch is replayed before any other, so every batch function in this
package must be idempotent, even if the previous attempt only partially completed.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import count
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tarn.filesystem import Location
from tarn.model import (
    HOUR_COLUMNS,
    HOUR_TYPES,
    LANDED_MESSAGE_KEY,
    MESSAGE_TYPES,
    Hour,
    TableSpec,
)
from tarn.operators.joins import distinct_new_rows, filter_new_rows
from tarn.operators.partitions import collect_hours
from tarn.sources.lake import Lake
from tarn.sources.table import Table
from tarn.workspace import scratch_copy

OnBatch = Callable[[DataFrame], None]

# Number of most recent periods listed on every trigger. Older periods are retired once processed.
OPEN_PERIODS = 2

_RETIRED = "_RETIRED"
_READ = "_READ_"
_LAST_BEGUN = "_LAST_BEGUN"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a file stream.

    With an `interval` in seconds, the stream runs until `stop` is set. Otherwise it processes the
    available files and returns. `max_files` limits the batch size, and `period` is the partition
    level that gets its own stream. Retired periods are rescanned for late-arriving files at
    startup and then every `sweep_every` triggers, or never if that is 0.
    """

    interval: float | None = None
    max_files: int | None = None
    period: str = "day"
    sweep_every: int = 60
    stop: Event = field(default_factory=Event)


AVAILABLE_NOW = Pace()


def run_stream(
    lake: Lake, name: str, source: TableSpec, on_batch: OnBatch, trigger: Pace
) -> None:
    """Pass each file of a table to `on_batch` once, resuming from the checkpoints under `name`."""
    checkpoint_root = Location(lake.spark, f"{lake.root}/_streams/{name}")
    checkpoints = _PeriodCheckpoints(lake.table(source), checkpoint_root, trigger)
    checkpoints.resume(on_batch)
    for iteration in count():
        checkpoints.take_new_files(
            on_batch, trigger.sweep_every > 0 and iteration % trigger.sweep_every == 0
        )
        if trigger.interval is None or trigger.stop.wait(trigger.interval):
            return


class _PeriodCheckpoints:
    """Manages a checkpoint directory of the same name for each period partition of a table."""

    def __init__(self, table: Table, checkpoint_root: Location, trigger: Pace):
        self._table = table
        self._progress = checkpoint_root
        self._max_files = trigger.max_files
        self._pattern = "/".join(
            f"{name}=*"
            for name in HOUR_COLUMNS[: HOUR_COLUMNS.index(trigger.period) + 1]
        )

    def resume(self, on_batch: OnBatch) -> None:
        """Complete the period in which an earlier run may have stopped."""
        marker = self._progress / _LAST_BEGUN
        if marker.exists() and (period := marker.read_text()) in self._oldest_first():
            self._drain(period, on_batch)

    def take_new_files(self, on_batch: OnBatch, include_retired: bool) -> None:
        periods = self._oldest_first()
        retired_markers = set(self._progress.glob(f"{self._pattern}/{_RETIRED}"))
        for period in periods:
            is_retired = f"{period}/{_RETIRED}" in retired_markers
            if include_retired or not is_retired:
                self._drain(period, on_batch)
            if not is_retired and period not in periods[-OPEN_PERIODS:]:
                (self._progress / period).mark(_RETIRED)

    def _oldest_first(self) -> list[str]:
        folders = self._table.location.glob(self._pattern)
        return sorted(
            folders, key=lambda folder: list(map(int, re.findall("[0-9]+", folder)))
        )

    def _drain(self, period: str, on_batch: OnBatch) -> None:
        """Run a period's stream to completion, unless this exact file set was already processed."""
        checkpoint_dir = self._progress / period
        read_marker = (
            _READ
            + sha256("\n".join(self._table.data_files(period)).encode()).hexdigest()
        )
        if (checkpoint_dir / read_marker).exists():
            return
        (self._progress / _LAST_BEGUN).write_text(period)
        writer = self._table.read_stream(period, self._max_files).writeStream
        writer = writer.foreachBatch(lambda batch_df, _: on_batch(batch_df)).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=checkpoint_dir.uri).awaitTermination()
        checkpoint_dir.mark(read_marker)
        (self._progress / _LAST_BEGUN).write_text("")


def append_new_messages(
    table: Table, messages_df: DataFrame, hours: Sequence[Hour]
) -> int:
    """Append messages not yet in the table. They must be distinct and have landed in `hours`.

    Deduplicates against the target table, reading only the partitions for these hours. Spark's
    streaming state would have to grow without bound, or evict hours and drop their late files.
    """
    existing_df = table.read_partitions(hours)
    return table.append(filter_new_rows(messages_df, existing_df, LANDED_MESSAGE_KEY))


def update_state(
    lake: Lake, spec: TableSpec, batch_df: DataFrame, update_fn: Callable[..., None]
) -> None:
    """Update a keyed state table with the landed messages that no earlier batch has processed.

    `update_fn` receives those messages, the current state for their keys and a callback that
    upserts the changed rows. A ledger records the table version that applied each message, so
    replayed batches and the new files of a rebuilt hour are not double-counted.
    """
    state_table = lake.versioned(spec)
    ledger_columns = {**HOUR_TYPES, **MESSAGE_TYPES, "version": "bigint"}
    ledger = lake.table(
        TableSpec.at(f"{spec.folder}_ledger", ledger_columns, HOUR_COLUMNS)
    )
    version = state_table.next_version()
    processed_df = ledger.read_partitions(collect_hours(batch_df)).where(
        col("version") < version
    )
    with scratch_copy(
        distinct_new_rows(batch_df, processed_df, LANDED_MESSAGE_KEY)
    ) as messages_df:
        if ledger.append(messages_df.withColumn("version", lit(version))):
            with state_table.rows_for(messages_df) as state_df:
                update_fn(
                    messages_df,
                    state_df,
                    lambda changed_df: state_table.upsert(changed_df, version),
                )
