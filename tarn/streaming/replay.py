"""Replay stored rows through a streaming job to simulate live ingestion."""

from collections.abc import Callable
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from tarn.model import HOUR_COLUMNS, Hour, TableSpec
from tarn.operators.partitions import collect_hours
from tarn.sources.lake import Lake
from tarn.streaming.runner import Pace


def replay(
    lake: Lake,
    spec: TableSpec,
    df: DataFrame,
    stream_job: Callable[[Lake, Pace], None],
    n_chunks: int = 2,
) -> None:
    """Append `df` to a table in chunks of whole hours, oldest first.

    After each chunk, `stream_job` resumes from its checkpoint, processes the new data and stops.
    Each month within a chunk is processed as one micro-batch.
    """
    hours = collect_hours(df)
    for chunk in batched(hours, max(1, ceil(len(hours) / n_chunks))):
        in_chunk = struct(*HOUR_COLUMNS).between(
            _hour_literal(chunk[0]), _hour_literal(chunk[-1])
        )
        lake.table(spec).append(df.where(in_chunk))
        stream_job(lake, Pace(period="month"))


def _hour_literal(hour: Hour) -> Column:
    return struct(*(lit(value).alias(name) for name, value in hour._asdict().items()))
