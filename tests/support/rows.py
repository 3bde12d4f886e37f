"""Builders for small test tables. All people, addresses and keys in the tests are synthetic."""

import json
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tarn import Hour, Lake
from tarn.model import TableSpec
from tarn.users import ATTRIBUTES

EIGHT, NINE, TEN, ELEVEN = (Hour(2026, 9, 30, hour) for hour in range(8, 12))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


EARLIER_RUN = utc(2026, 9, 1)
FIRST_RUN = utc(2026, 10, 3, 6)
SECOND_RUN = utc(2026, 10, 3, 7)

PROFILE = {
    "gender": "female",
    "first_name": "Ada",
    "last_name": "Stone",
    "email": "ada@example.com",
    "country": "Norway",
    "city": "Oslo",
    "registered_date": utc(2015, 3, 4, 5, 6, 7, 120_000),
    "dob_date": utc(1950, 1, 2, 3, 4, 5),
}


def sha256_hex(text: str | None) -> str | None:
    return None if text is None else sha256(text.encode()).hexdigest()


def compute_hashdiff(profile: dict) -> str:
    def format_value(value: str | datetime) -> str:
        if isinstance(value, str):
            return value
        return f"{value:%Y-%m-%d %H:%M:%S}" + f".{value:%f}".rstrip("0").rstrip(".")

    values = (profile[name] for name in ATTRIBUTES)
    return sha256_hex(
        "|".join(format_value(value) for value in values if value is not None)
    )


def make_payload(
    uuid: object = "u-1", extra: dict | None = None, **overrides: object
) -> str:
    """Build a user's JSON payload from `PROFILE` with the given field overrides."""
    profile = PROFILE | overrides
    payload = {
        "gender": profile["gender"],
        "name": {"first": profile["first_name"], "last": profile["last_name"]},
        "location": {"country": profile["country"], "city": profile["city"]},
        "email": profile["email"],
        "login": {"uuid": uuid},
        "registered": {"date": profile["registered_date"]},
        "dob": {"date": profile["dob_date"]},
    }
    return json.dumps(payload | (extra or {}), default=datetime.isoformat)


def _delivery_metadata(offset: int, landed: Hour) -> dict:
    kafka_timestamp = utc(*landed) + timedelta(seconds=offset % 3600)
    kafka_metadata = {
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": kafka_timestamp,
    }
    return kafka_metadata | landed._asdict()


def raw_row(
    offset: int, text: str | None = make_payload(), landed: Hour = NINE, **overrides
) -> dict:
    return (
        {"payload": text, "kafka_key": "ada"}
        | _delivery_metadata(offset, landed)
        | overrides
    )


def silver_row(
    offset: int, uuid: str | None = "u-1", landed: Hour = NINE, **overrides
) -> dict:
    audit_fields = {"ingest_dts": EARLIER_RUN, "record_source": "an earlier run"}
    return (
        {"uuid": uuid}
        | PROFILE
        | _delivery_metadata(offset, landed)
        | audit_fields
        | overrides
    )


def hub_row(uuid: str | None, loaded: datetime = EARLIER_RUN, **overrides) -> dict:
    keys = {"user_hk": sha256_hex(uuid), "user_bk": uuid}
    return keys | {"load_dts": loaded, "record_source": "an earlier run"} | overrides


def satellite_row(
    uuid: str | None, loaded: datetime = EARLIER_RUN, **overrides
) -> dict:
    profile = PROFILE | overrides
    metadata = {
        "user_hk": sha256_hex(uuid),
        "load_dts": loaded,
        "hashdiff": compute_hashdiff(profile),
    }
    return metadata | profile


def create_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows))


def folder(lake: Lake, spec: TableSpec, partition: tuple = ()) -> Path:
    return Path(
        lake.root, spec.folder, spec.partition_folder(partition) if partition else ""
    )


def write_partition_files(lake: Lake, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Append the rows as one Parquet file per partition, simulating a non-Spark writer."""
    partitions = defaultdict(list)
    for row in rows:
        partitions[tuple(row[name] for name in spec.partition_by)].append(row)
    for partition, partition_rows in partitions.items():
        path = folder(lake, spec, partition) / f"batch-{uuid4()}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(spec, partition_rows).drop_columns(
                list(spec.partition_by)
            ),
            path,
        )


def write_corrupt_file(lake: Lake, spec: TableSpec, partition: tuple = ()) -> Path:
    """Add an intentionally corrupt file to a table and return its path."""
    path = folder(lake, spec, partition) / "damaged.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("made up for the test; this is not Parquet")
    return path


def get_file_mtimes(root: Path | str) -> dict[str, int]:
    """Return the modification time of every file under `root`, for detecting changes."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }
