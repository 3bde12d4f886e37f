"""Specs for tables, feeds and Data Vault entities. `tarn.users` instantiates them for profiles."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

HOUR_COLUMNS = ("year", "month", "day", "hour")
DAY_COLUMNS = HOUR_COLUMNS[:3]
MESSAGE_KEY = ("kafka_partition", "kafka_offset")
LANDED_MESSAGE_KEY = (*HOUR_COLUMNS, *MESSAGE_KEY)

HOUR_TYPES = dict.fromkeys(HOUR_COLUMNS, "int")
MESSAGE_TYPES = {"kafka_partition": "int", "kafka_offset": "bigint"}
KAFKA_TYPES = {**MESSAGE_TYPES, "kafka_timestamp": "timestamp"}


class Hour(NamedTuple):
    """The hourly partition a message landed in. Instances sort chronologically."""

    year: int
    month: int
    day: int
    hour: int

    @classmethod
    def checked(
        cls, year: int | str, month: int | str, day: int | str, hour: int | str
    ) -> Hour:
        """Build an hour from integers or digit strings such as "09", and reject anything else."""
        values = (year, month, day, hour)
        for name, value in zip(cls._fields, values):
            if not re.fullmatch("[0-9]+", str(value)):
                raise ValueError(f"{name} must be a whole number, not {value!r}")
        return cls(*map(int, values))

    @classmethod
    def of(cls, timestamp: datetime) -> Hour:
        """Return the UTC hour containing `timestamp`."""
        return cls(*timestamp.utctimetuple()[:4])

    @classmethod
    def parse(cls, text: str) -> Hour:
        """Parse an hour in YYYY-MM-DDTHH format, e.g. 2026-09-30T09."""
        match = re.fullmatch("([0-9]+)-([0-9]+)-([0-9]+)T([0-9]+)", text)
        if match is None:
            raise ValueError(f"an hour is written as YYYY-MM-DDTHH, not as {text!r}")
        return cls(*map(int, match.groups()))

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}-{self.day:02d}T{self.hour:02d}"


def format_hours(hours: Sequence[Hour]) -> str:
    """Format sorted hours for logging, collapsing consecutive same-day hours: 2026-09-30T09-11."""
    ranges: list[list[Hour]] = []
    for hour in hours:
        if not ranges or ranges[-1][-1] != hour._replace(hour=hour.hour - 1):
            ranges.append([])
        ranges[-1].append(hour)
    return " ".join(
        f"{first}-{rest[-1].hour:02d}" if rest else str(first)
        for first, *rest in ranges
    )


@dataclass(frozen=True)
class TableSpec:
    """A Parquet table definition: its path relative to the lake root, columns and SQL types.

    `padded` lists the partition columns that are zero-padded to two digits in directory names.
    `key` lists the columns used to match rows in an upsert.
    """

    name: str
    folder: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    padded: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @classmethod
    def at(
        cls,
        folder: str,
        columns: Mapping[str, str],
        partition_by: tuple[str, ...] = (),
        key: tuple[str, ...] = (),
    ) -> TableSpec:
        """Create a table spec named after the last path segment of `folder`."""
        return cls(folder.rpartition("/")[2], folder, columns, partition_by, key=key)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def partition_folder(self, values: Sequence[int]) -> str:
        """Return a partition's path relative to the table root."""
        return "/".join(
            f"{name}={value:02d}" if name in self.padded else f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )

    def with_columns(self, columns: Mapping[str, str]) -> TableSpec:
        return replace(self, columns={**self.columns, **columns})


@dataclass(frozen=True)
class Field:
    """A silver column and the dotted path of its source JSON field."""

    name: str
    path: str
    is_timestamp: bool = False

    @classmethod
    def parse(cls, text: str) -> Field:
        """Read a text field that is written as postcode=location.postcode."""
        if not re.fullmatch(r"\w+=\w+(\.\w+)*", text):
            raise ValueError(f"a field is written as COLUMN=JSON.PATH, not as {text!r}")
        return cls(*text.split("="))

    @property
    def type(self) -> str:
        return "timestamp" if self.is_timestamp else "string"


@dataclass(frozen=True)
class Feed:
    """A raw table of JSON messages and the silver table derived from it."""

    raw: TableSpec
    silver: TableSpec
    fields: tuple[Field, ...]
    record_source: str

    def widened(self, fields: Sequence[Field]) -> Feed:
        """Return a copy with extra payload fields in silver, skipping fields already present."""
        fields = [field for field in fields if field not in self.fields]
        names = [
            *{**self.raw.columns, **self.silver.columns},
            *(field.name for field in fields),
        ]
        if duplicates := [
            name for name, n in Counter(map(str.lower, names)).items() if n > 1
        ]:
            raise ValueError(
                f"the feed of {self.silver.name} already has the columns {duplicates}"
            )
        silver = self.silver.with_columns({field.name: field.type for field in fields})
        return replace(self, silver=silver, fields=(*self.fields, *fields))

    def narrowed(self, names: Collection[str]) -> Feed:
        """Return a copy with only the named fields, to speed up parsing."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )


@dataclass(frozen=True)
class Hub:
    """A hub with one row per business key. `business_key` maps hub columns to silver columns."""

    folder: str
    hash_key: str
    business_key: Mapping[str, str]
    record_source: str

    @property
    def table(self) -> TableSpec:
        key_columns = dict.fromkeys((self.hash_key, *self.business_key), "string")
        return TableSpec.at(
            self.folder,
            {**key_columns, "load_dts": "timestamp", "record_source": "string"},
        )


@dataclass(frozen=True)
class Satellite:
    """A satellite with one row per distinct combination of `attributes` seen for each `hub` key."""

    folder: str
    hub: Hub
    attributes: Mapping[str, str]

    @property
    def key(self) -> tuple[str, str]:
        return self.hub.hash_key, "hashdiff"

    @property
    def table(self) -> TableSpec:
        system_columns = {
            self.hub.hash_key: "string",
            "load_dts": "timestamp",
            "hashdiff": "string",
        }
        return TableSpec.at(self.folder, {**system_columns, **self.attributes})

    def part(self, folder: str, attributes: Sequence[str]) -> Satellite:
        """Return a satellite on the same hub with a subset of the attributes."""
        return Satellite(
            folder, self.hub, {name: self.attributes[name] for name in attributes}
        )


@dataclass(frozen=True)
class Link:
    """A link with one row per observed combination of keys from `hubs`."""

    folder: str
    hash_key: str
    hubs: tuple[Hub, ...]
    record_source: str

    @property
    def table(self) -> TableSpec:
        key_columns = dict.fromkeys(
            (self.hash_key, *(hub.hash_key for hub in self.hubs)), "string"
        )
        return TableSpec.at(
            self.folder,
            {**key_columns, "load_dts": "timestamp", "record_source": "string"},
        )


@dataclass(frozen=True)
class Mart:
    """A data mart of row counts by `dimensions`, stored in the column named by `measure`."""

    folder: str
    dimensions: Mapping[str, str]
    measure: str

    @property
    def table(self) -> TableSpec:
        return TableSpec.at(self.folder, {**self.dimensions, self.measure: "bigint"})

    @property
    def hourly_table(self) -> TableSpec:
        """The table of counts per landing hour, used to update the mart incrementally."""
        return TableSpec.at(
            f"{self.folder}_hourly",
            {**HOUR_TYPES, **self.table.columns},
            key=HOUR_COLUMNS,
        )
