"""Sample, empty and edge-case exports used as input for query tests."""

import os
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tarn import Hour
from tarn.model import LANDED_MESSAGE_KEY
from tarn.sources.listing import LISTING
from tarn.users import HUB, RAW, SATELLITE, SILVER
from tests.support.rows import (
    NINE,
    TEN,
    create_arrow_table,
    sha256_hex,
    hub_row,
    make_payload,
    raw_row,
    satellite_row,
    silver_row,
    utc,
)

TABLES = (RAW, SILVER, HUB, SATELLITE, LISTING)

_SILVER_HOURS = [
    Hour(2026, 9, 27, 23),
    Hour(2026, 9, 28, 0),
    Hour(2026, 9, 30, 2),
    NINE,
    TEN,
]
_RAW_HOURS = [
    NINE,
    TEN,
    Hour(2026, 9, 30, 23),
    Hour(2026, 10, 1, 0),
    Hour(2026, 10, 2, 0),
]
_UUIDS = [None, "", " u-1", "U-1", "ü-1", "0a1b2c3d-0000-4000-8000-0123456789ab"]
_UUIDS += [f"u-{number}" for number in range(25)]

# Synthetic test data: placeholders and values that differ only in case, whitespace or Unicode form.
_PROFILE_VALUES = {
    "gender": ["female", "male", "Female", "", None],
    "first_name": ["Ada", "ada", "Adá", "Adá", "Ad😀", "Adａ", "Ada|Stone", "", None],
    "last_name": ["Stone", "Stone", "Stones", "Stone\n", "Камінь", "", None],
    "email": [
        "a@qa.example",
        " A@QA.example ",
        "a@qa.example.org",
        "a@@b",
        "a b@c",
        "",
        None,
    ],
    "country": ["Ukraine", "Ukraine", "Ukraine", "ukraine", "Norway", " ", "", None],
    "city": ["Oslo", "Norway", "x" * 3000, "", None],
    "registered_date": [utc(2015, 3, 31, 23, 59, 59, 990_000), utc(2030, 1, 1), None],
    "dob_date": [
        utc(1969, 12, 31, 23, 59, 59, 500),
        utc(1996, 10, 3),
        utc(1996, 10, 4),
        None,
    ],
}

# Synthetic test data: payloads that are intentionally corrupt, incomplete or violate the schema.
_BAD_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "no answer",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    make_payload()[:-1],
    make_payload()[:60],
    f"[{make_payload('in-array')}, 5, {make_payload('in-array-too', city=None)}]",
    f'{{"results": [{make_payload("wrapped")}]}}',
    '{"Gender": "male", "login": "u-1", "name": null, "location": [], "email": 5}',
    '{"login": {"uuid": 17, "username": true}, "location": {"postcode": 4020}, "a.b": {"c": {}}}',
    '{"login": {"uuid": "u-2"}, "location": {"postcode": "0150"}, "phone": "0", "gender": [1,2]}',
    make_payload("u-3", dob_date="2001-02-30"),
    make_payload("u-3", dob_date="", registered_date="2015-03-04"),
    make_payload("u-4", dob_date=981173106, registered_date="04.03.2015"),
    make_payload(
        "u-4",
        dob_date="1950-01-02T03:04:05",
        registered_date="2015-03-04T00:06:07.5+02:00",
    ),
]

_PATHS = [
    "readme",
    "raw/",
    "raw//empty-name",
    "raw/topic1/year=2026/month=09/day=30/stray",
    "raw/topic1/year=2026/month=09/day=30/hour=07",
    "raw/topic1/year=2026/month=09/day=30/hour=08/",
    "raw/topic1/year=2026/month=09/day=30/hour=09/a",
    "silver/users/year=2026/month=9/day=30/hour=9/a",
    "raw/topic1/year=2026/month=9/day=30/hour=9/läte",
    "raw/topic1/year=2026/month=09/day=30/hour=09/.late.crc",
    "raw/topic1/year=2026/month=09/day=30/hour=10/a",
    "silver/users/.staging/year=2026/month=9/day=30/hour=10/a",
    "raw/topic1/year=2026/month=13/day=001/hour=100/a",
    "raw/topic1/year=99999999999/month=1/day=1/hour=1/year=1/month=1/day=1/hour=1/a",
    "raw/topic1/YEAR=2026/month=09/day=30/hour=11/a",
    "raw/topic1/year=2026/month=09/day=30/hour=١٢/a",
    "raw/topic10/year=2026/month=09/day=30/hour=13/a",
    "silver/users/year=2026/month=9/day=1/hour=0/_SUCCESS",
]


def get_sample_export(scale_factor: str) -> str:
    """Return the path of the sample export for a scale factor: sf0.001, sf0.01 or sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table. Tables missing from `tables` are written empty."""
    for spec in TABLES:
        table = create_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, export_dir / f"{spec.name}.parquet")
    return str(export_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with nulls, ties, duplicates and near-duplicates.

    The data is skewed: one hot user key accounts for about a third of the profiles.
    """
    rng = Random(seed)

    def generate_profile() -> dict:
        uuid = "hot" if rng.random() < 1 / 3 else rng.choice(_UUIDS)
        user_rng = Random(f"{seed} {uuid}")
        values = {
            name: user_rng.choice(choices) for name, choices in _PROFILE_VALUES.items()
        }
        if user_rng.random() < 0.7:
            values["email"] = f"{uuid}@example.com"
        changed_field = rng.choice(list(_PROFILE_VALUES))
        if rng.random() < 0.4:
            values[changed_field] = rng.choice(_PROFILE_VALUES[changed_field])
        return {"uuid": uuid, **values}

    def generate_delivery_metadata(hours: list[Hour]) -> dict:
        landing_hour = rng.choice(hours)
        delay = timedelta(hours=rng.choice([0, 0, 0, 1, 2, 3, 50, -1]))
        return {
            "landed": landing_hour,
            "offset": rng.choice([0, 2**40]) + rng.randrange(140),
            "kafka_partition": rng.randrange(2),
            "kafka_timestamp": rng.choice(
                [utc(*landing_hour) - delay] * 8 + [None, utc(1970, 1, 1)]
            ),
        }

    def generate_load_metadata() -> dict:
        days = rng.choice([0, 3, 4, 6])
        seconds = rng.choice([-1, 0, 0, 9 * 3600])
        return {"loaded": utc(2026, 9, 24) + timedelta(days, seconds)}

    payloads = [
        make_payload(**generate_profile()) for _ in range(150)
    ] + _BAD_PAYLOADS * 2
    raw = _deduplicate(
        [
            raw_row(text=payload, **generate_delivery_metadata(_RAW_HOURS))
            for payload in payloads
        ],
        *LANDED_MESSAGE_KEY,
    )
    silver = [
        silver_row(**generate_profile(), **generate_delivery_metadata(_SILVER_HOURS))
        for _ in range(200)
    ]
    # Include one raw hour that is fully loaded into silver, and two profiles with colliding hashdiffs.
    silver += [
        silver_row(0, **generate_profile()) | row
        for row in raw
        if row["hour"] == TEN.hour
    ]
    silver += [
        silver_row(900, country="X", city=None),
        silver_row(901, country=None, city="X"),
    ]
    hub = [
        hub_row(rng.choice(_UUIDS + ["hot", "gone"]), **generate_load_metadata())
        for _ in range(40)
    ]
    hub += [
        hub_row(None),
        hub_row(None, **generate_load_metadata()),
        hub_row("u-5", user_bk=None),
    ]
    satellite = [
        satellite_row(**generate_profile(), **generate_load_metadata())
        for _ in range(80)
    ]
    satellite += [
        satellite_row("u-6", hashdiff=sha256_hex("wrong")),
        satellite_row("orphan"),
    ]
    listing = [
        {
            "path": path,
            "size_bytes": 4**n * (path[-1] != "/"),
            "last_modified": utc(*NINE, n),
        }
        for n, path in enumerate(_PATHS)
    ]
    return {
        RAW.name: raw + rng.choices(raw, k=20) + raw[:1] * 100,
        SILVER.name: _deduplicate(silver, *LANDED_MESSAGE_KEY),
        HUB.name: _deduplicate(hub, "user_hk", "load_dts"),
        SATELLITE.name: _deduplicate(satellite, "user_hk", "load_dts", "hashdiff"),
        LISTING.name: listing,
    }


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
