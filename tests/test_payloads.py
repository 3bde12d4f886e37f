"""Compare payload parsing with Python's JSON parser on random and corrupted documents."""

import json
from collections import Counter
from random import Random

import pytest

from tarn.operators.shaping import flatten
from tarn.plans import feed_health, messages, quarantine
from tarn.users import PROFILE_FIELDS, RAW, USER_FEED
from tests.support.compare import to_multiset, collect_records
from tests.support.rows import create_df, raw_row

FIELD_PATHS = {field.name: field.path for field in PROFILE_FIELDS}
JSON_KEYS = sorted({name for path in FIELD_PATHS.values() for name in path.split(".")})
JSON_KEYS += ["Name", "", "a.b", "é`<,>", "_doubtful_text"]
SCALARS = [None, True, 0, -17, 2**70, 1.5, "", " ", "é😀", 'a"\\\n', "{}", "null"]


def random_value(rng, depth):
    draw = rng.random()
    if depth == 0 or draw < 0.35:
        return rng.choice(SCALARS)
    if draw < 0.5:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    keys = rng.sample(JSON_KEYS, rng.randrange(3 * depth))
    return {key: random_value(rng, depth - 1) for key in keys}


def random_payload(rng):
    """Generate synthetic JSON. Half the time, truncate it or replace or delete one character."""
    options = {
        "indent": rng.choice([None, 1]),
        "ensure_ascii": rng.choice([True, False]),
    }
    text = json.dumps(random_value(rng, 3), **options)
    index = rng.randrange(len(text))
    mutated = text[:index] + rng.choice(["", *'{}[]:,"\\x0\n']) + text[index + 1 :]
    return rng.choice([text, text, text[:index], mutated])


def is_ambiguous_json(text):
    """Return whether the text has trailing data or duplicate keys, where parsers may disagree."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise KeyError

    try:
        json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except KeyError:
        return True
    except json.JSONDecodeError as error:
        return error.msg == "Extra data"
    return False


def parse_json_object(text):
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return None
    # An unpaired surrogate cannot be encoded as UTF-8 and becomes a question mark.
    value = json.loads(json.dumps(value, ensure_ascii=False).encode(errors="replace"))
    return value if isinstance(value, dict) else None


def get_value_at_path(value, path):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def iter_field_types(document, prefix=""):
    types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    for name, value in document.items():
        yield prefix + name, types.get(type(value), "number")
        if isinstance(value, dict):
            yield from iter_field_types(value, f"{prefix}{name}.")


@pytest.fixture(scope="module")
def texts():
    rng = Random(6)
    return [
        text for _ in range(8000) if not is_ambiguous_json(text := random_payload(rng))
    ]


@pytest.fixture(scope="module")
def raw(spark, texts):
    return create_df(
        spark, RAW, [raw_row(offset, text) for offset, text in enumerate(texts)]
    )


@pytest.mark.parametrize("names", [FIELD_PATHS, ["uuid", "email"]], ids=["all", "some"])
def test_declared_fields_are_extracted_as_strings_or_serialized_json(raw, names):
    paths = {name: FIELD_PATHS[name] for name in names}
    documents = messages.with_document(raw, USER_FEED.narrowed(names))
    for row in collect_records(flatten(documents, "document", paths)):
        document = parse_json_object(row["payload"])
        for name, path in paths.items():
            expected = get_value_at_path(document, path)
            actual = row[name]
            if actual is not None and not isinstance(expected, str | None):
                actual = json.loads(actual)
            assert actual == expected, (name, row["payload"])


def test_parsing_preserves_number_formatting(spark):
    numbers = [
        "1.10",
        "1e3",
        "10000000.5",
        "1e400",
        "-1E+400",
        "-0",
        "1.2345678901234567890123",
    ]
    expected = {number: number for number in numbers}
    expected |= {'[1.50, {"a": 2e0}, "3.0 \\" 4.0"]': '[1.50,{"a":2e0},"3.0 \\" 4.0"]'}
    expected |= {'"1.50"': "1.50", '"[1.50]"': "[1.50]"}
    padding = json.dumps('1.0 "' * 30_000)
    payloads = [
        f'{{"x": {padding}, "y": 5.0, "name": {{"first": {value}}}}}'
        for value in expected
    ]
    parsed = messages.parse_messages(
        create_df(spark, RAW, [raw_row(*row) for row in enumerate(payloads)])
    )
    assert to_multiset(parsed, "kafka_offset", "first_name") == Counter(
        enumerate(expected.values())
    )


def test_payload_is_empty_or_malformed_iff_not_a_json_object(raw):
    for text, verdict in to_multiset(
        quarantine.with_validation_verdict(raw), "payload", "verdict"
    ):
        assert (verdict in ("empty", "malformed")) == (
            parse_json_object(text) is None
        ), text


def test_schema_drift_counts_each_field_once_per_payload(raw, texts):
    expected = Counter(
        field
        for text in texts
        for field in set(iter_field_types(parse_json_object(text) or {}))
    )
    actual = to_multiset(
        feed_health.schema_drift(raw), "field_path", "json_type", "n_rows"
    )
    assert {(path, json_type): n_rows for path, json_type, n_rows in actual} == expected
