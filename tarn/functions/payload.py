"""JSON payload schemas and timestamp parsing. Malformed data yields null instead of an error."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    from_json,
    lit,
    overlay,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import StringType, StructType

# Components of an ISO 8601 timestamp.
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-]\d\d:?\d\d)"

# Maps variant types to JSON type names. All other variant types are numeric.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

# Matches a line that is, or may contain, a number reformatted by Spark's JSON parser.
_MAYBE_REFORMATTED_PATTERN = (
    r"""\n(?:[\[{]|"?-?Infinity|0\n|-?\d++\.\d++(?:E-?\d++)?\n)"""
)

# Captures the text before the next unquoted number, then the number itself.
_NEXT_NUMBER = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)"""

# A Unicode noncharacter, reserved for internal use.
_SENTINEL = "\ufdd0"


def payload_schema(paths: Iterable[str]) -> StructType:
    """Build a nested schema with a string field at each dotted path."""
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field[name].append(subpath)
    schema = StructType()
    for name, subpaths in subpaths_by_field.items():
        if any(subpaths) and not all(subpaths):
            raise ValueError(f"{name} is declared both as a value and as an object")
        schema.add(name, payload_schema(subpaths) if all(subpaths) else StringType())
    return schema


def preserve_number_literals(
    parsed: Column, text: Column | str, paths: Sequence[str]
) -> Column:
    """Return the struct parsed from `text`, with the numbers at `paths` in their original format.

    Spark's parser normalizes 1.10 to 1.1. Only rows that may be affected are reparsed, with every
    number converted to a sentinel-delimited string. Using one expression for all fields keeps the
    generated code small enough to compile.
    """
    leaves = (reduce(getitem, path.split("."), parsed) for path in paths)
    needs_reparse = concat_ws("\n", lit(""), *leaves, lit("")).rlike(
        _MAYBE_REFORMATTED_PATTERN
    )
    schema = payload_schema(paths)
    with_sentinels = from_json(
        regexp_replace(text, _NEXT_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"'), schema
    )
    sentinel_pattern = rf'(?:\\")?{_SENTINEL}([\d.eE+-]+){_SENTINEL}(?:\\")?'
    reparsed = from_json(
        regexp_replace(to_json(with_sentinels), sentinel_pattern, "$1"), schema
    )
    return when(needs_reparse, reparsed).otherwise(parsed)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    variant_type = substring_index(
        coalesce(schema_of_variant(value), lit("VOID")), "<", 1
    )
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return coalesce(try_element_at(type_map, variant_type), lit("number"))


def is_json_object(text: Column | str) -> Column:
    """Return whether a string is a JSON object, or null if it is not valid JSON."""
    return schema_of_variant(try_parse_json(text)).startswith("OBJECT")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp. The zone defaults to UTC and the time to midnight."""
    midnight = lit("T00:00:00")
    normalized = (
        when(text.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}{_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE}\z"), concat(text, midnight, lit("Z")))
        .when(text.rlike(rf"\A{_DATE}{_ZONE}\z"), overlay(text, midnight, 11, 0))
    )
    return normalized.try_cast("timestamp")
