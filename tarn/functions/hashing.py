"""Data Vault hashes: SHA-256 of UTF-8 text, in lowercase hex."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    unix_micros,
)

from tarn.functions.clock import utc_text

SEPARATOR = "|"


def hash_key(*key_cols: Column | str) -> Column:
    """Hash a business key as is, with no trimming or case folding.

    Each column of a composite key is hashed separately first, to avoid collisions from ambiguous
    column boundaries. Returns null if any key column is null.
    """
    hashes = [sha2(key_col, 256) for key_col in key_cols]
    return hashes[0] if len(hashes) == 1 else combined_key(*hashes)


def combined_key(*hashes: Column | str) -> Column:
    """Combine several hashes into one. They are fixed-length, so no separator is needed."""
    return sha2(concat(*hashes), 256)


def hashdiff(attributes: Mapping[str, str]) -> Column:
    """Compute a satellite's change detection hash from a mapping of column names to types.

    Nulls are skipped and the separator is not escaped, so different rows can collide. Existing
    satellites depend on this exact serialization; `exact_hashdiff` is the migration target.
    """
    columns = [
        utc_text(name) if dtype == "timestamp" else name
        for name, dtype in attributes.items()
    ]
    return sha2(concat_ws(SEPARATOR, *columns), 256)


def exact_hashdiff(attributes: Mapping[str, str]) -> Column:
    """Compute a hashdiff that two rows share only if all their attributes are equal.

    Values are serialized as `<length>:<text>` and nulls as `-`. Timestamps are first converted to
    epoch microseconds.
    """
    encoded_values = []
    for name, dtype in attributes.items():
        text = (unix_micros(name) if dtype == "timestamp" else col(name)).cast("string")
        length_prefixed = concat(length(text).cast("string"), lit(":"), text)
        encoded_values.append(coalesce(length_prefixed, lit("-")))
    return sha2(concat_ws(SEPARATOR, *encoded_values), 256)
