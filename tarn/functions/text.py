"""String normalization and comparison helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, translate, trim


def folded(identifier: Column | str) -> Column:
    """Trim an email or key and lowercase its ASCII letters.

    Non-ASCII letters are unchanged: case folding would turn the Kelvin sign into `k`, for example.
    """
    return translate(trim(identifier), ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")
