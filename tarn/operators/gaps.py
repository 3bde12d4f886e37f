"""Find gaps in long integer sequences.

Values are packed into 64-bit bitmap words before the shuffle, which also deduplicates them.
Only the words are sorted, and only those adjacent to a gap are unpacked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from tarn.operators.timeline import Timeline, previous_value
from tarn.workspace import checkpoint

_WORD_BITS = 64
_FULL_WORD = -1


def find_missing_ranges(
    df: DataFrame, key: str, sequence_col: str, slice_rows: int | None = None
) -> DataFrame:
    """Find the ranges of missing values between each key's minimum and maximum `sequence_col`.

    Returns the key, `first_missing`, `last_missing` and `n_missing`.
    """
    timeline = Timeline.of(
        checkpoint(_words(df, key, sequence_col)), key, [col("base")], slice_rows
    )
    words = timeline.look(
        before_word=previous_value(_max_number_in_bits(col("bits")))
    ).rows
    gap_words = words.where(
        (col("bits") != _FULL_WORD) | (col("before_word") + 1 < col("base"))
    )

    lower_bits = expr("bits & ~shiftleft(-1L, bit)")
    first_missing = coalesce(_max_number_in_bits(lower_bits), "before_word") + 1
    run_start = col("base") + col("bit")
    return (
        _run_starts(gap_words)
        .where(first_missing < run_start)
        .select(
            key,
            first_missing.alias("first_missing"),
            (run_start - 1).alias("last_missing"),
            (run_start - first_missing).alias("n_missing"),
        )
    )


def _words(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Pack values into (key, base, bits) rows, where bit i is set if base + i is present."""
    bit = pmod(sequence_col, lit(_WORD_BITS))
    positions = df.select(
        key, (col(sequence_col) - bit).alias("base"), bit.cast("int").alias("bit")
    )
    return positions.groupBy(key, "base").agg(
        bit_or(expr("shiftleft(1L, bit)")).alias("bits")
    )


def _run_starts(words: DataFrame) -> DataFrame:
    """Return one row for each `bit` that starts a run of set bits within a word."""
    exploded = words.withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
    return exploded.where("bit_get(bits & ~shiftleft(bits, 1), bit) = 1")


def _max_number_in_bits(bits: Column) -> Column:
    """Return the value represented by the highest set bit, or null if no bit is set."""
    return when(bits != 0, col("base") + (length(F.bin(bits)) - 1))
