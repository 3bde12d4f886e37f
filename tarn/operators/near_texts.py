"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

If a text is split into k + 1 segments, k edits leave at least one segment intact and shift it only
slightly (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts are therefore bucketed by segment and
compared only within a bucket. A bucket can still be oversized, for example when many texts share a
first name. In that case the shared segment is removed, which keeps matching texts within k edits,
and the remainder is split again, until the bucket is small enough or at most k characters remain.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from tarn.operators.joins import lookup_join, tiled_join
from tarn.operators.shaping import with_column_evaluated_once
from tarn.workspace import checkpoint

MAX_BUCKET_PAIRS = 10_000

_SHORT_TEXT_LENGTH = 100


def find_similar_text_pairs(
    df: DataFrame,
    block_columns: Sequence[str],
    text_column: str,
    max_distance: int,
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
) -> DataFrame:
    """Find all pairs of distinct texts in the same block that are within `max_distance` edits.

    Returns the block columns, `text_a` < `text_b` and their Levenshtein `distance`.
    `max_bucket_pairs` controls when a bucket is split further and does not affect the result.
    """
    texts = df.select(
        struct(*block_columns).alias("block"), col(text_column).alias("text")
    ).distinct()
    entries = _bucket_by_length(checkpoint(texts), max_distance)
    candidates = []
    while True:
        entries = _split_buckets_by_segment(entries, max_distance)
        buckets = checkpoint(
            _candidate_buckets(entries, max_distance, max_bucket_pairs)
        )
        entries = checkpoint(lookup_join(entries, buckets, ["bucket"]))
        candidates.append(
            _find_pairs_in_buckets(entries.where(~col("crowded")), max_distance)
        )
        if buckets.where("crowded").isEmpty():
            break
        entries = _strip_common_affixes(entries.where("crowded"))

    scored_pairs = _with_edit_distance(
        reduce(DataFrame.union, candidates).distinct(), max_distance
    )
    return scored_pairs.where("distance > 0").select(
        "block.*", "text_a", "text_b", "distance"
    )


def _bucket_by_length(texts: DataFrame, max_distance: int) -> DataFrame:
    """Index each text by block and length, and add probes for texts that are `shortfall` longer."""
    roles = [(False, 0)] + [
        (True, length_diff) for length_diff in range(max_distance + 1)
    ]
    entries = texts.select(
        "*", inline(_literal_struct_array(("is_probe", "shortfall"), roles))
    )
    bucket = xxhash64("block", length("text") + col("shortfall"))
    return entries.withColumns({"bucket": bucket, "rest": col("text")})


def _split_buckets_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split each bucket by the segments of the remaining text, removing the segment from `rest`."""
    n_segments = max_distance + 1
    names = ("piece", "shift")
    segments = when(
        ~col("is_probe"),
        _literal_struct_array(names, [(i, 0) for i in range(n_segments)]),
    )
    for length_diff in range(n_segments):
        # The first intact segment has at most `segment` edits before it and the rest after it.
        shifts = [
            (segment, shift)
            for segment in range(n_segments)
            for shift in range(-segment, segment + 1)
            if abs(length_diff + shift) <= max_distance - segment
        ]
        segments = segments.when(
            col("shortfall") == length_diff, _literal_struct_array(names, shifts)
        )

    def get_segment_offset(segment: Column) -> Column:
        indexed_length = length("rest") + col("shortfall")
        return (floor(indexed_length * segment / n_segments) + col("shift")).cast("int")

    start, end = col("start"), col("end")
    return (
        entries.select("*", inline(segments))
        .withColumns(
            {
                "start": get_segment_offset(col("piece")),
                "end": get_segment_offset(col("piece") + 1),
            }
        )
        .where((start >= 0) & (end <= length("rest")))
        .select(
            xxhash64("bucket", "piece", substr("rest", start + 1, end - start)).alias(
                "bucket"
            ),
            concat(F.left("rest", start), substr("rest", end + 1)).alias("rest"),
            "block",
            "text",
            "is_probe",
            "shortfall",
        )
    )


def _candidate_buckets(
    entries: DataFrame, max_distance: int, max_bucket_pairs: int
) -> DataFrame:
    """Return the buckets that can pair distinct texts, flagging those to split as `crowded`."""
    n_probes = count_if("is_probe").cast("double")
    text_hash = xxhash64("text")  # Fixed width, which avoids a sort-based aggregation
    bucket_stats = entries.groupBy("bucket").agg(
        (n_probes * (count("*") - n_probes)).alias("pairs"),
        (F.min(text_hash) != F.max(text_hash)).alias("mixed"),
        F.max(length("rest")).alias("longest"),
    )
    needs_split = (col("pairs") > max_bucket_pairs) & (col("longest") > max_distance)
    candidates = bucket_stats.where(col("mixed") & (col("pairs") > 0))
    return candidates.select("bucket", needs_split.alias("crowded"))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`, which preserves edit distances.

    Otherwise every segment of a long common affix would produce an equally oversized bucket.
    """
    reversed_rest = reverse("rest")
    affix_lengths = entries.groupBy("bucket").agg(
        _common_prefix_length(F.min("rest"), F.max("rest")).alias("head"),
        _common_prefix_length(F.min(reversed_rest), F.max(reversed_rest)).alias("tail"),
        F.min(length("rest")).alias("shortest"),
    )
    return lookup_join(entries, affix_lengths, ["bucket"]).withColumn(
        "rest", _trim_affixes("rest")
    )


def _find_pairs_in_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Pair the distinct texts in each bucket whose remainders are within `max_distance` edits."""
    indexed = entries.where(~col("is_probe")).select("bucket", "block", "text", "rest")
    probes = entries.where("is_probe").select(
        "bucket", "block", col("text").alias("probe"), col("rest").alias("probe_rest")
    )
    is_similar = levenshtein("rest", "probe_rest", max_distance) >= 0
    pairs = (
        tiled_join(probes, indexed, ["bucket", "block"])
        .where("text <> probe")
        .where(is_similar)
    )
    return pairs.select(
        "block",
        least("text", "probe").alias("text_a"),
        greatest("text", "probe").alias("text_b"),
    )


def _with_edit_distance(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Add the edit `distance` of each pair, or -1 if it exceeds `max_distance`.

    Spark's `levenshtein` takes quadratic time, so common affixes are trimmed from long texts first.
    """
    a, b = col("text_a"), col("text_b")
    is_long = length(a) > _SHORT_TEXT_LENGTH
    affix_lengths = {
        "head": when(is_long, _common_prefix_length(a, b)).otherwise(0),
        "tail": when(is_long, _common_prefix_length(reverse(a), reverse(b))).otherwise(
            0
        ),
        "shortest": least(length(a), length(b)),
    }
    distance = levenshtein(
        _trim_affixes("text_a"), _trim_affixes("text_b"), max_distance
    )
    return with_column_evaluated_once(
        pairs.withColumns(affix_lengths), "distance", distance
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _trim_affixes(column: str) -> Column:
    """Trim `head` leading and `tail` trailing characters, which may overlap in the `shortest` text."""
    n_trimmed = least(col("head") + col("tail"), col("shortest"))
    return substr(column, col("head") + 1, length(column) - n_trimmed)


def _literal_struct_array(
    names: Sequence[str], rows: Sequence[Sequence[int]]
) -> Column:
    structs = (
        ", ".join(f"{value} AS {name}" for name, value in zip(names, row))
        for row in rows
    )
    return expr(f"array({', '.join(f'struct({fields})' for fields in structs)})")
