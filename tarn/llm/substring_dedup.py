"""Exact substring deduplication using distributed suffix arrays.

A *window* is a `min_length`-byte substring of a document. It is a *first occurrence* if no
identical window starts earlier in the corpus. Every byte covered by any other window is removed.

1. Each window selects an *anchor* (minimizer): the substring one third its length with the minimum
   hash. Identical windows select the same anchor at the same offset, and adjacent windows usually
   share an anchor. A run of windows sharing an anchor is a *segment*.
2. Anchors are counted. Windows with a unique anchor are first occurrences, so their text is never
   shuffled. Identical segments are deduplicated to the earliest, however many copies there are.
3. The remaining segments are grouped by anchor. An oversized group is split using more of the text
   around the anchor, until it fits in a task.
4. Each group builds two suffix arrays: one over the text starting at the anchor, and one over the
   reversed text before it. Windows are identical if they share an LCP (longest common prefix)
   interval in both arrays, and the earliest of them is the first occurrence.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tarn.llm.corpus import DOC_KEY, select_keyed_bytes, join_by_key, unique_column_name
from tarn.llm.hashing import RollingHash, mix
from tarn.llm.suffix_sort import SuffixArray, sort_suffixes
from tarn.llm.tasks import (
    Batches,
    with_batch_columns,
    map_batches,
    concat_ranges,
    run_bounds,
    materialize,
    rebatch_by_key,
)
from tarn.operators.joins import broadcast_if_small, lookup_join

MIN_LENGTH = 100
MAX_GROUP_SIZE = 2000

_SEGMENT_BATCH_SIZE = 20_000

# A run of windows is packed into one long: the start offset, then this many bits for the count.
_COUNT_BITS = 16

# Windows per chunk during anchor selection. The low bits of each hash store its chunk position.
_CHUNK_SIZE = 1 << 15
_POSITION_BITS = 16

# Fan-out per pass when splitting an oversized group by the anchor's offset within the window.
_ZONES = 4

# `lead` is the anchor's byte offset in `piece`; `start` is the offset of `piece` in the document.
_SEGMENT_SCHEMA = (
    "anchor long, piece binary, lead int, doc_id long, text_hash int, start long"
)
_RUNS_SCHEMA = "doc_id long, text_hash int, run long"


def _pack_runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return starts << _COUNT_BITS | counts


class _Segmenter:
    """Splits a text into segments deterministically."""

    def __init__(self, min_length: int):
        self._length = min_length
        self._rolling = RollingHash()

    def __call__(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield segments per chunk as arrays of (anchor hash, start, window count, anchor offset)."""
        symbols = np.frombuffer(text, np.uint8)
        anchor_length = max(self._length // 3, 1)
        n_candidates = self._length - anchor_length + 1
        for chunk_start in range(0, len(text) - self._length + 1, _CHUNK_SIZE):
            chunk = symbols[chunk_start : chunk_start + _CHUNK_SIZE + self._length - 1]
            hashes = mix(self._rolling.windows(chunk, anchor_length)).view(np.int64)
            rolling_min = hashes << _POSITION_BITS | np.arange(len(hashes))
            width = 1
            while width < n_candidates:
                step = min(width, n_candidates - width)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width = width + step
            bounds = run_bounds(rolling_min)
            starts = bounds[:-1]
            minimizers = rolling_min[bounds[:-1]]
            anchor_offsets = minimizers % (1 << _POSITION_BITS) - starts
            yield minimizers >> _POSITION_BITS, chunk_start + starts, bounds[
                1:
            ] - starts, anchor_offsets


def _unique_anchor_runs(texts: DataFrame, min_length: int) -> DataFrame:
    def extract_anchors(batches: Batches) -> Iterator[tuple]:
        segmenter = _Segmenter(min_length)
        for batch in batches:
            chunks = [
                (anchors, np.full(len(anchors), row_idx), _pack_runs(starts, counts))
                for row_idx, text in enumerate(batch["text"].to_pylist())
                for anchors, starts, counts, _ in segmenter(text)
            ]
            if chunks:
                anchors, row_indices, runs = map(np.concatenate, zip(*chunks))
                yield anchors, batch["doc_id"].take(row_indices), batch[
                    "text_hash"
                ].take(row_indices), runs

    agg_cols = [F.min(name).alias(name) for name in [*DOC_KEY, "run"]]
    by_anchor = map_batches(
        texts, extract_anchors, f"anchor long, {_RUNS_SCHEMA}"
    ).groupBy("anchor")
    return (
        by_anchor.agg(count("*").alias("n"), *agg_cols)
        .where("n = 1")
        .select(*DOC_KEY, "run")
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    """Aggregate runs into (doc_id, text_hash, runs). A document has at most one run per byte."""
    return (
        runs.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(collect_list("run").alias("runs"))
    )


def _shared_anchor_segments(
    texts: DataFrame, unique_runs: DataFrame, min_length: int
) -> DataFrame:
    def extract_segments(batches: Batches) -> Iterator[tuple]:
        segmenter = _Segmenter(min_length)
        for batch in batches:
            metadata, segment_texts = [], []
            for row_idx, (text, excluded_runs) in enumerate(
                zip(batch["text"].to_pylist(), batch["runs"])
            ):
                excluded_runs = np.append(
                    np.sort(excluded_runs.values if excluded_runs.is_valid else []), -1
                )
                for anchors, starts, counts, anchor_offsets in segmenter(text):
                    runs = _pack_runs(starts, counts)
                    is_shared = (
                        excluded_runs[np.searchsorted(excluded_runs[:-1], runs)] != runs
                    )
                    stops = (starts + counts + min_length - 1)[is_shared].tolist()
                    segment_texts += [
                        text[start:stop]
                        for start, stop in zip(starts[is_shared].tolist(), stops)
                    ]
                    metadata.append(
                        (
                            anchors[is_shared],
                            anchor_offsets[is_shared],
                            np.full(len(stops), row_idx),
                            starts[is_shared],
                        )
                    )
                    if len(segment_texts) >= _SEGMENT_BATCH_SIZE:
                        yield _segment_columns(batch, metadata, segment_texts)
                        metadata, segment_texts = [], []
            if segment_texts:
                yield _segment_columns(batch, metadata, segment_texts)

    return map_batches(
        lookup_join(texts, unique_runs, DOC_KEY, "left"),
        extract_segments,
        _SEGMENT_SCHEMA,
    )


def _segment_columns(
    batch: pa.RecordBatch, metadata: list[tuple], segment_texts: list[bytes]
) -> tuple:
    anchors, anchor_offsets, row_indices, starts = map(np.concatenate, zip(*metadata))
    return (
        anchors,
        segment_texts,
        anchor_offsets,
        batch["doc_id"].take(row_indices),
        batch["text_hash"].take(row_indices),
        starts,
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(
        struct(isnull("doc_id").alias("unnamed"), *DOC_KEY, "start")
    ).alias("first")
    deduplicated = segments.groupBy("anchor", "piece", "lead").agg(first_occurrence)
    return deduplicated.select("anchor", "piece", "lead", "first.*").drop("unnamed")


def _split_oversized_groups(
    segments: DataFrame, min_length: int, max_group_size: int, cleanup_stack: ExitStack
) -> DataFrame:
    """Deduplicate segments and split skewed anchors until none exceeds `max_group_size` segments.

    Zones can shrink to a single offset, where the anchor is the whole window and its group has one
    segment.
    """
    completed, zone_width = [], min_length
    while True:
        segments = materialize(_deduplicate_segments(segments), cleanup_stack)
        group_sizes = segments.groupBy("anchor").count()
        skewed_anchors = materialize(
            group_sizes.where(col("count") > max_group_size).select("anchor"),
            cleanup_stack,
        )
        if zone_width == 1 or skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed, segments)
        skewed_anchors = broadcast_if_small(skewed_anchors)
        completed.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        zone_width = -(-zone_width // _ZONES)
        segments = _split_into_zones(
            segments.join(skewed_anchors, "anchor", "left_semi"), min_length, zone_width
        )


def _split_into_zones(
    segments: DataFrame, min_length: int, zone_width: int
) -> DataFrame:
    """Split segments by bucketing their windows' anchor offsets into ranges of `zone_width`.

    All windows in a zone share a long substring around the anchor, which becomes their new anchor.
    """
    anchor_offset = col("lead")
    min_offset = anchor_offset - (length("piece") - min_length)
    zone_starts = sequence(
        min_offset - min_offset % zone_width, anchor_offset, lit(zone_width)
    )
    low = col("low")
    high = col("low") + zone_width - 1
    new_offset = least(anchor_offset, high)
    n_windows = new_offset - greatest(min_offset, low) + 1
    shared_substring = substring(
        "piece", anchor_offset - low + 1, min_length - zone_width + 1
    )
    return segments.withColumn("low", explode(zone_starts)).select(
        xxhash64("anchor", low, shared_substring).alias("anchor"),
        substring(
            "piece", anchor_offset - new_offset + 1, n_windows + min_length - 1
        ).alias("piece"),
        new_offset.alias("lead"),
        *DOC_KEY,
        (col("start") + anchor_offset - new_offset).alias("start"),
    )


def _build_suffix_arrays(
    batch: pa.RecordBatch, min_length: int
) -> tuple[SuffixArray, SuffixArray]:
    """Build suffix arrays for the text starting at each anchor and the reversed text before it."""
    segment_texts = batch["piece"].to_pylist()
    lengths = np.fromiter(map(len, segment_texts), np.int64)
    # Align each anchor at the middle of its row. Positions outside the segment are padded with 0.
    symbols = np.zeros((len(segment_texts), 2 * min_length), np.uint16)
    flat_starts = (
        np.arange(len(segment_texts)) * 2 * min_length
        + min_length
        - batch["lead"].to_numpy()
    )
    symbols.ravel()[concat_ranges(flat_starts, lengths)] = np.frombuffer(
        b"".join(segment_texts), np.uint8
    ) + np.uint16(1)
    bounds = run_bounds(batch["anchor"].to_numpy())
    forward = symbols[:, min_length:]
    backward = symbols[:, min_length - 1 :: -1]
    return sort_suffixes(forward, bounds), sort_suffixes(backward, bounds)


def _first_occurrence_mask(batch: pa.RecordBatch, min_length: int) -> np.ndarray:
    """Return a [segment, window] mask of first occurrences. Each group must be in corpus order."""
    forward, backward = _build_suffix_arrays(batch, min_length)
    forward_rank = np.argsort(forward.order)
    backward_rank = np.argsort(backward.order)
    anchor_offsets = batch["lead"].to_numpy()
    min_offsets = anchor_offsets - (batch["size"].to_numpy() - min_length)
    is_first = np.zeros((len(batch), min_length + 1), bool)
    for offset in range(min_offsets.min(), anchor_offsets.max() + 1):
        candidates = np.flatnonzero(
            (min_offsets <= offset) & (offset <= anchor_offsets)
        )
        backward_interval = np.cumsum(backward.common < offset)[
            backward_rank[candidates]
        ]
        forward_interval = np.cumsum(forward.common < min_length - offset)[
            forward_rank[candidates]
        ]
        first_rows = candidates[
            np.unique(
                backward_interval * len(batch) + forward_interval, return_index=True
            )[1]
        ]
        is_first[first_rows, anchor_offsets[first_rows] - offset] = True
    return is_first


def _first_occurrence_runs(segments: DataFrame, min_length: int) -> DataFrame:
    def extract_runs(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_key(batches, "anchor"):
            is_first = _first_occurrence_mask(batch, min_length)
            bounds = np.flatnonzero(np.diff(is_first.ravel(), prepend=False))
            row_indices, window_offsets = np.divmod(bounds[::2], is_first.shape[1])
            runs = _pack_runs(
                batch["start"].to_numpy()[row_indices] + window_offsets,
                bounds[1::2] - bounds[::2],
            )
            yield batch["doc_id"].take(row_indices), batch["text_hash"].take(
                row_indices
            ), runs

    sorted_segments = segments.repartition("anchor").sortWithinPartitions(
        "anchor", asc_nulls_last("doc_id"), "text_hash", "start"
    )
    return map_batches(
        sorted_segments.withColumn("size", length("piece")), extract_runs, _RUNS_SCHEMA
    )


def _removed_spans(
    n_bytes: int, first_occurrence_runs: list[int], min_length: int
) -> list[tuple[int, int]]:
    """Return the maximal (start, stop) spans covered by windows outside `first_occurrence_runs`."""
    starts, counts = np.divmod(
        np.sort(np.array(first_occurrence_runs, np.int64)), 1 << _COUNT_BITS
    )
    gap_starts = np.append(0, starts + counts)
    gap_stops = np.append(starts, n_bytes - min_length + 1)
    is_gap = gap_starts < gap_stops
    spans: list[tuple[int, int]] = []
    for start, stop in zip(gap_starts[is_gap].tolist(), gap_stops[is_gap].tolist()):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + min_length - 1))
    return spans


def _slices_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]


def _with_first_occurrence_runs(
    docs: DataFrame, output_col: str, min_length: int, max_group_size: int
) -> DataFrame:
    if not 1 <= min_length <= _CHUNK_SIZE:
        raise ValueError(f"the length must be between 1 and {_CHUNK_SIZE} bytes")
    texts = select_keyed_bytes(docs)
    unique_runs = materialize(
        _collect_runs_per_document(_unique_anchor_runs(texts, min_length))
    )
    with ExitStack() as cleanup_stack:
        segments = _shared_anchor_segments(texts, unique_runs, min_length)
        grouped = _split_oversized_groups(
            segments, min_length, max_group_size, cleanup_stack
        )
        shared_runs = materialize(
            _collect_runs_per_document(_first_occurrence_runs(grouped, min_length))
        )
    all_runs = (
        unique_runs.union(shared_runs)
        .groupBy(*DOC_KEY)
        .agg(flatten(collect_list("runs")).alias(output_col))
    )
    return join_by_key(docs, all_runs, "left")


def find_duplicate_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Add `removed` (maximal byte spans duplicating earlier text) and `kept` (the remaining bytes).

    A byte is removed if it is in a `min_length`-byte substring that also starts earlier, either in
    a document with a smaller doc_id or in the same document. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. `max_group_size` limits how
    many segments are sorted together and does not affect the result.

    Null text is treated as empty, and text shorter than `min_length` is kept whole. A null doc_id
    sorts last. Different texts with the same doc_id are ordered by hash, and rows with the same id
    and text are treated as one document and get the same result. Other columns pass through,
    except that existing `removed` and `kept` columns are overwritten.
    """

    def compute_spans(texts: list, first_occurrence_runs: list) -> Iterator[tuple]:
        for text, runs in zip(texts, first_occurrence_runs):
            text_bytes = (text or "").encode()
            spans = _removed_spans(len(text_bytes), runs or [], min_length)
            yield spans, b"".join(_slices_outside_spans(text_bytes, spans))

    docs_with_runs = _with_first_occurrence_runs(
        docs, "removed", min_length, max_group_size
    )
    added_schema = "removed array<struct<start: long, stop: long>>, kept binary"
    return with_batch_columns(
        docs_with_runs, ["text", "removed"], compute_spans, added_schema
    )


def remove_duplicate_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`; other columns are unchanged.

    A partially removed multi-byte character is dropped entirely. Null text stays null.
    """

    def remove_spans(texts: list, first_occurrence_runs: list) -> Iterator[tuple]:
        for text, runs in zip(texts, first_occurrence_runs):
            text_bytes = (text or "").encode()
            if spans := _removed_spans(len(text_bytes), runs or [], min_length):
                text = "".join(
                    fragment.decode(errors="ignore")
                    for fragment in _slices_outside_spans(text_bytes, spans)
                )
            yield text, None

    runs_col = unique_column_name(docs, "_runs")
    docs_with_runs = _with_first_occurrence_runs(
        docs, runs_col, min_length, MAX_GROUP_SIZE
    )
    return with_batch_columns(
        docs_with_runs, ["text", runs_col], remove_spans, f"text string, {runs_col} int"
    ).drop(runs_col)
