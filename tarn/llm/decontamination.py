"""Benchmark decontamination using greedy string tiling.

Documents are joined to benchmark items on *seeds*: shared n-grams of `min_match` words. If the
seeds could cover enough of an item, the pair is tiled by repeatedly marking the longest common run
of unmarked words. Tiles can appear in any order, so a passage is detected even if its sentences
were reordered or other text was inserted between them.

Words are runs of letters and digits, lowercased and compared by their 64-bit hashes.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    isnotnull,
    zeroifnull,
)

from tarn.llm.corpus import DOC_KEY, join_by_key, select_keyed_text, text_or_empty
from tarn.llm.hashing import RollingHash, WordHasher
from tarn.llm.tasks import (
    Batches,
    map_batches,
    broadcast_resource,
    concat_ranges,
    run_bounds,
    materialize,
)
from tarn.operators.joins import broadcast_if_small

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Approximate text size of each broadcast benchmark block. The corpus is scanned once per block.
BLOCK_BYTES = 16 << 20

_ITEM_OVERHEAD_BYTES = 32
_MAX_SEED_REPEATS = 16
_FILTER_BITS = 24
_MATCHES_SCHEMA = """doc_id long, text_hash int, item_id long, coverage double,
    tiles array<struct<item_start: long, doc_start: long, length: long>>"""


class Tile(NamedTuple):
    """A run of words shared by a benchmark item and a document."""

    item_start: int
    doc_start: int
    length: int


class _WordSequence:
    """The word hashes of an item or document, with a mask of the words already tiled."""

    def __init__(self, words: np.ndarray, rolling_hash: RollingHash):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._rolling = rolling_hash

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of unmarked `length`-word windows."""
        hashes = self._rolling.windows(self.words, length)
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[: len(hashes)])
        return starts, hashes[starts]

    def is_free(self, start: int, length: int) -> bool:
        # Tiles are marked longest first, so any overlapping tile must cover an endpoint.
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    item: _WordSequence, doc: _WordSequence, low: int, high: int
) -> int:
    """Binary search [low, high] for the longest unmarked hash match; return low - 1 if none."""
    while low <= high:
        length = (low + high) // 2
        if np.isin(item.free_windows(length)[1], doc.free_windows(length)[1]).any():
            low = length + 1
        else:
            high = length - 1
    return high


def _mark_tiles(item: _WordSequence, doc: _WordSequence, length: int) -> Iterator[Tile]:
    item_starts, item_hashes = item.free_windows(length)
    doc_starts, doc_hashes = doc.free_windows(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        starts_by_hash[window_hash].append(start)

    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        candidates = starts_by_hash.get(window_hash)
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        if not candidates or not item.is_free(start, length):
            continue
        window = item.words[start : start + length]
        for pos in candidates:
            if doc.is_free(pos, length) and np.array_equal(
                window, doc.words[pos:][:length]
            ):
                item.marked[start : start + length] = doc.marked[pos : pos + length] = (
                    True
                )
                yield Tile(start, pos, length)
                break


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Return tiles of at least `min_match` words, ordered longest first, then leftmost."""
    rolling_hash = RollingHash()
    item = _WordSequence(item_words, rolling_hash)
    doc = _WordSequence(doc_words, rolling_hash)
    tiles: list[Tile] = []
    max_length = min(len(item_words), len(doc_words))
    while (
        length := _longest_match_length(item, doc, min_match, max_length)
    ) >= min_match:
        tiles += _mark_tiles(item, doc, length)
        max_length = min(length - 1, int(np.count_nonzero(~item.marked)))
    return tiles


class _SeedIndex:
    """An inverted index of the seeds in a block of benchmark items, sorted by hash.

    A phrase shared by many items would join every document containing it to all of them. To limit
    this fan-out, an item's frequent seeds are not indexed if they cannot reach `min_coverage` on
    their own. The words they cover are added to the item's coverage upper bound instead.
    """

    def __init__(self, items: list[tuple], min_match: int, min_coverage: float):
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._hasher = WordHasher()
        self._rolling = RollingHash()
        self._ids = [item_id for item_id, _ in items]
        self._words = [self._hasher(text) for _, text in items]
        lengths = np.array([len(words) for words in self._words])
        self._owner = np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        self._lengths = np.maximum(lengths, 1)

        starts = concat_ranges(
            np.cumsum(lengths) - lengths, np.maximum(lengths - min_match + 1, 0)
        )
        seeds = np.concatenate(
            [self._rolling.windows(words, min_match) for words in self._words]
        )
        order = np.argsort(seeds)
        seeds, starts = seeds[order], starts[order]

        seed_counts = np.diff(run_bounds(seeds))
        is_common = np.repeat(seed_counts > _MAX_SEED_REPEATS, seed_counts)
        common_words = np.bincount(
            self._owners_of_words(starts[is_common]), minlength=len(items)
        )
        self._credit = np.where(
            common_words / self._lengths < min_coverage, common_words, 0
        )
        is_indexed = ~is_common | (self._credit[self._owner[starts]] == 0)
        self._seeds = seeds[is_indexed]
        self._places = starts[is_indexed]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[seeds >> (64 - _FILTER_BITS)] = True

    def _owners_of_words(self, starts: np.ndarray) -> np.ndarray:
        """Return the item index of each distinct word covered by the seeds at `starts`."""
        return self._owner[np.unique(starts[:, None] + np.arange(self._min_match))]

    def _candidates(self, seeds: np.ndarray) -> list[int]:
        """Return items whose seed coverage, an upper bound on tile coverage, may be high enough."""
        low = np.searchsorted(self._seeds, seeds, "left")
        counts = np.searchsorted(self._seeds, seeds, "right") - low
        if not counts.any():
            return []
        item_indices = self._owners_of_words(self._places[concat_ranges(low, counts)])
        items, n_words = np.unique(item_indices, return_counts=True)
        max_coverage = (n_words + self._credit[items]) / self._lengths[items]
        return items[max_coverage >= self._min_coverage].tolist()

    def _tiles(
        self, item: int, words: np.ndarray, seed_starts: np.ndarray
    ) -> list[Tile]:
        """Tile only the words in the seeds at `seed_starts`, with a zero sentinel for each gap."""
        covered = np.unique(seed_starts[:, None] + np.arange(self._min_match))
        positions = np.union1d(covered, covered + 1)
        excerpt = np.where(
            np.isin(positions, covered), words.take(positions, mode="clip"), 0
        )
        tiles = greedy_tiles(self._words[item], excerpt, self._min_match)
        return [
            tile._replace(doc_start=int(positions[tile.doc_start])) for tile in tiles
        ]

    def matches(self, text: str) -> Iterator[tuple]:
        words = self._hasher(text)
        seeds = self._rolling.windows(words, self._min_match)
        starts = np.flatnonzero(self._filter[seeds >> (64 - _FILTER_BITS)])
        for item in self._candidates(np.unique(seeds[starts])):
            item_seeds = self._rolling.windows(self._words[item], self._min_match)
            tiles = self._tiles(item, words, starts[np.isin(seeds[starts], item_seeds)])
            coverage = sum(tile.length for tile in tiles) / len(self._words[item])
            if coverage >= self._min_coverage:
                yield self._ids[item], coverage, tiles


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple]]:
    """Yield the distinct benchmark items in blocks of roughly `block_bytes`."""
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text.encode()) + _ITEM_OVERHEAD_BYTES
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, text_hash, item_id, coverage, tiles) for each document-item match.

    `benchmark` has columns (item_id, text). `coverage` is the fraction of the item's words covered
    by tiles and is at least `min_coverage`. Tile positions are zero-based word offsets. The corpus
    is not shuffled.

    A text or item that is null or has fewer than `min_match` words never matches. Null ids are
    preserved. Benchmark items are deduplicated, but duplicate documents each produce their own
    matches. Other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs a word, and the coverage must be above 0 and at most 1"
        )

    def match_block(block: list[tuple]) -> DataFrame:
        build_index = partial(
            _SeedIndex, min_match=min_match, min_coverage=min_coverage
        )
        index = broadcast_resource(docs.sparkSession, block, build_index)

        def match_batches(batches: Batches) -> Iterator[Iterator]:
            for batch in batches:
                match_rows = [
                    (doc_id, text_hash, *match)
                    for doc_id, text_hash, text in zip(*batch.to_pydict().values())
                    for match in index().matches(text)
                ]
                if match_rows:
                    yield zip(*match_rows)

        return materialize(
            map_batches(select_keyed_text(docs), match_batches, _MATCHES_SCHEMA)
        )

    empty_df = docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)
    return reduce(
        DataFrame.union,
        map(match_block, _iter_benchmark_blocks(benchmark, block_bytes)),
        empty_df,
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `contaminated`, the maximum `coverage` (0 if clean) and sorted `item_ids` from `matches`.

    Existing columns with these names are replaced.
    """
    match_summary = matches.groupBy(*DOC_KEY).agg(
        F.max("coverage").alias("coverage"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    flagged = join_by_key(
        docs, broadcast_if_small(match_summary, bound=matches), "left"
    )
    return flagged.withColumns(
        {
            "contaminated": isnotnull("coverage"),
            "coverage": zeroifnull("coverage"),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no entry in `matches`, unchanged."""
    return join_by_key(docs, broadcast_if_small(matches.select(*DOC_KEY)), "left_anti")
