"""Word tokenization and vectorized polynomial hashing of words, spans and windows."""

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

# 2^64 divided by the golden ratio. The base is odd, so it is invertible modulo 2^64.
_BASE = 0x9E3779B97F4A7C15

# The multipliers of the SplitMix64 finalizer.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SPACE, _LETTER, _MARK = 0, 1, 2

_WORD_END = re.compile(rb"\s|\Z")


def split_words(text: bytes, chunk_bytes: int = 1 << 16) -> Iterator[bytes]:
    """Like `text.split()`, but processes one chunk at a time to limit memory use."""

    def split_chunks(start: int = 0) -> Iterator[list[bytes]]:
        while start < len(text):
            stop = _WORD_END.search(text, start + chunk_bytes).end()
            yield text[start:stop].split()
            start = stop

    return chain.from_iterable(split_chunks())


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, spreading each input bit over all 64 bits."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Karp-Rabin hashing modulo 2^64. Equal spans have the same hash regardless of position."""

    def __init__(self):
        self._forward = self._backward = np.empty(0, np.uint64)

    def _prefixes(self, symbols: np.ndarray) -> np.ndarray:
        if len(symbols) >= len(self._forward):
            capacity = len(symbols) + len(symbols) // 4 + 1
            self._forward = _powers(_BASE, capacity)
            self._backward = _powers(pow(_BASE, -1, 1 << 64), capacity)
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._forward[: len(symbols)], out=prefix_sums[1:])
        return prefix_sums

    def spans(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Hash each span [start, stop) of unsigned symbols."""
        prefix_sums = self._prefixes(symbols)
        return (prefix_sums[stops] - prefix_sums[starts]) * self._backward[starts]

    def windows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Hash each sliding window of `width` symbols. Shorter input gives an empty array."""
        count = max(len(symbols) - width + 1, 0)
        prefix_sums = self._prefixes(symbols)
        return (prefix_sums[width:] - prefix_sums[:count]) * self._backward[:count]


class WordHasher:
    """Computes a 64-bit hash for each word in a text without allocating per-word strings.

    A word is a lowercased run of letters and digits in any script. With `punctuation`, a run of
    other non-whitespace characters also counts as a word.
    """

    # Chunk size in characters. A chunk grows if a single word is longer.
    PIECE = 1 << 18

    def __init__(self, punctuation: bool = False):
        characters = np.arange(0x110000, dtype=np.uint32).view("U1")
        self._kind = np.full(
            len(characters), _MARK if punctuation else _SPACE, np.uint8
        )
        self._kind[np.strings.isspace(characters)] = _SPACE
        self._kind[np.strings.isalnum(characters)] = _LETTER
        self._rolling = RollingHash()

    def __call__(self, text: str | None) -> np.ndarray:
        return self.with_stems(text, ()).ravel()

    def with_stems(self, text: str | None, stem_lengths: Sequence[int]) -> np.ndarray:
        """Return [word, part] hashes: the full word, then one prefix per `stem_lengths` entry."""
        text = (text or "").lower()
        lengths = np.array([len(text), *stem_lengths])[:, None]
        hashes = [np.empty((len(lengths), 0), np.uint64)]
        offset = 0
        size = self.PIECE
        while offset < len(text):
            codes = np.frombuffer(
                text[offset : offset + size].encode("utf-32-le"), "<u4"
            )
            char_classes = self._kind.take(codes)
            edges = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
            # A chunk's last run may cross the boundary, so defer it to the next chunk.
            is_last = offset + size >= len(text)
            bounds = np.concatenate(
                [[0], edges, [len(codes)]] if is_last else [[0], edges]
            )
            word_runs = np.flatnonzero(char_classes[bounds[:-1]])
            starts = bounds[word_runs]
            stops = bounds[word_runs + 1]
            hashes.append(
                self._rolling.spans(codes, starts, np.minimum(starts + lengths, stops))
            )
            offset = offset + int(bounds[-1])
            size = self.PIECE if bounds[-1] else 2 * size
        part_salts = np.arange(len(lengths), dtype=np.uint64)[:, None]
        return mix(np.concatenate(hashes, axis=1) + part_salts).T
