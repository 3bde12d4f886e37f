"""Byte-level BPE using dynamic programming over prefixes.

Splitting a BPE encoding at any token boundary leaves a valid encoding on each side. A token
sequence is therefore valid if and only if every adjacent pair is, and only one of the tokens that
end a prefix is compatible with the last token of the preceding text. Storing that token for every
prefix gives each prefix's encoding, supports appends, and stays valid up to an edit position.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice, pairwise, takewhile
from math import inf
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from tarn.llm.tasks import (
    BoundedCache,
    with_batch_columns,
    broadcast_resource,
    concat_ranges,
)

# Standard byte-level BPE pre-tokenization: contractions, words, numbers, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and numbers added after Unicode 16. The regex module recognizes them but
# tiktoken does not, so they are treated as symbols when splitting to produce the same token ids.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
)

# The leading wide range is only an optimization that lets the search skip Latin text quickly.
_NEWER = re.compile(f"[{_NEWER_RANGES[0]}-{_NEWER_RANGES[-1]}](?<=[{_NEWER_RANGES}])")

_MAX_CACHE_ENTRIES = 400_000
_BATCH_SIZE = 1 << 18


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class Vocabulary:
    """Finds token occurrences in a text and checks whether two tokens can be adjacent."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.may_follow = BoundedCache(self._is_own_encoding, _MAX_CACHE_ENTRIES)
        self._automaton = ahocorasick.Automaton()
        for token in ranks:
            self._automaton.add_word(token.decode("latin-1"), token)
        self._automaton.make_automaton()

    def endings(self, data: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield (last byte index, token) for every token occurrence in `data`, left to right."""
        return self._automaton.iter(data.decode("latin-1"))

    def _is_own_encoding(self, pair: tuple[bytes, bytes]) -> bool:
        """Check that BPE merges reproduce `pair`. An empty first token marks the start of text."""
        parts = [bytes([byte]) for byte in chain(*pair)]
        while len(parts) > 1:
            ranks = [
                self.ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == inf:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == list(filter(None, pair))


class PrefixTable:
    """Stores the last token of the encoding of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.data = b""
        self._last = [b""]

    def append(self, suffix: bytes) -> None:
        """Extend the table incrementally, computing entries only for the new bytes."""
        scan_start = max(len(self.data) - self._vocabulary.longest, 0)
        self.data += suffix
        last_tokens = self._last
        may_follow = self._vocabulary.may_follow
        next_end = len(last_tokens) - 1 - scan_start
        for end, token in self._vocabulary.endings(self.data[scan_start:]):
            if end == next_end and may_follow[last_tokens[-len(token)], token]:
                last_tokens.append(token)
                next_end += 1

    def replace_from(self, start: int, suffix: bytes) -> None:
        """Replace the bytes from `start` onward with `suffix`, keeping earlier entries."""
        self.data = self.data[:start]
        del self._last[start + 1 :]
        self.append(suffix)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids for the first `length` bytes (all bytes by default)."""
        pos = len(self.data) if length is None else length
        ids = []
        while pos:
            ids.append(self._vocabulary.ranks[self._last[pos]])
            pos -= len(self._last[pos])
        return ids[::-1]


class Encoder:
    """Encodes each match of the split pattern independently and caches the results."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._table = PrefixTable(Vocabulary(ranks))
        self._encoded = BoundedCache(self._encode_piece, _MAX_CACHE_ENTRIES)
        self.decoder = Decoder(ranks)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        if data in self._ranks:
            return pack("<I", self._ranks[data])
        self._table.replace_from(0, data)
        ids = self._table.ids()
        return pack(f"<{len(ids)}I", *ids)

    def _encode_pieces(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self._encoded.__getitem__, pieces))

    def _split(self, text: str) -> Iterator[str]:
        masked = _NEWER.sub("\N{REPLACEMENT CHARACTER}", text)
        if masked == text and len(text) <= _BATCH_SIZE:
            return iter(self._pattern.findall(text))
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )

    def encode(self, text: str) -> bytes:
        pieces = self._split(text)
        return b"".join(
            iter(lambda: self._encode_pieces(islice(pieces, _BATCH_SIZE)), b"")
        )

    def reencode(self, packed: bytes, text: str) -> bytes:
        """Encode `text`, reusing the old ids in `packed` for its unchanged prefix and suffix."""
        old = list(self._split(self.decoder.decode(packed).decode()))
        new = list(self._split(text))
        head = _common_prefix_length(old, new)
        tail = _common_prefix_length(old[head:][::-1], new[head:][::-1])
        offsets = [0, *accumulate(len(piece.encode()) for piece in old)]
        edit_bounds = [offsets[head], offsets[len(old) - tail]]
        start, stop = 4 * np.searchsorted(
            self.decoder.ends(packed), edit_bounds, "right"
        )
        return (
            packed[:start]
            + self._encode_pieces(new[head : len(new) - tail])
            + packed[stop:]
        )


def _common_prefix_length(first: list[str], second: list[str]) -> int:
    return sum(
        1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(first, second))
    )


class Decoder:
    """Decodes token ids by looking up their bytes in a flat array."""

    def __init__(self, ranks: dict[bytes, int]):
        self._lengths = np.zeros(max(ranks.values()) + 2, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def ends(self, packed: bytes) -> np.ndarray:
        """Return the end byte offset of each token."""
        return np.cumsum(self._lengths[np.frombuffer(packed, "<u4")])

    def decode(self, packed: bytes) -> bytes:
        all_ids, parts = np.frombuffer(packed, "<u4"), []
        for offset in range(0, len(all_ids), _BATCH_SIZE):
            ids = all_ids[offset : offset + _BATCH_SIZE]
            lengths = self._lengths.take(ids, mode="clip")
            if not lengths.all():
                raise ValueError(f"the vocabulary has no token {ids[lengths.argmin()]}")
            parts.append(
                self._bytes[concat_ranges(self._starts[ids], lengths)].tobytes()
            )
        return b"".join(parts)


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a `token_ids` column with the full encoding of `text`, without special tokens.

    Null and empty texts produce no tokens. Rows are encoded independently, including duplicates.
    An existing `token_ids` column is replaced and other columns pass through. `pattern` must not
    contain capturing groups.
    """
    encoder = broadcast_resource(
        docs.sparkSession, ranks, lambda ranks: Encoder(ranks, pattern)
    )

    def encode_batch(texts: list) -> Iterator[tuple]:
        return ((encoder().encode(text or ""),) for text in texts)

    return with_batch_columns(docs, ["text"], encode_batch, "token_ids binary")


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply `encode` and `decode` in a single pass so each task needs only one Python worker."""
    encoder = broadcast_resource(
        docs.sparkSession, ranks, lambda ranks: Encoder(ranks, pattern)
    )

    def round_trip_batch(texts: list) -> Iterator[tuple]:
        encoded = (encoder().encode(text or "") for text in texts)
        return ((ids, encoder().decoder.decode(ids)) for ids in encoded)

    return with_batch_columns(
        docs, ["text"], round_trip_batch, "token_ids binary, decoded binary"
    )


def reencode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Incrementally update `token_ids` after an edit or append to `text`, matching `encode`.

    Only pieces from the first change to the last are re-encoded. Null ids are treated as empty.
    """
    encoder = broadcast_resource(
        docs.sparkSession, ranks, lambda ranks: Encoder(ranks, pattern)
    )

    def reencode_batch(old_ids: list, texts: list) -> Iterator[tuple]:
        return (
            (encoder().reencode(ids or b"", text or ""),)
            for ids, text in zip(old_ids, texts)
        )

    return with_batch_columns(
        docs, ["token_ids", "text"], reencode_batch, "token_ids binary"
    )


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into `decoded`. Null ids give empty bytes; unknown ids fail the job."""
    decoder = broadcast_resource(df.sparkSession, ranks, Decoder)

    def decode_batch(token_ids: list) -> Iterator[tuple]:
        return ((decoder().decode(ids or b""),) for ids in token_ids)

    return with_batch_columns(df, ["token_ids"], decode_batch, "decoded binary")
