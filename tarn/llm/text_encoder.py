"""Bulk text encoding with the `tokenizers` library, caching token ids per word."""

import re
from itertools import islice
from string import ascii_letters
from struct import pack

from tokenizers import Tokenizer

from tarn.llm.hashing import split_words
from tarn.llm.tasks import BoundedCache

_MAX_CACHE_ENTRIES = 800_000
_WORD_BATCH_SIZE = 1 << 14

# A plain word consists of Latin-1 letters with an optional trailing punctuation mark.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]?)")


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes UTF-8 text as little-endian 32-bit token ids, without adding special tokens.

    Use `by_word` for tokenizers that split on whitespace and discard it. Token ids are then cached
    per word, and plain words take a fast path directly to the tokenizer's model if that produces
    the same ids.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = None
        if by_word:
            self._tokenize = self._tokenizer.model.tokenize
            self._spelling = {
                ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
            }
            self._marks = {punct: self._encode(punct) for punct in ["", *_MARKS]}
            self._knows_plain_words = self._plain_words_agree()
            self._known = BoundedCache(self._encode_word, _MAX_CACHE_ENTRIES)
            sample_text = "One  two,\n3 four's\t"
            if self(sample_text.encode()) != self._encode(sample_text):
                raise ValueError(
                    "white space matters to this tokenizer, so it cannot go by word"
                )

    def __call__(self, text: bytes) -> bytes:
        if self._known is None:
            return self._encode(text.decode())
        ids = bytearray()
        encoded_words = map(self._known.__getitem__, split_words(text))
        while batch := list(islice(encoded_words, _WORD_BATCH_SIZE)):
            ids += b"".join(batch)
        return bytes(ids)

    def _encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        plain_match = self._knows_plain_words and _PLAIN_WORD.fullmatch(text)
        return (
            self._encode_plain(*plain_match.groups())
            if plain_match
            else self._encode(text)
        )

    def _encode_plain(self, letters: str, punct: str) -> bytes:
        tokens = self._tokenize(letters.translate(self._spelling))
        return _pack_ids([token.id for token in tokens]) + self._marks[punct]

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def _plain_words_agree(self) -> bool:
        """Check whether the plain-word fast path matches the full tokenizer.

        The tokenizer must normalize letters independently, keep them together and split off
        trailing punctuation.
        """
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return not any(
            set(token) <= set(_LETTERS + _MARKS) for token in added_tokens
        ) and all(
            self._encode_plain(letters, punct) == self._encode(letters + punct)
            for letters in (_LETTERS, _LETTERS[::-1], "theInformation", *_LETTERS)
            for punct in self._marks
        )
