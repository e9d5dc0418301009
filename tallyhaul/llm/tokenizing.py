"""Text encoding with a ``tokenizers`` vocabulary, caching the ids of common words per task."""

from __future__ import annotations

import re
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tallyhaul.llm.ragged import to_binary_array, from_binary_array
from tallyhaul.llm.words import Words, to_python_strings

# Words first seen after the cache is full are too rare to justify the memory.
_MAX_CACHED_WORDS = 250_000
# A run of Latin or Cyrillic letters, which the byte-level regex never splits.
_PLAIN_WORD = re.compile(
    " ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+"
)
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    b: 256 + n for n, b in enumerate(_UNPRINTABLE)
}

_UNKNOWN, _SPACE, _VISIBLE, _MARK, _LETTER = range(5)
# Characters allowed in added tokens are not classed as _MARK, so those tokens are never split.
_ASCII_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.punctuation, _MARK),
    **dict.fromkeys(string.digits + "<_|/>", _VISIBLE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
}
_BYTE_CLASSES = bytes(
    _ASCII_CHAR_CLASSES.get(chr(byte), _UNKNOWN) for byte in range(256)
)


class Encoder:
    """Produces the same ids as encoding each full text with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._is_byte_level():
            return _unpack_token_ids(
                list(map(self._encode_text, to_python_strings(texts)))
            )
        words = Words.of(_split_at_token_boundaries(texts))
        get_cached = self._remembered.get
        encoded = [
            get_cached(word) or self._learn(word)
            for word in to_python_strings(words.vocabulary)
        ]
        return words.expand(*_unpack_token_ids(encoded))

    def _is_byte_level(self) -> bool:
        """Return whether the tokenizer pre-tokenizes words using only the byte-level regex."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        )

    def _learn(self, word: str) -> bytes:
        """Encode a word and cache the result unless the cache is full.

        Plain words skip pre-tokenization, which takes longer than the merge step.
        """
        if _PLAIN_WORD.fullmatch(word):
            tokens = self._merge(
                word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            packed_ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            packed_ids = self._encode_text(word)
        if len(self._remembered) < _MAX_CACHED_WORDS:
            self._remembered[word] = packed_ids
        return packed_ids

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _unpack_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return from_binary_array(pa.array(encoded, pa.large_binary()), np.uint32)


def _split_at_token_boundaries(texts: pa.Array) -> pa.Array:
    """Split each text at positions where the byte-level regex guarantees a token boundary.

    These are before whitespace that follows a visible character, between a letter and punctuation,
    and between a single newline and a letter.
    """
    content, offsets = from_binary_array(texts, np.uint8)
    classes = np.frombuffer(content.tobytes().translate(_BYTE_CLASSES), np.uint8).copy()
    # Two-byte characters from U+00C0 onward are visible; up to U+00FF, all but two are letters.
    lead_idx = np.flatnonzero((content >= 0xC3) & (content <= 0xDF))
    is_letter = (content[lead_idx] == 0xC3) & ~np.isin(
        content[lead_idx + 1], (0x97, 0xB7)
    )
    classes[lead_idx] = classes[lead_idx + 1] = np.where(is_letter, _LETTER, _VISIBLE)

    left = classes[:-1]
    right = classes[1:]
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = (left >= _VISIBLE) & (right == _SPACE) | (left == _LETTER) & (
        right == _MARK
    )
    is_split[2:-1] |= (
        is_split[1:-2] & (content[1:-1] == ord("\n")) & (classes[2:] == _LETTER)
    )
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    parts = to_binary_array(content, split_offsets).view(pa.string())
    return pa.LargeListArray.from_arrays(np.searchsorted(split_offsets, offsets), parts)
