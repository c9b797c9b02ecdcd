"""Vectorised tokenization and word hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
import string

import numpy as np
import xxhash

from reelpulse.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
# The same characters as a Spark regex character class.
WHITE_SPACE_CLASS = r"[\x20\x09-\x0D]"
# Matches UTF-8 encoded Latin-1 symbols, general punctuation and CJK punctuation.
WIDE_PUNCTUATION = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
)

_WHITE_SPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def normalise_text(text: bytes) -> bytes:
    """Prepare a text for classification by lowercasing it and replacing punctuation with spaces."""
    return WIDE_PUNCTUATION.sub(
        b" ", text.decode(errors="replace").lower().encode()
    ).translate(_PUNCTUATION_TO_SPACE)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch.

    Word ``w`` is ``starts[w]:ends[w]`` in a buffer where text ``t`` begins at byte offset ``origins[t]`` and word index
    ``first[t]``.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self._buffer = b" ".join([b"", *texts, b" " * 8]).translate(
            _WHITE_SPACE_TO_SPACE
        )
        is_word_byte = np.frombuffer(self._buffer, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.origins = 1 + sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the starting word index of every n-gram of ``length`` words that fits within a single text."""
        return np.flatnonzero(
            np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
            >= length
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(lengths.astype(np.uint64))
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            lanes = self._bytes_at(
                self.starts[pending] + offset, np.minimum(remaining_bytes, 8)
            )
            hashes[pending] = splitmix64(hashes[pending] ^ lanes)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._buffer[self.starts[index] : self.ends[index]]
            )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of their first ``length`` bytes (at most 8), skipping shorter words."""
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        return word_indices, splitmix64(
            self._bytes_at(self.starts[word_indices], length)
        )

    def _bytes_at(self, offsets: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        strided_view = np.ndarray(
            len(self._buffer) - 7, "<u8", self._buffer, strides=(1,)
        )
        return strided_view[offsets] & _LOW_BYTE_MASKS[n_bytes]
