"""Vectorised word splitting and 64-bit hashing of words and word shingles."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from deedworks.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    sorted_distinct,
    ragged_indices,
)

_SPACE = ord(" ")
_WHITE_SPACE = b"\t\n\v\f\r"
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )


WHITESPACE_TABLE = _build_translation_table(_WHITE_SPACE)
CASE_SENSITIVE_WHITESPACE_TABLE = bytes.maketrans(
    _WHITE_SPACE, b" " * len(_WHITE_SPACE)
)
PUNCTUATION_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one combined hash for each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + num_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into the normalised buffer ``folded``, in which text ``i`` begins at
    ``origins[i]``.
    """

    folded: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.origins)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        word_idx, block_idx = ragged_indices((lengths - 1) // 8)
        offsets = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + offsets.astype(np.uint64))
        )
        return mix64(hashes)

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + self.owners * (n - 1)
        padded = np.zeros(len(positions) + len(self.counts) * (n - 1), np.uint64)
        padded[positions] = self.hashes
        return rolling_hashes(padded, n)[positions]

    def begins_gram(self, n: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return np.arange(len(self.starts)) + n <= self.bounds[self.owners + 1]

    def phrase(self, start: int, count: int) -> bytes:
        """Return ``count`` normalised words from word index ``start``, joined by single spaces."""
        span = self.folded[self.starts[start] : self.ends[start + count - 1]]
        return b" ".join(filter(None, span.split(b" ")))


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    """Split UTF-8 texts on the bytes that ``translation_table`` maps to spaces."""
    normalised = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(normalised, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return Words(
        normalised,
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
        boundaries[::2],
        boundaries[1::2],
    )


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of shingles of ``shingle_size`` whitespace-delimited words.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, WHITESPACE_TABLE)
    ngrams = words.grams(shingle_size)
    return [
        sorted_distinct(
            ngrams[start : min(end, max(end - shingle_size + 1, start + 1))]
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
