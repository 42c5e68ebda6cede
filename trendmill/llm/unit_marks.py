"""Counts and locates units (characters, tokens or lines) in UTF-8 text, eight bytes at a time.

Uses SWAR (SIMD within a register) arithmetic on little-endian 64-bit words. The last byte of each
unit is marked by setting its high bit in a mask. Additions never carry across byte boundaries, so
a single operation tests all eight bytes.
"""

from collections.abc import Callable

import numpy as np

from trendmill.llm.arrays import lengths_to_offsets

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)
_LOWER_CASE_BITS = np.uint64(0x2020202020202020)


def pack_uint64_words(data: np.ndarray) -> np.ndarray:
    """Pack bytes into 64-bit words, padded with at least one zero byte."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    return words


def _mark_bytes_in_range(words: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    """Mark the bytes that fall within an inclusive range of ASCII characters."""
    low_bits = words & ~_BYTE_HIGH_BITS
    at_least_min = low_bits + _BYTE_LOW_BITS * np.uint64(0x80 - ord(min_char))
    above_max = low_bits + _BYTE_LOW_BITS * np.uint64(0x7F - ord(max_char))
    return at_least_min & ~above_max & ~words & _BYTE_HIGH_BITS


def _mark_preceding_bytes(mask: np.ndarray) -> np.ndarray:
    """Mark each byte that immediately precedes a marked byte."""
    shifted = mask >> 8
    shifted[:-1] |= mask[1:] << 56
    return shifted


def character_ends(words: np.ndarray) -> np.ndarray:
    """Mark the end of each code point: any byte not followed by a continuation byte (10xxxxxx)."""
    return (
        ~_mark_preceding_bytes(words & ~(words << 1) & _BYTE_HIGH_BITS)
        & _BYTE_HIGH_BITS
    )


def token_ends(words: np.ndarray) -> np.ndarray:
    """Mark the end of each token (a run of ASCII letters, or any other single code point)."""
    letter_mask = _mark_bytes_in_range(words | _LOWER_CASE_BITS, "a", "z")
    return character_ends(words) & ~(letter_mask & _mark_preceding_bytes(letter_mask))


def line_ends(words: np.ndarray) -> np.ndarray:
    """Mark each line feed, which counts as the last byte of its line."""
    return _mark_bytes_in_range(words, "\n", "\n")


UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "character": character_ends,
    "token": token_ends,
    "line": line_ends,
}


class UnitIndex:
    """A rank/select index of units in concatenated texts. A text's last byte always ends a unit."""

    def __init__(self, words: np.ndarray, text_offsets: np.ndarray, unit: str):
        self._marks = UNITS[unit](words).astype("<u8", copy=False)
        self._marks.view(np.uint8)[text_offsets[text_offsets > 0] - 1] = 0x80
        self._marks_before = lengths_to_offsets(np.bitwise_count(self._marks))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """For each n in `offsets`, return the number of units that end within the first n bytes."""
        word_idx = offsets >> 3
        prefix_mask = (1 << (offsets & 7).astype(np.uint64) * 8) - 1
        return self._marks_before[word_idx] + np.bitwise_count(
            self._marks[word_idx] & prefix_mask
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """For each n in `counts`, return the length in bytes of the first n units.

        A binary search over the cumulative counts locates the word. Within it, a multiplication
        computes the inclusive prefix sum of marks at each byte, and a subtraction flags the bytes
        where that sum is below the target count.
        """
        word_idx = np.maximum(np.searchsorted(self._marks_before, counts) - 1, 0)
        target_counts = (counts - self._marks_before[word_idx]).astype(np.uint64)
        prefix_sums = (self._marks[word_idx] >> 7) * _BYTE_LOW_BITS
        below_target = (
            ~((prefix_sums | _BYTE_HIGH_BITS) - target_counts * _BYTE_LOW_BITS)
            & _BYTE_HIGH_BITS
        )
        return word_idx * 8 + np.bitwise_count(below_target) + (counts > 0)
