"""FM-index (Ferragina and Manzini, 2000) over integer sequences, with batched phrase search."""

import numpy as np

from trendmill.llm.arrays import lengths_to_offsets, run_start_mask

# Suffix array sampling interval. Positions that are not multiples of it are recovered by LF mapping.
SAMPLE_DISTANCE = 8


class BitVector:
    """Packed bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.zeros(len(bits) // 64 + 1, "<u8")
        self._blocks.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & low_mask
        )


class WaveletTree:
    """Wavelet tree stored as a wavelet matrix: one bit vector per level and no pointers.

    Levels start at the least significant bit, so the leaves are sorted by symbol. Traversing to a
    leaf therefore returns a symbol's rank already offset by the count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries smaller than each symbol, plus its occurrences before the position.

        If `symbols` is None, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_one = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(is_one, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """FM-index over a sequence of non-negative integers that ends with a unique sentinel."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_DISTANCE == 0
        self._size, self._greatest = len(text), text.max()
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase `symbols[start:start + length]`.

        Return the start and exclusive end rows of the matching suffix array ranges. Negative
        symbols are treated as out of vocabulary.
        """
        ranges = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            query_symbols = symbols[starts[active] + lengths[active] - n_matched]
            in_alphabet = (query_symbols >= 0) & (query_symbols <= self._greatest)
            narrowed = (
                self._preceding.sorted_rank(ranges[:, active], query_symbols)
                * in_alphabet
            )
            ranges[:, active] = narrowed
            active = active[(narrowed[0] < narrowed[1]) & (lengths[active] > n_matched)]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each index row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            done = self._is_sampled.at(rows)
            positions[pending[done]] = (
                self._samples[self._is_sampled.rank(rows[done])] + steps
            )
            pending = pending[~done]
            rows = self._preceding.sorted_rank(rows[~done])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each pass sorts only the suffixes still tied."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array
