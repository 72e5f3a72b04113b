"""An FM-index over a sequence of integers, with batched queries (Ferragina and Manzini, 2000)."""

import numpy as np

from patentloom.llm.buffers import lengths_to_offsets, stable_argsort, run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(rows):
        sort_indices = stable_argsort(keys)
        order[rows] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


class BitVector:
    """A packed bit vector that supports rank queries using a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.before = lengths_to_offsets(np.bitwise_count(self.words))
        self.n_zeros = len(bits) - self.before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of ones before it)."""
        index = positions >> 6
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        words = self.words[index]
        return (words & mask) != 0, self.before[index] + np.bitwise_count(
            words & (mask - np.uint64(1))
        )


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix), where all nodes of a level share one bit vector.

    Levels run from the least to the most significant bit, so the leaves are in sorted order. Traversing from a
    position to its leaf therefore gives the symbol's rank at that position plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(BitVector(bits))
            symbols = np.concatenate(
                (np.compress(~bits, symbols), np.compress(bits, symbols))
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the index that each symbol would move to from its position in a stable sort (the LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bit_vector in enumerate(self.levels):
            bits, n_ones = bit_vector.probe(positions)
            if symbols is not None:
                bits = symbols >> level & 1
            positions = np.where(bits, bit_vector.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """A phrase index over positive integers. The suffix array is sampled at every ``sample_rate``-th text position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self.n_rows = len(symbols)
        self.max_symbol = symbols.max()
        self.transform = WaveletTree(symbols[suffixes - 1])
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each ``symbols[start : start + length]`` and return its first row and match count."""
        bounds = np.tile([[0], [self.n_rows]], len(starts))
        phrases = np.arange(len(starts))
        remaining = lengths
        while len(phrases):
            remaining = remaining - 1
            query_symbols = symbols[starts[phrases] + remaining]
            in_alphabet = (query_symbols > 0) & (query_symbols <= self.max_symbol)
            bounds[:, phrases] = narrowed = (
                self.transform.sorted_rank(bounds[:, phrases], query_symbols)
                * in_alphabet
            )
            is_active = (remaining > 0) & (narrowed[0] < narrowed[1])
            phrases = phrases[is_active]
            remaining = remaining[is_active]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self.sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
