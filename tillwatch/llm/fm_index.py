"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with vectorized pattern search."""

import numpy as np

from tillwatch.llm.arrays import changes, lengths_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The input must end with a 0 sentinel and contain no other 0."""
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, prefix_length))
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        tied_suffixes = suffixes[tied_rows][order]
        is_group_start = changes(keys[order])
        suffixes[tied_rows], ranks[tied_suffixes] = (
            tied_suffixes,
            np.maximum.accumulate(tied_rows * is_group_start),
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_rows = tied_rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Counts a symbol's occurrences before a position with one bit-vector rank query per bit of the symbol.

    Each level of the tree is a single bit vector, with all left children before all right ones (Claude and Navarro,
    "The Wavelet Matrix", 2012), so that a large alphabet needs no pointers.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for bit in range(max(1, (alphabet_size - 1).bit_length())):
            goes_right = symbols & 1 << bit != 0
            self._levels.append(_BitVector(goes_right))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        # Partitioning by the least significant bit first leaves the symbols sorted.
        self.smaller = lengths_to_offsets(np.bincount(symbols))

    @staticmethod
    def _down(
        level: _BitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(goes_right, level.zeros + ones_before, positions - ones_before)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in enumerate(self._levels):
            positions = self._down(level, positions, symbols >> bit & 1)
        return positions - self.smaller[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            goes_right = level.get(positions)
            symbols += goes_right * (1 << bit)
            positions = self._down(level, positions, goes_right)
        return symbols, positions - self.smaller[symbols]


class FMIndex:
    """Stores the Burrows-Wheeler transform of positive symbols in a wavelet tree.

    The suffix array is sampled at every ``sample_rate``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(terminated)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffixes - 1])
        self._is_sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each slice of ``symbols`` and return its first suffix array row and match count."""
        bounds = np.tile([[0], [self._size]], len(starts))
        remaining = lengths.copy()
        while len(active := np.flatnonzero((remaining > 0) & (bounds[0] < bounds[1]))):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            bounds[:, active] = self._transform.smaller[symbol] + self._transform.rank(
                symbol, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._transform.smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
