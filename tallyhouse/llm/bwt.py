"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

See Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017).

A collection is a single symbol array. Byte b is encoded as b + 1, and `END_SYMBOL` terminates each string.
End markers never match any symbol, including each other, and sort in the order of their strings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask

END_SYMBOL = 0
SYMBOL_BITS = 9
# Two ranks and a position must fit in one sort key.
MAX_SYMBOLS = 2**21 - 1


def encode_collection(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode the strings in `data`, delimited by `offsets`, as a symbol array."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END_SYMBOL)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a collection's BWT (the symbol preceding each sorted suffix) and its suffix array."""
    suffix_array = build_suffix_array(symbols)
    return symbols[suffix_array - 1], suffix_array


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a collection's suffix array by prefix doubling. Each pass sorts only suffixes still tied."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"A collection holds at most {MAX_SYMBOLS} symbols; merge smaller ones"
        )
    index_bits = size.bit_length()
    depth = (63 - index_bits) // SYMBOL_BITS
    keys, is_terminated = _pack_prefixes(symbols, depth)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(suffixes):
        packed = np.sort(keys << index_bits | suffixes)
        suffixes = packed & (2**index_bits - 1)
        is_interval_start = (
            run_start_mask(packed >> index_bits) | is_terminated[suffixes]
        )
        suffix_array[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_interval_start)
        tied_idx = _find_tied_indices(is_interval_start)
        positions = positions[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = rank[suffixes] << index_bits | rank[suffixes + depth]
        depth *= 2
    return suffix_array


class Interleave:
    """Interleaved rows of several BWTs, sorted by the first `depth` symbols of their suffixes.

    Rows are indexed globally across all BWTs. `opens` marks the start of each interval: a run of rows
    whose suffixes have a common prefix of at least `depth` symbols. The pass that first marks a row
    therefore gives the length of its longest common prefix (LCP) with the previous row.
    """

    def __init__(self, bwts: Sequence[np.ndarray]):
        self.symbols = np.concatenate(bwts)
        self.rows = np.arange(len(self.symbols))
        self.opens = self.rows == 0
        self.depth = 0
        # LF mapping: for each row, the row in the same BWT whose suffix is one symbol longer.
        self._longer = np.empty_like(self.rows)
        for offset, symbols in zip(
            lengths_to_offsets([len(symbols) for symbols in bwts]), bwts
        ):
            self._longer[offset + np.argsort(symbols, kind="stable")] = self.rows[
                offset : offset + len(symbols)
            ]

    def refine(self) -> None:
        """Sort the rows by one more symbol, using a single counting sort on the BWT symbols."""
        symbols = self.symbols[self.rows]
        sort_idx = np.argsort(symbols, kind="stable")
        symbols = symbols[sort_idx]
        self.rows = self._longer[self.rows[sort_idx]]
        self.opens = run_start_mask(symbols) | run_start_mask(
            np.cumsum(self.opens, dtype=np.int32)[sort_idx]
        )
        n_end_markers = np.count_nonzero(symbols == END_SYMBOL)
        self.rows[:n_end_markers].sort()
        self.opens[:n_end_markers] = True
        self.depth += 1

    def drop_settled(self) -> None:
        """Drop rows in singleton intervals, since extending their suffixes cannot produce a tie."""
        tied_idx = _find_tied_indices(self.opens)
        self.rows, self.opens = self.rows[tied_idx], self.opens[tied_idx]


def find_repeated_intervals(
    bwts: Sequence[np.ndarray], prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows whose suffix shares its first `prefix_length` symbols with another, and their interval IDs."""
    interleave = Interleave(bwts)
    while interleave.depth < prefix_length and len(interleave.rows):
        interleave.refine()
        interleave.drop_settled()
    return interleave.rows, np.cumsum(interleave.opens) - 1


def _pack_prefixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each suffix's first `depth` symbols into an integer, and flag those that reach an end marker."""
    padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
    keys = np.zeros(len(symbols), np.int64)
    is_active = np.ones(len(symbols), bool)
    for offset in range(depth):
        next_symbols = padded[offset : offset + len(symbols)] * is_active
        keys <<= SYMBOL_BITS
        keys |= next_symbols
        is_active = next_symbols != END_SYMBOL
    return keys, ~is_active


def _find_tied_indices(is_interval_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to intervals with more than one row."""
    is_singleton = is_interval_start.copy()
    is_singleton[:-1] &= is_interval_start[1:]
    return np.flatnonzero(~is_singleton)
