"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    factorize,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


class Words(NamedTuple):
    """Words as byte ranges of the lowercased `data`. Text i contains words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def is_word_character(character: str) -> bool:
    """Return whether the character is a letter, number or combining mark in any script."""
    return unicodedata.category(character)[0] in "LNM"


def split_words(
    texts: pa.Array, predicate: Callable[[str], bool] = is_word_character
) -> Words:
    """Lowercase each text and split it into maximal runs of characters that satisfy `predicate`."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = character_mask(data, predicate)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return Words(
        data,
        starts,
        lengths,
        hash_ranges(data, starts, lengths),
        np.searchsorted(starts, offsets),
    )


def character_mask(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a mask of the bytes whose character satisfies `predicate`. `data` must be valid UTF-8."""
    ascii_table = bytes(predicate(chr(code)) for code in range(128)) + bytes(128)
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    if len(multibyte_starts):
        widths = 2 + (data[multibyte_starts] >= 0xE0) + (data[multibyte_starts] >= 0xF0)
        codes, uniques = factorize(
            sliding_uint64_view(data)[multibyte_starts] & LOW_BYTE_MASKS[widths]
        )
        characters = (
            encoded.to_bytes(4, "little").decode()[0] for encoded in uniques.tolist()
        )
        is_match = np.fromiter(map(predicate, characters), bool)[codes]
        mask[concat_ranges(multibyte_starts[is_match], widths[is_match])] = True
    return mask


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte range in 8-byte blocks."""
    uint64_view = sliding_uint64_view(data)
    hashes = mix64(
        (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    if len(long_ranges):
        n_extra_blocks = (lengths[long_ranges] - 1) // 8
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        remaining_bytes = (
            np.repeat(lengths[long_ranges], n_extra_blocks) - block_offsets
        )
        blocks = (
            uint64_view[np.repeat(starts[long_ranges], n_extra_blocks) + block_offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        blocks = mix64(blocks - block_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_ranges] += np.add.reduceat(
            blocks, lengths_to_offsets(n_extra_blocks)[:-1]
        )
    return hashes


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every `width` consecutive elements within each sequence. Return the hashes and per-sequence offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    n_windows = max(len(hashes) - width + 1, 0)
    rolling_hashes = np.full(n_windows, width, np.uint64)
    for step in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[step : step + n_windows]
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)
