"""Encode texts with a `tokenizers` vocabulary file, calling the library once per distinct word.

A byte-level tokenizer never merges a visible character with the whitespace after it, nor a letter with
the punctuation after it. A text can therefore be split at those boundaries and its pieces encoded
independently with the same result. Pieces repeat often, so their token ids are cached and copied in
bulk. Any other kind of tokenizer falls back to encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    text_chunk_ranges,
)
from tallyhouse.llm.words import character_mask
from tallyhouse.sources.files import SharedPath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes of text per `Encoder.encode` call. Each call needs about 20 times that in memory and
# scans the entire piece cache.
ENCODE_BYTES = 2 * 2**20
MAX_CACHE_BYTES = 24 * 2**20
# Uncached pieces are converted to Python objects in chunks of this many bytes.
LIBRARY_BYTES = 2**16

# Latin, Greek and Cyrillic letters, which are classified the same in every Unicode version.
LETTER_REGEX = re.compile("[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]")
WORD_PATTERN = f"^ ?{LETTER_REGEX.pattern}+$"

# A byte-level vocabulary maps these bytes to code points from 256 up, and all other bytes to Latin-1.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[dict]:
    """Broadcast a tokenizer file to the executors. Defaults to `DEFAULT_FILE` in $TOKENIZER_DIR."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{DEFAULT_FILE}"
    )
    return spark.sparkContext.broadcast(
        {"definition": SharedPath(spark, path).read_bytes().decode()}
    )


def get_worker_encoder(tokenizer: Broadcast[dict]) -> Encoder:
    """Return the encoder stored on this worker's copy of the broadcast, so later tasks reuse its cache."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


class Encoder:
    """A tokenizer that neither truncates nor pads, and adds no special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_piece = _supports_splitting(config)
        punctuation = set(string.punctuation).difference(
            *(token["content"] for token in config["added_tokens"])
        )
        self._is_punctuation = bytes(chr(byte) in punctuation for byte in range(256))
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_piece:
            id_lists = [self._text_ids(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(id_lists), np.int32
            ), lengths_to_offsets([len(ids) for ids in id_lists])

        data, offsets = flatten_bytes(texts)
        is_punctuation = np.frombuffer(
            data.tobytes().translate(self._is_punctuation), bool
        )
        is_letter = character_mask(
            data, lambda character: bool(LETTER_REGEX.match(character))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data == ord(" ")) | (data == ord("\n")))[
            1:
        ] & ~character_mask(data, str.isspace)[:-1]
        is_boundary[1:-1] |= is_punctuation[1:] & is_letter[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, bounds).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        first_piece_indices = np.searchsorted(bounds, offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            first_piece_indices
        ].astype(np.int64)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `pieces`, encoding only the cache misses."""
        match_indices = pc.index_in(self._pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[match_indices.drop_null()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = pieces.take(cache_misses)
        new_ids = (
            self._ask_library(new_pieces[start:end])
            for start, end in text_chunk_ranges(new_pieces, LIBRARY_BYTES)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        if self._pieces.nbytes + self._ids.nbytes < MAX_CACHE_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices)

    def _ask_library(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces with `tokenizers`. Plain words skip pre-tokenization and go directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        word_mask = pc.match_substring_regex(
            pieces.cast(pa.string()), WORD_PATTERN
        ).to_pylist()
        id_lists = [
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(piece, "strict", BYTE_TO_UNICODE)[0]
                    )
                ]
                if is_word
                else self._text_ids(piece.decode())
            )
            for piece, is_word in zip(pieces.to_pylist(), word_mask)
        ]
        return pa.array(id_lists, self._ids.type)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _supports_splitting(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose added tokens neither span a split nor are words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_conflicting_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].isalpha()
        or re.search(r"\s", token["content"])
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not has_conflicting_tokens
    )
