"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification"
(2016). A word seen in any language is scored by its log frequency in each. An out-of-vocabulary word is
scored by the mean log frequency of its longest n-grams seen in any language. A language that lacks the word
or n-gram gets a fixed low frequency. The predicted language has the highest total score over all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tallyhouse.llm.arrays import (
    rechunk_batches,
    factorize,
    find_sorted_matches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    text_chunk_ranges,
)
from tallyhouse.llm.corpus import document_id, valid_utf8_text
from tallyhouse.llm.words import Words, hash_shingles, split_words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

UNDETERMINED = "und"
# Features are indexed by order: whole words first, then n-grams by length.
WORD_ORDER = 0
MAX_NGRAM_LENGTH = 5
# Smoothing: a feature unseen in a language is scored as if it had this count in the largest language.
UNSEEN_PSEUDOCOUNT = 0.1
# Bytes of text processed per chunk. Scoring uses smaller chunks when there are many languages, because it
# stores a value for every language and distinct word.
WORK_BYTES = 4 * 2**20
WORK_BYTES_TIMES_LANGUAGES = 32 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Sorted feature hashes per order, each with a language and its log-frequency gain over an unseen feature."""

    languages: list[str]
    features: Broadcast[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]

    def predict(self) -> Column:
        """Return a struct of `lang_pred` and `score` for the `text` column; see `identify_languages`."""
        labels = [*self.languages, UNDETERMINED]
        features = self.features
        chunk_bytes = min(WORK_BYTES, WORK_BYTES_TIMES_LANGUAGES // len(labels))

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[start:end] for start, end in text_chunk_ranges(texts, chunk_bytes)
            )
            results = [
                _classify(chunk, features.value, len(labels) - 1) for chunk in chunks
            ]
            lang_ids, scores = map(np.concatenate, zip(*results))
            predictions = {
                "lang_pred": pa.array(labels).take(lang_ids),
                "score": scores,
            }
            return pa.record_batch(predictions).to_struct_array()

        return predict(valid_utf8_text())


def train_language_model(
    labelled: DataFrame, max_rows: int = 20_000, max_bytes: int = 32 * 2**20
) -> LanguageModel:
    """Train on the `text` and `lang` of a bounded sample of rows, keeping every word and n-gram in it.

    The sample has at most `max_rows` untruncated texts and ends with the one that reaches `max_bytes`, which
    bounds the broadcast model's size. Sampling is deterministic and balanced across languages as far as
    their row counts allow. Duplicates count once. Rows with no language or no letters are skipped.
    """
    sample = materialize(
        _sample_training_rows(labelled, max_rows, max_bytes), "language_sample"
    )
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())

    def count_partition_features(batches):
        for batch in rechunk_batches(batches, WORK_BYTES):
            for lang in batch["lang"].unique().to_pylist():
                texts = batch.filter(pc.field("lang") == lang)["text"]
                for order, hashes, counts in _count_features(texts):
                    labels = {"order": order, "language": languages.index(lang)}
                    columns = {
                        name: np.full(len(hashes), value, np.int32)
                        for name, value in labels.items()
                    }
                    yield pa.record_batch(
                        {**columns, "feature": hashes.view(np.int64), "count": counts}
                    )

    partial_counts = sample.mapInArrow(
        count_partition_features,
        "order int, language int, feature bigint, count bigint",
    )
    feature_counts = (
        partial_counts.groupBy("order", "language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    orders, lang_ids, feature_hashes, counts = (
        column.to_numpy() for column in feature_counts.columns
    )
    features = []
    for order in range(MAX_NGRAM_LENGTH + 1):
        rows = np.flatnonzero(orders == order)
        rows = rows[np.lexsort((lang_ids[rows], feature_hashes[rows].view(np.uint64)))]
        totals = np.bincount(lang_ids[rows], counts[rows], 1)
        gains = np.log(
            counts[rows] / totals[lang_ids[rows]] * totals.max() / UNSEEN_PSEUDOCOUNT
        )
        features.append(
            (
                feature_hashes[rows].view(np.uint64),
                lang_ids[rows],
                gains.astype(np.float32),
            )
        )
    return LanguageModel(
        languages, labelled.sparkSession.sparkContext.broadcast(features)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on that row's full text.

    The score ranges from 0 to 1. It is the top language's likelihood, normalized over the model's languages,
    times the byte-weighted fraction of words with a known feature. Text in an unseen script therefore scores
    0, however few languages the model has. Ties are broken alphabetically.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input produces empty
    output.
    """
    return docs.select(document_id(), model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least `min_score`. If the model is empty, keep rows whose text contains a letter."""
    return docs.filter(
        model.predict().score >= min_score if model.languages else _has_letter()
    )


def _has_letter() -> Column:
    return valid_utf8_text().rlike(r"\p{L}")


def _sample_training_rows(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    lang = col("lang").cast("string")
    eligible = labelled.filter(lang.isNotNull() & _has_letter()).select(
        lang, valid_utf8_text().alias("text")
    )
    eligible = eligible.withColumn("draw", xxhash64("lang", "text"))
    sizes = materialize(
        eligible.selectExpr("draw", "lang", "octet_length(text) AS bytes").distinct(),
        "sizes",
    )

    # The normalized hash times the language's row count approximates a random rank within that language.
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    ranked = lookup_join(sizes, sizes.groupBy("lang").count(), "lang").orderBy(
        approx_rank, "draw"
    )
    top_rows = ranked.select("draw", "bytes").limit(max_rows).toArrow()
    sample_keys = top_rows.select(["draw"]).filter(
        lengths_to_offsets(top_rows["bytes"].to_numpy())[:-1] < max_bytes
    )
    sampled = eligible.join(
        broadcast(labelled.sparkSession.createDataFrame(sample_keys)),
        "draw",
        "left_semi",
    )
    return sampled.select("lang", "text").distinct()


def _count_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (order, distinct feature hashes, counts) for each feature order in `texts`."""
    words = split_words(texts, str.isalpha)
    word_codes, hashes, word_indices = _factorize_words(words)
    counts = np.bincount(word_codes)
    yield WORD_ORDER, hashes, counts
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        ngrams, offsets = _hash_ngrams(words, word_indices, length)
        ngram_codes, unique_hashes = factorize(ngrams)
        yield length, unique_hashes, np.bincount(
            ngram_codes, np.repeat(counts, np.diff(offsets))
        ).astype(np.int64)


def _classify(
    texts: pa.Array, features: list[tuple], n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index (`n_languages` if undetermined) and score."""
    lang_ids = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    words = split_words(texts, str.isalpha)
    n_words = np.diff(words.offsets)
    nonempty = np.flatnonzero(n_words)
    if n_languages and len(nonempty):
        word_codes, hashes, word_indices = _factorize_words(words)
        gains = _compute_word_gains(words, hashes, word_indices, features, n_languages)
        starts = words.offsets[nonempty]
        totals = np.stack([np.add.reduceat(row[word_codes], starts) for row in gains])
        known_bytes = np.add.reduceat(
            words.lengths * gains.any(axis=0)[word_codes], starts
        )
        coverage = known_bytes / np.add.reduceat(words.lengths, starts)
        # Words are not independent evidence, so the log odds grow only with the square root of the word count.
        odds = np.exp((totals - totals.max(axis=0)) / np.sqrt(n_words[nonempty]))
        lang_ids[nonempty], scores[nonempty] = totals.argmax(
            axis=0
        ), coverage / odds.sum(axis=0)
    return lang_ids, scores


def _compute_word_gains(
    words: Words,
    hashes: np.ndarray,
    word_indices: np.ndarray,
    features: list[tuple],
    n_languages: int,
) -> np.ndarray:
    """Return a (language, distinct word) gain matrix, backing off to the longest known n-grams for unknown words."""
    gains, known = _compute_mean_gains(
        hashes, np.arange(len(hashes) + 1), features[WORD_ORDER], n_languages
    )
    unknown = np.flatnonzero(~known)
    for length in range(MAX_NGRAM_LENGTH, 0, -1):
        if not len(unknown):
            break
        ngrams, offsets = _hash_ngrams(words, word_indices[unknown], length)
        gains[:, unknown], known = _compute_mean_gains(
            ngrams, offsets, features[length], n_languages
        )
        unknown = unknown[~known]
    return gains


def _compute_mean_gains(
    hashes: np.ndarray, offsets: np.ndarray, feature_table: tuple, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's mean gain over each word's known features, and a mask of words that have any."""
    keys, lang_ids, gains = feature_table
    codes, unique_hashes = factorize(hashes)
    hash_indices, key_indices = find_sorted_matches(keys, unique_hashes)
    gain_matrix = np.zeros((n_languages, len(unique_hashes)), np.float32)
    gain_matrix[lang_ids[key_indices], hash_indices] = gains[key_indices]
    parent_indices = lengths_to_parent_indices(np.diff(offsets))
    n_words = len(offsets) - 1
    n_known = np.bincount(parent_indices, gain_matrix.any(axis=0)[codes], n_words)
    sums = np.stack(
        [np.bincount(parent_indices, row[codes], n_words) for row in gain_matrix]
    )
    return sums / np.maximum(n_known, 1), n_known > 0


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's integer code, the distinct word hashes, and the index of one occurrence of each."""
    word_codes, hashes = factorize(words.hashes)
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[word_codes] = np.arange(len(word_codes))
    return word_codes, hashes, word_indices


def _hash_ngrams(
    words: Words, word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of the selected words, with per-word offsets.

    Words are padded with a space on both sides, except for unigrams, where padding adds no information.
    """
    offsets = lengths_to_offsets(words.lengths[word_indices])
    data = words.data[
        concat_ranges(words.starts[word_indices], words.lengths[word_indices])
    ]
    if length > 1:
        data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
        offsets += 2 * np.arange(len(offsets))
    code_points = np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    return hash_shingles(
        code_points, offsets - np.searchsorted(continuation_bytes, offsets), length
    )
