import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    MAX_NGRAM_LENGTH,
    UNSEEN_PSEUDOCOUNT,
    _sample_training_rows,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text, sample_rows
from tests.support import assert_rows, sample_data_dir

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The weather is nothing without the morning", "en"),
    (2, "Die Zeitung ist ohne die Überraschung schön, die Rechnung nicht", "de"),
    (3, "Le château est beau sans le bateau", "fr"),
    (4, "Then the die is cast", "en"),
]


def extract_features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force(text):
    counts = defaultdict(lambda: defaultdict(Counter))
    for _, training_text, lang in TRAINING_ROWS:
        for word in re.findall(r"[^\W\d_]+", training_text.lower()):
            for order in range(MAX_NGRAM_LENGTH + 1):
                counts[order][lang].update(extract_features(word, order))

    words = re.findall(r"[^\W\d_]+", text.lower())
    log_scores = dict.fromkeys(sorted(counts[0]), 0.0)
    recognised = []
    for word in words:
        for order in (0, *range(MAX_NGRAM_LENGTH, 0, -1)):
            vocabulary = set().union(*counts[order].values())
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if feature in vocabulary
            ]:
                floor = UNSEEN_PSEUDOCOUNT / max(
                    lang_counts.total() for lang_counts in counts[order].values()
                )
                for lang, lang_counts in counts[order].items():
                    frequencies = (
                        lang_counts[feature] / lang_counts.total() or floor
                        for feature in known_features
                    )
                    log_scores[lang] += sum(map(math.log, frequencies)) / len(
                        known_features
                    )
                recognised.append(word)
                break
    best_lang = max(log_scores, key=log_scores.get)
    odds = (
        math.exp((score - log_scores[best_lang]) / len(words) ** 0.5)
        for score in log_scores.values()
    )
    return best_lang, len("".join(recognised).encode()) / len(
        "".join(words).encode()
    ) / sum(odds)


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (5, "die die die die", None),
        (6, None, "xx"),
        (7, "123", "yy"),
        (None, *TRAINING_ROWS[0][1:]),
    ]
    return train_language_model(
        documents(spark, TRAINING_ROWS + unusable_rows, LABELLED_SCHEMA)
    )


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    texts = ["THE", "die", "Hoffnung", "gâteau", "evening", "ö", "漢字"]
    texts += ["le the die 12", "Wetter-thing; cadeau!", "the morning καλημέρα"]
    predictions = (
        identify_languages(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:7]] == [
        "en",
        "de",
        "de",
        "fr",
        "en",
        "de",
        "de",
    ]
    assert predictions[6].score == 0
    for row, (lang, score) in zip(predictions, map(brute_force, texts)):
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, rel=1e-5))


def test_edge_case_rows(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "12 + 3 😀"),
        (2, "the " * 1000 + "bateau " * 300_000),
    ]
    predictions = identify_languages(documents(spark, rows), model)
    assert predictions.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert_rows(
        predictions.filter("lang_pred = 'und'"),
        [(doc_id, "und", 0.0) for doc_id in (900, 901, 902, None, 1)],
    )
    assert_rows(predictions.filter("doc_id = 2"), [(2, "fr", 1.0)])


def test_drops_rows_with_low_language_score(spark, model):
    docs = documents(
        spark,
        [(1, "the morning"), (2, None), (3, "42"), (4, "漢字"), (None, "le bateau")],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id"), [(1,), (None,)])


@pytest.mark.parametrize("n_languages", [1, 2])
def test_model_with_few_languages_rejects_unknown_scripts(spark, n_languages):
    small_model = train_language_model(
        documents(spark, TRAINING_ROWS[:n_languages], LABELLED_SCHEMA)
    )
    texts = [
        "the weather is nothing 漢",
        "καλημέρα κόσμε",
        "the 今日はとても良い天気ですね",
    ]
    assert_rows(
        filter_by_language_score(
            documents(spark, list(enumerate(texts))), small_model
        ).select("doc_id"),
        [(0,)],
    )


def test_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "the"), (2, "3")])
    assert_rows(
        identify_languages(docs, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows(filter_by_language_score(docs, empty_model).select("doc_id"), [(1,)])
    assert identify_languages(documents(spark, []), model).count() == 0


def test_training_sample_is_bounded_and_keeps_rare_languages(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 30)[:100], "rare" if n < 3 else "common")
            for n in range(900)
        ],
        LABELLED_SCHEMA,
    )
    assert_rows(
        _sample_training_rows(docs, 30, 10**9).groupBy("lang").count(),
        [("rare", 3), ("common", 27)],
    )
    assert _sample_training_rows(docs, 10**6, 1000).count() == 10


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(sample_rows(columns=["doc_id", "lang"]))
    predictions = queries.language_id(spark, sample_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
