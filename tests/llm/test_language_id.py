"""Tests for word-level language identification with character n-gram backoff."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
import regex
from pyspark.sql.functions import col

from starmill.llm import queries
from starmill.llm.language_id import identify_languages, train_language_profiles
from starmill.llm.support.documents import sample_texts
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import in_fold
from tests.llm.corpora import SYLLABLES, documents, generate_text, read_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def features(word, level):
    return (
        [f" {word} "[start : start + level] for start in range(len(word) + 3 - level)]
        if level
        else [word]
    )


def predict_reference_languages(labelled, texts):
    feature_counts = defaultdict(Counter)
    for _, text, lang in labelled:
        for word in regex.findall(r"\p{L}+", text.lower()):
            for level in range(6):
                feature_counts[lang, level].update(features(word, level))
    languages = sorted({lang for lang, _ in feature_counts})

    def compute_cost(word, lang):
        for level in (0, 5, 4, 3, 2, 1):
            counts = feature_counts[lang, level]
            if known_features := [
                feature
                for feature in features(word, level)
                if any(
                    feature in feature_counts[candidate, level]
                    for candidate in languages
                )
            ]:
                return mean(
                    (
                        -math.log10(counts[feature] / counts.total())
                        if feature in counts
                        else 8
                    )
                    for feature in known_features
                )

    for text in texts:
        words = regex.findall(r"\p{L}+", text.lower())
        costs = {
            lang: sum(compute_cost(word, lang) for word in words)
            / math.sqrt(len(words))
            for lang in languages
        }
        best_lang = min(costs, key=costs.get)
        yield best_lang, pytest.approx(
            1 / sum(10 ** (costs[best_lang] - cost) for cost in costs.values()),
            abs=1e-4,
        )


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text", "lang")
    predictions = collect_rows(queries.document_languages(spark, corpus_dir))
    expected = [
        (doc_id, in_fold(doc_id, 1, 3), any(map(str.isalpha, text or "")))
        for doc_id, text, _ in docs
    ]
    assert_same_rows(
        [
            (doc_id, held_out, lang != "und")
            for doc_id, held_out, lang, _ in predictions
        ],
        expected,
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    true_labels = {
        (doc_id, lang) for doc_id, _, lang in docs if lang and in_fold(doc_id, 1, 3)
    }
    assert len(
        true_labels & {(doc_id, lang) for doc_id, _, lang, _ in predictions}
    ) >= 0.98 * len(true_labels)


def test_scores_match_per_word_backoff_reference(spark):
    rng = random.Random(1)
    labelled = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 2)
    ]
    texts = [
        f"{generate_text(rng, 1, 'en')}-{generate_text(rng, 1, 'de')}"
        for _ in range(30)
    ] + ["q", "xyz", "Λx", "ü th, th"]
    predictions_df = identify_languages(
        documents(spark, texts),
        train_language_profiles(make_df(spark, labelled, LABELLED_SCHEMA)),
    )
    assert collect_rows(predictions_df.orderBy("doc_id").drop("doc_id")) == list(
        predict_reference_languages(labelled, texts)
    )


def test_scores_full_text_and_breaks_ties_alphabetically(spark):
    profiles = train_language_profiles(
        make_df(
            spark,
            [(1, "ja so", "nl"), (2, "no so", "it"), (3, "ja", None)],
            LABELLED_SCHEMA,
        )
    )
    predictions_df = identify_languages(
        documents(spark, ["so", "no " * 5000 + "ja " * 5001]), profiles
    ).orderBy("doc_id")
    assert [(row.lang_pred, row.score > 0.5) for row in predictions_df.collect()] == [
        ("it", False),
        ("nl", True),
    ]


@pytest.mark.parametrize(
    "labelled", [[], [(1, "123", "en"), (2, None, "de"), (3, "word", None)]]
)
def test_language_is_undetermined_without_usable_training_data(spark, labelled):
    profiles = train_language_profiles(make_df(spark, labelled, LABELLED_SCHEMA))
    assert_same_rows(
        identify_languages(documents(spark, ["word"]), profiles), [(0, "und", 0.0)]
    )


def test_sampling_respects_byte_limit_and_preserves_rare_languages(spark):
    docs_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) doc_id",
        "repeat('x', 100) text",
        "if(id % 1000 = 1, 'rare', 'common') lang",
    )
    label_counts = dict(
        collect_rows(
            sample_texts(docs_df, col("lang"), max_bytes=40_000)
            .groupBy("label")
            .count()
        )
    )
    assert label_counts["rare"] == 30 and 180 <= label_counts["common"] <= 200
