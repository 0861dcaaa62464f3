"""Tests for learning the abusive-language rule's lexicon. The insults and all other texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmill.llm import quality_rules, queries
from starmill.llm.quality_lexicon import COMMON_INSULTS, learn_abusive_words
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_corpus

INSULTS = sorted(["blödquak", "grumpfling", "snarfwit", "zogbrain", "βλαξος", "ψωριξ"])
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(rng, n_words=120):
    tokens = generate_text(rng, n_words, rng.choice(("de", "el"))).split(" ")
    for insult in rng.sample(INSULTS, 3):
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice((insult, f"«{insult.title()}!»"))
        )
    return " ".join(tokens)


def make_mixed_texts(count):
    """Generate `count` texts, of which every tenth is toxic."""
    rng = random.Random(3)
    return [
        (
            generate_text(rng, 120, rng.choice(("de", "el")))
            if i % 10
            else make_toxic_text(rng)
        )
        for i in range(count)
    ]


def make_toxicity_labels(count):
    return [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(count)]


def test_learned_lexicon_applies_to_unlabelled_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None) for doc_id, text in enumerate(make_mixed_texts(900))
        ],
    )
    assert (
        queries.build_abusive_word_list(
            queries.read_table(spark, data_dir, "documents"), data_dir
        )
        == COMMON_INSULTS
    )
    pq.write_table(
        pa.table(
            list(zip(*make_toxicity_labels(600), strict=True)), ["doc_id", "toxic"]
        ),
        tmp_path / "labels.parquet",
    )
    rejected_df = (
        queries.quality_ledger(spark, data_dir)
        .filter("NOT kept")
        .select("doc_id", "reasons")
    )
    assert_same_rows(rejected_df, [(doc_id, "abusive") for doc_id in range(0, 900, 10)])


def test_lexicon_excludes_benign_words_from_duplicated_toxic_text(spark):
    toxic_text = (
        make_toxic_text(random.Random(8)) + " " + generate_text(random.Random(9), 300)
    )
    docs_df = documents(
        spark, make_mixed_texts(600) + [f"{toxic_text} {i}" for i in range(40)]
    )
    labels_df = make_df(
        spark,
        make_toxicity_labels(600) + [(doc_id, 1) for doc_id in range(600, 640)],
        LABELS_SCHEMA,
    )
    lexicon = learn_abusive_words(docs_df, labels_df)
    assert len(lexicon) >= 3 and set(lexicon) <= set(INSULTS)


def make_near_duplicates(text, count):
    """Return `count` copies of `text`, each with one random word replaced."""
    rng, words = random.Random(4), text.split(" ")
    positions = (rng.randrange(len(words)) for _ in range(count))
    return [
        " ".join([*words[:pos], f"edit{i}", *words[pos + 1 :]])
        for i, pos in enumerate(positions)
    ]


@pytest.mark.parametrize("exact", [True, False])
def test_heavily_duplicated_toxic_text_does_not_affect_filtering_of_other_documents(
    spark, exact
):
    texts = make_mixed_texts(600)
    duplicates = [texts[0]] * 300 if exact else make_near_duplicates(texts[0], 300)
    labels_df = make_df(
        spark,
        make_toxicity_labels(600) + [(doc_id, 1) for doc_id in range(600, 900)],
        LABELS_SCHEMA,
    )
    lexicon = learn_abusive_words(documents(spark, texts + duplicates), labels_df)
    filtered_df = quality_rules.filter_by_policy(
        documents(spark, texts), abusive_words=lexicon
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(600) if doc_id % 10],
    )


def test_training_sample_is_deduplicated_for_both_classes(spark):
    texts = make_mixed_texts(600)
    benign_with_insult = f"{generate_text(random.Random(6), 120)} zogbrain"
    rows = [
        *enumerate(
            texts
            + make_near_duplicates(texts[0], 9000)
            + make_near_duplicates(benign_with_insult, 900)
        ),
        *[(-1, benign_with_insult)] * 900,
    ]
    labels = make_toxicity_labels(600) + [
        (doc_id, int(0 < doc_id < 9600)) for doc_id in (-1, *range(600, 10_500))
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    assert (
        learn_abusive_words(
            docs_df, make_df(spark, labels, LABELS_SCHEMA), max_documents=600
        )
        == INSULTS
    )


def test_lexicon_is_unaffected_by_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *enumerate(make_mixed_texts(600) + EDGE_CASE_TEXTS),
        (None, "nobody's text"),
    ]
    docs_df = make_df(spark, rows + rows[:20], "doc_id long, text string").selectExpr(
        "*", "'x' AS toxic", "1 AS word"
    )
    edge_case_labels = [(0, 0), (0, 1), (1, None), (None, 1), (10**9, 1)]
    labels_df = make_df(
        spark,
        make_toxicity_labels(600 + len(EDGE_CASE_TEXTS)) + edge_case_labels,
        LABELS_SCHEMA,
    ).selectExpr("*", "'mine' AS text")
    assert learn_abusive_words(docs_df, labels_df) == INSULTS


@pytest.mark.parametrize(("count", "toxic"), [(0, 1), (40, 0), (40, 1), (40, None)])
def test_lexicon_is_empty_unless_both_classes_are_present(spark, count, toxic):
    labels_df = make_df(spark, [(doc_id, toxic) for doc_id in range(40)], LABELS_SCHEMA)
    assert (
        learn_abusive_words(documents(spark, make_mixed_texts(count)), labels_df) == []
    )


def test_ledger_persists_word_list_used_for_counts(spark, tmp_path):
    docs_df = documents(spark, ["Zogbrain, you zogbrain idiot"])
    ledger_df = quality_rules.write_quality_ledger(
        docs_df, str(tmp_path), abusive_words=["ZOGBRAIN", "snarfwit"]
    )
    assert ledger_df.first().n_abusive_words == 2
    assert Path(tmp_path, quality_rules.WORD_LIST_FILE).read_text().split() == [
        "ZOGBRAIN",
        "snarfwit",
    ]
