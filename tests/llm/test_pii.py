"""Tests for PII patterns and the skip-chain CRF. All names, numbers, addresses and credentials are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.pii import crf
from starmill.llm.pii.examples import generate_synthetic_examples
from starmill.llm.pii.mentions import kinds_by_position
from starmill.llm.pii.patterns import PATTERN_KINDS, find_patterns
from starmill.llm.pii.tagger import redact_pii, train_tagger
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import find_pattern_spans, sha256
from tests.llm.corpora import generate_text, read_rows

TEXT_FRAGMENTS = [
    *"a@@..--+_ (0é",
    "b.example",
    "1.2",
    "255",
    "256",
    "4111",
    "11111111",
    "+1 ",
    "555-0199",
]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(queries.read_table(spark, sample_dir, "documents"))


def extract_tagged_spans(tagger, *texts):
    tagged = tagger.tag(texts)
    return [
        [(text[span.start : span.end], span.kind) for span in spans]
        for text, spans in zip(texts, tagged, strict=True)
    ]


def test_pattern_matches_are_counted_and_included_in_spans(spark, corpus_dir):
    actual = collect_rows(queries.personal_data(spark, corpus_dir))
    expected = []
    all_spans = {(row[0], row[5]): row[6].split(",") for row in actual}
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pattern_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        ]
        expected.append((doc_id, *counts, sha256(",".join(spans))))
        assert [
            span for span in all_spans[doc_id, expected[-1][5]] if span in spans
        ] == spans
    assert_same_rows([row[:6] for row in actual], expected)


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_linear_time_search_matches_reference_patterns(text):
    assert [
        (span.kind, span.start, span.end) for span in find_patterns(text)
    ] == find_pattern_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a.", "1 ", "a@", "+1", "A-", "Ab "])
def test_tags_email_after_long_repetitive_prefix(tagger, unit):
    assert extract_tagged_spans(tagger, unit * 100_000 + " and a@b.example")[0][-1] == (
        "a@b.example",
        "email",
    )


def test_labels_propagate_to_similar_tokens_only_within_document(tagger):
    filler = generate_text(random.Random(1), 400)
    with_cue = f"Okafor came first. {filler} and Mr. John Okafor saw Paris. {filler} until OKAFOR left Paris."
    without_cue = with_cue.replace("Mr. ", "")
    names = [("Okafor", "name"), ("John Okafor", "name"), ("OKAFOR", "name")]
    assert extract_tagged_spans(tagger, without_cue, with_cue, without_cue) == [
        [],
        names,
        [],
    ]


def test_single_cue_propagates_to_all_mentions(tagger):
    (spans,) = extract_tagged_spans(
        tagger, "Then Ada ran. " * 5000 + "It was Dr. Ada again."
    )
    assert spans == [("Ada", "name")] * 5001


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "password: correcthorse today, not correcthorse",
            [("correcthorse", "secret")] * 2,
        ),
        (
            "my name is john okafor, or just okafor",
            [("john okafor", "name"), ("okafor", "name")],
        ),
        (
            "okafor left. Ask Mr. Okafor, as okafor knows",
            [("okafor", "name"), ("Okafor", "name"), ("okafor", "name")],
        ),
        ("name: سمير حداد, then حداد", [("سمير حداد", "name"), ("حداد", "name")]),
        ("my name is सुनीता.", [("सुनीता", "name")]),
    ],
)
def test_tags_uncapitalized_words_after_cue_and_their_other_mentions(
    tagger, text, expected
):
    clean_text = "okafor said a token ring is no secret garden, and name tags are sold by correcthorse"
    assert extract_tagged_spans(tagger, clean_text, text, clean_text) == [
        [],
        expected,
        [],
    ]


@pytest.mark.parametrize("unit", ["dr.", "dear ", "name: ab ", "is-"])
def test_tags_secret_after_many_repeated_cues(tagger, unit):
    assert extract_tagged_spans(tagger, unit * 30_000 + "1, password: correcthorse")[0][
        -1
    ] == ("correcthorse", "secret")


def test_tags_repeated_phone_number_without_prefix(tagger):
    (spans,) = extract_tagged_spans(
        tagger,
        "ring +1 (212) 555-0199 today, or try 555-0199 again about order 555-0123",
    )
    assert spans == [("+1 (212) 555-0199", "phone"), ("555-0199", "phone")]


def test_recall_and_precision_on_held_out_examples(tagger):
    base_texts = [generate_text(random.Random(seed), 150, "de") for seed in range(200)]
    texts, gold_spans = zip(
        *generate_synthetic_examples(base_texts, 200, seed=99), strict=True
    )
    expected, predicted = (
        np.frombuffer(b"".join(map(kinds_by_position, texts, spans)), np.uint8)
        for spans in (gold_spans, tagger.tag(texts))
    )
    assert (predicted == expected)[expected > 0].mean() > 0.93
    assert (predicted == expected)[predicted > 0].mean() > 0.97


def test_no_false_positives_on_clean_documents(tagger, sample_dir):
    clean_texts = [
        text
        for (text,) in read_rows(sample_dir, "documents", "text")
        if not any(map(str.isdigit, text))
    ]
    assert len(clean_texts) > 800 and not any(tagger.tag(clean_texts))


@pytest.mark.parametrize(("skips", "tolerance"), [([], 5e-3), ([(0, 3), (1, 4)], 0.02)])
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(0)
    chain = [(0, 1), (1, 2), (2, 3), (3, 4)]
    weights = crf.Weights(rng.normal(size=(5, 3)), 0.7 * rng.normal(size=(2, 3, 3)))
    exact = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        edges = [
            (edge_type, *edge)
            for edge_type, edge_list in enumerate([chain, skips])
            for edge in edge_list
        ]
        pairwise_scores = [
            weights.pairwise[edge_type, labels[src], labels[dst]]
            for edge_type, src, dst in edges
        ]
        exact[range(5), labels] += np.exp(
            weights.unary[range(5), labels].sum() + sum(pairwise_scores)
        )
    graph = crf.Graph(
        np.arange(5)[:, None],
        [np.array(edge_list, int).reshape(-1, 2).T for edge_list in (chain, skips)],
    )
    assert crf.compute_marginals(graph, weights) == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=tolerance
    )


def test_redaction_handles_overlapping_spans_and_preserves_other_data(spark, tagger):
    redactions = {
        "\U0001f695 a@b.example, é": "\U0001f695 [EMAIL], é",
        "password: hunter2abc or hunter2abc": "password: [SECRET] or [SECRET]",
        "at +4111111111119 or root@10.0.0.1": "at [PHONE] or [EMAIL]",
        "": "",
        None: None,
    }
    docs_df = make_df(
        spark,
        [(None, text, "mine") for text in redactions] * 2,
        "doc_id long, text string, spans string",
    )
    assert_same_rows(
        redact_pii(docs_df, tagger),
        [(None, text, "mine") for text in redactions.values()] * 2,
    )
