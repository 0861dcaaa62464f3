"""Tests that winnowing-based decontamination finds exactly the same matches as a brute-force n-gram lookup."""

import random

import pytest
from pyspark.sql.functions import lit, sequence

from starmill.llm import queries
from starmill.llm.decontamination import drop_contaminated, find_contamination, winnow
from starmill.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import BruteForceBenchmarkMatcher, sha256
from tests.llm.corpora import documents, read_rows, run_reference_sql

ITEMS_SCHEMA = "item_id long, text string"


def test_reports_overlap_for_every_document(spark, corpus_dir):
    matcher = BruteForceBenchmarkMatcher(
        read_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        n_words, matched_positions, item_ids = matcher.overlap(text)
        expected.append(
            (
                doc_id,
                n_words,
                len(matched_positions),
                len(item_ids),
                sha256(",".join(item_ids)),
                matcher.contaminates(text),
            )
        )
    result_df = queries.benchmark_overlap(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(result_df, run_reference_sql("benchmark_overlap", corpus_dir))


@pytest.mark.parametrize(
    ("lengths", "may_broadcast"), [((13, 30, 60), True), ((4, 6, 8, 12, 20), False)]
)
def test_finds_all_matches_with_frequent_hash_ties(
    spark, set_conf, lengths, may_broadcast
):
    if not may_broadcast:
        set_conf(BROADCAST_LIMIT_SETTING, 0)
    rng = random.Random(2)
    items = [(length, " ".join(rng.choices("ab", k=length))) for length in lengths]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(150)]
    report = (
        find_contamination(documents(spark, texts), make_df(spark, items, ITEMS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (
            row.n_words,
            {position for span in row.spans for position in range(*span)},
            row.item_ids,
        )
        for row in report
    ]
    assert actual == [BruteForceBenchmarkMatcher(items).overlap(text) for text in texts]
    assert sum(bool(row.spans) for row in report) > 50


def test_drops_exactly_five_percent_overlap_and_ignores_twelve_word_match(spark):
    item_words = [f"w{i}" for i in range(13)]
    texts = [
        " ".join(item_words + ["x"] * 247),
        " ".join(item_words + ["x"] * 248),
        " ".join(item_words[1:]),
        None,
    ]
    clean_df = drop_contaminated(
        documents(spark, texts),
        make_df(spark, [(1, "-".join(item_words))], ITEMS_SCHEMA),
    )
    assert_same_rows(clean_df, list(enumerate(texts))[1:])


def test_winnowing_selects_sparse_fingerprints_covering_every_window(spark):
    words = sequence(lit(1), lit(2000)).cast("array<string>")
    fingerprints = (
        spark.range(1).select(winnow(words, gram_words=6, guarantee=13)).first()[0]
    )
    positions = [fingerprint.position for fingerprint in fingerprints]
    assert len(positions) < 500
    assert all(
        0 < current - previous <= 8
        for previous, current in zip([-1, *positions], [*positions, 1995], strict=True)
    )
