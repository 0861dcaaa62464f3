"""Tests for the quality ledger and filtering policies. The low-quality texts and insults are synthetic."""

import random

import pytest

from starmill.llm import queries
from starmill.llm import quality_rules as rules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import measures
from tests.llm.corpora import documents, generate_text, read_rows

CLEAN_TEXT = generate_text(random.Random(1), 200)
WORDS = [f"word{i}" for i in range(100)]
EXPECTED_REASONS = {
    CLEAN_TEXT: [],
    " ".join(WORDS[:50]): [],
    " ".join(WORDS[:49]): ["too_short"],
    " ".join(WORDS[:75] + WORDS[:25]): [],
    " ".join(WORDS[:74] + WORDS[:26]): ["repeated_phrases"],
    " ".join(word * 3 for word in WORDS): ["odd_word_length"],
    "## ".join(WORDS): ["many_symbols"],
    " ".join(WORDS + [str(number) for number in range(1000, 1030)]): [
        "few_letter_words"
    ],
    CLEAN_TEXT.upper(): ["shouting"],
    "## ".join(WORDS).upper(): ["many_symbols", "shouting"],
    "\nsubscribe\n".join(WORDS): ["repeated_lines"],
    "\n- ".join(f"{word} and{word} so{word} on{word} too{word}" for word in WORDS): [
        "bullet_list"
    ],
    "...\n".join(WORDS): ["cut_off_lines"],
    CLEAN_TEXT + " take the trash out": [],
    CLEAN_TEXT + " you Stupid idiot!": ["abusive"],
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return rules.write_quality_ledger(
        documents(spark, EXPECTED_REASONS), str(tmp_path_factory.mktemp("ledger"))
    )


def test_metrics_are_computed_over_full_text(spark, corpus_dir):
    result_df = queries.quality_ledger(spark, corpus_dir)
    metrics = [
        (doc_id, *measures(text))
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics]
    assert [dtype for _, dtype in result_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_filter_decisions_match_labels(spark, sample_dir):
    joined_df = queries.quality_ledger(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert joined_df.filter(
        "quality = 1 AND toxic = 0 AND NOT base_failed AND NOT kept"
    ).isEmpty()
    assert joined_df.filter("quality = 0 AND kept").isEmpty()


def test_rules_report_expected_rejection_reasons(ledger):
    decisions = collect_rows(
        rules.apply_policy(ledger).orderBy("doc_id").select("reasons", "kept")
    )
    assert decisions == [
        (reasons, not reasons) for reasons in EXPECTED_REASONS.values()
    ]


def test_ablation_recovers_documents_rejected_only_by_that_rule(ledger):
    ablations_df = rules.compute_rule_ablations(ledger).filter(
        "rule IN ('too_short', 'shouting', 'many_symbols')"
    )
    assert_same_rows(
        ablations_df,
        [("too_short", 1, 1, 49), ("shouting", 2, 1, 200), ("many_symbols", 2, 1, 100)],
    )
    assert {
        row[1:] for row in collect_rows(rules.compute_rule_ablations(ledger.limit(0)))
    } == {(0, 0, 0)}


def test_policy_comparison_does_not_require_text_column(ledger):
    changes_df = rules.compare_policies(ledger, rules.FORM_POLICY, rules.CURRENT_POLICY)
    assert "text" not in ledger.columns
    assert_same_rows(
        changes_df.filter("kept_before != kept_after"), [(True, False, 1, 203, 1 << 9)]
    )


def test_filter_computes_metrics_once_without_shuffle(spark, capsys):
    filtered_df = rules.filter_by_policy(documents(spark, EXPECTED_REASONS))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("in_chunks") == 1 and "Exchange" not in plan
    assert_same_rows(
        filtered_df.select("text"),
        [(text,) for text, reasons in EXPECTED_REASONS.items() if not reasons],
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.filter_by_policy(
            documents(spark, []),
            rules.Policy("draft", [rules.RULES[0], rules.Rule(0, "new", "true")]),
        )
