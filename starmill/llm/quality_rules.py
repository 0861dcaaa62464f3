"""Evaluate heuristic quality rules and store a ledger from which any policy can be applied without rereading texts.

A single pass computes each text's metrics and records its failed rules in a bitmask. A policy is a versioned mask over
those bits, so applying a policy, comparing two, or running rule ablations takes only bitwise operations on the ledger.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from starmill.llm.quality_lexicon import COMMON_INSULTS, normalize_words
from starmill.llm.support.documents import document_key, select_by_key
from starmill.llm.support.files import require_empty_folder, materialize_compacted
from starmill.llm.support.tasks import map_texts
from starmill.llm.support.words import EncodedParts, encode_parts, split_words

WORD_LIST_FILE = "_abusive_words.txt"

METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_repeat_words": "words in a run of three that the text has twice or more",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words with upper-case letters and no lower-case ones",
    "n_abusive_words": "words on the list of abusive ones, apart from case and punctuation",
    "n_lines": "lines with a word",
    "n_dup_lines": "those lines that equal an earlier one",
    "line_chars": "code points in lines with a word",
    "dup_line_chars": "code points in lines that equal an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on the ``METRICS``. Stored ledgers depend on its bit, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "few_letter_words", "100 * n_letter_words < 80 * n_words"),
    Rule(5, "shouting", "100 * n_upper_words > 50 * n_words"),
    Rule(
        6,
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * line_chars",
    ),
    Rule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(
        8,
        "cut_off_lines",
        "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    ),
    Rule(9, "abusive", "n_abusive_words > 1 AND 200 * n_abusive_words > n_words"),
    Rule(10, "very_long", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject a document. Failures of other rules are still recorded in the ledger."""

    version: str
    rules: Sequence[Rule]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return a ledger row's ``failures`` masked to this policy's rules."""
        return col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a ledger row passes this policy."""
        return self.violations() == 0


BASE_POLICY = Policy("v1", RULES[:2])
FORM_POLICY = Policy("v2", RULES[:9])
CURRENT_POLICY = Policy("v3", RULES[:10])


def write_quality_ledger(
    docs: DataFrame,
    path: str,
    rules: Sequence[Rule] = RULES,
    abusive_words: Sequence[str] = COMMON_INSULTS,
) -> DataFrame:
    """Write ``doc_id``, the ``METRICS`` and the ``failures`` bitmask to the empty folder ``path``, and return them.

    Metrics cover the full text, regardless of length. Null and empty texts get all-zero metrics and fail ``too_short``.
    Every row gets an entry, including null and duplicate ids. Other columns are ignored; empty input gives an empty
    ledger. The ``key`` column joins an entry back to its document regardless of its id. The word list is saved with
    the ledger so that the counts can be audited later.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, path)
    ledger = _evaluate_rules(
        docs, [col("doc_id"), document_key().alias("key")], rules, abusive_words
    )
    ledger.write.mode("append").parquet(folder.path)
    folder.write_text(WORD_LIST_FILE, "\n".join(abusive_words))
    return spark.read.schema(ledger.schema).parquet(folder.path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the names of the policy's failed rules as ``reasons``, and the ``policy`` version."""
    reasons = array_compact(
        array(*[when(_fails_rule(rule), rule.name) for rule in policy.rules])
    )
    return ledger.withColumns(
        {"kept": policy.keeps(), "reasons": reasons, "policy": lit(policy.version)}
    )


def filter_by_ledger(
    docs: DataFrame, ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return the documents that pass a policy, using the ledger written for them instead of recomputing metrics."""
    rejected_keys = ledger.filter(~policy.keeps()).select("key").distinct()
    return select_by_key(docs, materialize_compacted(rejected_keys), "anti")


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = CURRENT_POLICY,
    abusive_words: Sequence[str] = COMMON_INSULTS,
) -> DataFrame:
    """Return the documents that pass a policy, with all columns, in one scan. Each row is evaluated independently."""
    evaluated = _evaluate_rules(
        docs, [struct("*").alias("document")], policy.rules, abusive_words
    )
    return evaluated.filter(policy.keeps()).select("document.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """For each rule in a policy, count the failing documents, and the documents and words regained by removing it."""

    def sum_where(col_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    def build_rule_stats(rule: Rule) -> Column:
        is_only_violation = policy.violations() == 1 << rule.bit
        return struct(
            lit(rule.name).alias("rule"),
            sum_where("documents", _fails_rule(rule)).alias("failing_documents"),
            sum_where("documents", is_only_violation).alias("regained_documents"),
            sum_where("words", is_only_violation).alias("regained_words"),
        )

    counts_by_mask = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    return counts_by_mask.agg(
        array(*map(build_rule_stats, policy.rules)).alias("effects")
    ).select(inline("effects"))


def compare_policies(ledger: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count documents and words for each pair of policy outcomes, with the bitwise OR of their ``failures``."""
    return ledger.groupBy(
        before.keeps().alias("kept_before"), after.keeps().alias("kept_after")
    ).agg(
        count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        bit_or("failures").alias("failures"),
    )


def _fails_rule(rule: Rule) -> Column:
    return bit_get("failures", lit(rule.bit)) == 1


def _evaluate_rules(
    docs: DataFrame,
    passthrough_cols: list[Column],
    rules: Sequence[Rule],
    abusive_words: Sequence[str],
) -> DataFrame:
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    failure_bits = [
        shiftleft(expr(rule.fails_when).eqNullSafe(True).cast("long"), rule.bit)
        for rule in rules
    ]
    normalized_words = normalize_words(pa.array(abusive_words, pa.string()))
    metrics = map_texts(
        lambda texts: _compute_metrics(texts, normalized_words),
        ", ".join(f"{name} long" for name in METRICS),
    )
    with_metrics = (
        docs.select(*passthrough_cols, metrics.alias("measures"))
        .select("*", "measures.*")
        .drop("measures")
    )
    return with_metrics.withColumn("failures", sum(failure_bits, lit(0).cast("long")))


def _compute_metrics(texts: pa.Array, abusive_words: pa.Array) -> pa.Array:
    metrics = _compute_word_metrics(
        split_words(texts), abusive_words
    ) | _compute_line_metrics(encode_parts(pc.split_pattern(texts, "\n")))
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in METRICS], list(METRICS)
    )


def _compute_word_metrics(
    words: EncodedParts, abusive_words: pa.Array
) -> dict[str, np.ndarray]:
    return {
        "n_words": words.counts(),
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_repeat_words": words.sum_by_text(_in_repeated_trigram(words)),
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_upper_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_abusive_words": words.total(
            pc.is_in(normalize_words(words.distinct), abusive_words)
        ),
    }


def _compute_line_metrics(lines: EncodedParts) -> dict[str, np.ndarray]:
    has_word = np.asarray(
        pc.match_substring_regex(lines.distinct, r"[^\x20\x09-\x0D]")
    )[lines.codes]
    lengths = np.asarray(pc.utf8_length(lines.distinct))[lines.codes]
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(lines.owners * len(lines.distinct) + lines.codes, return_index=True)[
            1
        ]
    ] = False
    return {
        "n_lines": lines.sum_by_text(has_word),
        "n_dup_lines": lines.sum_by_text(is_duplicate),
        "line_chars": lines.sum_by_text(lengths * has_word),
        "dup_line_chars": lines.sum_by_text(lengths * is_duplicate),
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(lines.distinct, r"^\s*([•‣◦▪●]|[-*]\s)")
        ),
        "n_ellipsis_lines": lines.total(
            pc.match_substring_regex(lines.distinct, r"(\.\.\.|…)\s*$")
        ),
    }


def _in_repeated_trigram(words: EncodedParts) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = words.owners[starts]
    for offset in range(3):
        ngram_keys = ngram_ids * len(words.distinct) + words.codes[starts + offset]
        ngram_ids = (
            pa.array(ngram_keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    covered = np.zeros(len(words.codes), bool)
    covered[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = True
    return covered
