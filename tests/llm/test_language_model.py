"""Tests for the Kneser-Ney model against the reference implementation, and for its array-backed storage."""

import json
import math
import random
from collections import Counter
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import queries
from starmill.llm.language_model import counts, sharded_sums
from starmill.llm.language_model.counts import Counts, merge_blocks
from starmill.llm.language_model.hash_arrays import (
    MappedTable,
    hash_columns,
    get_shard_ids,
    argsort_keys,
    write_shard,
)
from starmill.llm.language_model.model import LanguageModel, score_documents
from starmill.llm.language_model.training import (
    compute_modified_discounts,
    train_language_model,
)
from starmill.llm.language_model.word_hashes import tokenize_and_hash
from tests.comparison import assert_same_rows
from tests.llm.brute_force import KneserNey, in_fold
from tests.llm.corpora import documents, generate_text, read_rows

TRAINING_TEXTS = [
    None,
    "the",
    "the the",
    *(generate_text(random.Random(seed), 5 * seed) for seed in range(60)),
]
UNSEEN_TEXTS = [
    "",
    "never seen words",
    TRAINING_TEXTS[20] + " new",
    generate_text(random.Random(99), 200),
]


def test_unigram_and_kneser_ney_scores_match_reference(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = []
    reference = KneserNey(
        (text for doc_id, text in docs if not in_fold(doc_id, 2, 7)), order=3
    )
    total = reference.unigrams.total()
    for doc_id, text in docs:
        unigram_counts = [
            reference.unigrams[token] for token in reference.sentence(text)[1:]
        ]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(reference.unigrams) + 1))
            for count in unigram_counts
        )
        token_stats = (len(unigram_counts), sum(map(bool, unigram_counts)), total)
        expected.append(
            (
                doc_id,
                in_fold(doc_id, 2, 7),
                *token_stats,
                unigram_score,
                reference.score(text),
            )
        )
    result_df = queries.language_model_scores(spark, corpus_dir).drop("perplexity")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_reloaded_sharded_model_matches_reference_and_probabilities_sum_to_one(
    spark, tmp_path, order
):
    train_language_model(
        documents(spark, TRAINING_TEXTS), str(tmp_path), order, shard_text_bytes=9000
    )
    model = LanguageModel.load(spark, str(tmp_path))
    reference = KneserNey(TRAINING_TEXTS, order)
    assert len(model.sizes[0]) > 5
    scores_df = score_documents(
        documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS), model
    ).select("doc_id", "score")
    assert_same_rows(
        scores_df, enumerate(map(reference.score, TRAINING_TEXTS + UNSEEN_TEXTS))
    )

    for context in (
        "",
        "the",
        " ".join(TRAINING_TEXTS[30].split()[:6]),
        "unknown words",
    ):
        next_words = [*(reference.unigrams.keys() - {reference.END}), "", "unknown"]
        sentences = model.sentences(
            pa.array([f"{context} {word}" for word in next_words])
        )
        positions = np.searchsorted(sentences.owners, range(len(next_words))) + len(
            context.split()
        )
        assert model.probabilities(sentences)[positions].sum() == pytest.approx(1)


def test_two_stage_count_shuffle_produces_same_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharded_sums, "MOST_BLOCKS", 4)
    model = train_language_model(
        documents(spark, TRAINING_TEXTS), str(tmp_path), shard_text_bytes=6000
    )
    assert len(model.sizes[0]) == 12
    scores_df = score_documents(
        documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS), model
    ).select("doc_id", "score")
    assert_same_rows(
        scores_df,
        enumerate(
            map(KneserNey(TRAINING_TEXTS, 3).score, TRAINING_TEXTS + UNSEEN_TEXTS)
        ),
    )


def test_model_on_remote_storage_is_copied_to_workers(spark, tmp_path):
    model = train_language_model(
        documents(spark, TRAINING_TEXTS), str(tmp_path / "model")
    )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    remote_model = LanguageModel.load(spark, "viewfs://models/all/model")
    unseen_df = documents(spark, UNSEEN_TEXTS)
    assert_same_rows(
        score_documents(unseen_df, remote_model), score_documents(unseen_df, model)
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, tmp_path):
    rng = random.Random(1)
    phrases = [generate_text(rng, 6) for _ in range(40)]
    *training, held_out = (" ".join(rng.choices(phrases, k=20)) for _ in range(50))
    model = train_language_model(documents(spark, training), str(tmp_path))
    shuffled = " ".join(rng.sample(held_out.split(), 120))
    held_out_row, shuffled_row = (
        score_documents(documents(spark, [held_out, shuffled]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert 10 * held_out_row.perplexity < shuffled_row.perplexity
    assert held_out_row.unigram_score == pytest.approx(shuffled_row.unigram_score)


def test_frequent_context_does_not_skew_shards(spark, tmp_path):
    texts = [
        " ".join(f"of the w{doc_id}-{i}" for i in range(200)) for doc_id in range(50)
    ]
    shard_sizes = train_language_model(
        documents(spark, texts), str(tmp_path), shard_text_bytes=20_000
    ).sizes[3]
    assert len(shard_sizes) > 5 and max(shard_sizes) < 1.2 * min(shard_sizes)


def test_repeated_ngram_lookups_are_deduplicated(spark, tmp_path, monkeypatch):
    model = train_language_model(
        documents(spark, TRAINING_TEXTS), str(tmp_path), shard_text_bytes=9000
    )
    original_search = MappedTable._search
    searched_keys = []

    def spy_search(table, hashes, home_slots):
        searched_keys.extend((table.folder, key) for key in hashes.tolist())
        return original_search(table, hashes, home_slots)

    monkeypatch.setattr(MappedTable, "_search", spy_search)
    text = f"{TRAINING_TEXTS[30]} never seen " * 100
    score = np.log10(model.probabilities(model.sentences(pa.array([text])))).sum()
    assert score == pytest.approx(KneserNey(TRAINING_TEXTS, 3).score(text))
    assert max(Counter(searched_keys).values()) == 1


def test_load_rejects_model_with_incompatible_word_hashes(spark, tmp_path):
    unversioned_model = LanguageModel(
        str(tmp_path),
        "table",
        order=1,
        train_tokens=0,
        sizes=[[0], [0]],
        first_ids=[[0]],
    )
    (tmp_path / "model.json").write_text(json.dumps(asdict(unversioned_model)))
    with pytest.raises(ValueError, match="train it again"):
        LanguageModel.load(spark, str(tmp_path))


def test_words_that_differ_in_any_byte_or_in_length_have_different_hashes():
    paddings = [
        (left, length - left)
        for length in (*range(40), 255, 256, 263, 264)
        for left in range(length + 1)
    ]
    chars = "ab\x00\x01\x08\x0e\x1c\x85\xa0\xffÉé語"
    words = list(
        {"a" * left + char + "a" * right for left, right in paddings for char in chars}
    )
    hashes, lengths = tokenize_and_hash(
        pa.array([" ".join(words), "\n\t".join(reversed(words)).replace("a", "A")])
    )
    assert lengths.tolist() == [len(words) + 1] * 2
    forward_hashes, reversed_hashes = hashes.reshape(2, -1).tolist()
    assert len(set(forward_hashes)) == len(words) + 1
    assert reversed_hashes == [*reversed(forward_hashes[:-1]), forward_hashes[-1]]


def test_tokenizer_splits_on_ascii_whitespace_and_document_boundaries():
    (a, b, end), _ = tokenize_and_hash(pa.array(["a b"]))
    hashes, lengths = tokenize_and_hash(
        pa.array(["sliced off", "", "a", "b", None, " \t", "\ra\x0bb\x0c\na ", ""])[1:]
    )
    assert hashes.tolist() == [end, a, end, b, end, end, end, a, b, a, end, end]
    assert lengths.tolist() == [1, 2, 2, 1, 1, 4, 1]
    assert [len(array) for array in tokenize_and_hash(pa.array([], pa.string()))] == [
        0,
        0,
    ]


def test_discounts_are_estimated_from_counts_of_counts():
    assert compute_modified_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        compute_modified_discounts([100, 50, 20, 0])
        == compute_modified_discounts([100, 1, 20, 10])
        == (0.5, 1, 1.5)
    )


def test_merge_blocks_does_not_overflow_narrow_dtypes(monkeypatch):
    monkeypatch.setattr(counts, "_MOST_PENDING_ROWS", 3)
    keys = [
        np.array([2**64 - 1, 0, 2**64 - 1], np.uint64),
        np.array([255, 7, 255], np.uint8),
    ]
    ((_, block),) = Counts(
        keys, [np.array([200, 1, 200], np.uint8), np.array([2**40, 0, 1])]
    ).blocks(1)
    sums = merge_blocks([block] * 300, key_parts=2)
    rows = zip(
        *(column.tolist() for column in (*sums.keys, *sums.amounts)), strict=True
    )
    assert sorted(rows) == [
        (0, 7, 300, 0),
        (2**64 - 1, 255, 120_000, 300 * (2**40 + 1)),
    ]


@pytest.mark.parametrize(
    "bits", [(64,), (32, 32), (33, 32), (22, 22, 22), (5, 5, 5, 5, 5)]
)
def test_blocks_have_unique_keys_for_any_key_width(bits):
    rng = np.random.default_rng(0)
    keys = [
        rng.choice(
            np.array([0, 1, 2 ** (n - 1), 2**n - 2, 2**n - 1], np.uint64), 20_000
        )
        for n in bits
    ]
    rows = []
    for shard, block in Counts(
        keys, [np.zeros(20_000, np.uint8), np.ones(20_000, bool)]
    ).blocks(7):
        columns = counts._decode_block(block)
        assert set(get_shard_ids(hash_columns(columns[: len(bits)]), 7)) == {shard}
        rows += zip(*(column.tolist() for column in columns), strict=True)
    expected = Counter(zip(*(key.tolist() for key in keys), strict=True))
    assert sorted(rows) == sorted((*key, 0, count) for key, count in expected.items())


def test_sorts_keys_that_differ_only_in_low_bits():
    keys = np.random.default_rng(0).integers(0, 50, 1000).astype(np.uint64)
    assert np.array_equal(keys[argsort_keys(keys)], np.sort(keys))


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("size", [1, 40, 30_000])
def test_mapped_table_lookup_matches_only_stored_keys(tmp_path, size, exact):
    keys = np.arange(2 * size)
    hashes = hash_columns([keys])
    is_stored = keys < size
    shard_sizes = []
    for shard in range(3):
        shard_keys = np.flatnonzero(is_stored & (get_shard_ids(hashes, 3) == shard))
        shard_keys = shard_keys[np.argsort(hashes[shard_keys])]
        shard_sizes.append(len(shard_keys))
        if len(shard_keys):
            write_shard(
                tmp_path.as_uri(),
                shard,
                hashes[shard_keys],
                [shard_keys + 1, shard_keys % 3],
                exact=exact,
            )
    allocated_before = pa.total_allocated_bytes()
    table = MappedTable(str(tmp_path), shard_sizes, width=2)
    assert np.array_equal(
        table.look_up(hashes), [(keys + 1) * is_stored, keys % 3 * is_stored]
    )
    assert pa.total_allocated_bytes() <= allocated_before
