"""Tests for best-two-fit sequence packing."""

import math
import random
from collections import defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import checksum, token_ids
from tests.llm.corpora import documents, generate_text, read_rows


def count_gapless_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, size = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and size <= capacity
    return len(sequences)


def test_packs_every_token_once_with_near_optimal_sequence_count(spark, corpus_dir):
    packed_df, expected = queries.packed_sequences(spark, corpus_dir), []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = token_ids(queries.word_tokens(), text)
        pieces = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (doc_id, i, 4096 * i, len(piece), checksum(piece))
            for i, piece in enumerate(pieces)
        ]
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_gapless_sequences(packed_df, 4096) <= math.ceil(
        1.02 * sum(row[3] for row in expected) / 4096
    )


def test_swapping_smallest_item_for_pair_uses_fewer_bins_than_first_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=14))
def test_bin_fill_matches_brute_force_pair_search(lengths):
    remaining = sorted(lengths, reverse=True)
    bins = list(best_two_fit(lengths, 30))
    for items in bins:
        greedy, skipped = [], []
        for length in remaining:
            (greedy if sum(greedy) + length <= 30 else skipped).append(length)
        swap_sizes = (sum(greedy[:-1]) + sum(pair) for pair in combinations(skipped, 2))
        assert sum(lengths[item] for item in items) == max(
            [sum(greedy), *(size for size in swap_sizes if size <= 30)]
        )
        for item in items:
            remaining.remove(lengths[item])
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        list(best_two_fit([3, length], 10))


def test_duplicate_rows_are_distributed_across_pools(spark):
    pieces_df = make_df(
        spark, [(1, 3, "old")] * 900, "doc_id long, length long, offset string"
    )
    packed_df = pack_pieces(pieces_df, 9, pool_pieces=100)
    assert packed_df.count() == 900
    assert 300 <= count_gapless_sequences(packed_df, 9) <= 309


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    texts = [
        None,
        "one two three four five six seven",
        *(generate_text(random.Random(n_words), n_words) for n_words in range(12)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, texts), queries.word_tokens(), 8), 8
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        restored[piece.doc_id] += sequence.token_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert list(restored.values()) == [
        token_ids(queries.word_tokens(), text) for text in texts
    ]
    assert packed_df.filter("doc_id = 1").count() == 1
