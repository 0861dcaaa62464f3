"""Tests for SimHash fingerprints, Golay bucket keys, similarity edges and near-duplicate grouping."""

import random
from collections import defaultdict
from itertools import chain, combinations, pairwise, product

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.simhash import golay, links
from starmill.llm.simhash.components import EDGES_SCHEMA, connected_components
from starmill.llm.simhash.dedup import drop_near_duplicates, group_near_duplicates
from starmill.operators.joins import BROADCAST_LIMIT_SETTING
from starmill.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import groups, simhash
from tests.llm.corpora import documents, read_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def flip_bits(bits, positions):
    return bits ^ sum(1 << position for position in positions)


def group_keys_by_owner(owners, keys):
    keys_by_owner = defaultdict(set)
    for owner, key in zip(owners.tolist(), keys.tolist(), strict=True):
        keys_by_owner[owner].add(key)
    return keys_by_owner


def test_groups_match_brute_force_pairwise_comparison(spark, corpus_dir):
    docs = [
        (doc_id, simhash(text))
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = []
    for group in groups((bits for _, bits in docs), 4):
        members = [doc for doc in docs if doc[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{bits:016x}", min_doc_id) for doc_id, bits in members]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("tolerance", [1, 2])
def test_words_within_tolerance_share_index_for_every_syndrome(tolerance):
    words = np.arange(2048) | (0x5A3 << 11)
    original_indices = group_keys_by_owner(
        *golay.compute_segment_indices(words, tolerance)
    )
    assert {len(indices) for indices in original_indices.values()} == {1, 6}
    for positions in (
        flips
        for count in range(1, tolerance + 1)
        for flips in combinations(range(23), count)
    ):
        flipped_indices = group_keys_by_owner(
            *golay.compute_segment_indices(flip_bits(words, positions), tolerance)
        )
        assert all(
            original_indices[row] & flipped_indices[row] for row in original_indices
        )


@pytest.mark.parametrize("key_bits", [21, 33])
@pytest.mark.parametrize("distance", range(golay.MAX_SUPPORTED_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_bucket_key(distance, key_bits):
    rng = random.Random(distance)
    segments = (range(22), range(22, 43), range(43, 64))
    pairs = []
    for flip_counts in product(range(distance + 1), repeat=3):
        for _ in range(20 * (sum(flip_counts) <= distance)):
            bits = rng.getrandbits(64)
            positions = chain.from_iterable(map(rng.sample, segments, flip_counts))
            pairs.append((signed(bits), signed(flip_bits(bits, positions))))
    keys = group_keys_by_owner(
        *reversed(
            golay.compute_bucket_keys(
                np.ravel(pairs), golay.plan_tables(distance, key_bits)
            )
        )
    )
    assert all(keys[left] & keys[right] for left, right in pairs)


@pytest.mark.parametrize(("key_bits", "block"), [(21, 16), (33, 4096)])
def test_bounded_buckets_preserve_connectivity_in_dense_cluster(spark, key_bits, block):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(60)]
    dense = {
        flip_bits(centres[0], rng.sample(range(22, 64), rng.randrange(7)))
        for _ in range(400)
    }
    sparse = {
        flip_bits(centre, rng.sample(range(64), rng.randrange(6)))
        for centre in centres * 5
    }
    fingerprints_df = materialize(
        make_df(spark, [(signed(bits),) for bits in dense | sparse], "fingerprint long")
    )
    expected = [
        (bits, min(group))
        for group in groups(map(signed, dense | sparse), 4)
        for bits in group - {min(group)}
    ]
    assert_same_rows(
        connected_components(
            links.find_spanning_edges(fingerprints_df, 4, key_bits, block)
        ),
        expected,
    )
    bucket_sizes_df = (
        links.assign_bounded_buckets(
            fingerprints_df, golay.plan_tables(4, key_bits), block
        )
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.filter(f"count > {4 * block}").isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_path_and_star_graphs_each_form_one_component(spark):
    shuffled = random.Random(4).sample(range(1000, 3000), 2000)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled),
        *((5000, leaf) for leaf in range(4500, 5500) if leaf != 5000),
    ]
    components_df = connected_components(
        make_df(spark, [(max(edge), min(edge)) for edge in edges], EDGES_SCHEMA)
    )
    assert_same_rows(
        components_df.groupBy("parent").count(), [(0, 299), (1000, 1999), (4500, 999)]
    )


def test_deduplication_keeps_one_row_per_group_even_with_identical_rows(
    spark, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    rows = [
        (2, "A b", "x"),
        (2, "A b", "x"),
        (3, "a  B", "y"),
        (None, "a b", "z"),
        (None, "alone", "z"),
    ]
    rows += [(2, "other", "x"), (9, None, "x"), (8, " ", "y")]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id long, text string, key string")
    )
    assert_same_rows(
        deduplicated_df,
        [(2, "A b", "x"), (None, "alone", "z"), (2, "other", "x"), (8, " ", "y")],
    )


def test_unigram_shingles_ignore_word_order(spark):
    grouped_df = group_near_duplicates(
        documents(spark, ["a b c", "c a b", "a b d"]), shingle_words=1, max_distance=0
    )
    assert_same_rows(
        grouped_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2)]
    )
