"""Link similar fingerprints: bucket them by Golay key, then verify each candidate pair's Hamming distance."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starmill.llm.simhash import golay
from starmill.llm.simhash.components import EDGES_SCHEMA, UnionFind
from starmill.llm.support.tasks import map_partitions, rebatch_by_group
from starmill.operators.joins import skew_aware_join
from starmill.sources.scratch import materialize

FINGERPRINTS_PER_BLOCK = 4096

_MIN_KEY_BITS = 21
# Keys are long enough if there is one possible key for every 2^5 fingerprints.
_BUCKET_BITS = 5
# Enough samples that a bucket twice the block size is never mistaken for a small one.
_SAMPLED_PER_BLOCK = 128


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_bits: int | None = None,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``, without listing each pair.

    ``fingerprints`` must be materialized and distinct. ``key_bits``, which by default grows with the row count, and
    ``block_size`` only affect how the work is partitioned.
    """
    key_bits = key_bits or max(
        _MIN_KEY_BITS, fingerprints.count().bit_length() - _BUCKET_BITS
    )
    buckets = assign_bounded_buckets(
        fingerprints.select("fingerprint"),
        golay.plan_tables(max_distance, key_bits),
        block_size,
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket"):
            yield _link_neighbours(
                batch["bucket"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                max_distance,
            )

    return map_partitions(
        buckets.repartition("bucket").sortWithinPartitions("bucket"),
        verify_candidates,
        EDGES_SCHEMA,
    )


def assign_bounded_buckets(
    fingerprints: DataFrame, tables: Sequence[golay.Table], block_size: int
) -> DataFrame:
    """Bucket each fingerprint under each of its keys, limiting buckets to roughly twice ``block_size``.

    A skewed bucket, such as one from a large group of near duplicates, is split into blocks. Each pair of blocks gets
    its own bucket, so no candidate pair is lost. Skewed buckets are detected by sampling.
    """
    stride = max(1, block_size // _SAMPLED_PER_BLOCK)
    sample_df = _explode_bucket_keys(
        fingerprints.filter(pmod(F.hash("fingerprint"), lit(stride)) == 0), tables
    )
    bucket_sizes = sample_df.groupBy("bucket").agg(
        ceil(count("*") * stride / block_size).alias("blocks")
    )
    bucketed_df = skew_aware_join(
        _explode_bucket_keys(fingerprints, tables),
        materialize(bucket_sizes.filter("blocks > 2")),
        ["bucket"],
        "left",
    )

    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    other_block_id = pmod(block_id + col("step"), num_blocks)
    replicated_df = bucketed_df.withColumn(
        "step", explode(sequence(lit(1), greatest(num_blocks - 1, lit(1))))
    )
    block_pair_key = xxhash64(
        "bucket", least(block_id, other_block_id), greatest(block_id, other_block_id)
    )
    return replicated_df.select(block_pair_key.alias("bucket"), "fingerprint")


def _explode_bucket_keys(
    fingerprints: DataFrame, tables: Sequence[golay.Table]
) -> DataFrame:
    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, key_fingerprints = golay.compute_bucket_keys(
                batch["fingerprint"].to_numpy(), tables
            )
            yield pa.record_batch({"bucket": keys, "fingerprint": key_fingerprints})

    return map_partitions(
        fingerprints, explode_partition, "bucket long, fingerprint long"
    )


def _link_neighbours(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link same-bucket rows within ``max_distance``, comparing at increasing lags, vectorized across buckets."""
    union_find = UnionFind(fingerprints)
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    rows, lag = np.arange(len(buckets)), 1
    while len(rows := rows[rows + lag < bucket_ends[rows]]):
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + lag]) <= max_distance
        ]
        union_find.link(matched_rows, matched_rows + lag)
        lag += 1
    return union_find.edges()
