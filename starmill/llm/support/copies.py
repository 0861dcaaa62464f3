"""Deduplicate exact and near-duplicate texts, so that each group counts only once in training.

Duplicates are detected with banded MinHash LSH. A single MinHash would treat every duplicate whose edit happens to
hash lowest as a new text, retaining a fixed fraction of a large group. With banding, a text must differ in every
band to count as new.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer
from xxhash import xxh64_intdigest

from starmill.llm.support.tasks import map_texts
from starmill.llm.support.words import split_words

# Two texts collide in at least one band with probability 99.98% at Jaccard similarity 0.8, and 0.16% at 0.1.
_BANDS, _HASHES_PER_BAND = 16, 4
_SHINGLE_WORDS = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lsh_band_keys() -> Column:
    """Return the LSH band keys of the full lowercased ``text``, or an empty array if it has no words."""
    return map_texts(_compute_band_keys, "array<long>")


def deduplicate_by_bands(df: DataFrame, rank_col: str, group_col: str) -> DataFrame:
    """Return the distinct ``group_col`` and ``rank_col`` of rows that share no key in ``bands`` with a smaller rank.

    Rows are only compared within the same ``group_col`` value, and only identical texts may share a rank. Map-side
    partial aggregation keeps large duplicate groups from overloading a task.
    """
    band_keys = df.select(
        group_col, rank_col, posexplode_outer("bands").alias("band", "key")
    )
    min_ranks = band_keys.groupBy(group_col, "band", "key").agg(
        F.min(rank_col).alias(rank_col)
    )
    return (
        min_ranks.groupBy(group_col, rank_col)
        .count()
        .filter(col("count") == _BANDS)
        .drop("count")
    )


def _compute_band_keys(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocabulary = pc.utf8_lower(words.distinct).cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    # A shingle starts at every word and is truncated at the end of its text.
    shingle_hashes = word_hashes
    for step in range(1, _SHINGLE_WORDS):
        shingle_hashes = _mix_hashes(shingle_hashes)
        shingle_hashes[:-step] += word_hashes[step:] * (
            words.owners[step:] == words.owners[:-step]
        )
    word_counts = words.counts()
    starts = (word_counts.cumsum() - word_counts)[word_counts > 0]
    band_keys = np.zeros((_BANDS, len(starts)), np.uint64)
    for seed in range(_BANDS * _HASHES_PER_BAND):
        min_hashes = np.minimum.reduceat(
            shingle_hashes * np.uint64(xxh64_intdigest(b"", seed) | 1), starts
        )
        band_keys[seed % _BANDS] = _mix_hashes(band_keys[seed % _BANDS] + min_hashes)
    offsets = np.append(0, (word_counts > 0).cumsum() * _BANDS).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, band_keys.T.ravel().view(np.int64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)
