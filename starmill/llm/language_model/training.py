"""Train a Kneser-Ney model on a full corpus, without pruning or sampling.

The first pass counts words and the second counts the highest-order n-grams. Each lower order is then derived from
the one above. Keys are sharded by their full hash and pre-aggregated before every shuffle, so a frequent word, phrase
or context produces at most one entry per chunk of text and causes no task skew.
"""

import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starmill.llm.language_model.counts import Counts
from starmill.llm.language_model.hash_arrays import hash_columns, write_shard
from starmill.llm.language_model.model import (
    VALUES_PER_NGRAM,
    VOCABULARY_TABLE,
    LanguageModel,
    frequency_band,
    distribute_tables,
    table_path,
)
from starmill.llm.language_model.sharded_sums import ShardedSums
from starmill.llm.language_model.word_hashes import tokenize_and_hash
from starmill.llm.support.files import require_empty_folder
from starmill.llm.support.tasks import text_or_empty

NGRAM_ORDER = 3
# This much text yields about as many n-grams as one task should hold in memory.
SHARD_TEXT_BYTES = 10 * 1024 * 1024

# Used when the corpus is too small to estimate discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_NUM_FREQUENCY_BANDS = 48
# Each shard reports a histogram of its n-gram counts (0, 1, 2, 3, 4 and 5+), followed by the sum of the counts.
_NUM_COUNT_BINS = 6


def train_language_model(
    docs_df: DataFrame,
    path: str,
    order: int = NGRAM_ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Train an n-gram model of the given ``order`` on untruncated ``text`` and save it to the empty folder ``path``.

    A null or empty text contributes only the end token, and duplicate rows are counted each time. Other columns are
    ignored. Empty input produces an empty model that assigns probability one to every text.
    """
    if order < 1:
        raise ValueError("The order is at least one")
    spark = docs_df.sparkSession
    folder = require_empty_folder(spark, path)
    texts_df = docs_df.select(text_or_empty().alias("text"))
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    aggregator = ShardedSums.planned(
        math.ceil(text_bytes / shard_text_bytes), shard_text_bytes
    )
    vocab = _build_vocabulary(texts_df, folder.path, order, aggregator)
    distribute_tables(spark, vocab)
    model = _build_ngram_tables(texts_df, vocab, aggregator)
    model.save(spark)
    return model


def compute_modified_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate Chen and Goodman's D1, D2 and D3 from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _build_vocabulary(
    texts_df: DataFrame, path: str, order: int, aggregator: ShardedSums
) -> LanguageModel:
    name = f"table-{uuid.uuid4().hex[:12]}"

    def count_words(texts: pa.Array) -> Counts:
        hashes, counts = np.unique(tokenize_and_hash(texts)[0], return_counts=True)
        return Counts([hashes], [counts])

    def write_vocab_shard(
        shard_id: int, words: Counts
    ) -> tuple[np.ndarray, Iterable[Counts]]:
        bands = frequency_band(words.amounts[0])
        band_sizes = np.bincount(bands, minlength=_NUM_FREQUENCY_BANDS)
        ranks = np.empty(len(words), np.int64)
        ranks[np.argsort(bands, kind="stable")] = np.concatenate(
            [np.arange(size) for size in band_sizes]
        )
        values = [words.amounts[0], ranks]
        write_shard(
            table_path(path, name, VOCABULARY_TABLE),
            shard_id,
            hash_columns(words.keys),
            values,
            exact=True,
        )
        return np.append(band_sizes, words.amounts[0].sum(dtype=np.int64)), ()

    (stats,) = aggregator.run(
        texts_df,
        count_words,
        write_vocab_shard,
        key_parts=1,
        n_figures=_NUM_FREQUENCY_BANDS + 1,
    )
    band_sizes = stats[:, :_NUM_FREQUENCY_BANDS]
    num_tokens = int(stats[:, _NUM_FREQUENCY_BANDS].sum())
    sizes_in_id_order = band_sizes.T[::-1]
    first_ids = (
        sizes_in_id_order.cumsum().reshape(sizes_in_id_order.shape) - sizes_in_id_order
    )[::-1].T
    return LanguageModel(
        path,
        name,
        order,
        num_tokens,
        [band_sizes.sum(axis=1).tolist()],
        first_ids.tolist(),
    )


def _build_ngram_tables(
    texts_df: DataFrame, vocab: LanguageModel, aggregator: ShardedSums
) -> LanguageModel:
    def count_ngrams(texts: pa.Array) -> Counts:
        sequences = vocab.sentences(texts)
        return _to_ngram_counts(
            sequences.grams(vocab.order, sequences.places),
            np.ones(len(sequences.places), np.uint8),
        )

    def write_ngram_shard(
        shard_id: int, ngrams: Counts
    ) -> tuple[np.ndarray, Iterable[Counts]]:
        n, (input_counts, *context_stats) = len(ngrams.keys), ngrams.amounts
        # An n-gram with two start tokens is a padded lower-order n-gram. That one keeps its raw count, since it has
        # no preceding word from which to derive a continuation count.
        is_padded = (
            ngrams.keys[1] == vocab.vocabulary_size
            if n > 1
            else np.zeros(len(ngrams), bool)
        )
        counts = np.where(is_padded, 0, input_counts)
        folder = table_path(vocab.path, vocab.name, n)
        write_shard(
            folder,
            shard_id,
            hash_columns(ngrams.keys),
            [counts, *context_stats],
            exact=False,
        )
        counts_of_counts = np.bincount(
            np.minimum(counts, _NUM_COUNT_BINS - 1).astype(np.uint8),
            minlength=_NUM_COUNT_BINS,
        )
        stats = np.append(counts_of_counts, counts.sum(dtype=np.int64))
        if n == 1:
            return stats, ()
        contexts = Counts(
            ngrams.keys[:-1],
            [np.zeros_like(is_padded), counts, counts == 1, counts == 2, counts > 2],
        )
        continuations = _to_ngram_counts(
            ngrams.keys[1:], np.where(is_padded, input_counts, input_counts > 0)
        )
        return stats, (contexts, continuations)

    stats = aggregator.run(
        texts_df,
        count_ngrams,
        write_ngram_shard,
        key_parts=vocab.order,
        n_figures=_NUM_COUNT_BINS + 1,
    )
    _, n1, n2, *higher_bins, total = stats[0].sum(axis=0).tolist()
    return replace(
        vocab,
        sizes=[*vocab.sizes, *stats[:, :, :-1].sum(axis=2).tolist()],
        discounts=[
            compute_modified_discounts(order_stats[1:5])
            for order_stats in stats.sum(axis=1).tolist()
        ],
        empty_context=[total, n1, n2, sum(higher_bins)],
    )


def _to_ngram_counts(keys: Sequence[np.ndarray], counts: np.ndarray) -> Counts:
    return Counts(
        keys, [counts, *[np.zeros(len(counts), np.uint8)] * (VALUES_PER_NGRAM - 1)]
    )
