"""Pack documents into fixed-capacity training sequences using Friesen and Langston's best-two-fit bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into pools of bounded size, each
with the same length distribution as the corpus. Each pool is packed by one task, using only the piece lengths.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from starmill.llm.support.tasks import (
    map_groups,
    map_partitions,
    rebatch_by_text_size,
    text_or_empty,
)
from starmill.llm.support.tokens import (
    TOKENIZATION_CHUNK_BYTES,
    Tokenization,
    compute_checksums,
)
from starmill.sources.scratch import materialize

# A pool of this size fills thousands of sequences and leaves only about one partially filled.
PIECES_PER_POOL = 20_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"


def tokenize_and_split(
    df: DataFrame, tokenization: Tokenization, capacity: int
) -> DataFrame:
    """Tokenize each text in full and split it into pieces of ``capacity`` tokens; only the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length``, ``ids_crc32`` and ``token_ids``.
    A null or empty text produces only the end token id. Null ids, duplicate ids and duplicate rows are all processed.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TOKENIZATION_CHUNK_BYTES):
            token_ids = tokenization.encode(batch["text"])
            doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - (piece_counts.cumsum() - piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, doc_offsets[-1]
            )
            pieces = pa.ListArray.from_arrays(
                pa.array(piece_offsets, pa.int32()), token_ids.values
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids_crc32": compute_checksums(pieces),
                    "token_ids": pieces,
                }
            )

    return map_partitions(
        df.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        split,
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``. Every ``length`` must be 1 to ``capacity``.

    Existing columns with these two names are replaced, and all others are preserved. Duplicate rows are placed
    separately. Ties in length are broken by row order. Empty input produces empty output.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    # Materialize so the generated row ids are stable across reads and task retries.
    indexed_df = materialize(
        input_df.select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    num_pools = max(1, math.ceil(indexed_df.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        row_ids = pool["number"].to_numpy()
        lengths = pool["length"].to_pylist()
        sequence_ids = np.empty_like(row_ids)
        offsets = np.empty_like(row_ids)
        for bin_items in best_two_fit(lengths, capacity):
            sequence_ids[bin_items] = row_ids[bin_items[0]]
            offsets[bin_items] = list(
                accumulate((lengths[item] for item in bin_items[:-1]), initial=0)
            )
        return pa.table(
            {"number": row_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled_df = indexed_df.select(
        "number", "row.length", pmod(xxhash64("number"), lit(num_pools)).alias("pool")
    )
    assignments_df = map_groups(
        pooled_df, "pool", pack_pool, "number long, sequence_id long, offset long"
    )
    return indexed_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            flatten("members.token_ids").alias("token_ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``.

    Each bin is filled greedily with the longest item that fits. If space remains, its smallest item is replaced by
    the best-fitting pair of unpacked items, provided that the pair leaves less unused space.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        bin_items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            bin_items.append(unpacked.take(length))
            free_space -= length
        min_length = lengths[bin_items[-1]]
        pair = unpacked.best_pair_within(free_space + min_length) if free_space else ()
        if sum(pair) > min_length:
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(bin_items.pop(), min_length)
            bin_items += replacements
        yield bin_items


class _UnpackedItems:
    """Unpacked items indexed by length. ``lengths`` holds the distinct remaining lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int:
        num_candidates = bisect_right(self.lengths, free_space)
        return self.lengths[num_candidates - 1] if num_candidates else 0

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the best-fitting pair. Ties go to the most similar lengths, to conserve short items."""
        candidates = np.array(
            self.lengths[: bisect_right(self.lengths, free_space)], np.int64
        )
        shorter = candidates[2 * candidates <= free_space][::-1]
        longer = candidates[
            np.searchsorted(candidates, free_space - shorter, side="right") - 1
        ]
        if (
            len(shorter)
            and shorter[0] == longer[0]
            and len(self._items[shorter[0]]) == 1
        ):
            shorter, longer = shorter[1:], longer[1:]
        if not len(shorter):
            return ()
        best_idx = np.argmax(shorter + longer)
        return int(longer[best_idx]), int(shorter[best_idx])
