"""Aggregate counts by integer key and serialize them into compact blocks for shuffling.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would be many times the corpus
size. Instead, each task pre-aggregates its keys and sends one compressed block to each shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from starmill.llm.language_model.hash_arrays import (
    hash_columns,
    downcast_unsigned,
    get_shard_ids,
    argsort_keys,
    sort_with_indices,
)

# Merge threshold that bounds the rows a task buffers, no matter how often the same keys arrive.
_MOST_PENDING_ROWS = 3_000_000


@dataclass(frozen=True)
class Counts:
    """Equal-length unsigned integer columns: the parts of a composite key and the amounts to sum by key."""

    keys: Sequence[np.ndarray]
    amounts: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.keys[0])

    def summed(self) -> "Counts":
        """Sum the amounts by key, returning one row per key in hash order."""
        return self._summed_by(hash_columns(self.keys)) if len(self) else self

    def blocks(self, num_shards: int) -> Iterator[tuple[int, bytes]]:
        """Yield the shard id and an encoded block of sums for each non-empty shard.

        Rows are partitioned first so that each shard's rows are sorted and aggregated within the CPU cache.
        """
        shard_ids = get_shard_ids(hash_columns(self.keys), num_shards)
        rows = self._take(np.argsort(shard_ids, kind="stable"))
        for shard_id, (start, end) in enumerate(
            pairwise([0, *np.bincount(shard_ids).cumsum().tolist()])
        ):
            if start < end:
                shard = Counts(
                    [key[start:end] for key in rows.keys],
                    [amount[start:end] for amount in rows.amounts],
                )
                sums = shard._summed_in_key_order()
                yield shard_id, _encode_block([*sums.keys, *sums.amounts])

    def _summed_in_key_order(self) -> "Counts":
        """Sum by key and sort by key prefix. A single sort does both when the full key fits in 64 bits."""
        if sum(map(_max_bit_length, self.keys)) <= 64:
            return self._summed_by(_pack_key_prefix(self.keys))
        sums = self.summed()
        return sums._take(argsort_keys(_pack_key_prefix(sums.keys)))

    def _summed_by(self, group_keys: np.ndarray) -> "Counts":
        order, group_keys = sort_with_indices(group_keys)
        group_ends = np.flatnonzero(np.append(group_keys[1:] != group_keys[:-1], True))

        def sum_by_group(amount: np.ndarray) -> np.ndarray:
            if not amount.any():
                return np.zeros(len(group_ends), np.uint8)
            return downcast_unsigned(
                _delta_encode(
                    amount.take(order).cumsum(dtype=np.int64).take(group_ends)
                )
            )

        key_indices = order.take(group_ends)
        return Counts(
            [key.take(key_indices) for key in self.keys],
            [sum_by_group(amount) for amount in self.amounts],
        )

    def _take(self, order: np.ndarray) -> "Counts":
        amounts = [
            amount.take(order) if amount.any() else amount for amount in self.amounts
        ]
        return Counts([key.take(order) for key in self.keys], amounts)


def merge_blocks(blocks: Iterable[bytes], key_parts: int) -> Counts | None:
    """Decode a shard's blocks and sum them by key. Return None if there are no blocks."""
    pending, num_unmerged_rows = [], 0
    for block in blocks:
        pending.append(_decode_block(block))
        num_unmerged_rows += len(pending[-1][0])
        if num_unmerged_rows > _MOST_PENDING_ROWS:
            sums = _merge_pending(pending, key_parts)
            pending = [[*sums.keys, *sums.amounts]]
            num_unmerged_rows = 0
    return _merge_pending(pending, key_parts) if pending else None


def _merge_pending(pending: list[list[np.ndarray]], key_parts: int) -> Counts:
    columns = [np.concatenate(chunks) for chunks in zip(*pending, strict=True)]
    pending.clear()
    return Counts(columns[:key_parts], columns[key_parts:]).summed()


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Return the first value followed by consecutive differences, the inverse of a cumulative sum."""
    deltas = sorted_values.copy()
    deltas[1:] -= sorted_values[:-1]
    return deltas


def _max_bit_length(column: np.ndarray) -> int:
    return int(column.max(initial=1)).bit_length()


def _pack_key_prefix(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Bit-pack as many leading key columns as fully fit in 64 bits. Sorting by them greatly improves compression."""
    packed = np.zeros(len(keys[0]), np.uint64)
    remaining_bits = 64
    for key in keys:
        remaining_bits -= _max_bit_length(key)
        if remaining_bits >= 0:
            packed |= key.astype(np.uint64) << remaining_bits
    return packed


def _encode_block(columns: list[np.ndarray]) -> bytes:
    """Serialize columns as a header of byte widths followed by byte planes, each entropy-coded separately.

    The first column must be sorted in ascending order and is delta-encoded.
    """
    columns = [_delta_encode(columns[0]), *columns[1:]]
    widths = [(_max_bit_length(column) + 7) // 8 for column in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for plane in range(width):
            chunks.append(compressor.compress((column >> 8 * plane).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def _decode_block(block: bytes) -> list[np.ndarray]:
    widths = block[1 : 1 + block[0]]
    payload = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(block[1 + len(widths) :])
    )
    planes = iter(np.frombuffer(payload, np.uint8).reshape(sum(widths), -1))
    columns = [
        sum(
            next(planes).astype(np.min_scalar_type(256**width - 1)) << 8 * plane
            for plane in range(width)
        )
        for width in widths
    ]
    return [downcast_unsigned(columns[0].cumsum(dtype=np.uint64)), *columns[1:]]
