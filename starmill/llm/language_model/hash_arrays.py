"""Sharded lookup tables stored as sorted hash arrays, which workers memory-map instead of loading.

Each shard is an uncompressed Arrow file. Because the hashes are sorted, their leading bits need not be repeated: a
directory stores the start offset of each prefix, and the array stores only the suffixes. Value rows have low
cardinality, so they are dictionary-encoded and each key stores only a row index.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmill.llm.support.files import create_file

# A prefix bucket averages 16 to 32 hashes. With 32-bit suffixes, the false positive rate is below 1 in 100 million.
_PREFIX_SHARE_BITS = 5
# Small enough for one batch's arrays and pages to stay in the CPU cache.
_HASHES_PER_BATCH = 8192


class _Shard(NamedTuple):
    directory: np.ndarray
    rests: np.ndarray
    codes: np.ndarray
    values: np.ndarray


class LookupResult(NamedTuple):
    """A dictionary-encoded result: input hash ``i`` is ``hashes[codes[i]]``, with values ``values[:, codes[i]]``."""

    hashes: np.ndarray
    codes: np.ndarray
    values: np.ndarray


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of integers to 64 bits with the SplitMix64 mixer. Collision-free for a single column."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for batch in _batch_slices(len(hashes)):
        state = hashes[batch]
        for column in columns:
            state += column[batch].astype(np.uint64, copy=False)
            state += 0x9E3779B97F4A7C15
            state ^= state >> 30
            state *= 0xBF58476D1CE4E5B9
            state ^= state >> 27
            state *= 0x94D049BB133111EB
    return hashes


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each hash."""
    return (hashes % num_shards).astype(np.min_scalar_type(num_shards))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned 64-bit keys."""
    return sort_with_indices(keys)[0]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned 64-bit keys in ascending order, returning the sort indices and the sorted keys."""
    order = _approximate_argsort(keys)
    keys = keys.take(order)
    if (keys[:-1] <= keys[1:]).all():
        return order, keys
    exact_order = np.argsort(keys, kind="stable")
    return order.take(exact_order), keys.take(exact_order)


def write_shard(
    folder: str,
    shard_id: int,
    hashes: np.ndarray,
    values: Sequence[np.ndarray],
    *,
    exact: bool,
) -> None:
    """Write sorted hashes and their value rows to a shard file. An ``exact`` table keeps all 64 hash bits."""
    prefix_bits = max(1, len(hashes).bit_length() - _PREFIX_SHARE_BITS)
    prefixes, suffixes = _split_hashes(
        hashes, prefix_bits, np.dtype(np.uint64 if exact else np.uint32)
    )
    encoded = pa.array(
        hash_columns([values[0], *filter(np.any, values[1:])])
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    shard = _Shard(
        directory=downcast_unsigned(
            np.searchsorted(prefixes, np.arange((1 << prefix_bits) + 1))
        ),
        rests=suffixes,
        codes=downcast_unsigned(codes),
        values=downcast_unsigned(
            np.stack(
                [column[unique_idx].astype(np.uint64) for column in values], axis=1
            ).ravel()
        ),
    )
    batch = pa.record_batch(
        [pa.LargeListArray.from_arrays([0, len(array)], array) for array in shard],
        _Shard._fields,
    )
    with create_file(_shard_path(folder, shard_id)) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write(batch)


@dataclass(frozen=True)
class MappedTable:
    """A memory-mapped table in a mounted ``folder``, with ``sizes`` keys per shard and ``width`` values per key.

    The operating system loads pages on demand and shares them among all workers on a machine.
    """

    folder: str
    sizes: Sequence[int]
    width: int
    _mapped: dict[int, _Shard] = field(default_factory=dict, repr=False)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return values as ``width`` rows with one column per hash. Missing hashes get zeros."""
        result = self.look_up_once(hashes)
        return result.values.take(result.codes, axis=1)

    def look_up_once(
        self, hashes: np.ndarray, width: int | None = None
    ) -> LookupResult:
        """Deduplicate the hashes and look up all their values, or only the first ``width``.

        Hashes are searched in storage order, so each shard's pages are read in one sequential pass.
        """
        hashes, codes = _sort_and_deduplicate_hashes(hashes, len(self.sizes))
        shard_ids = get_shard_ids(hashes, len(self.sizes))
        out = np.zeros((width or self.width, len(hashes)), np.int64)
        candidates = np.flatnonzero(np.array(self.sizes, bool).take(shard_ids))
        for batch in _batch_slices(len(candidates)):
            indices = batch if len(candidates) == len(hashes) else candidates[batch]
            rows, is_match = self._search(hashes[indices], shard_ids[indices])
            for i, values in enumerate(out):
                values[indices] = rows[:, i] * is_match
        return LookupResult(hashes, codes, out)

    def _search(
        self, hashes: np.ndarray, shard_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search within each hash's prefix bucket. Only the reads are done per shard.

        Returns the value row at which each search ends, and a mask of the hashes that matched.
        """
        bounds = [
            0,
            *(1 + np.flatnonzero(shard_ids[1:] != shard_ids[:-1])).tolist(),
            len(shard_ids),
        ]
        shards = [self._shard(int(shard_ids[start])) for start in bounds[:-1]]
        directories, suffixes, codes, values = zip(*shards, strict=True)

        def gather(arrays: Sequence[np.ndarray], indices: np.ndarray) -> np.ndarray:
            segments = zip(arrays, pairwise(bounds), strict=True)
            return np.concatenate(
                [
                    array.take(indices[start:end], axis=0)
                    for array, (start, end) in segments
                ]
            )

        prefix_bits = np.array(
            [len(directory).bit_length() - 1 for directory in directories], np.uint64
        )
        prefixes, targets = _split_hashes(
            hashes, np.repeat(prefix_bits, np.diff(bounds)), suffixes[0].dtype
        )
        low, high = (
            gather(directories, buckets).astype(np.int64) - 1
            for buckets in (prefixes, prefixes + 1)
        )
        positions = low.copy()
        for power in reversed(range(int((high - low).max()).bit_length())):
            probes = np.minimum(positions + (1 << power), high)
            positions += (probes - positions) * (gather(suffixes, probes) <= targets)
        is_match = (positions > low) & (gather(suffixes, positions) == targets)
        return gather(values, gather(codes, positions)), is_match

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            with pa.memory_map(_shard_path(self.folder, shard_id)) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            *index_arrays, values = (
                column.values.to_numpy(zero_copy_only=True) for column in batch.columns
            )
            self._mapped[shard_id] = _Shard(
                *index_arrays, values.reshape(-1, self.width)
            )
        return self._mapped[shard_id]


def _batch_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _HASHES_PER_BATCH)
        for start in range(0, length, _HASHES_PER_BATCH)
    )


def _approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by the high bits only. Indices are packed into the low bits because sorting values is much faster."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def _sort_and_deduplicate_hashes(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by shard and leading bits and drop adjacent duplicates. Return the hashes and the inverse indices."""
    shard_bits = num_shards.bit_length()
    order = _approximate_argsort(
        get_shard_ids(hashes, num_shards).astype(np.uint64) << (64 - shard_bits)
        | hashes >> shard_bits
    )
    sorted_hashes = hashes.take(order)
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    codes = np.empty(len(order), np.int64)
    codes[order] = is_run_start.cumsum() - 1
    return sorted_hashes.compress(is_run_start), codes


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int | np.ndarray, suffix_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = hashes << prefix_bits >> (64 - 8 * suffix_dtype.itemsize)
    return (hashes >> (64 - prefix_bits)).view(np.int64), suffixes.astype(suffix_dtype)


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.arrow"
