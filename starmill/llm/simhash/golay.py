"""Generate join keys such that fingerprints within a small Hamming distance are guaranteed to share one.

The Golay code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords, and a word at
distance exactly 3 is at distance 4 from five more. A fingerprint is split into three segments, and each is decoded
to the 12-bit indices of these nearby codewords. Segments at distance 2 share the index of the word between them.
For segments at distance 1, only the one with odd weight needs to probe beyond its nearest codeword.

The differing bits of two fingerprints can be distributed over the segments in only a few ways, and by the pigeonhole
principle some segments get few. Each distribution has a hash table keyed on the segments with the fewest errors.
"""

from collections.abc import Sequence
from functools import cache
from itertools import combinations, product

import numpy as np

# The number of differing bits that a table's keys tolerate in each segment.
Table = tuple[int, ...]

IGNORED = 3
MAX_SUPPORTED_DISTANCE = 8

_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEARBY_CODEWORDS = 6


def plan_tables(max_distance: int, key_bits: int) -> list[Table]:
    """Plan hash tables that find every pair within ``max_distance``, with ``key_bits``-bit keys where errors allow.

    Longer keys reduce collisions between unrelated fingerprints, at the cost of more keys per fingerprint.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {MAX_SUPPORTED_DISTANCE} bits"
        )
    distributions = (
        errors
        for errors in product(range(max_distance + 1), repeat=3)
        if sum(errors) == max_distance
    )
    tables = {_plan_table_for_errors(errors, key_bits) for errors in distributions}
    return sorted(
        table
        for table in tables
        if not any(_covers(other, table) for other in tables - {table})
    )


def compute_bucket_keys(
    fingerprints: np.ndarray, tables: Sequence[Table]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all bucket keys and the fingerprint that each key belongs to."""
    keys_by_table, fingerprints_by_table = [], []
    for table_index, table in enumerate(tables):
        keys = np.full(len(fingerprints), table_index, np.int64)
        key_fingerprints = fingerprints
        for (shift, width), tolerance in zip(_SEGMENTS, table, strict=True):
            if tolerance != IGNORED:
                rows, indices = compute_segment_indices(
                    (key_fingerprints >> shift) & ((1 << width) - 1), tolerance
                )
                keys = keys[rows] * ((1 << _WORD_BITS) + 1) + indices
                key_fingerprints = key_fingerprints[rows]
        keys_by_table.append(keys)
        fingerprints_by_table.append(key_fingerprints)
    return np.concatenate(keys_by_table), np.concatenate(fingerprints_by_table)


def compute_segment_indices(
    segments: np.ndarray, tolerance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in ``segments`` and a hash index for each. Segments within ``tolerance`` bits share an index."""
    if tolerance == 0:
        return np.arange(len(segments)), segments
    error_patterns = _build_syndrome_table()[_compute_syndromes(segments)]
    probe_mask = error_patterns >= 0
    if tolerance == 1:
        probe_mask[np.bitwise_count(segments) % 2 == 0, 1:] = False
    rows = np.nonzero(probe_mask)[0]
    return rows, (segments[rows] ^ error_patterns[probe_mask]) >> _CHECK_BITS


def _plan_table_for_errors(error_counts: tuple[int, ...], key_bits: int) -> Table:
    table = [IGNORED] * len(error_counts)
    total_bits = 0
    for count, segment in sorted(
        (count, segment) for segment, count in enumerate(error_counts)
    ):
        if count < IGNORED and total_bits < max(key_bits, 1):
            table[segment] = count
            total_bits += _INDEX_BITS if count else _SEGMENTS[segment][1]
    return tuple(table)


def _covers(lenient: Table, strict: Table) -> bool:
    return all(left >= right for left, right in zip(lenient, strict, strict=True))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (_CHECK_BITS + shift)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, sorted by ascending weight and padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    pattern_counts = [0] * (1 << _CHECK_BITS)
    for pattern, syndrome in zip(
        patterns, _compute_syndromes(np.array(patterns)).tolist(), strict=True
    ):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table
