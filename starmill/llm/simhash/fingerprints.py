"""Charikar's SimHash of a text's word shingles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from starmill.llm.support.tasks import map_texts

SHINGLE_WORDS = 4

_SEED = 42
# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicate shingles. Words
    are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return map_texts(compute_fingerprints, "long")


def _simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    bounds = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(bounds) - 1)
    starts, ends = bounds[:-width] + 1, bounds[width:]
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(
            starts[batch_slice].tolist(), ends[batch_slice].tolist(), strict=True
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], _SEED) for start, end in spans],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(starts)).view("<i8")[0])
