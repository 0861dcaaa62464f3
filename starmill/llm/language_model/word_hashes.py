"""Tokenize a batch of texts into 64-bit hashes directly from its bytes, without allocating a string per word."""

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from starmill.llm.language_model.hash_arrays import hash_columns

# 0xFF never occurs in valid UTF-8, so no word can be mistaken for the end token.
_END_TOKEN = b" \xff "
# A word of up to this many bytes fits in two 64-bit integers along with its length.
_SHORT_WORD_BYTES = 15
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes (each text's lowercased words, then its end token) and the token count per text."""
    encoded_texts = (
        texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    buffer = b" " + _END_TOKEN.join([*encoded_texts, b" " * _SHORT_WORD_BYTES]).lower()
    byte_values = np.frombuffer(buffer, np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (byte_values >= ord("\t")) & (
        byte_values <= ord("\r")
    )
    starts, ends = (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T
    )
    text_ends = (
        np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts))
        + len(_END_TOKEN)
    ).cumsum()
    return _hash_words(buffer, starts + 1, ends - starts), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word in full. A word under eight bytes is packed directly, with its length in the high byte."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def pack_bytes(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            uint64_view[offsets] & _BYTE_MASKS.take(sizes, mode="clip")
            | sizes.view(np.uint64) << 56
        )

    hashes = pack_bytes(starts, lengths)
    overflow_indices = np.flatnonzero(lengths >= 8)
    starts = starts[overflow_indices]
    lengths = lengths[overflow_indices]
    hashes[overflow_indices] = hash_columns(
        [uint64_view[starts], pack_bytes(starts + 8, lengths - 8)]
    )
    is_long_word = lengths > _SHORT_WORD_BYTES
    spans = zip(
        starts[is_long_word].tolist(), lengths[is_long_word].tolist(), strict=True
    )
    digests = (
        xxh64_intdigest(buffer[start : start + length]) for start, length in spans
    )
    hashes[overflow_indices[is_long_word]] = np.fromiter(digests, np.uint64)
    return hashes
