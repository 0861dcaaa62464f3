"""Encode chunks of texts as token ids using a ``tokenizers`` file."""

import os
import string
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Each chunk is matched against the entire word cache, which makes small chunks slow.
TOKENIZATION_CHUNK_BYTES = 3 * 1024 * 1024

_MAX_CACHE_BYTES = 28 * 1024 * 1024
_WORDS_PER_CALL = 256

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# UTF-8 lead bytes of all whitespace and ASCII control characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "The one of the two.\nIt's  here, e.g. at a.com,now...\n\n  Été 12, x.y  \n\tof the\nend. "


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer config: a file ``path`` that every worker must be able to read, and the end-of-document token id.

    As in ``tokenizers``, a special token appearing literally in a text is encoded as that token's id. With
    ``specials_as_text`` it is encoded as ordinary text, which is the safe choice if ``end_id`` is a special token.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, with ``end_id`` appended."""
        offsets, ids = _get_encoder(self).encode(texts)
        terminated_ids = np.insert(ids.astype(np.int32), offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            pa.array(offsets + np.arange(len(offsets)), pa.int32()), terminated_ids
        )


def compute_checksums(id_lists: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list, with ids serialized as little-endian unsigned 32-bit integers."""
    ids = id_lists.values.to_numpy().astype("<i4", copy=False)
    offsets = id_lists.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


class _CachingWordEncoder:
    """Encoder that only tokenizes words missing from a per-worker cache, which is several times faster.

    The result matches full-text encoding provided the tokenizer also splits wherever ``_find_word_boundaries`` does,
    as those with GPT-2's or CLIP's pattern do. Falls back to full-text encoding if the results differ on a probe text.
    """

    def __init__(self, tokenization: Tokenization):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenization.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = tokenization.specials_as_text
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )
        self._id_lists = pa.list_(
            pa.uint16() if self._tokenizer.get_vocab_size() <= 2**16 else pa.int32()
        )
        self._known = pa.array([], pa.string()), pa.array([], self._id_lists)
        probe = pa.array([_PROBE_TEXT])
        self._splits_words = np.array_equal(
            self._by_words(probe)[1], self._ask(probe).values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offsets (each text's start, plus the final end) and the flattened token ids."""
        if self._splits_words:
            return self._by_words(texts)
        id_lists = self._ask(texts)
        return id_lists.offsets.to_numpy(), id_lists.values.to_numpy()

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = np.concatenate(
            [[0], pc.binary_length(texts).to_numpy().cumsum()]
        )
        word_offsets = _find_word_boundaries(
            np.frombuffer(content, np.uint8), text_offsets, self._starts_word
        )
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids.values.to_numpy(),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._known
        # It is cheaper to build the hash table on the chunk's few words and probe it with the larger cache.
        match_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(cached_words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        ids = pa.concat_arrays([cached_ids, self._ask(new_words)])
        if cached_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(cache_indices)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], self._id_lists)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._id_lists)
            )
        return pa.concat_arrays(id_batches)


def _find_word_boundaries(
    content: np.ndarray, text_offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split ``content`` into words.

    Splits occur between texts, before a word's leading space or newline, and between a letter and a comma or period.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    whitespace_offsets = np.flatnonzero(
        (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
    )
    is_boundary[whitespace_offsets[starts_word[content[whitespace_offsets + 1]]]] = True
    # A text's last byte cannot lead a word, since the following byte belongs to the next text.
    is_boundary[text_offsets[1:] - 1] = False
    punctuation_offsets = 1 + np.flatnonzero(
        (content[1:] == ord(",")) | (content[1:] == ord("."))
    )
    is_boundary[punctuation_offsets[_IS_LETTER[content[punctuation_offsets - 1]]]] = (
        True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


@lru_cache(maxsize=1)
def _get_encoder(tokenization: Tokenization) -> _CachingWordEncoder:
    return _CachingWordEncoder(tokenization)
