"""Dictionary-encode the words or lines of a batch of texts so each distinct value is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class EncodedParts:
    """Non-empty text parts in input order: part ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        """Return the number of parts in each text."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.n_texts + 1)))

    def sum_by_text(self, part_values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per part."""
        return np.bincount(self.owners, part_values, self.n_texts).astype(
            np.float64, copy=False
        )

    def total(self, values_by_code: pa.Array | np.ndarray) -> np.ndarray:
        """Return the sum over each text's parts, given one value per dictionary entry."""
        return self.sum_by_text(np.asarray(values_by_code, np.float64)[self.codes])


def encode_parts(part_lists: pa.Array) -> EncodedParts:
    """Dictionary-encode one list of strings per text, dropping empty strings."""
    encoded = part_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(part_lists).to_numpy()
    return EncodedParts(
        encoded.dictionary,
        codes[non_empty].astype(np.int64),
        text_indices[non_empty],
        len(part_lists),
    )


def split_words(texts: pa.Array) -> EncodedParts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return encode_parts(pc.ascii_split_whitespace(texts))
