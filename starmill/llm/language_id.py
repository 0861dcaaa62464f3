"""Identify a text's language by its words, backing off to character n-grams, as in Jauhiainen et al.'s HeLI.

A word seen in any training language is scored by its log relative frequency in each language. An out-of-vocabulary
(OOV) word is scored by the mean over its longest character n-grams, backing off to shorter ones if none is known. A
language that lacks a known word or n-gram gets a fixed penalty for it. A text's score is the mean over its words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, regexp_extract_all

from starmill.llm.support.documents import sample_texts
from starmill.llm.support.files import materialize_compacted
from starmill.llm.support.tasks import (
    CHUNK_BYTES,
    map_partitions,
    map_texts,
    rebatch_by_text_size,
)
from starmill.llm.support.words import EncodedParts, encode_parts, split_words

UNDETERMINED = "und"
TRAINING_BYTES = 16 * 1024 * 1024
MAX_NGRAM_LENGTH = 5

# A missing feature is scored with a relative frequency of 10^-8, lower than that of any feature in the sample.
_PENALTY = 8.0
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_WORD_LEVEL = 0


@dataclass(frozen=True)
class FeatureScores:
    """Sparse feature-by-language scores in CSR layout.

    Entries ``bounds[i]`` to ``bounds[i + 1]`` hold each language's gain over the penalty for ``features[i]``.
    """

    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, features: pa.Array, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gain over known features per word and language, and a mask of words that have any."""
        feature_indices = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        feature_indices, word_indices = (
            feature_indices[feature_indices >= 0],
            word_indices[feature_indices >= 0],
        )
        entry_counts = self.bounds[feature_indices + 1] - self.bounds[feature_indices]
        entry_indices = np.arange(entry_counts.sum()) + np.repeat(
            self.bounds[feature_indices] - (entry_counts.cumsum() - entry_counts),
            entry_counts,
        )
        flat_indices = (
            np.repeat(word_indices, entry_counts) * shape[1]
            + self.languages[entry_indices]
        )
        total_gains = np.bincount(
            flat_indices, self.gains[entry_indices], shape[0] * shape[1]
        ).reshape(shape)
        known_counts = np.bincount(word_indices, minlength=shape[0])
        return total_gains / np.maximum(known_counts, 1)[:, None], known_counts > 0


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained ``languages`` and their backoff ``levels``: whole words first, then n-grams by length."""

    languages: Sequence[str]
    levels: Sequence[FeatureScores]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return the gain over the missing-feature penalty for each word and language."""
        shape = (len(words), len(self.languages))
        gains, is_known = self.levels[_WORD_LEVEL].mean_gains(
            words, np.arange(len(words)), shape
        )
        oov_indices = np.flatnonzero(~is_known)
        for length in range(len(self.levels) - 1, 0, -1):
            ngrams, word_indices = _extract_char_ngrams(words.take(oov_indices), length)
            gains[oov_indices], is_known = self.levels[length].mean_gains(
                ngrams, word_indices, (len(oov_indices), shape[1])
            )
            oov_indices = oov_indices[~is_known]
        return gains

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and confidence score for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            tokens, words = _split_tokens_and_words(texts)
            gains_by_language = self.word_gains(words.distinct).T
            total_gains = np.stack(
                [tokens.total(words.total(gains)) for gains in gains_by_language],
                axis=1,
            )
            word_counts = tokens.total(words.counts())
            has_words = word_counts > 0
            # Words in a text are strongly correlated, so the score scales with the square root of the word count.
            scores = total_gains[has_words] / np.sqrt(word_counts[has_words, None])
            predictions[has_words] = np.array(self.languages, object)[
                scores.argmax(axis=1)
            ]
            confidence[has_words] = 1 / np.power(
                10, scores - scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), confidence], ["lang_pred", "score"]
        )


def train_language_profiles(
    docs: DataFrame,
    max_bytes: int = TRAINING_BYTES,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
) -> LanguageProfiles:
    """Count the words and n-grams of each ``lang`` in a sample of at most ``max_bytes`` of whole texts.

    The byte budget is split equally across languages, so a rare language keeps all its texts. Features are not
    pruned, so ``max_bytes`` also bounds the profile size. Rows with a null ``lang`` or no text are ignored.
    """
    sample = sample_texts(docs, col("lang"), max_bytes)
    partial_counts = map_partitions(
        sample, _count_words, "label string, feature string, count long"
    )
    word_counts = materialize_compacted(
        partial_counts.groupBy("label", "feature").agg(F.sum("count").alias("count"))
    )

    def count_ngrams(length: int) -> DataFrame:
        # The lookahead allows overlapping matches and, unlike substrings, runs in linear time on very long words.
        ngrams = regexp_extract_all(
            concat(lit(" "), "feature", lit(" ")), lit(f"(?=(.{{{length}}}))"), 1
        )
        exploded_ngrams = word_counts.withColumn("feature", explode(ngrams))
        return exploded_ngrams.groupBy("label", "feature").agg(
            F.sum("count").alias("count")
        )

    languages = sorted(
        row.label for row in word_counts.select("label").distinct().collect()
    )
    counts_by_level = [word_counts, *map(count_ngrams, range(1, max_ngram_length + 1))]
    return LanguageProfiles(
        languages,
        [
            _build_feature_scores(counts.toArrow(), languages)
            for counts in counts_by_level
        ],
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, the ``lang_pred`` for its full, untruncated text, and a ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the profiles have no languages.
    Ties are broken alphabetically. Null ids, duplicate ids and duplicate rows are all returned. Other columns
    are ignored, and empty input produces empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    # A chunk's working memory grows with the number of languages.
    chunk_bytes = 64 * CHUNK_BYTES // max(len(profiles.languages), 16)
    prediction = map_texts(
        lambda texts: broadcast_profiles.value.identify(texts),
        "lang_pred string, score double",
        chunk_bytes,
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _split_tokens_and_words(texts: pa.Array) -> tuple[EncodedParts, EncodedParts]:
    """Split lower-cased texts into whitespace-delimited tokens, and each distinct token into words (letter runs)."""
    tokens = split_words(pc.utf8_lower(texts))
    words = [
        [token] if token.isalpha() else _WORD_PATTERN.findall(token)
        for token in tokens.distinct.to_numpy(False)
    ]
    return tokens, encode_parts(pa.array(words, pa.list_(pa.string())))


def _extract_char_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words, and the index of each n-gram's source word."""
    padded_words = (f" {word} " for word in words.to_numpy(False))
    ngrams = (
        [word[start : start + length] for start in range(len(word) - length + 1)]
        for word in padded_words
    )
    ngram_lists = pa.array(ngrams, pa.list_(pa.string()))
    return ngram_lists.flatten(), pc.list_parent_indices(ngram_lists).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        for label in batch["label"].unique():
            tokens, words = _split_tokens_and_words(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            token_counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
            word_counts = np.bincount(
                words.codes, token_counts[words.owners], len(words.distinct)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(word_counts)),
                    "feature": words.distinct,
                    "count": word_counts,
                }
            )


def _build_feature_scores(
    feature_counts: pa.Table, languages: Sequence[str]
) -> FeatureScores:
    encoded_features = (
        feature_counts["feature"].cast(pa.string()).combine_chunks().dictionary_encode()
    )
    language_indices = pc.index_in(
        feature_counts["label"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = feature_counts["count"].to_numpy()
    sort_order = np.argsort(encoded_features.indices.to_numpy(), kind="stable")
    gains = np.maximum(
        _PENALTY
        + np.log10(counts / np.bincount(language_indices, counts)[language_indices]),
        0,
    )
    bounds = np.append(0, np.bincount(encoded_features.indices.to_numpy()).cumsum())
    return FeatureScores(
        encoded_features.dictionary,
        bounds,
        language_indices[sort_order].astype(np.int16),
        gains[sort_order].astype(np.float32),
    )
