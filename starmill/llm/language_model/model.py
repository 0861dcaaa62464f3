"""Load a persisted Kneser-Ney language model and score texts with it.

Each text is treated as one sentence: its words (split on ASCII whitespace, A-Z lowercased), then an end token.
Following Chen and Goodman, with ``c`` the adjusted count of a word after a context and ``t`` the context's total,

    p(word | context) = (c - D(c) + (D1 n1 + D2 n2 + D3 n3) p(word | shorter context)) / t

where ``n1``, ``n2`` and ``n3`` are the numbers of words that follow the context once, twice and more often. An unseen
context backs off to the lower-order estimate. Unigrams are interpolated with a uniform distribution over the
vocabulary plus one token shared by all out-of-vocabulary words.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill.llm.language_model.hash_arrays import (
    MappedTable,
    hash_columns,
    get_shard_ids,
)
from starmill.llm.language_model.word_hashes import tokenize_and_hash
from starmill.llm.support.files import to_local_path
from starmill.llm.support.tasks import map_texts
from starmill.sources.folders import Folder

VOCABULARY_TABLE = 0
# Each n-gram row holds its adjusted count, followed by its context statistics t, n1, n2 and n3.
VALUES_PER_NGRAM = 5

# Every chunk reads from every shard, so small chunks are slow.
_SCORING_CHUNK_BYTES = 4 * 1024 * 1024
_METADATA_FILE = "model.json"
# Lookups must use the hash function that the tables were written with. Format 1 hashed every word with XXH64.
_FORMAT_VERSION = 2


def frequency_band(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts.astype(np.float64))[1]


@dataclass(frozen=True)
class TokenSequences:
    """Texts flattened into one token array, each left-padded with start tokens.

    ``places`` indexes the non-padding tokens, which are the ones predicted. Token ``i`` has id ``word_ids[codes[i]]``.
    """

    word_ids: np.ndarray
    codes: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    training_counts: np.ndarray

    @cached_property
    def ids(self) -> np.ndarray:
        """The id of each token."""
        return self.word_ids.take(self.codes)

    def grams(self, n: int, end_positions: np.ndarray | slice) -> list[np.ndarray]:
        """Return the n-grams ending at the given positions, as ``n`` columns of token ids."""
        return [np.roll(self.ids, lag)[end_positions] for lag in reversed(range(n))]


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for the model tables under ``path``. Table 0 is the vocabulary, and table ``n`` holds the n-grams.

    More frequent words get lower ids, so most token ids are small. A word's id is the ``first_ids`` entry for its
    shard and frequency band, plus the rank stored with its count in the vocabulary.
    """

    path: str
    name: str
    order: int
    train_tokens: int
    sizes: Sequence[Sequence[int]]
    first_ids: Sequence[Sequence[int]]
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a trained model. Other format versions are rejected because every word would appear unknown."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        if metadata.pop("format", 1) != _FORMAT_VERSION:
            raise ValueError(
                f"The model in {folder.path} is not in format {_FORMAT_VERSION}; train it again"
            )
        return cls(**metadata | {"path": folder.path})

    def save(self, spark: SparkSession) -> None:
        """Write the metadata file next to the tables, marking them as complete."""
        Folder(spark, self.path).write_text(
            _METADATA_FILE, json.dumps(asdict(self) | {"format": _FORMAT_VERSION})
        )

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return sum(self.sizes[VOCABULARY_TABLE])

    def sentences(self, texts: pa.Array) -> TokenSequences:
        """Tokenize texts and map the tokens to vocabulary ids."""
        tokens, lengths = tokenize_and_hash(texts)
        hashes, codes, (counts, ranks) = self._table(VOCABULARY_TABLE).look_up_once(
            hash_columns([tokens])
        )
        start_id = self.vocabulary_size
        unknown_id = self.vocabulary_size + 1
        known_ids = (
            self._first_ids[
                get_shard_ids(hashes, len(self.first_ids)), frequency_band(counts)
            ]
            + ranks
        )
        ids = np.append(np.where(counts > 0, known_ids, unknown_id), start_id).astype(
            np.min_scalar_type(unknown_id)
        )

        doc_indices = np.repeat(np.arange(len(texts)), lengths)
        positions = np.arange(len(codes)) + (doc_indices + 1) * (self.order - 1)
        padded_codes = np.full(len(codes) + len(texts) * (self.order - 1), len(hashes))
        padded_codes[positions] = codes
        return TokenSequences(
            ids, padded_codes, positions, doc_indices, counts.take(codes)
        )

    def probabilities(self, sequences: TokenSequences) -> np.ndarray:
        """Return the probability of each predicted token given its context."""
        probs = np.full(len(sequences.places), 1 / (self.vocabulary_size + 1))
        context_stats = np.array(self.empty_context)[:, None]
        context_codes = 0
        for n in range(1, self.order + 1):
            codes, values = self._look_up_grams(sequences, n)
            counts = values[0]
            discounts = np.array([0, *self.discounts[n - 1]])
            total, n1, n2, n3 = context_stats
            backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3
            mass = (counts - discounts.take(counts, mode="clip")).take(
                codes.take(sequences.places)
            )
            mass += backoff_mass.take(context_codes) * probs
            total = total.take(context_codes)
            np.divide(mass, total, out=probs, where=total > 0)
            if n < self.order:
                # The n-gram ending just before a token is that token's context at the next order.
                context_stats = values[1:]
                context_codes = codes.take(sequences.places - 1)
        return probs

    def _look_up_grams(
        self, sequences: TokenSequences, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a code for the n-gram ending at each token, and the values indexed by code.

        Highest-order n-grams are never contexts, so only their counts are needed.
        """
        table = self._table(n)
        width = VALUES_PER_NGRAM if n < self.order else 1
        if n == 1:
            return sequences.codes, table.look_up(hash_columns([sequences.word_ids]))
        result = table.look_up_once(
            hash_columns(sequences.grams(n, slice(None))), width
        )
        return result.codes, result.values

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return np.array(self.first_ids)

    def _table(self, table: int) -> MappedTable:
        width = 2 if table == VOCABULARY_TABLE else VALUES_PER_NGRAM
        return _get_mapped_table(
            table_path(self.path, self.name, table), tuple(self.sizes[table]), width
        )


def table_path(model_path: str, model_name: str, table: int) -> str:
    """Return a table's folder. The basename is unique per model because Spark identifies distributed files by it."""
    return f"{model_path}/{model_name}-{table}"


def distribute_tables(spark: SparkSession, model: LanguageModel) -> None:
    """Copy remotely stored tables to each executor so they can be memory-mapped. Mounted folders need no copy."""
    if to_local_path(model.path) is None:
        for table, shard_sizes in enumerate(model.sizes):
            if any(shard_sizes):
                spark.sparkContext.addFile(
                    table_path(model.path, model.name, table), recursive=True
                )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every document in a single scan, without truncation.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability),
    ``perplexity`` and a baseline ``unigram_score`` with add-one smoothing. A null or empty text is scored as just
    the end token. Every row is scored, including those with null or duplicate ids. Other columns are ignored, and
    empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        sequences = model.sentences(texts)
        unigram_probs = (sequences.training_counts + 1) / (
            model.train_tokens + model.vocabulary_size + 1
        )
        scores = {
            "n_tokens": np.bincount(sequences.owners),
            "n_known": np.bincount(
                sequences.owners[sequences.training_counts > 0], minlength=len(texts)
            ),
            "unigram_score": np.bincount(sequences.owners, np.log10(unigram_probs)),
            "score": np.bincount(
                sequences.owners, np.log10(model.probabilities(sequences))
            ),
        }
        return pa.StructArray.from_arrays(list(scores.values()), list(scores))

    distribute_tables(docs_df.sparkSession, model)
    scores = map_texts(
        score_batch,
        "n_tokens long, n_known long, unigram_score double, score double",
        _SCORING_CHUNK_BYTES,
    )
    scored_df = docs_df.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


@lru_cache(maxsize=8)
def _get_mapped_table(path: str, sizes: tuple[int, ...], width: int) -> MappedTable:
    """Return a memory-mapped table, cached so that a worker reuses its mappings across tasks."""
    return MappedTable(
        to_local_path(path) or SparkFiles.get(path.rpartition("/")[2]), sizes, width
    )
