"""Word list for the abusive-language quality rule: common English insults plus words learned from labelled documents.

A word is a candidate if it is far more frequent in toxic documents than in clean ones, after deduplication.
That test alone would also select every rare word in a passage shared by several toxic texts. So each toxic document
votes only for its few most frequent candidates, then votes again with candidates ranked by first-round votes, which
removes the weight those words gained from the shared passage.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from starmill.llm.support.copies import lsh_band_keys, deduplicate_by_bands
from starmill.llm.support.files import materialize_compacted
from starmill.llm.support.tasks import (
    map_partitions,
    rebatch_by_text_size,
    text_or_empty,
)
from starmill.llm.support.words import split_words
from starmill.operators.joins import skew_aware_join
from starmill.sources.scratch import scratch_scope

# Common English insults. Several also have harmless meanings, so the rule checks density rather than a single match.
COMMON_INSULTS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass freak idiot idiots imbecile jackass jerk "
    "loser losers lowlife moron morons pathetic scum scumbag slut stupid trash vermin whore worthless"
).split()

TRAINING_DOCUMENTS = 20_000

_MIN_ODDS = 50
_MIN_TOXIC_DOCUMENTS = 3
_WORDS_PER_DOCUMENT = 3
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation, to match the word list's format."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def learn_abusive_words(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> list[str]:
    """Return the sorted words, in any language, that distinguish the documents marked ``toxic`` in ``labels``.

    Words are learned from a deterministic sample of at most ``max_documents`` full texts per class (toxic and clean).
    Before sampling, each group of exact or near duplicates is reduced to one text per class present. The result has
    at most three words per toxic text, with ties broken alphabetically.

    An id is toxic if any of its labels is toxic. Null ids, labels and texts contribute nothing, and other columns are
    ignored. The result is empty unless both classes are present.
    """
    with scratch_scope():
        texts = docs.select(col("doc_id").cast("long"), "text").withColumn(
            "draw", xxhash64("doc_id", "text")
        )
        sample_keys = _sample_training_keys(texts, labels, max_documents)
        sample = skew_aware_join(texts.drop("doc_id"), sample_keys, ["draw"]).distinct()
        partial_counts = map_partitions(
            sample.withColumn("text", text_or_empty()),
            _count_word_occurrences,
            "word string, toxic_id long, n long",
        )
        word_counts = materialize_compacted(
            partial_counts.filter("word != ''")
            .groupBy("word", "toxic_id")
            .agg(F.sum("n").alias("n"))
        )

        toxic_count = count("toxic_id").alias("toxic")
        clean_count = coalesce(F.sum(when(isnull("toxic_id"), col("n"))), lit(0)).alias(
            "clean"
        )
        total_toxic, total_clean = map(
            float, word_counts.agg(toxic_count, clean_count).first()
        )
        # Add-one smoothing of the clean count keeps a word from becoming a candidate just because it is rare.
        meets_min_odds = (
            col("toxic") * total_clean >= _MIN_ODDS * (col("clean") + 1) * total_toxic
        )
        candidates = (
            word_counts.groupBy("word")
            .agg(toxic_count, clean_count)
            .filter(meets_min_odds & (col("toxic") >= _MIN_TOXIC_DOCUMENTS))
        )

        doc_candidates = skew_aware_join(
            word_counts.filter(isnotnull("toxic_id")),
            materialize_compacted(candidates),
            ["word"],
        )
        with_votes = skew_aware_join(
            doc_candidates,
            materialize_compacted(_count_top_word_votes(doc_candidates, "toxic")),
            ["word"],
            "left",
        )
        return sorted(
            row.word
            for row in _count_top_word_votes(with_votes, "votes", "toxic").collect()
        )


def _count_top_word_votes(doc_candidates: DataFrame, *order_cols: str) -> DataFrame:
    """Count the toxic documents in which each word ranks among the top few, by ``order_cols`` descending."""
    rank = row_number().over(
        Window.partitionBy("toxic_id").orderBy(*map(desc, order_cols), "word")
    )
    top_words = doc_candidates.withColumn("place", rank).filter(
        col("place") <= _WORDS_PER_DOCUMENT
    )
    return top_words.groupBy("word").agg(count("*").alias("votes"))


def _sample_training_keys(
    texts: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the ``toxic`` label and ``draw`` hash of the training texts: each class's lowest hashes after deduplication."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_bands = texts.select("doc_id", "draw", lsh_band_keys().alias("bands"))
    deduplicated = materialize_compacted(
        deduplicate_by_bands(
            skew_aware_join(doc_bands, materialize_compacted(doc_labels), ["doc_id"]),
            "draw",
            "toxic",
        )
    )
    toxic_keys, clean_keys = (
        deduplicated.filter(condition).orderBy("draw").limit(max_documents)
        for condition in ("toxic", "NOT toxic")
    )
    return materialize_compacted(toxic_keys.union(clean_keys))


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words of each toxic text and, under a null id, the number of clean texts with each word."""
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        normalized = normalize_words(words.distinct).dictionary_encode()
        vocab_size = max(len(normalized.dictionary), 1)
        text_indices, codes = np.divmod(
            pc.unique(
                words.owners * vocab_size + normalized.indices.to_numpy()[words.codes]
            ),
            vocab_size,
        )
        toxic_ids = pc.if_else(batch["toxic"], batch["draw"], None).take(text_indices)
        pairs = pa.table({"code": codes, "toxic_id": toxic_ids})
        counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        decoded_words = normalized.dictionary.take(counts["code"])
        yield from pa.table(
            {
                "word": decoded_words,
                "toxic_id": counts["toxic_id"],
                "n": counts["count_all"],
            }
        ).to_batches()
