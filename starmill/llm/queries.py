"""Named jobs that run the corpus operators on a directory of ``documents``, ``pages`` and ``benchmark`` tables.

Each job runs its operator on a full table and returns one row per input, with digests in place of large outputs.
An optional ``labels`` table extends the word list used by the quality rules.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starmill.llm import (
    decontamination,
    language_id,
    packing,
    quality_rules,
    sharding,
    token_store,
)
from starmill.llm.language_model.model import score_documents
from starmill.llm.language_model.training import train_language_model
from starmill.llm.pii.patterns import PATTERN_KINDS
from starmill.llm.pii.tagger import find_pii, train_tagger
from starmill.llm.quality_lexicon import COMMON_INSULTS, learn_abusive_words
from starmill.llm.simhash.dedup import group_near_duplicates
from starmill.llm.support.tokens import Tokenization
from starmill.llm.warc.reader import read_archives, resolve_revisits
from starmill.llm.warc.writer import PAGE_ID_FIELD, write_archives
from starmill.plans.inputs import table_path
from starmill.sources.folders import Folder
from starmill.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4096
NUM_SHARDS = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return Folder(spark, table_path(data_dir, name)).has(".")


def build_abusive_word_list(docs: DataFrame, data_dir: str) -> list[str]:
    """Return the common insults, plus words learned from documents marked toxic in the optional ``labels`` table."""
    spark = docs.sparkSession
    if not has_table(spark, data_dir, "labels"):
        return COMMON_INSULTS
    return sorted(
        {
            *COMMON_INSULTS,
            *learn_abusive_words(docs, read_table(spark, data_dir, "labels")),
        }
    )


def byte_tokens() -> Tokenization:
    """Return the config for the lossless byte-level BPE tokenizer."""
    return Tokenization(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2
    )


def word_tokens() -> Tokenization:
    """Return the config for the lowercase BPE tokenizer with end-of-word markers, used for sequence packing."""
    return Tokenization(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in document id order, and read back each one's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), path, byte_tokens()
    )
    return token_store.checksum_tokens(token_store.read_token_store(spark, path))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all pattern and tagger ``spans``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    matches = F.filter("spans", lambda span: span.by_pattern)
    return find_pii(docs, train_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, and read back each one's record type and full payload size and digest."""
    path = create_scratch_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path).filter("record_type != 'warcinfo'")
    payload_stats = records.select(
        "record_type",
        "record_id",
        "refers_to",
        col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    return resolve_revisits(payload_stats).select(
        "page_id",
        *[
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ],
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word-shingle SimHash and the smallest id in its component (Hamming distance <= 4)."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to balanced shards by id, and return them with their slot and shard."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs,
        create_scratch_folder(spark, "shards"),
        sharding.build_slot_table(range(NUM_SHARDS)),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 6 of 7 folds, plus an add-one unigram ``base_score``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=7)
    model = train_language_model(
        docs.filter(~held_out), create_scratch_folder(spark, "language-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return the position of each piece."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), word_tokens(), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of all documents, training on the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and the current policy's result."""
    docs = read_table(spark, data_dir, "documents")
    path = create_scratch_folder(spark, "ledger")
    ledger = quality_rules.write_quality_ledger(
        docs, path, abusive_words=build_abusive_word_list(docs, data_dir)
    )
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        array_join("reasons", ",").alias("reasons"),
        "policy",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    report = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
