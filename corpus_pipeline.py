"""Turn raw documents into packed training sequences in five stages, persisting each stage before the next starts.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet``, ``benchmark.parquet`` and, optionally, ``labels.parquet``, from which the
quality rules learn abusive words. Every stage handles null, empty and very long texts, null and duplicate ids,
duplicate rows and empty input. All stages except the last pass extra columns through unchanged.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starmill.llm.decontamination import drop_contaminated
from starmill.llm.packing import tokenize_and_split, pack_pieces
from starmill.llm.pii.tagger import redact_pii, train_tagger
from starmill.llm.quality_rules import filter_by_ledger, write_quality_ledger
from starmill.llm.queries import (
    SEQUENCE_TOKENS,
    build_abusive_word_list,
    has_table,
    read_table,
    word_tokens,
)
from starmill.llm.simhash.dedup import drop_near_duplicates
from starmill.llm.support.files import compute_listing_digest
from starmill.plans.inputs import table_path
from starmill.session import build_session
from starmill.sources.folders import VersionedFolder
from starmill.sources.scratch import create_scratch_folder, scratch_scope

INPUT_TABLES = ("documents", "benchmark", "labels")
# The leading underscore makes readers skip this folder when loading a stage's documents.
LEDGER_FOLDER = "_ledger"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Drop documents that fail the current quality policy, including null, empty and abusive texts.

    The policy is applied to a ledger of all rule results, written to ``ledger_path`` (default: a scratch folder).
    """
    ledger_path = ledger_path or create_scratch_folder(spark, "ledger")
    return filter_by_ledger(
        docs,
        write_quality_ledger(
            docs, ledger_path, abusive_words=build_abusive_word_list(docs, sf_dir)
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_pii(docs, train_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their ``token_ids``, into sequences.

    A row with no text yields only the end-of-document token.
    """
    return pack_pieces(
        tokenize_and_split(docs, word_tokens(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the packed pieces.

    Each stage is written under ``output_dir`` (default: a scratch folder). A rerun on the same folder resumes
    after the last completed stage, unless an input file has changed, in which case every stage is recomputed.
    The quality ledger is published together with the filtered documents, in their ``LEDGER_FOLDER``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    input_paths = [
        table_path(sf_dir, table)
        for table in INPUT_TABLES
        if has_table(spark, sf_dir, table)
    ]
    source = compute_listing_digest(spark, input_paths)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_folder = VersionedFolder(spark, f"{output_dir}/{stage_number}-{name}")
        version = stage_folder.current()
        if version is None or version.facts.get("source") != source:
            with scratch_scope():
                version = stage_folder.publish(
                    partial(_run_and_write_stage, stage, docs, sf_dir), source=source
                )
        docs = spark.read.parquet(version.path)
        source = version.path
    return docs


def _run_and_write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> None:
    if stage is filter_by_quality:
        stage = partial(filter_by_quality, ledger_path=f"{path}/{LEDGER_FOLDER}")
    stage(docs.sparkSession, docs, sf_dir).write.mode("append").parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("starmill-corpus"), arguments.data_dir, arguments.output_dir)
