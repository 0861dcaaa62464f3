"""Store a tokenized corpus as Parquet, optimized for selective reads of tokens or metadata.

``tokens/`` holds one file per ``doc_id`` range, sorted ascending, with each document's token ids in an array column.
Row groups and pages are small and every file has page indexes, so filters on ``doc_id`` or token offset skip
irrelevant pages, and queries that omit ``token_ids`` read very little data. ``manifest/`` records each file's
global token offset. It is written last, so a store without a manifest is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    struct,
    xxhash64,
)

from starmill.llm.support.files import require_empty_folder
from starmill.llm.support.tasks import (
    map_partitions,
    rebatch_by_text_size,
    text_or_empty,
)
from starmill.llm.support.tokens import (
    TOKENIZATION_CHUNK_BYTES,
    Tokenization,
    compute_checksums,
)
from starmill.operators.joins import skew_aware_join
from starmill.sources.parquet import create_literal_df

_TOKENS_SCHEMA = "doc_id long, part int, offset long, end long, token_ids array<int>"
_MANIFEST_SCHEMA = "part int, part_tokens long, documents long, first_doc_id long, last_doc_id long, part_start long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, row group and page settings for the token files.

    Dictionary encoding uses only enough bits per token to index a row group's distinct ids; delta encoding allows
    reading a single page without a dictionary page. The ascending metadata columns are always delta encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 512 * 1024
    page_documents: int = 256

    def options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 8,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenization: Tokenization,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each document without truncation and write the store to the empty folder ``path``.

    Null or empty text is stored as just the end token. Null ids sort last. Duplicate ids and rows are all kept,
    ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in rebatch_by_text_size(batches, TOKENIZATION_CHUNK_BYTES):
            ids = tokenization.encode(batch["text"])
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            part = np.full(len(batch), TaskContext.get().partitionId(), np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": part,
                    "offset": offsets[:-1],
                    "end": offsets[1:],
                    "token_ids": ids,
                }
            )
            tokens_written = offsets[-1]

    spark = docs.sparkSession
    folder = require_empty_folder(spark, path)
    # Shuffle text because it is smaller than token ids. The source partition id lets duplicate rows span ranges.
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumns({"text_hash": xxhash64("text"), "source": spark_partition_id()})
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "source"]
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    map_partitions(sorted_df, tokenize_partition, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).parquet(folder.path_of("tokens"))

    stats_df = (
        _read_tokens(spark, path)
        .groupBy("part")
        .agg(F.max("end"), count("*"), F.min("doc_id"), F.max("doc_id"))
    )
    file_stats = sorted(stats_df.collect())
    start_offsets = accumulate((n_tokens for _, n_tokens, *_ in file_stats), initial=0)
    manifest = [
        (*stats, start) for stats, start in zip(file_stats, start_offsets, strict=False)
    ]
    create_literal_df(spark, manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        folder.path_of("manifest")
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its document count, ``doc_id`` range, token count and global start offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    return _with_global_offsets(_read_tokens(spark, path), read_manifest(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the documents that overlap the global token range ``[start, end)``, reading only their pages."""
    manifest = read_manifest(spark, path)
    overlapping = manifest.filter(
        (col("part_start") < end) & (col("part_start") + col("part_tokens") > start)
    )
    part_position = struct("part", "part_start")
    first, last = overlapping.agg(F.min(part_position), F.max(part_position)).first()
    if first is None or start >= end:
        return read_token_store(spark, path).limit(0)
    part = col("part")
    after_start = (part > first.part) | (
        (part == first.part) & (col("end") > start - first.part_start)
    )
    before_end = (part < last.part) | (
        (part == last.part) & (col("offset") < end - last.part_start)
    )
    return _with_global_offsets(
        _read_tokens(spark, path).filter(after_start & before_end), manifest
    )


def checksum_tokens(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with an ``ids_crc32`` checksum in rows read from a store, to compare copies of a corpus."""

    def checksum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", compute_checksums(batch["token_ids"])
            )

    return map_partitions(
        tokens,
        checksum_partition,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _with_global_offsets(tokens: DataFrame, manifest: DataFrame) -> DataFrame:
    return skew_aware_join(tokens, manifest, ["part"]).select(
        "doc_id",
        (col("part_start") + col("offset")).alias("start"),
        (col("end") - col("offset")).alias("n_tokens"),
        "token_ids",
    )
