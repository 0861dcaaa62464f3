"""Read compressed WARC files of any size in parallel, without an index.

Files are split into byte ranges. Each task scans its range for the gzip magic bytes and starts at the first
candidate that decodes to WARC records. It reads every record that starts in its range, even if it ends past it.
"""

import io
import math
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.llm.support.files import open_file
from starmill.llm.support.tasks import CHUNK_BYTES, map_partitions
from starmill.llm.warc.records import VERSION_PREFIX, Record, parse_record
from starmill.operators.joins import skew_aware_join
from starmill.sources.scratch import materialize

RANGE_BYTES = 4 * 1024 * 1024

_TASK_BYTES = 128 * 1024 * 1024
_RECORDS_SCHEMA = (
    "path string, offset long, headers map<string, string>, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 8192
# Maximum size of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK_BYTES = 65_535


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read each record of the ``.warc.gz`` files at or under ``path`` exactly once, regardless of ``range_bytes``.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, all ``headers`` keyed by
    lowercase name, and ``payload``. A corrupt or truncated archive fails the job, reporting the file and offset.
    Empty files and folders yield no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, start, end in (
            byte_range.values() for batch in batches for byte_range in batch.to_pylist()
        ):
            for offset, record in read_range(file, start, end):
                rows.append(
                    {
                        "path": file,
                        "offset": offset,
                        "headers": record.headers,
                        "payload": record.payload,
                    }
                )
                buffered_bytes += len(record.block)
                if buffered_bytes >= CHUNK_BYTES or len(rows) >= 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    headers = col("headers")
    return map_partitions(
        _plan_byte_ranges(spark, path, range_bytes), read_partition, _RECORDS_SCHEMA
    ).select(
        "path",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "headers",
        "payload",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with all columns of the response referenced by ``refers_to``, or null if none.

    The input is materialized first, so select only the columns needed. A response may have any number of revisits.
    """
    materialized = materialize(records.drop("original"))
    referenced_ids = materialized.select(col("refers_to").alias("record_id")).distinct()
    referenced_responses = materialized.filter("record_type = 'response'").join(
        referenced_ids, "record_id", "semi"
    )
    responses = referenced_responses.dropDuplicates(["record_id"])
    originals = materialize(
        responses.select(
            col("record_id").alias("refers_to"), struct("*").alias("original")
        )
    )
    return skew_aware_join(materialized, originals, ["refers_to"], "left")


def read_range(path: str, start: int, end: int) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` for each record of an archive that starts in the byte range ``[start, end)``."""
    with io.BufferedReader(open_file(path), 1024 * 1024) as archive:
        size = archive.seek(0, io.SEEK_END)
        boundaries = (
            offset
            for offset in _find_gzip_offsets(archive, start, end)
            if _is_record_boundary(archive, offset, size)
        )
        offset = next(boundaries, None) if start else 0
        if offset is None:
            return
        while offset < end:
            member = _read_gzip_member(archive, offset)
            if member is None:
                raise ValueError(f"{path} is damaged at byte {offset}")
            yield offset, member[0]
            offset = member[1]
        # The next range starts here only if this check passes. Otherwise it would silently skip records.
        if not _is_record_boundary(archive, offset, size):
            raise ValueError(f"{path} is damaged at or shortly after byte {offset}")


def _plan_byte_ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    if range_bytes < 1:
        raise ValueError("A range has at least one byte")
    listing = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = listing.select("path", "length").filter("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _TASK_BYTES)
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    end = least(col("start") + range_bytes, col("length"))
    return (
        files.withColumn("start", starts)
        .select("path", "start", end.alias("end"))
        .repartition(num_partitions)
    )


def _find_gzip_offsets(archive: BinaryIO, start: int, end: int) -> Iterator[int]:
    """Yield each offset in ``[start, end)`` where the gzip magic bytes begin."""
    for position in range(start, end, _READ_BYTES):
        archive.seek(position)
        block = archive.read(min(_READ_BYTES, end - position) + len(_GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := block.find(_GZIP_MAGIC, match_index + 1)) >= 0:
            yield position + match_index


def _is_record_boundary(archive: BinaryIO, offset: int, file_size: int) -> bool:
    """Check that consecutive valid gzip members run from ``offset`` to EOF or beyond the maximum stored block size.

    One valid member is not enough: a payload may itself be an archive, whose members appear verbatim in stored blocks.
    """
    lookahead_end = min(file_size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    while offset < lookahead_end:
        member = _read_gzip_member(archive, offset)
        if member is None:
            return False
        offset = member[1]
    return True


def _read_gzip_member(archive: BinaryIO, offset: int) -> tuple[Record, int] | None:
    """Return the record and end offset of the gzip member at ``offset``, or None if the member or record is invalid."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    while not decompressor.eof:
        block = archive.read(_READ_BYTES)
        try:
            content += decompressor.decompress(block)
        except zlib.error:
            return None
        if not block or not VERSION_PREFIX.startswith(content[: len(VERSION_PREFIX)]):
            return None
    record = parse_record(bytes(content))
    return (record, archive.tell() - len(decompressor.unused_data)) if record else None
