"""Write web pages to WARC files, deduplicating identical payloads."""

import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)

from starmill.llm.support.files import create_file, require_empty_folder
from starmill.llm.support.tasks import chunk_slices, map_partitions
from starmill.llm.warc.records import format_record
from starmill.operators.joins import skew_aware_join
from starmill.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"

# Below this size a revisit record would be longer than the response that it replaces.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per page (``page_id``, ``url``, ``html``) to the empty folder ``path`` and return the count.

    Each non-empty partition becomes one ``.warc.gz`` file, and ``_SUCCESS`` marks the output as complete. Among
    pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response record and the others as revisit records that refer to it.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Null ids sort last. Ties on id are
    broken by url; exact duplicate rows produce identical records. Other columns are ignored, and empty input
    produces a folder with no archives.
    """
    folder = require_empty_folder(pages.sparkSession, path)
    root = folder.path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in batches
            for chunk in chunk_slices(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        if (first := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with create_file(f"{root}/{filename}") as archive:
            archive.write(
                zlib.compress(
                    _format_warcinfo_record(root, filename, date), wbits=_GZIP_WBITS
                )
            )
            for page in chain([first], rows):
                archive.write(
                    zlib.compress(_format_page_record(page, date), wbits=_GZIP_WBITS)
                )
                count += 1
        yield pa.record_batch({"records": [count]})

    record_counts = map_partitions(
        _with_original_captures(pages, min_revisit_bytes),
        write_partition,
        "records long",
    )
    total_records = record_counts.agg(F.sum("records")).first()[0] or 0
    folder.write_text("_SUCCESS", "")
    return total_records


def _with_original_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``capture``, ``payload`` and ``digest``, plus the ``original`` capture for duplicates.

    The aggregation excludes payloads and only duplicate digests are joined back, so payloads usually aren't shuffled.
    """
    url = make_valid_utf8(coalesce(col("url").cast("string"), lit("about:blank")))
    captures = pages.select(
        struct(isnull("page_id").alias("lacks_id"), "page_id", url.alias("url")).alias(
            "capture"
        ),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return skew_aware_join(
        captures, materialize(originals.drop("copies")), ["digest"], "left"
    )


def _format_warcinfo_record(root: str, filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _derive_record_id(root, filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: starmill\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(page: dict[str, Any], date: str) -> bytes:
    capture = page["capture"]
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _derive_record_id(*capture.values(), page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, capture):
        return format_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _derive_record_id(*original.values(), page["digest"], date),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=string.punctuation),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


def _derive_record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"
