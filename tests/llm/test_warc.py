"""Tests for writing WARC archives and reading each record exactly once under any byte-range split."""

import gzip
import random
from datetime import UTC, datetime

import pytest

from starmill.llm import queries
from starmill.llm.warc.reader import read_archives, read_range, resolve_revisits
from starmill.llm.warc.records import format_record, parse_record
from starmill.llm.warc.writer import write_archives
from starmill.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import generate_text, read_rows, run_reference_sql


def member(block, level=6):
    return gzip.compress(format_record({"WARC-Type": "resource"}, block), level)


def read_in_ranges(path, range_bytes):
    size = path.stat().st_size
    ranges = [
        (start, min(start + range_bytes, size)) for start in range(0, size, range_bytes)
    ]
    return [
        record.block
        for byte_range in ranges
        for _, record in read_range(path.as_uri(), *byte_range)
    ]


def test_pages_round_trip_as_response_or_revisit_records(spark, corpus_dir):
    pages = [
        (page_id, html or "")
        for page_id, html in read_rows(corpus_dir, "pages", "page_id", "html")
    ]
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        size = len(html.encode())
        is_revisit = (
            size >= 100 and first_id_by_html.setdefault(html, page_id) != page_id
        )
        expected.append(
            (
                page_id,
                size,
                sha256(html),
                *(
                    ("revisit", first_id_by_html[html])
                    if is_revisit
                    else ("response", None)
                ),
            )
        )
    result_df = queries.web_archive(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(result_df, run_reference_sql("web_archive", corpus_dir))


def test_heavily_duplicated_payload_is_stored_once_and_restored_for_each_page(
    spark, tmp_path, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    output_dir = tmp_path / "100% a folder"
    hot_payload = "<p>Not found</p>\r\n\r\n" * 9
    pages = [
        (
            n,
            f"http://a.example/{n}",
            generate_text(random.Random(n), 90) if n % 3 else hot_payload,
        )
        for n in range(90)
    ]
    pages_df = make_df(spark, pages, "page_id long, url string, html string")
    assert (
        write_archives(pages_df, str(output_dir), datetime(2024, 1, 2, tzinfo=UTC))
        == 90
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and content.count(hot_payload.encode()) == 1
    )
    assert content.count(b"WARC-Refers-To-Date: 2024-01-02T00:00:00Z\r\n") == 29

    records_df = read_archives(spark, str(output_dir), range_bytes=700).filter(
        "record_type != 'warcinfo'"
    )
    restored_df = resolve_revisits(records_df).selectExpr(
        "url", "string(coalesce(original.payload, payload))"
    )
    assert_same_rows(restored_df, [page[1:] for page in pages])


@pytest.mark.parametrize("range_bytes", [1, 2, 61, 500, 10**6])
def test_magic_bytes_and_nested_archives_in_payloads_are_not_parsed_as_records(
    tmp_path, range_bytes
):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 5,
        member(b"inner") + member(b"inner too"),
        gzip.compress(b"no record"),
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(block, level=0) for block in blocks)
    )
    assert read_in_ranges(tmp_path / "a.warc.gz", range_bytes) == blocks


def test_record_spanning_multiple_ranges_is_read_once(tmp_path):
    rng = random.Random(1)
    blocks = [
        b"first",
        b"".join(member(rng.randbytes(900)) for _ in range(250)),
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(block, level=0) for block in blocks)
    )
    assert read_in_ranges(tmp_path / "a.warc.gz", 20_000) == blocks


@pytest.mark.parametrize("place", [0, 1500, 30_000, 100_000, -3])
def test_detects_corruption_at_any_offset(tmp_path, place):
    rng = random.Random(2)
    # Deliberately corrupt one byte of the archive.
    content = bytearray(b"".join(member(rng.randbytes(2000)) for _ in range(100)))
    content[place] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(ValueError, match="damaged"):
        read_in_ranges(tmp_path / "a.warc.gz", 25_000)


def test_parses_headers_from_third_party_writers():
    header = b"WARC/1.0\r\nwarc-type:request\r\nNote: folded\r\n\tline\r\nContent-Length: 2\r\n\r\n"
    assert parse_record(header + b"hi\r\n\r\n").headers["note"] == "folded line"
    assert parse_record(header + b"high\r\n\r\n") is None
