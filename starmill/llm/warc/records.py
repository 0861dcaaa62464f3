"""Serialize and parse individual WARC records."""

import re
from dataclasses import dataclass

VERSION_PREFIX = b"WARC/"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(r"WARC/\d+\.\d+")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


@dataclass(frozen=True)
class Record:
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed. Transfer and content encodings are not decoded."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record | None:
    """Parse one record. Return None unless it has a valid version, a type and a matching ``Content-Length``."""
    header_bytes, _, rest = content.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = rest.removesuffix(_BLANK_LINE)
    length = headers.get("content-length", "")
    is_complete = (
        rest.endswith(_BLANK_LINE) and length.isdecimal() and int(length) == len(block)
    )
    return (
        Record(headers, block)
        if is_complete
        and _VERSION_PATTERN.fullmatch(version)
        and "warc-type" in headers
        else None
    )
