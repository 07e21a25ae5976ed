"""Reader for ARC, the web archive format that preceded WARC.

A file starts with a ``filedesc://...`` record whose content specifies the version. Each record is
a version-specific header line followed by the number of bytes declared in that header.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

# Header fields by ARC version. URLs may contain spaces, which old crawlers left unescaped.
_SHARED_FIELDS = (
    r"(?P<url>\S.*?) (?P<address>\S+) (?P<date>\d{14}) (?P<content_type>\S+)"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_SHARED_FIELDS} (?P<length>\d+)", re.ASCII),
    2: re.compile(
        rf"{_SHARED_FIELDS} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+)"
        r" (?P<filename>\S+) (?P<length>\d+)",
        re.ASCII,
    ),
}
_VERSION_BLOCK_PREFIX = "filedesc://"
_MAX_LINE_BYTES = 2**20
_READ_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class ArcRecord:
    """The parsed header fields and content of one ARC record."""

    fields: Mapping[str, str]
    content: bytes

    @property
    def is_version_block(self) -> bool:
        return self.fields.get("url", "").startswith(_VERSION_BLOCK_PREFIX)

    @property
    def is_stray(self) -> bool:
        """Whether this is an unparseable line found where a header was expected."""
        return "url" not in self.fields

    @property
    def is_cut_off(self) -> bool:
        return len(self.content) < int(self.fields.get("length", 0))


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an uncompressed stream of one or more concatenated ARC files.

    Malformed data is preserved. An invalid header line is yielded as an ``is_stray`` record with
    the previous record's date, and a truncated record is yielded with its partial content. Raises
    ``ValueError`` if the stream does not start with a version block for a supported version.
    """
    header_pattern, last_date = None, None
    while line := stream.readline(_MAX_LINE_BYTES):
        text = line.decode(errors="backslashreplace").rstrip("\r\n")
        if not text:
            continue
        if text.startswith(_VERSION_BLOCK_PREFIX):
            header = _HEADER_PATTERNS[2].fullmatch(text) or _HEADER_PATTERNS[
                1
            ].fullmatch(text)
        else:
            header = header_pattern and header_pattern.fullmatch(text)
        if header:
            record = ArcRecord(
                header.groupdict(), _read_up_to(stream, int(header["length"]))
            )
            last_date = header["date"]
            if record.is_version_block:
                header_pattern = _get_header_pattern(record.content)
            yield record
        elif header_pattern:
            yield ArcRecord({"date": last_date}, line)
        else:
            raise ValueError("an ARC file must open with a version block")


def _get_header_pattern(version_block: bytes) -> re.Pattern:
    version = version_block.partition(b" ")[0]
    if not version.isdigit() or int(version) not in _HEADER_PATTERNS:
        raise ValueError(f"unknown ARC version {version[:20]!r}")
    return _HEADER_PATTERNS[int(version)]


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since a corrupt header may declare a huge length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
