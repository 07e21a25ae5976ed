"""Read and write WARC 1.1 records, and convert ARC records to WARC."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

from tardigrid.llm.arc import ArcRecord

_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_END_OF_RECORD = b"\r\n\r\n"

# These ARC version 2 fields have no WARC equivalent, so they become extension fields.
_PRESERVED_ARC_FIELDS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
    "offset": "ARC-Offset",
    "filename": "ARC-Filename",
}


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with the ``sha1:`` prefix conventional in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class WarcRecord:
    """Header fields and a content block. Block length and digest are added on serialisation."""

    fields: Mapping[str, str]
    block: bytes

    @cached_property
    def http_head(self) -> bytes:
        """The status line and headers of an HTTP response, including the trailing blank line."""
        if not self.fields.get("Content-Type", "").startswith("application/http"):
            return b""
        separator = _END_OF_HEADERS.search(self.block)
        return self.block[: separator.end()] if separator else self.block

    @cached_property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]

    def as_revisit(self, record_id: str, url: str, date: str) -> "WarcRecord":
        """Return a revisit record that omits the payload and references the response storing it."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return WarcRecord({**self.fields, **revisit_fields}, self.http_head)

    def to_bytes(self) -> bytes:
        block_fields = {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in {**self.fields, **block_fields}.items()
        )
        return f"WARC/1.1\r\n{lines}\r\n".encode() + self.block + _END_OF_RECORD


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream. Raise on a block length or SHA-1 mismatch."""
    while line := stream.readline():
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="backslashreplace").partition(":")
            fields[name] = value.strip(" \t")
        block = stream.read(int(fields["Content-Length"]))
        expected = fields.get("WARC-Block-Digest", "")
        actual = digest(block)
        can_verify = expected.startswith("sha1:") and len(expected) == len(actual)
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD or (
            can_verify and expected != actual
        ):
            raise ValueError(f"the record {fields.get('WARC-Record-ID')} is damaged")
        yield WarcRecord(fields, block)


def from_arc(records: Iterator[ArcRecord], source_path: str) -> Iterator[WarcRecord]:
    """Convert each record of the ARC file at ``source_path``, using its content as the WARC block.

    A version block becomes ``warcinfo``, an HTTP or DNS response a ``response``, any other content
    a ``resource``, and an unparsed line ``metadata``. Record ids are derived from the source path
    and record position, so they are stable across runs.
    """
    warcinfo_fields = {}
    for position, record in enumerate(records):
        record_id = (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_path}#{position}')}>"
        )
        record_type, content_type = _classify_record(record)
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": _to_iso_timestamp(record.fields["date"]),
            "Content-Type": content_type,
        }
        if record.is_version_block:
            warcinfo_fields = {"WARC-Warcinfo-ID": record_id}
        elif record.is_stray:
            fields |= warcinfo_fields
        else:
            payload = WarcRecord(fields, record.content).payload
            fields |= (
                warcinfo_fields
                | _capture_fields(record)
                | {"WARC-Payload-Digest": digest(payload)}
            )
        yield WarcRecord(fields, record.content)


def _classify_record(record: ArcRecord) -> tuple[str, str]:
    if record.is_stray:
        return "metadata", "application/octet-stream"
    if record.is_version_block:
        return "warcinfo", "text/plain"
    if record.content.startswith(b"HTTP/"):
        return "response", _HTTP_RESPONSE_CONTENT_TYPE
    if record.fields["url"].startswith("dns:"):
        return "response", "text/dns"
    declared_type = record.fields["content_type"]
    return "resource", (
        declared_type if "/" in declared_type else "application/octet-stream"
    )


def _to_iso_timestamp(date: str) -> str:
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"


def _capture_fields(record: ArcRecord) -> dict[str, str]:
    arc_fields = record.fields
    fields = {
        "WARC-Target-URI": arc_fields["url"].replace(" ", "%20").replace("\r", "%0D")
    }
    if arc_fields["address"] not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = arc_fields["address"]
    if record.is_cut_off:
        fields["WARC-Truncated"] = "unspecified"
    extensions = {
        warc_name: arc_fields[name]
        for name, warc_name in _PRESERVED_ARC_FIELDS.items()
        if arc_fields.get(name, "-") != "-"
    }
    return fields | extensions
