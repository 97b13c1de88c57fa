"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import gzip
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 4


class Capture(NamedTuple):
    """A record's key: the page id, URL and SHA-256 hex digest of the payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic id, so a revisit can reference the record without reading it."""
        name = f"{self.page_id} {self.target} {self.digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    @property
    def target(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url or "about:blank", safe=string.punctuation)


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have an empty payload."""

    record_id: str
    record_type: str
    page_id: int | None
    target_uri: str | None
    payload_digest: str | None
    refers_to_record: str | None
    payload: bytes


def write_record(
    capture: Capture, date: str, payload: bytes, original: Capture | None
) -> bytes:
    """Return a gzipped response record, or a revisit with no payload if ``original`` is given."""
    block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    content = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(content, _GZIP_LEVEL, mtime=0)


def read_record(member: bytes) -> Record:
    """Decompress and parse one record. Raises if it is corrupt or incomplete."""
    return parse_record(gzip.decompress(member))


def parse_record(content: bytes) -> Record:
    """Parse one uncompressed record. Raises if it is malformed or incomplete."""
    header_bytes, _, rest = content.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("the bytes are not exactly one WARC record")
    block = rest[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    target_uri = headers.get("warc-target-uri")
    # Some WARC 1.0 writers wrap the URI in angle brackets.
    if target_uri and version == "WARC/1.0":
        target_uri = target_uri.removeprefix("<").removesuffix(">")
    return Record(
        record_id=headers["warc-record-id"],
        record_type=headers["warc-type"],
        page_id=int(headers["page-id"]) if "page-id" in headers else None,
        target_uri=target_uri,
        payload_digest=headers.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
        refers_to_record=headers.get("warc-refers-to"),
        payload=block.partition(_BLANK_LINE)[2] if is_http else block,
    )
