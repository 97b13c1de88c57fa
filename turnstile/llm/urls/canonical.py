"""Normalize equivalent URLs to a canonical form. See RFC 3986, section 6."""

import re

_PORT = re.compile(rb":[0-9]*\Z")
_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
# Decoding these characters would change the URL's meaning, so they stay percent-encoded.
_RESERVED = b"%:/?#[]@!$&'()*+,;="


def _decode_unreserved(component: bytes) -> bytes:
    def decode_escape(escape: re.Match) -> bytes:
        byte = int(escape[1], 16)
        return escape[0].upper() if byte in _RESERVED else bytes([byte])

    return _ESCAPE.sub(decode_escape, component)


def canonicalize_host(host: bytes) -> bytes:
    """Strip userinfo, port and trailing dots, decode unreserved escapes, and lowercase A-Z."""
    return (
        _decode_unreserved(_PORT.sub(b"", host.rpartition(b"@")[2]))
        .lower()
        .rstrip(b".")
    )


def canonicalize_path(path: bytes) -> bytes:
    """Decode unreserved escapes, collapse repeated slashes, and resolve ``.`` and ``..``.

    An empty path becomes ``/``.
    """
    segments = _decode_unreserved(path).split(b"/")
    resolved = []
    for segment in segments:
        if segment == b"..":
            del resolved[-1:]
        elif segment not in (b"", b"."):
            resolved.append(segment)
    if segments[-1] in (b"", b".", b".."):
        resolved.append(b"")
    return b"/" + b"/".join(resolved)
