"""Format and parse WARC 1.1 records (one gzip member each) and their index lines."""

import json
import string
import zlib
from datetime import datetime
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3
# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is header-safe."""
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def format_record(headers: dict, payload: bytes, payload_bytes: int) -> bytes:
    """Build a gzipped HTTP response record. For a revisit, pass the size and an empty payload."""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += f"Content-Length: {payload_bytes}\r\n\r\n"
    headers = headers | {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    record = f"WARC/1.1\r\n{''.join(lines)}\r\n{http}".encode() + payload + b"\r\n\r\n"
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one record, optionally gzipped, into headers (keyed by lowercase name) and payload.

    For an HTTP message, the payload is the raw body as transferred.
    """
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, GZIP_WBITS)
    raw_headers, _, rest = data.partition(b"\r\n\r\n")
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(rest)
    ):
        raise ValueError("not a whole WARC record")
    block = rest[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(b"\r\n\r\n")[2] if is_http else block


def format_index_line(
    uri: str, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line. Its SURT key reverses the host labels so sorting groups pages by site."""
    host, _, path = uri.split("://", 1)[-1].partition("#")[0].lower().partition("/")
    key = ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path
    location = json.dumps(
        {"url": uri, "filename": filename, "offset": offset, "length": length}
    )
    return f"{key} {captured_at:%Y%m%d%H%M%S} {location}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int] | None:
    """Parse a CDXJ or 11-field CDX line into (filename, offset, length), or None for a header."""
    if not line.strip() or line.startswith((b" CDX", b"!meta ", b"!OpenWayback")):
        return None
    rest = line.split(b" ", 2)[-1]
    if rest.startswith(b"{"):
        location = json.loads(rest)
        return location["filename"], int(location["offset"]), int(location["length"])
    length, offset, filename = rest.split()[-3:]
    return filename.decode(), int(offset), int(length)
