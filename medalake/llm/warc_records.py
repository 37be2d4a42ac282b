"""Read and write WARC 1.1 records and their Zstandard frames in ``.warc.zst`` files."""

import base64
import hashlib
import io
import math
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for a compressed frame, the first of the 16 skippable frame types, and the
# skippable frame type that stores the archive's dictionary.
_COMPRESSED = 0xFD2FB528
SKIPPABLE = 0x184D2A50
DICTIONARY = 0x184D2A5D

_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_HEADER_TERMINATOR = b"\r\n\r\n"

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_SEARCH_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when a Zstandard frame or WARC record is malformed."""


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 hash, the conventional WARC payload digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def skippable_header(magic: int, size: int) -> bytes:
    """Build the header for a Zstandard skippable frame with ``size`` bytes of content."""
    return struct.pack("<II", magic, size)


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Header values must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return _HEADER_TERMINATOR.join(["\r\n".join(lines).encode(), block, b""])


def _check_digest(digest_header: str, content: bytes, label: str) -> None:
    """Verify content against a Base16, Base32 or Base64 digest, skipping unknown algorithms."""
    algorithm, _, expected = digest_header.rstrip("=").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        encoders = (
            base64.b32encode,
            base64.b16encode,
            base64.b64encode,
            base64.urlsafe_b64encode,
        )
        encoded_digests = (
            encode(digest).decode().rstrip("=").upper() for encode in encoders
        )
        if expected.upper() not in encoded_digests:
            raise CorruptArchiveError(f"the {label} does not match its digest")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its headers (with lowercase names) and payload."""
    raw_headers, terminator, body = record.partition(_HEADER_TERMINATOR)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not terminator:
        raise CorruptArchiveError("the frame does not start with a WARC header")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchiveError("a header line has no name")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    block = body.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(body) or (headers["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise CorruptArchiveError(
            "the record does not end where its Content-Length says"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    _check_digest(headers.get("warc-block-digest", ""), block, "block")
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest", ""), payload, "payload")
    return headers, payload


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the file ends inside a frame")
    return data


def _read_next_frame(stream: BinaryIO, limit: int) -> bytes:
    """Read the next frame using its block headers, without decompressing. Return ``b""`` at EOF."""
    if not (first_byte := stream.read(1)):
        return b""
    frame_header = first_byte + _read_exact(stream, 4)
    magic = int.from_bytes(frame_header[:4], "little")
    if magic & ~0xF == SKIPPABLE:
        frame_header += _read_exact(stream, 3)
        if (size := int.from_bytes(frame_header[4:], "little")) > limit:
            raise CorruptArchiveError(f"the frame is longer than {limit} bytes")
        return frame_header + _read_exact(stream, size)
    if magic != _COMPRESSED:
        raise CorruptArchiveError("no Zstandard frame starts here")
    parts = [
        frame_header,
        _read_exact(
            stream, zstandard.frame_header_size(frame_header) - len(frame_header)
        ),
    ]
    is_last, remaining_bytes = False, limit
    while not is_last:
        header_bits = int.from_bytes(block_header := _read_exact(stream, 3), "little")
        is_last = header_bits & 1
        is_rle = header_bits >> 1 & 3 == 1
        size = header_bits >> 3
        parts += [block_header, _read_exact(stream, 1 if is_rle else size)]
        if (
            remaining_bytes := remaining_bytes - len(block_header) - len(parts[-1])
        ) < 0:
            raise CorruptArchiveError(f"the frame is longer than {limit} bytes")
    has_checksum = frame_header[4] & 4
    return b"".join([*parts, _read_exact(stream, 4 if has_checksum else 0)])


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    buffer = io.BytesIO()
    for chunk in decompressor.read_to_iter(frame):
        if buffer.write(chunk) and buffer.tell() > limit:
            raise CorruptArchiveError(f"the frame expands beyond {limit} bytes")
    return buffer.getvalue()


def _seek_frame(stream: BinaryIO, start: int) -> int:
    """Seek to the next compressed frame's magic number, or to EOF, and return the offset."""
    while True:
        stream.seek(start)
        chunk = stream.read(_SEARCH_BYTES)
        if (index := chunk.find(zstandard.FRAME_HEADER)) >= 0:
            return stream.seek(start + index)
        if len(chunk) < _SEARCH_BYTES:
            return start + len(chunk)
        start += len(chunk) - len(zstandard.FRAME_HEADER) + 1


def _iter_frames(
    stream: BinaryIO, limit: int, start: int = 0, stop: float = math.inf
) -> Iterator[tuple[int, int, bytes | Exception]]:
    """Yield ``(start, end, bytes)`` per frame and ``(start, end, error)`` per corrupt range."""
    stream.seek(start)
    while start < stop:
        try:
            frame = _read_next_frame(stream, limit)
            end = start + len(frame)
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            frame, end = error, _seek_frame(stream, start + 1)
        if end == start:
            return
        yield start, end, frame
        start = end


def _create_decompressor(stream: BinaryIO, limit: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using the dictionary in the archive's first frame if present."""
    stream.seek(0)
    if int.from_bytes(stream.read(4), "little") != DICTIONARY:
        return zstandard.ZstdDecompressor()
    stream.seek(0)
    dict_data = _read_next_frame(stream, limit)[8:]
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = _decompress_frame(zstandard.ZstdDecompressor(), dict_data, limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def compute_splits(
    stream: BinaryIO, limit: int, part_bytes: int
) -> Iterator[tuple[int, int]]:
    """Split an archive into frame-aligned byte ranges of roughly ``part_bytes`` each.

    Boundaries come from walking the frame headers without decompressing. Scanning for magic
    numbers would also match the records of an archive nested inside a payload.
    """
    start = end = 0
    for _, end, _ in _iter_frames(stream, limit):
        if end - start >= part_bytes:
            yield start, end
            start = end
    if start < end:
        yield start, end


def read_records(
    stream: BinaryIO, limit: int, start: int = 0, stop: float = math.inf
) -> Iterator[dict]:
    """Yield each record's ``offset``, ``length`` and either ``headers``/``payload`` or ``error``.

    ``start`` and ``stop`` are the bounds of a split from `compute_splits`. After corrupt data,
    reading resumes at the next frame, unless the dictionary itself is corrupt.
    """
    try:
        decompressor = _create_decompressor(stream, limit)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        if start == 0:
            yield {"offset": 0, "error": f"the dictionary is damaged: {error}"}
        return
    for offset, end, frame in _iter_frames(stream, limit, start, stop):
        location = {"offset": offset, "length": end - offset}
        if isinstance(frame, Exception):
            yield location | {"error": str(frame)}
        elif frame.startswith(zstandard.FRAME_HEADER):
            try:
                headers, payload = parse_record(
                    _decompress_frame(decompressor, frame, limit)
                )
                yield location | {"headers": headers, "payload": payload}
            except (CorruptArchiveError, zstandard.ZstdError) as error:
                yield location | {"error": str(error)}
