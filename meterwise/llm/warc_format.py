"""Encode WARC records (ISO 28500) as gzip members, and read them sequentially from a stream.

Framing and digests are checked during decompression, so records of any size are verified in bounded memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from meterwise.runtime import register_module_by_value

register_module_by_value(__name__)

READ_BYTES = 1 << 16

# A DataFrame row cannot hold much more than this.
MAX_BUFFERED_PAYLOAD_BYTES = 1 << 30

BAD_GZIP = "bad gzip"
TRUNCATED = "truncated"
BAD_FRAMING = "bad framing"
BAD_BLOCK_DIGEST = "bad block digest"
BAD_PAYLOAD_DIGEST = "bad payload digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A record parsed from the gzip member at ``offset``. Header names are lowercase; ``problem`` is None if valid."""

    offset: int
    problem: str | None
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload_bytes: int | None = None
    payload: bytes | None = None


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header section with its trailing blank line, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_record_member(
    headers: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Encode a record as a standalone gzip member, adding the block digest and content length to its headers."""
    block_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        head("WARC/1.1", {**headers, **block_headers}) + block + _BLANK_LINE,
        level,
        mtime=0,
    )


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be decompressed. The message gives the reason."""


class _GzipMemberReader:
    """Incrementally decompresses consecutive gzip members from a stream."""

    def __init__(self, stream: BinaryIO, read_bytes: int):
        self.stream, self.read_bytes = stream, read_bytes
        self.unread, self.offset = b"", 0

    def _fill(self) -> bool:
        chunk = self.stream.read(self.read_bytes)
        self.unread += chunk
        return bool(chunk)

    def _leave(self, unread: bytes) -> None:
        self.offset += len(self.unread) - len(unread)
        self.unread = unread

    def has_more(self) -> bool:
        return bool(self.unread) or self._fill()

    def inflate(self) -> Iterator[bytes]:
        """Yield the decompressed content of the next member in chunks."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        while not decompressor.eof:
            if not self.has_more():
                raise _CorruptMemberError(TRUNCATED)
            try:
                chunk = decompressor.decompress(self.unread, self.read_bytes)
            except zlib.error as error:
                raise _CorruptMemberError(BAD_GZIP) from error
            self._leave(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def resume_after(self, corrupt_offset: int) -> None:
        """Seek to the next gzip header after ``corrupt_offset``.

        Rewinds first, because corruption may not be detected until the reader is well into later members.
        """
        self.stream.seek(corrupt_offset + 1)
        self.unread, self.offset = b"", corrupt_offset + 1
        while (magic_index := self.unread.find(_GZIP_MAGIC)) < 0:
            self._leave(self.unread[1 - len(_GZIP_MAGIC) :])
            if not self._fill():
                magic_index = len(self.unread)
                break
        self._leave(self.unread[magic_index:])


class _ChunkReader:
    """Reads sequentially from an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self.parts, self.held = filter(None, chunks), b""

    def take(self, size: int = sys.maxsize) -> Iterator[bytes]:
        """Yield the next ``size`` bytes in chunks, stopping early if the input ends."""
        while size and (chunk := self.held or next(self.parts, b"")):
            chunk, self.held = chunk[:size], chunk[size:]
            size -= len(chunk)
            yield chunk

    def head(self) -> tuple[str, dict[str, str]]:
        """Parse the start line and headers, up to the next blank line."""
        buffer = bytearray()
        for chunk in self.take():
            buffer += chunk
            if (
                end := buffer.find(
                    _BLANK_LINE, max(len(buffer) - len(chunk) - len(_BLANK_LINE), 0)
                )
            ) >= 0:
                buffer, self.held = buffer[:end], bytes(
                    buffer[end + len(_BLANK_LINE) :]
                )
                break
        start_line, *lines = (
            buffer.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")
        )
        fields = (line.partition(":") for line in lines)
        return start_line, {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }


class _DigestVerifier:
    """Counts streamed bytes and verifies them against a declared base32 or hex digest."""

    def __init__(self, declared_digest: str | None):
        algorithm, _, value = (declared_digest or "").partition(":")
        algorithm = algorithm.lower().replace("-", "")
        self.expected = None if declared_digest is None else value.upper().rstrip("=")
        self.hasher = (
            hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None
        )
        self.size = 0

    def passing(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            self.size += len(chunk)
            if self.hasher:
                self.hasher.update(chunk)
            yield chunk

    def holds(self) -> bool:
        """Check the digest. Digests are optional, so a missing one passes; an unsupported algorithm fails."""
        if not self.hasher:
            return self.expected is None
        digest = self.hasher.digest()
        return self.expected in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )


def _parse_record(offset: int, member: _ChunkReader, largest_payload: int) -> Record:
    version, headers = member.head()
    content_length = headers.get("content-length", "")
    has_valid_header = (
        version.startswith("WARC/")
        and content_length.isdecimal()
        and len(content_length) < 20
    )
    block_verifier = _DigestVerifier(headers.get("warc-block-digest"))
    payload_verifier = _DigestVerifier(headers.get("warc-payload-digest"))
    block = _ChunkReader(
        block_verifier.passing(
            member.take(int(content_length) if has_valid_header else 0)
        )
    )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers = block.head()[1] if is_http else {}
    chunks = [
        chunk
        for chunk in payload_verifier.passing(block.take())
        if payload_verifier.size <= largest_payload
    ]
    terminator = b"".join(member.take(len(_BLANK_LINE)))
    trailing_bytes = sum(map(len, member.take()))

    if not has_valid_header or terminator != _BLANK_LINE or trailing_bytes:
        return Record(offset, BAD_FRAMING, headers, {})
    if not block_verifier.holds():
        return Record(offset, BAD_BLOCK_DIGEST, headers, {})
    if headers.get("warc-type") == "revisit":
        return Record(offset, None, headers, http_headers)
    if not payload_verifier.holds():
        return Record(offset, BAD_PAYLOAD_DIGEST, headers, http_headers)
    payload = b"".join(chunks) if payload_verifier.size <= largest_payload else None
    return Record(offset, None, headers, http_headers, payload_verifier.size, payload)


def read_records(
    stream: BinaryIO,
    read_bytes: int = READ_BYTES,
    largest_payload: int = MAX_BUFFERED_PAYLOAD_BYTES,
) -> Iterator[Record]:
    """Yield one ``Record`` per gzip member. A corrupt member reports its error in ``problem``, and reading continues.

    Payloads larger than ``largest_payload`` are still verified and measured, but their bytes are not retained.
    """
    reader = _GzipMemberReader(stream, read_bytes)
    while reader.has_more():
        offset = reader.offset
        try:
            yield _parse_record(offset, _ChunkReader(reader.inflate()), largest_payload)
        except _CorruptMemberError as error:
            yield Record(offset, str(error), {}, {})
            reader.resume_after(offset)
