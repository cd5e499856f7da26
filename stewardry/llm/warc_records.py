"""Encode WARC 1.1 records as gzip members and read them sequentially from a file."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24
# Maximum size of a single value in a Spark row.
_MAX_BLOCK_BYTES = 2**31 - 1


class CorruptRecordError(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


class Record(NamedTuple):
    """A WARC record whose gzip member starts at ``offset``. Field names are lowercase."""

    offset: int
    fields: Mapping[str, str]
    http_fields: Mapping[str, str]
    payload: bytes
    problem: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC digest field value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(digest_field: str) -> tuple[str, bytes]:
    """Parse a Base32 or hexadecimal digest field into its algorithm and raw bytes."""
    label, _, value = digest_field.partition(":")
    algorithm = label.lower().replace("-", "")
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError(f"unreadable digest {digest_field!r}") from error


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode ``block``, its length and digest, and all non-None fields as one gzip member."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _RECORD_TERMINATOR, block, _RECORD_TERMINATOR]),
        wbits=_GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream and validate a file's records, keeping one in memory at a time.

    A corrupt record is yielded with ``problem`` set and no content, and reading resumes at the next
    gzip member. A decompression error ends the read, since later members cannot be located.
    """
    reader = _GzipMemberReader(file)
    while reader.advance():
        offset = reader.offset
        try:
            try:
                record = _read_record(reader.content, offset)
            except CorruptRecordError as error:
                record = Record(offset, {}, {}, b"", str(error))
                while reader.content.read(_READ_BYTES):
                    pass
        except (zlib.error, EOFError) as error:
            yield Record(
                offset, {}, {}, b"", f"the rest of the file is unreadable: {error}"
            )
            return
        yield record


class _GzipMemberReader(io.RawIOBase):
    """Streaming gzip reader. ``content`` is at EOF after each member until ``advance`` is called."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._pending = b""
        self._fetched = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.content = io.BufferedReader(self)

    @property
    def offset(self) -> int:
        return self._fetched - len(self._pending)

    def advance(self) -> bool:
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._has_input()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressor, decompressed = self._inflater, b""
        while not (decompressed or decompressor.eof):
            if not self._has_input():
                raise EOFError("it ends inside a gzip member")
            decompressed = decompressor.decompress(self._pending, len(buffer))
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def _has_input(self) -> bool:
        if not self._pending:
            self._pending = self._file.read(_READ_BYTES)
            self._fetched += len(self._pending)
        return bool(self._pending)


def _read_record(member: BinaryIO, offset: int) -> Record:
    if not member.readline(_MAX_HEADER_BYTES).startswith(b"WARC/1."):
        raise CorruptRecordError("the member does not begin with a WARC version")
    fields = _read_fields(member)
    length = fields.get("content-length", "")
    if not length.isdecimal() or float(length) > _MAX_BLOCK_BYTES:
        raise CorruptRecordError(f"unusable Content-Length {length!r}")
    block = member.read(int(length))
    if member.read(len(_RECORD_TERMINATOR) + 1) != _RECORD_TERMINATOR:
        raise CorruptRecordError("the member does not end where Content-Length says")
    _verify_digest(fields, "warc-block-digest", block)

    body, http_fields = io.BytesIO(block), {}
    if fields.get("content-type", "").startswith("application/http"):
        body.readline()
        http_fields = _read_fields(body)
    payload = body.read()
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    _verify_digest(fields, "warc-payload-digest", payload if has_full_payload else None)
    return Record(offset, fields, http_fields, payload)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``name: value`` headers up to an empty line, unfolding indented continuation lines."""
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes).rstrip(b"\r\n"):
        if (remaining_bytes := remaining_bytes - len(line)) <= 0:
            raise CorruptRecordError("the header does not end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes | None) -> None:
    """Verify a digest field if present. If ``content`` is None, only check that it parses."""
    if name in fields:
        algorithm, expected = parse_digest(fields[name])
        if content is not None and hashlib.new(algorithm, content).digest() != expected:
            raise CorruptRecordError(f"{name} does not match")
