"""WARC 1.1 records in Zstandard frames: a skippable frame with the dictionary, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the 16 skippable frame types, and the dictionary frame.
_FRAME = 0xFD2FB528
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
    "sha512": hashlib.sha512,
}
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_FIELD_PATTERN = re.compile(r"([-!#$%&'*+.^_`|~0-9A-Za-z]+):(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_DECOMPRESS_CHUNK_BYTES = 64 << 10

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE[0], 0)


class Record(NamedTuple):
    """A WARC record and its frame's byte range.

    Header names are lowercase. A corrupt record has only its byte range and ``error`` set.
    """

    offset: int
    length: int
    headers: dict[str, str] | None = None
    http_head: str | None = None
    payload: bytes | None = None
    error: str | None = None


def sha1_base32(payload: bytes) -> str:
    """Return a payload's base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding its ``Content-Length`` header."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of an archive."""
    content = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", _DICTIONARY, len(content)) + content


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers = {}
    for line in _LINE_FOLD_PATTERN.sub(
        " ", raw_headers.decode().partition("\r\n")[2]
    ).split("\r\n"):
        if not (field := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise ValueError("malformed header line")
        name, value = field[1].lower(), field[2].strip(" \t")
        if name in headers and name in _REQUIRED_HEADERS:
            raise ValueError(f"repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"missing header {missing[0]}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ValueError("malformed date")
    if not headers["content-length"].encode().isdigit():
        raise ValueError("malformed length")
    return headers


def _verify_digest(labelled_digest: str, content: bytes, part_name: str) -> None:
    """Verify content against a base32 or hex digest. Skip the check if the algorithm is missing or unknown."""
    label, _, expected = labelled_digest.upper().partition(":")
    if algorithm := _DIGEST_ALGORITHMS.get(label.lower().replace("-", "")):
        digest = algorithm(content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ValueError(f"the digest doesn't match the {part_name}")


def _read_headers_and_block(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Read a record only up to its declared length, since a small frame can decompress to gigabytes."""
    content = bytearray(stream.read(_DECOMPRESS_CHUNK_BYTES))
    search_start = 0
    if not content.startswith(_VERSION_LINES):
        raise ValueError("not a WARC record")
    while (header_end := content.find(_BLANK_LINE, search_start)) < 0:
        search_start = len(content) - len(_BLANK_LINE)
        if not (chunk := stream.read(_DECOMPRESS_CHUNK_BYTES)):
            raise ValueError("the headers don't end")
        content += chunk
    headers = _parse_headers(content[:header_end])
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while len(content) <= end + len(_BLANK_LINE) and (
        chunk := stream.read(_DECOMPRESS_CHUNK_BYTES)
    ):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise ValueError("the length doesn't match the record")
    return headers, bytes(memoryview(content)[start:end])


def _parse_record(stream: BinaryIO) -> tuple[dict[str, str], str | None, bytes]:
    (headers, payload), http_head = _read_headers_and_block(stream), None
    _verify_digest(headers.get("warc-block-digest", ""), payload, "block")
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_head, _, payload = payload.partition(_BLANK_LINE)
        http_head = raw_http_head.decode("latin-1")
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers.get("warc-payload-digest", ""), payload, "payload")
    return headers, http_head, payload


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise ValueError("the archive is cut off")
    return data


def _read_rest_of_frame(stream: BinaryIO, magic: bytes) -> bytes:
    """Read to the end of a frame using the sizes in its block headers, without decompressing it."""
    header = magic + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        parts.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        parts.append(
            _read_exactly(stream, 1 if block_type == _RUN_LENGTH_BLOCK else size)
        )
    parts.append(
        _read_exactly(stream, 4 * zstandard.get_frame_parameters(header).has_checksum)
    )
    return b"".join(parts)


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_frame(
    frame: bytes, offset: int, decompressor: zstandard.ZstdDecompressor
) -> Record:
    try:
        return Record(
            offset, len(frame), *_parse_record(decompressor.stream_reader(frame))
        )
    except (ValueError, zstandard.ZstdError) as error:
        return Record(offset, len(frame), error=str(error))


def iter_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records, continuing past corrupt ones unless the next frame cannot be located."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame_type = int.from_bytes(magic, "little")
            if frame_type == _FRAME:
                yield _decode_frame(
                    _read_rest_of_frame(stream, magic), offset, decompressor
                )
            elif frame_type in _SKIPPABLE:
                content = _read_exactly(
                    stream, int.from_bytes(_read_exactly(stream, 4), "little")
                )
                decompressor = (
                    _build_decompressor(content)
                    if frame_type == _DICTIONARY
                    else decompressor
                )
            else:
                raise ValueError("not a Zstandard frame")
            offset = stream.tell()
    except (ValueError, zstandard.ZstdError) as error:
        yield Record(offset, stream.tell() - offset, error=str(error))
