"""Streaming readers for a hosted file: its first zip entry and the features of a GeoJSON FeatureCollection.

Files can be several gigabytes and may be fetched over HTTP, so they are read sequentially and never fully loaded.
"""

import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, TextIO

from groundsill.storage import ChunkReader

CHUNK = 1 << 20

# Layout of the zip local file header and the field values used here.
_ZIP_HEADER_FORMAT = "<4s2xHH4xIIIHH"
_ZIP_HEADER_BYTES = struct.calcsize(_ZIP_HEADER_FORMAT)
_ENTRY_MARK = b"PK\x03\x04"
_DESCRIPTOR_MARK = b"PK\x07\x08"
_STORED, _DEFLATED = 0, 8
_ENCRYPTED, _SIZES_FOLLOW = 0x1, 0x8
_SIZE_IN_EXTRA, _ZIP64_EXTRA = 0xFFFFFFFF, 1

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")

# A JSON error this close to the end of the buffer may just be a token split across chunks.
_MAX_TOKEN_LENGTH = 16


class CorruptFileError(Exception):
    """The file content is corrupt. Not raised for fetch errors, which should trigger a task retry."""


class InvalidFeatureCollectionError(CorruptFileError):
    """The text is not a single well-formed GeoJSON FeatureCollection."""


def _read_stored_entry(archive: BinaryIO, size: int, extra: bytes) -> Iterator[bytes]:
    while size == _SIZE_IN_EXTRA and len(extra) >= 12:
        header_id, length, zip64_size = struct.unpack_from("<HHQ", extra)
        size = zip64_size if header_id == _ZIP64_EXTRA else size
        extra = extra[4 + length :]
    while size:
        if not (chunk := archive.read(min(size, CHUNK))):
            raise CorruptFileError("the entry is cut off")
        size -= len(chunk)
        yield chunk


def _read_deflated_entry(archive: BinaryIO, decompressor) -> Iterator[bytes]:
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or archive.read(CHUNK)
        try:
            chunk = decompressor.decompress(compressed, CHUNK)
        except zlib.error as error:
            raise CorruptFileError(str(error)) from error
        if not (compressed or chunk or decompressor.eof):
            raise CorruptFileError("the entry is cut off")
        yield chunk


def _read_via_central_directory(archive: BinaryIO) -> Iterator[bytes]:
    """Read the first entry in the rare case that its size must be looked up in the zip's central directory."""
    if not archive.seekable():
        raise CorruptFileError("the entry can't be read as a stream")
    try:
        with zipfile.ZipFile(archive) as zip_file, zip_file.open(
            zip_file.infolist()[0]
        ) as entry:
            yield from iter(lambda: entry.read(CHUNK), b"")
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        IndexError,
        RuntimeError,
        ValueError,
    ) as error:
        raise CorruptFileError(str(error)) from error


def read_first_zip_entry(archive: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed bytes of the first zip entry, ignoring the rest of the archive."""
    header = archive.read(_ZIP_HEADER_BYTES).ljust(_ZIP_HEADER_BYTES, b"\xff")
    signature, flags, method, expected_crc, size, _, name_length, extra_length = (
        struct.unpack(_ZIP_HEADER_FORMAT, header)
    )
    if (
        signature != _ENTRY_MARK
        or flags & _ENCRYPTED
        or method not in (_STORED, _DEFLATED)
    ):
        raise CorruptFileError("the file doesn't begin with a plain zip entry")
    if method == _STORED and flags & _SIZES_FOLLOW:
        yield from _read_via_central_directory(archive)
        return
    extra = archive.read(name_length + extra_length)[name_length:]
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    for chunk in (
        _read_stored_entry(archive, size, extra)
        if method == _STORED
        else _read_deflated_entry(archive, decompressor)
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if flags & _SIZES_FOLLOW:
        descriptor = (decompressor.unused_data + archive.read(8)).removeprefix(
            _DESCRIPTOR_MARK
        )
        expected_crc = int.from_bytes(descriptor[:4], "little")
    if crc != expected_crc:
        raise CorruptFileError("the entry's checksum is wrong")


def open_text_stream(stream: BinaryIO, file_format: str) -> TextIO:
    """Open a 'zip' or 'text' file as UTF-8 text. Invalid bytes become U+FFFD; CR and CRLF are normalised to LF."""
    chunks = (
        read_first_zip_entry(stream)
        if file_format == "zip"
        else iter(lambda: stream.read(CHUNK), b"")
    )
    return io.TextIOWrapper(io.BufferedReader(ChunkReader(chunks)), "utf-8", "replace")


def _reject_json_constant(name: str):
    raise InvalidFeatureCollectionError(f"{name} is not JSON")


class _JsonStreamReader:
    """Incremental JSON reader that runs the standard decoder over a sliding buffer, one value at a time."""

    def __init__(self, text: TextIO):
        self._text, self._window, self._at = text, "", 0
        self._decoder = json.JSONDecoder(
            parse_float=len, parse_int=len, parse_constant=_reject_json_constant
        )

    def _widen(self) -> bool:
        chunk = self._text.read(max(CHUNK, len(self._window) - self._at))
        if chunk:
            self._window, self._at = self._window[self._at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._window, self._at).end()
            if self._at < len(self._window) or not self._widen():
                return self._window[self._at : self._at + 1]

    def expect(self, *marks: str) -> str:
        if (token := self.peek()) not in marks:
            raise InvalidFeatureCollectionError(
                f"expected one of {marks}, found {token!r}"
            )
        self._at += 1
        return token

    def value(self) -> tuple[object, str]:
        """Parse the next JSON value and return it with its raw text."""
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._window, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos + _MAX_TOKEN_LENGTH > len(
                    self._window
                ) or error.msg.startswith("Unterminated")
                if not (maybe_truncated and self._widen()):
                    raise InvalidFeatureCollectionError(error.msg) from error
            except RecursionError as error:
                raise InvalidFeatureCollectionError("nested too deeply") from error
            else:
                if end + _MAX_TOKEN_LENGTH <= len(self._window) or not self._widen():
                    text, self._at = self._window[self._at : end], end
                    return value, text

    def members(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield before each member of an object or array. The caller must then consume that member."""
        self.expect(open_token)
        token = self.expect(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield
            token = self.expect(",", close_token)


def iter_collection_features(text: TextIO) -> Iterator[str]:
    """Yield the raw JSON of each element in a collection's ``features``, or ``{}`` for non-object elements."""
    reader = _JsonStreamReader(text)
    geojson_type = None
    has_features = False
    for _ in reader.members("{", "}"):
        key, _ = reader.value()
        reader.expect(":")
        if not isinstance(key, str):
            raise InvalidFeatureCollectionError("a key is no string")
        if key == "features" and reader.peek() == "[":
            has_features = True
            for _ in reader.members("[", "]"):
                element, element_text = reader.value()
                yield element_text if isinstance(element, dict) else "{}"
        else:
            value, _ = reader.value()
            geojson_type = value if key == "type" else geojson_type
    reader.expect("")
    if geojson_type != "FeatureCollection" or not has_features:
        raise InvalidFeatureCollectionError(
            "the object is no FeatureCollection with features"
        )
