"""Web archives (WARC): write pages, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream isn't splittable: one task must read it from the start.
Normalisation decompresses it once and rewrites each record as a separate gzip member, with a sidecar
index of member offsets. This allows random access to records and lets many tasks read the same file.

Writes are atomic and idempotent: a retried task writes the same bytes under the same name.
"""

import base64
import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from groundsill.functions.batches import rows_to_batches
from groundsill.llm.frames import iter_chunk_slices, salt
from groundsill.skew import broadcast_if_small
from groundsill.storage import NON_RETRYABLE_ERRORS, Folder, open_uri
from groundsill.workspace import materialise, spread

INDEX_SUFFIX = ".idx.gz"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20

# Headers longer than this are treated as corrupt.
_MAX_HEADER_BYTES = 1 << 26

# Errors that mean a file is permanently unreadable. Any other error fails the task, which Spark retries.
_UNREADABLE_ARCHIVE_ERRORS = (
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
    *NON_RETRYABLE_ERRORS,
)

# Maps index column names to the WARC headers they are copied from.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "record_id": "warc-record-id",
}

_ARCHIVE_SCHEMA = pa.schema({"archive": pa.string()})
_NORMALISED_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "index": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, **dict.fromkeys(_INDEXED_HEADERS, pa.string())}
)
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def _compress_gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress ``chunks`` into a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield from filter(None, map(compressor.compress, chunks))
    yield compressor.flush()


def _serialise_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _make_record_id(page: dict, sha1: bytes) -> str:
    name = f"{_encode_target_uri(page['url'])} {page['page_id']} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialise_record(page: dict, date: str) -> bytes:
    original, sha1 = page["original"], page["sha1"]
    http_headers = _serialise_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    block = http_headers + page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, sha1),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialise_headers("WARC/1.1", headers) + block + _END_OF_RECORD


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: Folder,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["payload"])
        for page in batch[chunk_slice].to_pylist()
    )
    records = (_serialise_record(page, date) for page in pages)

    def iter_archive_records(first_record: bytes) -> Iterator[bytes]:
        size = 0
        for record in chain([first_record], records):
            yield record
            if (size := size + len(record)) >= archive_bytes:
                return

    for archive_idx, first_record in enumerate(records):
        filename = (
            f"pages-{TaskContext.get().partitionId():06}-{archive_idx:03}.warc.gz"
        )
        folder.put(
            filename, _compress_gzip_member(iter_archive_records(first_record), level)
        )
        yield pa.record_batch([[folder.child(filename)]], schema=_ARCHIVE_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write a WARC record for each ``page_id, url, html`` row and return the URI of every ``archive`` written.

    Each archive is a single gzip stream of about ``archive_bytes`` uncompressed. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` becomes a response record,
    and the others become revisit records that refer to it. The ``Page-ID`` and ``Refers-To-Page-ID``
    headers hold the ids.

    A null ``html`` is treated as empty, and a null ``url`` as ``about:blank``. A page with a null ``page_id``
    is never the original, so it is a response only if no page with an id has the same payload. Duplicate
    rows produce duplicate records. Other columns are ignored. Payloads are shuffled only if the table of
    duplicates is too large to broadcast, in which case the join key is salted.
    """
    hashed_pages = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumns(
        {
            "size": F.length("payload"),
            "sha1": unhex(F.sha1("payload")),
            "salt": salt(pages, "page_id"),
        }
    )
    digest_window = Window.partitionBy("sha1")
    duplicates = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("sha1", "salt")
        .agg(
            expr("min(if(page_id IS NULL, NULL, struct(page_id, url))) AS least"),
            expr("count(*) AS n"),
        )
        .select(
            "sha1",
            "salt",
            F.min("least").over(digest_window).alias("least"),
            F.sum("n").over(digest_window).alias("n"),
        )
        .where("n > 1 AND least IS NOT NULL")
    )
    is_revisit_sql = "least IS NOT NULL AND NOT page_id <=> least.page_id"
    records = hashed_pages.join(
        broadcast_if_small(materialise(duplicates)), ["sha1", "salt"], "left"
    ).selectExpr(
        "* EXCEPT (salt, least, n, payload)",
        f"if({is_revisit_sql}, least, NULL) AS original",
        f"if({is_revisit_sql}, X'', payload) AS payload",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = partial(
        _write_partition,
        folder=folder,
        date=date,
        archive_bytes=archive_bytes,
        level=level,
    )
    sorted_records = records.sortWithinPartitions("page_id", "sha1", "url")
    return materialise(
        sorted_records.mapInArrow(writer, from_arrow_schema(_ARCHIVE_SCHEMA))
    )


def _read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read a header section through its closing blank line; return the raw bytes and headers by lower-case name."""
    raw, headers, name = bytearray(), {}, None
    while len(raw) < _MAX_HEADER_BYTES and (line := stream.readline(_MAX_HEADER_BYTES)):
        text = line.decode(errors="replace").rstrip("\r\n")
        if raw and text[:1] in (" ", "\t") and name:
            headers[name] += " " + text.strip()
        elif raw and ":" in text:
            name, value = text.split(":", 1)
            headers[name := name.strip().lower()] = value.strip()
        if raw or text:
            raw += line
        if raw and not text:
            break
    return bytes(raw), headers


def _read_block(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield a record's content block in chunks, followed by the end-of-record marker."""
    while size and (chunk := stream.read(min(size, _CHUNK_BYTES))):
        size -= len(chunk)
        yield chunk
    if size or stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
        raise ValueError("a record doesn't end where its Content-Length says")
    yield _END_OF_RECORD


def _iter_gzip_members(
    source: str, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, gzip member) for each record of a gzipped archive, recompressing each one separately."""
    with (
        open_uri(source) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
    ):
        while (header_section := _read_headers(stream))[0]:
            raw, headers = header_section
            if (
                not raw.startswith(b"WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise ValueError("a record lacks its version or its Content-Length")
            yield headers, b"".join(
                _compress_gzip_member(
                    chain([raw], _read_block(stream, int(headers["content-length"]))),
                    level,
                )
            )


def normalise_archive(
    source: str, folder: Folder, level: int
) -> tuple[str, str, str, int, str | None]:
    """Rewrite one archive, write its index, and return its result row for :func:`normalise_archives`."""
    stem = quote(posixpath.basename(source).split(".")[0][:100], safe="").replace(
        "%", "_"
    )
    filename = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    compressed_index, n_records, error = io.BytesIO(), 0, None

    def iter_and_index_members() -> Iterator[bytes]:
        nonlocal n_records, error
        offset = 0
        with gzip.GzipFile(
            fileobj=compressed_index, mode="wb", compresslevel=level, mtime=0
        ) as index:
            try:
                for headers, member in _iter_gzip_members(source, level):
                    entry = {
                        column: headers.get(header)
                        for column, header in _INDEXED_HEADERS.items()
                    }
                    index.write(
                        json.dumps(
                            {"offset": offset, "length": len(member), **entry}
                        ).encode()
                        + b"\n"
                    )
                    offset, n_records = offset + len(member), n_records + 1
                    yield member
            except _UNREADABLE_ARCHIVE_ERRORS as exc:
                error = f"{type(exc).__name__}: {exc}"

    folder.put(filename, iter_and_index_members())
    folder.put(filename + INDEX_SUFFIX, [compressed_index.getvalue()])
    return (
        source,
        folder.child(filename),
        folder.child(filename + INDEX_SUFFIX),
        n_records,
        error,
    )


def normalise_archives(
    archives: DataFrame, folder: Folder, level: int = 6
) -> DataFrame:
    """Rewrite each gzipped WARC file whose URI is in ``archive`` with one gzip member per record.

    Returns the ``source``, the new ``archive``, its ``index`` (gzipped JSON lines), ``n_records`` and
    ``error``. Records are preserved byte for byte and in order. A corrupt or missing file never fails the
    job: records read before the failure are kept and ``error`` is set. Null and duplicate URIs are skipped,
    and other columns are ignored. A task holds one compressed record and one compressed index in memory.
    """

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            normalise_archive(uri, folder, level)
            for batch in batches
            for uri in batch["archive"].to_pylist()
        )
        return rows_to_batches(rows, _NORMALISED_SCHEMA, size_of=lambda row: 1 << 10)

    sources = spread(archives.select("archive").dropna().distinct())
    return materialise(
        sources.mapInArrow(normalise_partition, from_arrow_schema(_NORMALISED_SCHEMA))
    )


def read_index(normalised: DataFrame) -> DataFrame:
    """Return ``archive, offset, length, record_type, url, record_id`` per record, reading only the sidecar indexes."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with (
                open_uri(file["index"]) as compressed,
                gzip.GzipFile(fileobj=compressed, mode="rb") as lines,
            ):
                yield from (
                    (
                        file["archive"],
                        *itemgetter(*_INDEX_SCHEMA.names[1:])(json.loads(line)),
                    )
                    for line in lines
                )

    return normalised.select("archive", "index").mapInArrow(
        lambda batches: rows_to_batches(
            iter_entries(batches), _INDEX_SCHEMA, size_of=lambda row: 1 << 9
        ),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    locations = (
        tuple(location.values()) for batch in batches for location in batch.to_pylist()
    )
    for archive, archive_locations in groupby(locations, itemgetter(0)):
        with open_uri(archive) as file, io.BufferedReader(file, _CHUNK_BYTES) as reader:
            for _, offset, length in archive_locations:
                reader.seek(offset)
                record = io.BytesIO(
                    zlib.decompress(reader.read(length), _GZIP_WBITS).removesuffix(
                        _END_OF_RECORD
                    )
                )
                _, headers = _read_headers(record)
                is_http = headers.get("content-type", "").startswith("application/http")
                yield archive, offset, length, headers, (
                    _read_headers(record)[1] if is_http else {}
                ), record.read()


def read_records(index: DataFrame, split_bytes: int = 1 << 22) -> DataFrame:
    """Fetch records by ``archive``, ``offset`` and ``length`` for any subset of the rows from :func:`read_index`.

    Returns ``headers`` and ``http_headers`` keyed by lower-case name, and the ``payload`` as stored (empty
    for revisit records). Splits of ``split_bytes`` are distributed across tasks and read in offset order.
    """
    locations = spread(
        index.select(*_LOCATION_FIELDS).dropna(),
        "archive",
        expr(f"offset div {split_bytes}"),
    )
    return locations.sortWithinPartitions("archive", "offset").mapInArrow(
        lambda batches: rows_to_batches(
            _fetch_records(batches),
            _RECORD_SCHEMA,
            size_of=lambda row: (1 << 11) + len(row[-1]),
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )
