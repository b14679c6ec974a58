"""File-level I/O for file systems and object stores, usable from within Spark tasks."""

import io
import posixpath
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from itertools import islice
from typing import Any, BinaryIO, NamedTuple
from urllib.error import HTTPError
from urllib.parse import unquote, urlsplit
from urllib.request import urlopen

from pyarrow import fs

_S3_SCHEMES = ("s3", "s3a")
_SCHEMES = ("file", "hdfs", "gs", *_S3_SCHEMES)
_STAGING_DIR = "_staging"
_HTTP_TIMEOUT_SECONDS = 120
MAX_CONCURRENT_REQUESTS = 10

# Permanent failures raised by :func:`open_uri`, followed by the other errors a read may raise.
NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
    ValueError,
)
READ_ERRORS = (OSError, HTTPException)
RETRY_PAUSES_SECONDS = (1, 5, 25)
_GONE, _BUSY = (404, 410), (408, 425, 429)


class Headers(NamedTuple):
    """HTTP headers and ACL for an S3 object. Ignored for other storage backends."""

    content_type: str | None = "application/octet-stream"
    content_encoding: str | None = None
    acl: str | None = None


class ChunkReader(io.RawIOBase):
    """A readable stream backed by a lazy iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks: Iterator[bytes] = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _parse_uri(uri: str) -> tuple[str, str, str]:
    """Parse a URI into (scheme, host or bucket, path). An absolute path is treated as a ``file:`` URI."""
    scheme, host, path = ("file", "", uri) if uri.startswith("/") else urlsplit(uri)[:3]
    if scheme not in _SCHEMES:
        raise ValueError(
            f"unsupported URI {uri!r}: use an absolute path or one of {', '.join(_SCHEMES)}"
        )
    if scheme == "file" and (host not in ("", "localhost") or not path.startswith("/")):
        raise ValueError(
            f"unsupported URI {uri!r}: a file URI needs an absolute path and no host"
        )
    if scheme not in ("file", "hdfs") and not host:
        raise ValueError(f"unsupported URI {uri!r}: it names no bucket")
    return scheme, host, path


def _connect(scheme: str, host: str, path: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme in _S3_SCHEMES else scheme}://{host}/"
    )
    return filesystem, root.rstrip("/") + path


def open_uri(uri: str) -> BinaryIO:
    """Open an HTTP(S), object store or file system URI as a binary stream."""
    if urlsplit(uri).scheme in ("http", "https"):
        try:
            return urlopen(uri, timeout=_HTTP_TIMEOUT_SECONDS)
        except HTTPError as error:
            if error.code >= 500 or error.code in _BUSY:
                raise
            raise (FileNotFoundError if error.code in _GONE else PermissionError)(
                f"{uri}: {error}"
            ) from error
    scheme, host, path = _parse_uri(uri)
    filesystem, path = _connect(scheme, host, unquote(path))
    try:
        return filesystem.open_input_file(path)
    except OSError as error:
        # Arrow has no dedicated exception types for these two cases.
        if "ACCESS_DENIED" in str(error):
            raise PermissionError(str(error)) from error
        if filesystem.get_file_info(path).type == fs.FileType.Directory:
            raise IsADirectoryError(str(error)) from error
        raise


def read_with_retry(read: Callable[[], Any]) -> Any:
    """Call ``read``, retrying transient errors with backoff. Raise the last error if all attempts fail."""
    for delay in RETRY_PAUSES_SECONDS:
        try:
            return read()
        except NON_RETRYABLE_ERRORS:
            raise
        except READ_ERRORS:
            time.sleep(delay)
    return read()


def _s3_client(max_connections: int):
    try:
        import boto3
        from botocore.config import Config
    except ImportError as error:
        raise ImportError(
            "writing to S3 needs boto3 where the job is submitted and on every executor"
        ) from error
    return boto3.client("s3", config=Config(max_pool_connections=max_connections))


class Folder:
    """A directory or bucket prefix. The constructor validates the URI and performs no I/O.

    File writes are atomic, so tasks can safely fail, be retried or run twice.
    Each task uploads up to ``requests_at_once`` files to a remote store concurrently.
    """

    def __init__(self, uri: str, requests_at_once: int = MAX_CONCURRENT_REQUESTS):
        self.scheme, self.bucket, path = _parse_uri(uri)
        self.prefix = path.strip("/")
        self.requests_at_once = requests_at_once
        self.is_s3 = self.scheme in _S3_SCHEMES
        # This URI is passed to Spark, and stock Hadoop only supports S3 through the s3a scheme.
        self.uri = (
            f"{'s3a' if self.is_s3 else self.scheme}://{self.bucket}/{self.prefix}"
        )
        self._connection = None
        self._client = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_connection": None, "_client": None}

    def child(self, path: str) -> str:
        """Return the URI of a path inside this folder."""
        return posixpath.join(self.uri, path)

    def sub(self, path: str) -> "Folder":
        """Return the subfolder at ``path``."""
        return Folder(self.child(path), self.requests_at_once)

    def prepare_writing(self) -> None:
        """Initialise the S3 client if needed, failing fast on a missing dependency."""
        if self.is_s3:
            self._client = self._client or _s3_client(self.requests_at_once)

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        self._connection = self._connection or _connect(
            self.scheme, self.bucket, f"/{self.prefix}"
        )
        filesystem, root = self._connection
        return filesystem, posixpath.join(root, path)

    def put(
        self, path: str, chunks: Iterable[bytes], headers: Headers = Headers()
    ) -> Headers:
        """Stream chunks to a file, holding one in memory at a time. Return the headers that were applied."""
        if self.is_s3:
            self._upload(path, chunks, headers)
            return headers
        filesystem, final_path = self._resolve(path)
        staging_id = uuid.uuid4().hex
        _, staging_path = self._resolve(f"{_STAGING_DIR}/{staging_id[0]}/{staging_id}")
        for file_path in (staging_path, final_path):
            filesystem.create_dir(posixpath.dirname(file_path))
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            stream.writelines(chunks)
        filesystem.move(staging_path, final_path)
        return Headers(None)

    def put_all(
        self, paths: list[str], contents: list[bytes], headers: Headers = Headers()
    ) -> list[Headers]:
        """Write many small files with :meth:`put`. Remote writes are I/O-bound, so they run concurrently."""

        def put_file(file: tuple[str, bytes]) -> Headers:
            return self.put(file[0], file[1:], headers)

        files = zip(paths, contents)
        # The first write also opens the connection that the threads then share.
        sequential_results = list(
            map(put_file, islice(files, None if self.scheme == "file" else 1))
        )
        with ThreadPoolExecutor(self.requests_at_once) as pool:
            return sequential_results + list(pool.map(put_file, files))

    def _upload(self, path: str, chunks: Iterable[bytes], headers: Headers) -> None:
        self.prepare_writing()
        extra_args = {
            name: value
            for name, value in zip(("ContentType", "ContentEncoding", "ACL"), headers)
            if value
        }
        body = io.BufferedReader(ChunkReader(chunks))
        self._client.upload_fileobj(
            body, self.bucket, posixpath.join(self.prefix, path), ExtraArgs=extra_args
        )

    def get(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        filesystem, file_path = self._resolve(path)
        with filesystem.open_input_stream(file_path, compression=None) as stream:
            return stream.read()

    def has(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        filesystem, file_path = self._resolve(path)
        return filesystem.get_file_info(file_path).type != fs.FileType.NotFound

    def _entries(self, path: str) -> list[fs.FileInfo]:
        filesystem, folder_path = self._resolve(path)
        return filesystem.get_file_info(
            fs.FileSelector(folder_path, allow_not_found=True)
        )

    def names(self, path: str = "") -> list[str]:
        """Return the sorted names of the entries directly under ``path``, or an empty list if it doesn't exist."""
        return sorted(entry.base_name for entry in self._entries(path))

    def subfolders(self, path: str = "") -> list[str]:
        """Return the subset of :meth:`names` that are folders."""
        return sorted(
            entry.base_name
            for entry in self._entries(path)
            if entry.type == fs.FileType.Directory
        )

    def withdraw(self, path: str) -> None:
        """Delete a file written by this run. Idempotent: a missing file is ignored."""
        filesystem, file_path = self._resolve(path)
        try:
            filesystem.delete_file(file_path)
        except FileNotFoundError:
            pass
