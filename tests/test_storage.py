import gzip
import threading
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from groundsill import storage
from groundsill.storage import Folder


@pytest.mark.parametrize(
    "uri",
    [
        "",
        "tiles",
        "ftp://host/tiles",
        "https://host/tiles",
        "s3:///tiles",
        "file://host/x",
    ],
)
def test_rejects_unsupported_uris(uri):
    with pytest.raises(ValueError, match="unsupported URI"):
        Folder(uri)


def test_put_is_atomic_when_interrupted(tmp_path):
    def interrupted_stream():
        yield b"first half"
        raise InterruptedError

    folder = Folder(tmp_path.as_uri())
    with pytest.raises(InterruptedError):
        folder.put("15/1/2.mvt", interrupted_stream())
    assert not folder.has("15/1/2.mvt")
    folder.put("15/1/2.mvt", [b"wh", b"ole"])
    assert folder.get("15/1/2.mvt") == b"whole" and folder.names("15/1") == ["2.mvt"]


def test_spark_paths_use_hadoop_s3a_scheme():
    assert (
        Folder("s3://made-up-maps/v1").sub("_tables").child("ingest")
        == "s3a://made-up-maps/v1/_tables/ingest"
    )


def test_uploads_run_at_configured_concurrency(monkeypatch):
    barrier = threading.Barrier(24, timeout=20)
    client = Mock(
        upload_fileobj=lambda body, bucket, key, **_: key == "tiles/0" or barrier.wait()
    )
    monkeypatch.setattr(storage, "_s3_client", lambda _: client)
    Folder("s3://made-up-maps", requests_at_once=24).sub("tiles").put_all(
        list(map(str, range(25))), [b""] * 25
    )


@pytest.mark.parametrize(
    "code, error, n_attempts",
    [(404, FileNotFoundError, 1), (403, PermissionError, 1), (503, HTTPError, 3)],
)
def test_retries_only_transient_errors(monkeypatch, code, error, n_attempts):
    monkeypatch.setattr(storage, "RETRY_PAUSES_SECONDS", (0, 0))
    monkeypatch.setattr(
        storage, "urlopen", Mock(side_effect=HTTPError("", code, "made up", None, None))
    )
    with pytest.raises(error):
        storage.read_with_retry(lambda: storage.open_uri("https://example.org/a.zip"))
    assert storage.urlopen.call_count == n_attempts
