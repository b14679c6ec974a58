"""Tests for reading footprint files. All archives, including the corrupt ones, are synthetic."""

import io
import json
import re
import tracemalloc
import zipfile
from itertools import chain, repeat
from unittest.mock import Mock, patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from groundsill import storage
from groundsill.sources import hosted_files, unpack
from groundsill.sources.geojson import FEATURE_LINE_PATTERN, FEATURE_PREFIX
from tests.support.odd_tables import (
    make_box,
    make_feature_collection,
    feature,
    make_zip,
)
from tests.support.rows import assert_rows_equal

FEATURES = [feature([make_box(i / 1000, 0.5)], name="Straße ✓") for i in range(300)]
COLLECTION_TEXT = make_feature_collection(FEATURES)


class UnseekableStream(io.BytesIO):
    """Stream that forces the zip writer to put the sizes and checksum in a data descriptor after the entry."""

    def seek(self, *_):
        raise OSError("a pipe can't seek")


def archive(target, method, zip64) -> bytes:
    with zipfile.ZipFile(target, "w", method) as zip_file, zip_file.open(
        "a.geojson", "w", force_zip64=zip64
    ) as entry:
        entry.write(COLLECTION_TEXT.encode())
    return target.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("target", [io.BytesIO, UnseekableStream])
def test_reads_zip_variants_and_detects_corruption(target, method, zip64):
    content = archive(target(), method, zip64)
    assert unpack.open_text_stream(io.BytesIO(content), "zip").read() == COLLECTION_TEXT
    bit_flipped = content[:500] + bytes([content[500] ^ 1]) + content[501:]
    for corrupt_content in (content[:900], bit_flipped):
        with pytest.raises(unpack.CorruptFileError):
            unpack.open_text_stream(io.BytesIO(corrupt_content), "zip").read()


@pytest.mark.parametrize("chunk", [1, 7, 4096])
def test_collection_parsing_is_independent_of_chunk_size(monkeypatch, chunk):
    monkeypatch.setattr(unpack, "CHUNK", chunk)
    document = {
        "bbox": [1e-7, None, True],
        "features": json.loads(COLLECTION_TEXT)["features"][:9],
        "type": "FeatureCollection",
    }
    features = unpack.iter_collection_features(
        io.StringIO(json.dumps(document, indent=1))
    )
    assert list(map(json.loads, features)) == document["features"]


@pytest.mark.parametrize("held_back", [100, hosted_files.MAX_BUFFERED_BYTES])
def test_files_fetched_by_uri_yield_all_features_or_none(spark, tmp_path, held_back):
    contents = {
        "a b.zip": make_zip(COLLECTION_TEXT),
        "plain.json": COLLECTION_TEXT.encode(),
        "cut.zip": make_zip(COLLECTION_TEXT)[:-200],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    file_uris = [
        (name, [(tmp_path / name).as_uri()])
        for name in (*contents, "gone.zip", "table.csv")
    ]
    features_df = hosted_files.read_line_features(
        spark.createDataFrame(file_uris, "file string, uris array<string>"), held_back
    )
    statuses = zip(file_uris, ("ok", "ok", "unreadable", "missing", "bad_format"))
    expected = [(name, None, None, status) for (name, _), status in statuses]
    expected += [
        (name, idx, text, None)
        for name, _ in file_uris[:2]
        for idx, text in enumerate(FEATURES, 1)
    ]
    assert_rows_equal(
        features_df.select("file", "idx", "feature", "status"), expected, 2
    )


def extract_features(lines) -> list[str | None]:
    matches = (
        line and "\x85" not in line and re.fullmatch(FEATURE_LINE_PATTERN, line)
        for line in lines
    )
    return [match[1] if match else None for match in matches]


def read_in_chunks(stream, chunk_size: int) -> list[str | None]:
    with patch.object(hosted_files, "CHUNK", chunk_size):
        return extract_features(
            line
            for lines in hosted_files._split_feature_lines(stream)
            for line in lines.to_pylist()
        )


@given(
    st.lists(
        st.sampled_from([FEATURE_PREFIX] * 4 + ["}", "}", ",", "x" * 30, "\n", "\x85"])
    ),
    st.integers(1, 40),
)
def test_line_parsing_is_independent_of_chunk_size(parts, chunk_size):
    text = "".join(parts)
    assert read_in_chunks(io.StringIO(text), chunk_size) == extract_features(
        line.rstrip("\n") for line in io.StringIO(text)
    )


def test_reads_single_line_collection_in_bounded_memory():
    chunks = chain(
        repeat(f"{','.join(FEATURES)},".encode(), 1_000), [f"{FEATURES[7]}]}}".encode()]
    )
    stream = unpack.open_text_stream(storage.ChunkReader(chunks), "text")
    tracemalloc.start()
    features = read_in_chunks(stream, 1 << 16)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        features == [f"{FEATURES[7]}]}}"]
        and peak_bytes < 1_000 * len(COLLECTION_TEXT) / 20
    )


def test_skips_dead_mirror_and_marks_directory_unreadable(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(make_zip(COLLECTION_TEXT))
    (tmp_path / "folder.zip").mkdir()
    uris = [
        f"dead://host{tmp_path}/a.zip",
        f"file://{tmp_path}/a.zip",
        f"file://{tmp_path}/folder.zip",
    ]
    files_df = hosted_files.group_uris_by_file(
        spark.createDataFrame([(uri,) for uri in uris], "uri string")
    )
    expected = [(f"{tmp_path}/a.zip", "ok"), (f"{tmp_path}/folder.zip", "unreadable")]
    assert_rows_equal(hosted_files.check_file_statuses(files_df), expected, 1)


@pytest.mark.parametrize(
    "failures, status",
    [
        ([TimeoutError], "ok"),
        ([TimeoutError, ConnectionError], "ok"),
        ([TimeoutError, TimeoutError, FileNotFoundError], "unreachable"),
        ([PermissionError, FileNotFoundError], "unreadable"),
    ],
)
def test_mirror_fallback_reports_status_for_each_failure_sequence(
    monkeypatch, failures, status
):
    monkeypatch.setattr(storage, "RETRY_PAUSES_SECONDS", (0,))
    monkeypatch.setattr(
        hosted_files,
        "open_uri",
        Mock(side_effect=[*failures, io.BytesIO(COLLECTION_TEXT.encode())]),
    )
    splitter = hosted_files._FileSplitter(
        hosted_files._split_feature_lines, hosted_files._discard_content
    )
    assert (
        hosted_files._read_with_fallback(
            {"uris": ["first", "second"], "format": "text"}, splitter
        )[0]
        == status
    )
