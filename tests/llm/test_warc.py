"""Tests for writing, normalising and reading WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from groundsill.llm.warc import (
    normalise_archive,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from groundsill.storage import Folder

PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_file_bytes(uri):
    return Path(uri.removeprefix("file://")).read_bytes()


def members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


def record(block, kind="resource"):
    header = f"WARC/1.0\r\nwarc-type:{kind}\r\nNote: folded\r\n  line\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    record(b"", "warcinfo"),
    *map(record, [record(b"nested"), random.Random(0).randbytes(3 << 20), b"end"]),
]


def run_normalise_archive(tmp_path, archive_bytes):
    (tmp_path / "crawl.warc.gz").write_bytes(archive_bytes)
    return normalise_archive(
        str(tmp_path / "crawl.warc.gz"), Folder(str(tmp_path / "out")), level=1
    )


def test_normalise_writes_each_record_as_gzip_member_at_indexed_offset(tmp_path):
    _, archive, index, n_records, error = run_normalise_archive(
        tmp_path, gzip.compress(b"".join(RECORDS), 1)
    )
    compressed = read_file_bytes(archive)
    entries = list(
        map(json.loads, gzip.decompress(read_file_bytes(index)).splitlines())
    )
    assert (list(members(compressed)), n_records, error) == (RECORDS, 4, None)
    assert [
        gzip.decompress(compressed[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == RECORDS
    assert [entry["record_type"] for entry in entries] == ["warcinfo"] + [
        "resource"
    ] * 3
    assert read_file_bytes(run_normalise_archive(tmp_path, compressed)[1]) == compressed


@pytest.mark.parametrize(
    ("damage", "n_kept"),
    [
        (lambda raw: gzip.compress(raw, 1)[: 1 << 20], 2),
        (lambda raw: gzip.compress(raw[:-5], 1), 3),
        (lambda raw: gzip.compress(raw + b"HTTP/1.1 404\r\n\r\n", 1), 4),
        (lambda raw: raw, 0),
    ],
)
def test_normalise_recovers_complete_records_from_corrupt_archive(
    tmp_path, damage, n_kept
):
    _, archive, _, n_records, error = run_normalise_archive(
        tmp_path, damage(b"".join(RECORDS))
    )
    assert (
        list(members(read_file_bytes(archive))) == RECORDS[:n_kept]
        and n_records == n_kept
        and error
    )


def test_normalise_handles_null_duplicate_and_missing_paths(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(RECORDS[0] + RECORDS[1]))
    uris = [
        (None,),
        *[(str(tmp_path / name),) for name in ("a.gz", "a.gz", "missing.gz", "")],
    ]
    result_df = normalise_archives(
        spark.createDataFrame(uris, "archive string"), Folder(str(tmp_path / "out"))
    )
    assert sorted(
        (row.n_records, row.error is None) for row in result_df.collect()
    ) == [(0, False), (0, False), (2, True)]
    [resource] = read_records(
        read_index(result_df).filter("record_type = 'resource'")
    ).collect()
    assert (resource.payload, resource.headers["note"], resource.http_headers) == (
        record(b"nested"),
        "folded line",
        {},
    )


@pytest.mark.parametrize(
    ("min_revisit_bytes", "broadcast_bytes"), [(0, 1 << 20), (5, 0)]
)
def test_round_trip_preserves_pages(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast_bytes
):
    monkeypatch.setattr("groundsill.skew.BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (number, f"http://example.org/{number}", f"<p>é {min(number, 20)}</p>")
        for number in range(120)
    ]
    rows += [
        (200, None, None),
        (199, "http://example.org/\r\nWARC-Type: x", ""),
        (201, "ü", RECORDS[1].decode()),
    ]
    rows += [
        rows[3],
        rows[30],
        (None, None, rows[4][2]),
        (None, None, "alone"),
        (202, "", "\r\n\r\nlong " * 400_000),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "sha1": lit(2)}
    )
    archives_df = write_archives(
        pages_df,
        Folder(str(tmp_path / "streams")),
        min_revisit_bytes,
        archive_bytes=10_000,
    )
    assert archives_df.count() > 4 and all(
        len(list(members(read_file_bytes(row.archive)))) == 1
        for row in archives_df.collect()
    )
    records = read_records(
        read_index(normalise_archives(archives_df, Folder(str(tmp_path / "out"))))
    ).collect()

    def get_expected_record(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        refers_to = (
            str(canonical_id)
            if canonical_id != page_id and len(payload) >= min_revisit_bytes
            else None
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            str(page_id),
            "revisit" if refers_to else "response",
            refers_to,
            digest,
            payload,
        )

    payloads = {row.headers["warc-record-id"]: row.payload for row in records}

    def get_actual_record(headers):
        payload = payloads[headers.get("warc-refers-to", headers["warc-record-id"])]
        kind = headers["warc-type"]
        digest = headers["warc-payload-digest"]
        return (
            headers.get("page-id", "None"),
            kind,
            headers.get("refers-to-page-id"),
            digest,
            payload,
        )

    assert Counter(get_actual_record(row.headers) for row in records) == Counter(
        get_expected_record(*row) for row in rows
    )
    assert all(
        row.payload == b"" for row in records if row.headers["warc-type"] == "revisit"
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), Folder(str(tmp_path))
    )
    assert (
        read_records(
            read_index(normalise_archives(archives_df, Folder(str(tmp_path))))
        ).count()
        == 0
    )


def test_writes_are_idempotent_across_task_retries(spark, tmp_path):
    class FlakyFolder(Folder):
        def put(self, path, chunks):
            super().put(path, chunks)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a made-up loss of the executor")

    def run_pipeline(kind):
        pages_df = spark.range(50).selectExpr(
            "id AS page_id", "'url' AS url", "string(id % 7) AS html"
        )
        archives_df = write_archives(
            pages_df,
            kind(str(tmp_path / "streams")),
            captured_at=datetime(2024, 3, 1, tzinfo=UTC),
        )
        assert (
            read_index(
                normalise_archives(archives_df, kind(str(tmp_path / "out")))
            ).count()
            == 50
        )
        return {file: file.read_bytes() for file in tmp_path.rglob("*.gz")}

    assert run_pipeline(Folder) == run_pipeline(FlakyFolder)
