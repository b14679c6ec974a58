import re
from collections import Counter

import pytest

from groundsill.plans import ingest
from groundsill.sinks.ingest import IngestResult
from groundsill.sinks.tables import BatchTable
from tests.support import exact
from tests.support.model import (
    FEATURE_LINE_PATTERN,
    JSON_DECODER,
    get_accepted_footprints,
    file_format,
    group_by_key,
    judge_feature,
    file_from_uri,
)
from tests.support.rows import assert_rows_equal, collect_rows


def stored(spark, folder) -> IngestResult:
    return IngestResult(BatchTable(spark, f"{folder}/ingest").read())


def expected_footprint_rows(validated_rows):
    return [
        (*key, rings) for key, rings in get_accepted_footprints(validated_rows).items()
    ]


def group_lines_by_file(model):
    return group_by_key(
        (row[0], row[2] or "") for row in model.distinct_rows("feature_lines", 2)
    )


def expected_load_list_entries(model):
    uri_counts = Counter(uri for uri, _ in model.rows("load_list"))
    files = {uri: file_from_uri(uri) for uri in uri_counts}
    return [
        (uri, uri_counts[uri], file, file_format(file), model.file_status(file))
        for uri, file in files.items()
    ]


def test_load_list_check(spark, tables, model):
    assert_rows_equal(
        ingest.load_list_check(spark, tables), expected_load_list_entries(model), 1
    )


def test_archive_ingest(spark, tables, model, tmp_path):
    assert_rows_equal(
        ingest.archive_ingest(spark, tables, str(tmp_path)),
        expected_footprint_rows(model.listed()),
        2,
    )
    assert_rows_equal(
        stored(spark, tmp_path).rejects.drop("feature"),
        [row[:4] for row in model.listed() if row.reason],
        2,
    )
    unusable_df = BatchTable(spark, f"{tmp_path}/unusable_entries").read()
    assert_rows_equal(
        unusable_df,
        [entry for entry in expected_load_list_entries(model) if entry[-1] != "ok"],
        1,
    )


def test_line_ingest(spark, tables, model, tmp_path):
    assert_rows_equal(
        ingest.line_ingest(spark, tables, str(tmp_path)),
        expected_footprint_rows(model.judged_lines),
        2,
    )
    result = stored(spark, tmp_path)
    assert_rows_equal(
        result.rejects.drop("feature"),
        [row[:4] for row in model.judged_lines if row.reason],
        2,
    )
    matched_counts = Counter(row.file for row in model.judged_lines)
    expected_files = [
        (file, "ok", len(lines) - matched_counts[file])
        for file, lines in group_lines_by_file(model).items()
    ]
    assert_rows_equal(result.files, expected_files, 1)


def test_feature_rejects(spark, tables, model):
    assert_rows_equal(
        ingest.feature_rejects(spark, tables),
        [row[:4] for row in model.judged_lines if row.reason],
        2,
    )


def test_feature_line_audit(spark, tables, model):
    expected = []
    for file, lines in group_lines_by_file(model).items():
        matched = [line for line in lines if FEATURE_LINE_PATTERN.fullmatch(line)]
        n_candidates = sum(
            bool(re.search(r'"type"[ \t]*:[ \t]*"Feature"', line)) for line in lines
        )
        n_extra_features = sum(line.count('{"type":"Feature"') - 1 for line in matched)
        expected.append(
            (
                file,
                len(lines),
                len(matched),
                len(lines) - len(matched),
                n_candidates - len(matched),
                n_extra_features,
            )
        )
    assert_rows_equal(ingest.feature_line_audit(spark, tables), expected, 1)


def parse_collection_features(text):
    try:
        document = JSON_DECODER.decode(text or "")
    except ValueError:
        return None
    is_collection = (
        isinstance(document, dict) and document.get("type") == "FeatureCollection"
    )
    return (
        document["features"]
        if is_collection and isinstance(document.get("features"), list)
        else None
    )


def test_document_ingest(spark, tables, model, tmp_path):
    collections = {
        file: parse_collection_features(text) for file, text in model.texts.items()
    }
    expected = []
    for file, features in collections.items():
        for idx, (reason, rings) in enumerate(map(judge_feature, features or []), 1):
            expected.append((file, idx, reason or "ok", None if reason else rings))
    assert_rows_equal(ingest.document_ingest(spark, tables, str(tmp_path)), expected, 2)
    quarantined_df = (
        stored(spark, tmp_path).files.filter("status != 'ok'").select("file")
    )
    assert_rows_equal(
        quarantined_df,
        [(file,) for file, features in collections.items() if features is None],
        1,
    )


def test_footprint_repair(spark, tables, model):
    invalid = {
        row[:2]: exact.exactly(row.rings)
        for row in model.judged_lines
        if row.reason == "invalid"
    }
    repaired = collect_rows(ingest.footprint_repair(spark, tables))
    assert sorted(row[:2] for row in repaired) == sorted(invalid)
    for file, idx, polygons, area_ratio in repaired:
        rings = invalid[file, idx]
        polygons = list(map(exact.exactly, polygons))
        west, south, east, north = exact.envelope(rings)
        envelope_area = (east - west) * (north - south) or 1
        assert all(map(exact.is_valid, polygons))
        assert area_ratio == pytest.approx(
            float(exact.overlay_area([rings], any) / envelope_area), abs=1e-8
        )
        assert (
            exact.overlay_area(
                [rings, *polygons], lambda inside: inside[0] != sum(inside[1:])
            )
            < 1e-8 * envelope_area
        )
