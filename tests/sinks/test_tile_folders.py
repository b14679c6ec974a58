"""Tests for which tile files are touched by a retry, restart or correction."""

import pytest

from groundsill.jobs import audit_export, export_tiles
from groundsill.operators.tiles import encode_building_features, encode_building_tiles
from groundsill.plans.dataset import Dataset
from groundsill.sinks.resumable import ResumableExport
from groundsill.storage import Folder
from groundsill.workspace import materialise
from tests.support.odd_tables import make_box
from tests.support.rows import damaged, get_executed_plan, make_input_df, collect_rows


@pytest.fixture
def inputs(spark, odd_tables):
    footprints = [("/street", idx, [make_box(0.1 * idx, 0.3)]) for idx in range(1, 6)]
    return (
        make_input_df(spark, "footprints", footprints),
        Dataset(spark, odd_tables).terrain(),
    )


def get_file_mtimes(folder, pattern="*.mvt") -> dict:
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in folder.rglob(pattern)
    }


def test_restart_keeps_finished_tiles_and_rerun_after_completion_writes_nothing(
    spark, inputs, tmp_path
):
    def make_export():
        return ResumableExport(spark, Folder(str(tmp_path)))

    make_export().start(*inputs)
    make_export().run(stop_at=0.5)
    partial_mtimes = get_file_mtimes(tmp_path)
    assert 0 < len(partial_mtimes) < 5 and not make_export().is_complete()
    make_export().run()
    assert (
        partial_mtimes.items() < get_file_mtimes(tmp_path).items()
        and make_export().is_complete()
    )
    assert {
        row[0] for row in collect_rows(make_export().tiles()) if row[-1] == 1
    } == partial_mtimes.keys()
    final_mtimes = get_file_mtimes(tmp_path, "*")
    make_export().start(*inputs)
    make_export().run()
    assert get_file_mtimes(tmp_path, "*") == final_mtimes


def test_tile_encoding_plan_has_five_shuffles(inputs):
    assert (
        get_executed_plan(
            encode_building_tiles(encode_building_features(*inputs))
        ).count("Exchange hashpartitioning")
        == 5
    )


def test_audit_reuses_digests_without_decoding_tiles_again(inputs, tmp_path):
    export_tiles(*inputs, Folder(str(tmp_path)))
    audit_df = audit_export(*inputs, Folder(str(tmp_path)))
    with damaged(tmp_path.rglob("*.mvt")):
        assert collect_rows(audit_df.select("status")) == [("ok",)] * 5


def test_audit_detects_all_fault_types_without_modifying_files(spark, inputs, tmp_path):
    footprints_df, terrain = inputs
    export_tiles(footprints_df, terrain, Folder(str(tmp_path)))
    (tmp_path / max(get_file_mtimes(tmp_path))).write_bytes(b"made-up damage")
    mtimes_before = get_file_mtimes(tmp_path, "*")
    rings = [
        make_box(0.1 * 1, 0.3)[::-1],
        *(make_box(0.1 * idx, 0.3) for idx in (2, 2, 4, 5, 6)),
    ]
    current_df = make_input_df(
        spark, "footprints", [("/new", idx, [ring]) for idx, ring in enumerate(rings)]
    )
    assert [
        row[1:]
        for row in sorted(
            collect_rows(audit_export(current_df, terrain, Folder(str(tmp_path))))
        )
    ] == [
        ("ok", 1, 1, 1),
        ("stale", 1, 2, 1),
        ("surplus", 1, 0, 0),
        ("ok", 1, 1, 1),
        ("corrupt", None, 1, 0),
        ("missing", None, 1, 0),
    ]
    assert get_file_mtimes(tmp_path, "*") == mtimes_before
