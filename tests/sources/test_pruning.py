"""Tests that filters on the keys a job needs are pushed down to its scans."""

import re

import pytest

from groundsill.operators.keying import shape_bbox
from groundsill.operators.zonal import compute_elevation_ranges
from groundsill.plans.dataset import Dataset
from groundsill.sinks.tables import BatchTable
from groundsill.sources import pruning, terrain
from groundsill.sources.hosted_files import select_stored_files
from tests.support.odd_tables import make_box
from tests.support.rows import get_executed_plan, make_input_df, collect_rows


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.fixture
def house(spark):
    return make_input_df(spark, "footprints", [("/a", 1, [make_box(0.3, 0.3)])])


def get_pushed_filters(df) -> str:
    return " ".join(
        re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_executed_plan(df))
    )


def test_pruning_handles_special_characters_and_falls_back_to_coarser_keys_over_limit(
    spark, monkeypatch
):
    rows = [(1, "it's"), (1, "${a}\\"), (1, "é"), (1, None), (2, "other")]
    df = spark.createDataFrame(rows, "sheet int, name string")
    keys_df = spark.createDataFrame(rows[:2], df.schema)
    for limit, expected in ((2, rows[:2]), (1, rows[:4]), (0, rows)):
        monkeypatch.setattr(pruning, "MAX_LISTED", limit)
        assert (
            collect_rows(pruning.prune_by_keys(df, keys_df, ["sheet", "name"]))
            == expected
        )
    assert pruning.prune_by_keys(df, keys_df.limit(0), ["sheet"]).isEmpty()


def test_scans_only_selected_files(spark, odd_tables):
    files_df = select_stored_files(
        spark.sql("SELECT '/a/first.zip' AS file"),
        Dataset(spark, odd_tables).table("source_files"),
    )
    assert "EqualTo(file,/a/first.zip)" in get_pushed_filters(files_df)


def test_scans_and_decodes_only_required_terrain_files(
    spark, odd_tables, house, monkeypatch
):
    monkeypatch.setattr(terrain, "materialise", lambda df: df)
    terrain_files = Dataset(spark, odd_tables).terrain()
    sides_df = terrain_files.sides(spark.sql("SELECT 180 AS tile_col, 89 AS tile_row"))
    for decoded_df in (
        terrain_files.under(house.select(shape_bbox())).blocks,
        sides_df,
    ):
        assert "EqualTo(path,N00/N00E000.hgt.gz)" in get_pushed_filters(decoded_df)


def test_unreadable_terrain_is_reported_as_footprint_error(spark, house, tmp_path):
    for uri in (tmp_path.as_uri(), (tmp_path / "vanished").as_uri()):
        terrain_files = terrain.TerrainFiles(
            spark.sql(f"SELECT 'N00/N00E000.hgt.gz' AS path, '{uri}' AS uri")
        )
        assert compute_elevation_ranges(house, terrain_files).first().errors == [
            "TILE_UNREADABLE:N00E000"
        ]
