import pytest

from groundsill.plans import corrections as plans
from tests.support.model import map_tiles
from tests.support.rows import assert_rows_equal
from tests.support.vector_tiles import assert_building_tiles, read_tile_files


def test_incremental_retile(spark, tables, model, tmp_path):
    report_df = plans.incremental_retile(spark, tables, str(tmp_path))
    updated_footprints = {key: rings for key, (rings, _) in model.edited.items()}
    stats_by_path = {
        row[0]: row
        for row in assert_building_tiles(
            read_tile_files(tmp_path), updated_footprints, model
        )
    }
    edited_keys = {edit[1:3] for edit in model.usable_edits}
    polygons = [
        snapshot[key]
        for snapshot in (model.footprints, updated_footprints)
        for key in edited_keys & snapshot.keys()
    ]
    expected = []
    for tile in {tile for rings in polygons for tile in map_tiles(rings)}:
        path = "15/{}/{}.mvt".format(*tile)
        n_before = len(model.tile_members.get(tile, []))
        _, n_after, _, elevation_min, elevation_max = stats_by_path.get(
            path, (path, 0, 0, None, None)
        )
        action = "created" if not n_before else "rewritten" if n_after else "deleted"
        expected.append((path, n_before, n_after, action, elevation_min, elevation_max))
    assert_rows_equal(report_df, expected, 1)
