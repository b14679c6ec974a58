from groundsill.plans.dataset import Dataset
from groundsill.sinks.statistics import IncrementalStatistics
from groundsill.sources.terrain import TerrainFiles
from groundsill.storage import Folder
from tests.support.costs import counted
from tests.support.odd_tables import (
    STEP_DEGREES,
    make_box,
    make_ring,
    make_timestamp,
    encode_terrain,
)
from tests.support.rows import damaged, make_input_df, collect_rows


def make_flat_terrain(spark, **elevations) -> TerrainFiles:
    files = [
        (
            f"{tile[:3]}/{tile}.hgt.gz",
            make_timestamp(1),
            encode_terrain([[elevation] * 3] * 3),
        )
        for tile, elevation in elevations.items()
    ]
    return TerrainFiles(make_input_df(spark, "terrain_files", files))


def test_add_terrain_skips_unaffected_partitions(spark, odd_tables, tmp_path):
    table = IncrementalStatistics(spark, Folder(str(tmp_path)))
    table.await_terrain(
        make_input_df(
            spark,
            "footprints",
            [("/a", 1, [make_box(0.3, 0.3)]), ("/a", 2, [make_box(-179.5, 89.5)])],
        )
    )
    new_terrain_df = (
        Dataset(spark, odd_tables)
        .table("terrain_files")
        .filter("path = 'N00/N00E000.hgt.gz'")
    )
    unaffected_files = list(tmp_path.glob("*/*/*sheet=0/*.parquet"))
    with damaged(unaffected_files):
        table.add_terrain(TerrainFiles(new_terrain_df), batch=1)
    assert len(unaffected_files) == 2
    assert sorted(collect_rows(table.read().select("idx", "errors"))) == [
        (1, []),
        (2, ["TILE_MISSING:N89W180"]),
    ]


def test_batch_scans_footprints_only_for_required_tiles_and_pixels(spark, tmp_path):
    footprints = [
        ("/a", idx, [make_box(0.1 + idx * 1e-5, 0.3)]) for idx in range(8_000)
    ]
    table = IncrementalStatistics(spark, Folder(str(tmp_path)))
    table.await_terrain(
        make_input_df(
            spark,
            "footprints",
            [("/a", -1, [make_box(-STEP_DEGREES, 0.3, 2 * STEP_DEGREES)]), *footprints],
        )
    )
    new_terrain = make_flat_terrain(spark, N00E000=5)
    with counted(spark) as metrics:
        table.add_terrain(new_terrain, batch=1)
    # Expect two scans of the footprints and one scan of their statistics.
    assert len(footprints) < metrics["rows_read"] < 3.5 * len(footprints)


def test_merges_edge_case_footprints_and_footprints_with_missing_home_tile(
    spark, tmp_path
):
    single_tile_rings = [make_box(0.3, 0.3)]
    cross_tile_rings = [make_box(-STEP_DEGREES, 0.3, 2 * STEP_DEGREES)]
    corner_rings = [
        make_ring(0, 0, [(-3, -2), (2, -2), (2, 3), (1, 3), (1, -1), (-3, -1)])
    ]
    footprints = [
        *[("/twice", 1, single_tile_rings), ("/twice", 2, cross_tile_rings)] * 2,
        (None, 3, single_tile_rings),
        ("/unnumbered", None, cross_tile_rings),
        ("/empty", 4, []),
        ("/corner", 5, corner_rings),
        ("/sliver", 6, [make_box(5 - 2e-12, 0.3, 1e-12, STEP_DEGREES)]),
    ]
    table = IncrementalStatistics(spark, Folder(str(tmp_path)))
    table.await_terrain(make_input_df(spark, "footprints", footprints))
    for batch, elevations in enumerate(
        ({"N00E000": 5, "N00E005": 6}, {}, {"S01E000": 7}), 1
    ):
        table.add_terrain(make_flat_terrain(spark, **elevations), batch)
    assert sorted(collect_rows(table.read()), key=lambda row: row[1] or 0) == [
        (
            "/unnumbered",
            None,
            0,
            None,
            None,
            ["TILE_MISSING:N00E000", "TILE_MISSING:N00W001"],
        ),
        ("/twice", 1, 2, 5, 5, []),
        ("/twice", 2, 1, 5, 5, ["TILE_MISSING:N00W001"]),
        (None, 3, 0, None, None, ["TILE_MISSING:N00E000"]),
        ("/corner", 5, 2, 5, 7, ["TILE_MISSING:S01W001"]),
        ("/sliver", 6, 0, None, None, []),
    ]
