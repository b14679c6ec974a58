import gzip
import random
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from groundsill.functions.grids import TILE
from groundsill.operators import zonal
from groundsill.operators.keying import shape_bbox
from groundsill.operators.pixels import lookup_pixels
from groundsill.plans.dataset import Dataset
from groundsill.sources import demand
from groundsill.sources.terrain import TerrainFiles
from tests.support.model import ReferenceModel
from tests.support.odd_tables import make_box, make_house_ring, make_timestamp
from tests.support.rows import (
    assert_rows_equal,
    get_executed_plan,
    make_input_df,
    collect_rows,
)


def test_zonal_statistics_support_custom_aggregates_on_repartitioned_input(
    spark, tables, model
):
    dataset = Dataset(spark, tables)
    result_df = zonal.compute_zonal_statistics(
        dataset.footprints().repartition(7),
        dataset.terrain(),
        ["median(value) AS middle"],
    )
    expected = [
        (*key, median(s.values) if s.values else None, s.errors)
        for key, s in model.summaries.items()
    ]
    assert_rows_equal(result_df, expected, 2)


@pytest.fixture(scope="module")
def city(spark):
    rng = random.Random(1)
    return make_input_df(
        spark,
        "footprints",
        [("/city", idx, [make_house_ring(rng, 0.3, 0.3)]) for idx in range(5000)],
    )


def test_hot_tile_blocks_are_replicated_across_partitions(
    spark, odd_tables, city, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(demand, "BOXES_PER_COPY", 100)
    pixels_df = zonal.load_terrain_pixels(city, Dataset(spark, odd_tables).terrain())
    rows = collect_rows(pixels_df.select("idx", "value", spark_partition_id()))
    elevation = ReferenceModel(odd_tables).terrain_at(0.3, 0.3)
    assert_rows_equal(
        [row[:2] for row in rows], [(idx, elevation) for idx in range(5000)], 1
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 2
    )


def test_aqe_skew_join_splits_hot_block(spark, odd_tables, city, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    plan = get_executed_plan(
        zonal.compute_elevation_ranges(city, Dataset(spark, odd_tables).terrain())
    )
    assert (
        "SortMergeJoin(skew=true)" in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


def test_fully_covered_blocks_use_block_level_statistics(spark):
    elevations = (
        np.random.default_rng(0).choice([-32768, -5, 70, 900], (321, 321)).astype(">i2")
    )
    files_df = make_input_df(
        spark,
        "terrain_files",
        [
            (
                "N00/N00E000.hgt.gz",
                make_timestamp(1),
                gzip.compress(elevations.tobytes()),
            )
        ],
    )
    zone_df = make_input_df(spark, "land_zones", [(1, None, [make_box(0.1, 0.1, 0.8)])])
    source = TerrainFiles(files_df)
    pixel_aggregates = (
        "count(value)",
        "count(pixel_row) - count(value)",
        "count(value + share)",
        "min(value)",
        "max(value)",
    )
    expected_df = zonal.compute_zonal_statistics(
        zone_df, source, [*pixel_aggregates, "avg(value)"], ["zone_id"]
    )
    assert_rows_equal(
        zonal.compute_area_summaries(zone_df, source, ["zone_id"]),
        collect_rows(expected_df),
        1,
    )

    terrain = source.under(zone_df.select(shape_bbox()))
    lookup_df = lookup_pixels(
        zonal._trace_on_terrain(zone_df, terrain, ["zone_id"]),
        terrain.blocks,
        TILE,
        whole_blocks=True,
    )
    assert lookup_df.count() == 257**2 - 9 * 64**2 + 9
