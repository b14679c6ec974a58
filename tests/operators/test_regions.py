from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from groundsill.operators import pixels, regions
from groundsill.sources.regions import build_region_blocks
from tests.support.model import ground_area
from tests.support.odd_tables import make_box, make_timestamp
from tests.support.rows import (
    assert_rows_equal,
    get_executed_plan,
    make_input_df,
    collect_rows,
)


@pytest.fixture
def raster(spark):
    """Return two identical rows for a 16-block raster region."""
    return make_input_df(
        spark,
        "raster_regions",
        [(1, make_timestamp(1), 0, 0, 0.01, 0.01, 256, 256, None, [[5.0] * 256**2])]
        * 2,
    )


def test_hot_block_is_spread_across_partitions_and_pixels_are_shuffled_once(
    spark, raster, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(pixels, "REQUESTS_PER_COPY", 50)
    skewed_df = make_input_df(
        spark,
        "footprints",
        [("", idx, [make_box(0.001, 0.001, 1e-6)]) for idx in range(2_000)],
    )
    result_df = regions._lookup_region_pixels(
        regions._join_region_extents(skewed_df, raster), raster, [0]
    ).select("idx", "value", spark_partition_id())
    rows = collect_rows(result_df)
    assert sorted(row[:2] for row in rows) == [(idx, 5) for idx in range(2_000)]
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 2
    )
    shuffles = [
        line
        for line in get_executed_plan(result_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert sum("_copy" in line for line in shuffles) == 2 and not any(
        "band" in line for line in shuffles
    )


def test_unrequested_blocks_are_pruned(spark, raster):
    request_df = spark.sql("SELECT 1L AS region_id, 2 AS block_col, 3 AS block_row")
    _, blocks_df = pixels.match_requests_to_blocks(
        request_df, build_region_blocks(raster, repeats=True), ["region_id"]
    )
    assert (
        collect_rows(blocks_df.select("block_col", "block_row", "n_copies"))
        == [(2, 3, 1)] * 2
    )


def test_heights_use_all_latest_regions_with_valid_roof_and_ground_values(spark):
    def make_region(region_id, timestamp, *bands):
        return region_id, timestamp, 0, 0, 4, 1, 4, 1, -9.0, list(bands)

    region_rows = [
        make_region(1, None, [0, 0, 2**24, None], [50, 50, 0.5, 1]),
        *[make_region(2, make_timestamp(2), [1, 1, -9, 1], [2, 4, 9, float("nan")])]
        * 2,
        make_region(3, make_timestamp(2), [0, 0, 0, float("inf")], [6, 20, -9, 1]),
        make_region(4, make_timestamp(3), [7] * 4),
        make_region(5, make_timestamp(3), [7] * 4, [8] * 4, [9]),
    ]
    polygons = [
        [make_box(0.5, 0.25, 1, 0.5)],
        [make_box(2.25, 0.25, 0.5)],
        [make_box(3.25, 0.25, 0.5)],
    ]
    footprints_df = make_input_df(
        spark, "footprints", [("", idx, rings) for idx, rings in enumerate(polygons)]
    )
    expected = [
        ("", 0, make_timestamp(2), 4, 4.5, 4.5 * ground_area(polygons[0])),
        ("", 1, None, 1, 0.5 - 2**24, (0.5 - 2**24) * ground_area(polygons[1])),
        ("", 2, None, 0, None, None),
    ]
    assert_rows_equal(
        regions.compute_heights_and_volumes(
            footprints_df, make_input_df(spark, "raster_regions", region_rows)
        ),
        expected,
        2,
    )
