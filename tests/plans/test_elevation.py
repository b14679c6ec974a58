import math
from collections import Counter
from statistics import fmean

import pytest

from groundsill.plans import elevation as plans
from groundsill.sinks.tables import BatchTable
from tests.support import exact
from tests.support.model import (
    RADIUS,
    ReferenceModel,
    get_accepted_footprints,
    degree_tiles,
    get_elevation,
    envelopes,
    fill_voids,
    make_pixel_transform,
    find_intersecting_boxes,
    rasterize,
    tile_name,
)
from tests.support.rows import assert_rows_equal


def expected_elevation_rows(model):
    return [
        (
            *key,
            len(s.values),
            len(s.pixels) - len(s.values),
            s.low,
            s.high,
            ", ".join(s.errors),
        )
        for key, s in model.summaries.items()
    ]


@pytest.mark.parametrize(
    "query", [plans.zonal_elevation, plans.stored_terrain_elevation]
)
def test_zonal_elevation(spark, tables, model, query):
    assert_rows_equal(query(spark, tables), expected_elevation_rows(model), 2)


def test_void_filled_elevation(spark, tables):
    filled_model = ReferenceModel(tables)
    for raster in filled_model.rasters.values():
        for col, row, _, elevation in list(fill_voids(raster)):
            raster[row, col] = round(round(elevation, 6))
    assert_rows_equal(
        plans.void_filled_elevation(spark, tables),
        expected_elevation_rows(filled_model),
        2,
    )


def test_zonal_histogram(spark, tables, model):
    expected = [
        (*key, *entry)
        for key, summary in model.summaries.items()
        for entry in Counter(summary.values).items()
    ]
    assert_rows_equal(plans.zonal_histogram(spark, tables), expected, 3)


def test_area_weighted_elevation(spark, tables, model):
    expected = []
    for key, rings in model.footprints.items():
        rings = exact.exactly(rings)
        weights = []
        values = []
        for tile in degree_tiles(rings).keys() & model.rasters.keys():
            raster = model.rasters[tile]
            clipped_rings = exact.clip(
                rings, tile[0] - 180, 89 - tile[1], tile[0] - 179, 90 - tile[1]
            )
            for cell, coverage in rasterize(
                clipped_rings, make_pixel_transform(tile, len(raster)), *raster.shape
            ).items():
                if get_elevation(raster, *cell) is not None:
                    weights.append(float(coverage) / (len(raster) - 1) ** 2)
                    values.append(get_elevation(raster, *cell))
        expected.append(
            (
                *key,
                fmean(values, weights) if values else None,
                sum(weights) / float(exact.area(rings)),
            )
        )
    assert_rows_equal(
        plans.area_weighted_elevation(spark, tables), expected, 2, tolerance=1e-7
    )


def slope(raster, pixel):
    last_index = len(raster) - 1
    col = pixel.col
    row = pixel.row
    if pixel.value is None or not (0 < col < last_index and 0 < row < last_index):
        return None
    west, east, north, south = (
        get_elevation(raster, col + a, row + b)
        for a, b in ((-1, 0), (1, 0), (0, -1), (0, 1))
    )
    if None in (west, east, north, south):
        return None
    dy = RADIUS * math.radians(1 / last_index)
    dx = dy * math.cos(math.radians(90 - pixel.tile[1] - row / last_index))
    return math.degrees(
        math.atan(math.hypot((east - west) / (2 * dx), (north - south) / (2 * dy)))
    )


def test_footprint_slope(spark, tables, model):
    expected = []
    for key, summary in model.summaries.items():
        slopes = [
            value
            for pixel in summary.pixels
            if (value := slope(model.rasters[pixel.tile], pixel)) is not None
        ]
        expected.append(
            (
                *key,
                len(slopes),
                fmean(slopes) if slopes else None,
                max(slopes, default=None),
            )
        )
    assert_rows_equal(plans.footprint_slope(spark, tables), expected, 2)


def test_terrain_windows(spark, tables, model):
    expected = []
    for key, (west, south, east, north) in envelopes(model.footprints).items():
        bbox_polygon = [
            [(west, south), (east, south), (east, north), (west, north), (west, south)]
        ]
        for tile in degree_tiles(model.footprints[key]).keys() & model.rasters.keys():
            raster = model.rasters[tile]
            cells = rasterize(
                bbox_polygon, make_pixel_transform(tile, len(raster)), *raster.shape
            )
            cols, rows = (sorted(set(axis)) for axis in zip(*cells))
            pixels = [get_elevation(raster, col, row) for row in rows for col in cols]
            expected.append(
                (*key, tile_name(tile), cols[0], rows[0], len(cols), len(rows), pixels)
            )
    assert_rows_equal(plans.terrain_windows(spark, tables), expected, 3)


def test_map_feature_elevation(spark, tables, model):
    summaries = {
        key: model.summarise(*f.members, dimension=f.dimension)
        for key, f in model.features.items()
    }
    expected = [
        (key, len(s.values), s.low, s.high, len(s.errors))
        for key, s in summaries.items()
    ]
    assert_rows_equal(plans.map_feature_elevation(spark, tables), expected, 1)


def interpolate_bilinear(raster, col, row):
    if raster is None:
        return None
    (left, u), (top, v) = divmod(col - 0.5, 1), divmod(row - 0.5, 1)
    corners = [
        get_elevation(raster, int(left) + a, int(top) + b)
        for b in (0, 1)
        for a in (0, 1)
    ]
    return (
        None
        if None in corners
        else fmean(corners, [(1 - u) * (1 - v), u * (1 - v), (1 - u) * v, u * v])
    )


def test_point_elevation(spark, tables, model):
    expected = []
    for point_id, x, y, height, _ in model.points:
        elevation = model.terrain_at(x, y)
        error = None if None in (elevation, height) else elevation - height
        expected.append(
            (point_id, elevation, interpolate_bilinear(*model.locate(x, y)), error)
        )
    assert_rows_equal(plans.point_elevation(spark, tables), expected, 1)


def test_points_in_footprints(spark, tables, model):
    point_bboxes = {
        point[:4]: point[1:3] * 2 for point in model.points if point[3] is not None
    }
    expected = []
    for (point_id, x, y, height), key in find_intersecting_boxes(
        point_bboxes, envelopes(model.footprints)
    ):
        if exact.covers(
            exact.exactly(model.footprints[key]), exact.exactly([[(x, y)]])[0][0]
        ):
            summary = model.summaries[key]
            deviation = (
                height - min(max(height, summary.low), summary.high)
                if summary.values
                else None
            )
            expected.append((point_id, *key, deviation))
    assert_rows_equal(plans.points_in_footprints(spark, tables), expected, 3)


def test_footprint_elevation_job_is_idempotent(spark, tables, model, tmp_path):
    footprints = get_accepted_footprints(model.judged_lines)
    summaries = {key: model.summarise(rings) for key, rings in footprints.items()}
    expected = [
        (
            *key,
            len(s.values),
            s.low,
            s.high,
            sorted(Counter(s.values).items()),
            s.errors,
        )
        for key, s in summaries.items()
    ]
    for _ in range(2):
        assert_rows_equal(
            plans.footprint_elevation_job(spark, tables, str(tmp_path)), expected, 2
        )
    polygons_df = (
        BatchTable(spark, f"{tmp_path}/statistics")
        .read()
        .select("file", "idx", "rings")
    )
    assert_rows_equal(
        polygons_df, [(*key, rings) for key, rings in footprints.items()], 2
    )


def test_terrain_backfill(spark, tables, model):
    late_tiles = {
        model.tile_of_path.get(row[0])
        for row in model.rows("terrain_files")
        if row[1] >= plans.FIRST_DELIVERY_END
    }
    expected = []
    for key, s in model.summaries.items():
        retried = bool(
            s.errors or late_tiles & degree_tiles(model.footprints[key]).keys()
        )
        expected.append(
            (*key, len(s.values), s.low, s.high, ", ".join(s.errors), retried)
        )
    assert_rows_equal(plans.terrain_backfill(spark, tables), expected, 2)
