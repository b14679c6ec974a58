import math
from collections import Counter
from itertools import combinations, product

import pytest

from groundsill.plans import tiles as plans
from groundsill.sinks.tables import BatchTable
from tests.support import exact
from tests.support.model import (
    DIMENSIONS,
    RADIUS,
    centre_tile,
    degree_tiles,
    ground_area,
    group_by_key,
    combined_min_max,
    map_tiles,
    mercator,
    transform_points,
    to_tile_coords,
    rasterize,
    terrain_path,
)
from tests.support.rows import assert_rows_equal, collect_rows
from tests.support.vector_tiles import to_tile_units


def get_ancestor_tile(tile, zoom, from_zoom=15):
    return zoom, tile[0] >> from_zoom - zoom, tile[1] >> from_zoom - zoom


def get_centre_tiles(model, zoom):
    return {
        key: tile
        for key, rings in model.footprints.items()
        if (tile := centre_tile(rings, zoom))
    }


def test_degree_tile_keys(spark, tables, model):
    expected = [
        (*key, *t, terrain_path(t))
        for key, rings in model.footprints.items()
        for t in degree_tiles(rings)
    ]
    assert_rows_equal(plans.degree_tile_keys(spark, tables), expected, 4)


def test_map_tile_assignment(spark, tables, model):
    tile_size = 2 * math.pi * RADIUS / 2**15
    expected = []
    for (col, row), keys in model.tile_members.items():
        extent = [
            tile_size * offset
            for offset in (col - 2**14, 2**14 - row - 1, col + 1 - 2**14, 2**14 - row)
        ]
        expected += [(col, row, *key, *extent) for key in keys]
    assert_rows_equal(plans.map_tile_assignment(spark, tables), expected, 4)


def test_layout_keys(spark, tables, model, tmp_path):
    expected = {
        (key, *cell, feature.kind)
        for key, feature in model.features.items()
        for member in feature.members
        for cell in rasterize(
            member,
            lambda x, y: ((x + 96) * 64, (64 - y) * 64),
            16384,
            8192,
            feature.dimension,
        )
    }
    assert_rows_equal(plans.layout_keys(spark, tables, str(tmp_path)), expected, 3)
    reported = {
        row[0]
        for row in collect_rows(
            BatchTable(spark, f"{tmp_path}/exceeding_features").read()
        )
    }
    for key, feature in model.features.items():
        west, south, east, north = exact.envelope(feature.parts)
        on_exclusive_boundary = feature.dimension < 2 and (east == 160 or south == -64)
        assert (key in reported) == (
            west < -96
            or south < -64
            or east > 160
            or north > 64
            or on_exclusive_boundary
        )


def test_tile_features(spark, tables, model):
    expected = []
    for tile, keys in model.tile_members.items():
        for key in keys:
            summary = model.summaries[key]
            rings = to_tile_units(model.footprints[key], tile)
            expected.append(
                (
                    *tile,
                    *key,
                    rings,
                    ", ".join(summary.errors),
                    summary.low,
                    summary.high,
                )
            )
    assert_rows_equal(plans.tile_features(spark, tables), expected, 4)


def test_tile_status(spark, tables, model):
    expected = []
    for tile, keys in model.tile_members.items():
        successful = [
            model.summaries[key] for key in keys if not model.summaries[key].errors
        ]
        errors = sorted(
            {error for key in keys for error in model.summaries[key].errors}
        )
        expected.append(
            (
                *tile,
                len(successful),
                len(keys) - len(successful),
                sum(not s.values for s in successful),
                errors,
            )
        )
    assert_rows_equal(plans.tile_status(spark, tables), expected, 2)


def test_tile_contents_by_kind(spark, tables, model):
    keys_by_tile = group_by_key(
        (tile, key)
        for key, tiles in sorted(model.feature_tiles.items())
        for tile in tiles
    )
    expected = [
        (
            *tile,
            *(
                [key for key in keys if model.features[key].kind == kind]
                for kind in DIMENSIONS
            ),
        )
        for tile, keys in keys_by_tile.items()
    ]
    assert_rows_equal(plans.tile_contents_by_kind(spark, tables), expected, 2)


def test_pyramid_up_level(spark, tables, model):
    entries = (
        (tile, key) for key, tiles in model.feature_tiles.items() for tile in tiles
    )
    pyramid = group_by_key(
        (get_ancestor_tile(tile, zoom), key)
        for (tile, key), zoom in product(entries, range(16))
    )
    expected = [(*tile, len(keys), len(set(keys))) for tile, keys in pyramid.items()]
    assert_rows_equal(plans.pyramid_up_level(spark, tables), expected, 3)


def test_elevation_pyramid(spark, tables, model):
    base_tiles = get_centre_tiles(model, 15)
    pyramid = group_by_key(
        (get_ancestor_tile(tile, zoom), key)
        for key, tile in base_tiles.items()
        for zoom in range(16)
    )
    areas = {key: ground_area(rings) for key, rings in model.footprints.items()}
    expected = []
    for tile, keys in pyramid.items():
        summaries = [model.summaries[key] for key in keys]
        n_failed = sum(bool(summary.errors) for summary in summaries)
        expected.append(
            (
                *tile,
                len(keys),
                n_failed,
                sum(map(areas.get, keys)),
                *combined_min_max(summaries),
            )
        )
    assert_rows_equal(
        plans.elevation_pyramid(spark, tables), expected, 3, tolerance=1e-8
    )


def test_overview_thinning(spark, tables, model):
    areas = {
        key: math.floor(ground_area(rings) + 0.5)
        for key, rings in model.footprints.items()
    }
    entries = ((tile, key) for tile, keys in model.tile_members.items() for key in keys)
    expected = []
    for tile, keys in group_by_key(
        {
            (get_ancestor_tile(t, zoom), key)
            for (t, key), zoom in product(entries, range(10, 15))
        }
    ).items():
        largest = sorted(keys, key=lambda key: (-areas[key], key))[:100]
        expected += [
            (*tile, rank, *key, areas[key], len(keys))
            for rank, key in enumerate(largest, 1)
        ]
    assert_rows_equal(plans.overview_thinning(spark, tables), expected, 4)


@pytest.mark.parametrize("capacity", [200, 20])
def test_adaptive_tiling(spark, tables, model, capacity):
    def iter_leaf_tiles(centres, zoom):
        for tile, members in group_by_key(
            (get_ancestor_tile(centre, zoom, 18), centre) for centre in centres
        ).items():
            yield from (
                iter_leaf_tiles(members, zoom + 1)
                if len(members) > capacity and zoom < 18
                else [(*tile, len(members))]
            )

    assert_rows_equal(
        plans.adaptive_tiling(spark, tables, capacity),
        iter_leaf_tiles(get_centre_tiles(model, 18).values(), 0),
        3,
    )


def test_approx_tile_counts(spark, tables, model):
    base_tiles = [
        (file, map_tiles(rings, 17)) for (file, _), rings in model.footprints.items()
    ]
    groups = group_by_key(
        (group, tiles) for file, tiles in base_tiles for group in (file, None)
    )
    rows = collect_rows(plans.approx_tile_counts(spark, tables))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(g, zoom, len(groups[g])) for g, zoom in product(groups, range(10, 18))],
        2,
    )
    for file, zoom, _, n_tiles in rows:
        exact_count = len(
            {
                get_ancestor_tile(tile, zoom, 17)
                for tiles in groups[file]
                for tile in tiles
            }
        )
        assert abs(n_tiles - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_hot_tiles(spark, tables, model):
    counts = Counter(get_centre_tiles(model, 10).values())
    expected = [(*tile, n) for tile, n in counts.items() if 200 * n >= counts.total()]
    assert_rows_equal(plans.approx_hot_tiles(spark, tables), expected, 2)


def douglas_peucker_indices(points, first, last):
    def distance_to_chord(k):
        chord = points[last] - points[first]
        point = points[k] - points[first]
        return (
            abs(point - chord * min(max((point / chord).real, 0), 1))
            if chord
            else abs(point)
        )

    farthest = max(range(first + 1, last), key=distance_to_chord, default=None)
    if farthest is None or distance_to_chord(farthest) <= 40:
        return []
    return [
        *douglas_peucker_indices(points, first, farthest),
        farthest,
        *douglas_peucker_indices(points, farthest, last),
    ]


def test_line_simplification(spark, tables, model):
    expected = []
    for key, feature in model.features.items():
        for member_no, line in enumerate(
            feature.parts if feature.dimension == 1 else []
        ):
            points = [complex(*mercator(*point)) for point in line]
            last = len(line) - 1
            expected.append(
                (
                    key,
                    member_no,
                    len(line),
                    [0, *douglas_peucker_indices(points, 0, last), last],
                )
            )
    assert_rows_equal(plans.line_simplification(spark, tables), expected, 2)


def test_polygon_generalisation(spark, tables, model):
    layers = group_by_key(
        (row[0], row[1:])
        for row in collect_rows(plans.polygon_generalisation(spark, tables, 11, 12))
    )
    cell_coverage = Counter()
    expected_areas = Counter()
    for rings in model.footprints.values():
        cell_coverage.update(
            exact.polygon_cells(
                exact.exactly(
                    transform_points(rings, lambda x, y: to_tile_coords(x, y, 19))
                )
            )
        )
    for (cell, area), zoom in product(cell_coverage.items(), (11, 12)):
        if 0 <= min(cell) and max(cell) < 2**19:
            expected_areas[get_ancestor_tile(cell, zoom, 19)] += min(area, 1) / 4 ** (
                12 - zoom
            )
    built_up = group_by_key((row[:3], row[-1]) for row in layers.get("built_up", []))
    assert (
        {tile for tile, area in expected_areas.items() if area > 1e-6}
        <= built_up.keys()
        <= expected_areas.keys()
    )
    for (zoom, *tile), parts in built_up.items():
        parts = [
            transform_points(
                part,
                lambda x, y: tuple(round(v) for v in to_tile_coords(x, y, zoom + 7)),
            )
            for part in parts
        ]
        assert all(exact.is_valid(exact.exactly(part)) for part in parts)
        assert -0.01 < sum(map(exact.area, parts)) - expected_areas[zoom, *tile] < 1.01
        assert all(
            len(points) == 1
            for a, b in combinations(parts, 2)
            for points in exact.edge_intersections(a, b)
        )

    zones = layers.get("zones", [])
    assert sorted((row[4], row[0]) for row in zones) == sorted(
        product(model.zones, (11, 12))
    )
    for *_, zone_id, tolerance_m, rings in zones:
        original = model.zones[zone_id]
        assert exact.is_valid(exact.exactly(rings)) and all(
            set(a) <= set(b) for a, b in zip(rings, original, strict=True)
        )
        assert exact.overlay_area(
            [rings, original], lambda inside: inside == [True, False]
        ) < 1e-9 * exact.area(original)
        assert tolerance_m > 0 or list(map(set, rings)) == list(map(set, original))
