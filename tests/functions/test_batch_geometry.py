"""Test batch geometry against exact rational arithmetic, on a coarse lattice where shapes touch in every way."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundsill.functions import cover, intersection, overlay, validity
from groundsill.functions.batches import label_components, slice_by_cost
from groundsill.functions.grids import Grid
from groundsill.functions.shapes import Shapes
from tests.support import exact

RINGS = pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
GRID = Grid(2, 0, 10, 8, n_cols=4, n_rows=4)

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

points = st.tuples(st.integers(0, 12), st.integers(0, 12))
rings = st.lists(points, min_size=3, max_size=6).map(
    lambda vertices: vertices + vertices[:1]
)
triangles = st.lists(points, min_size=3, max_size=3).map(
    lambda vertices: vertices + vertices[:1]
)
squares_with_holes = st.lists(triangles, min_size=1, max_size=3).map(
    lambda holes: [[(0, 0), (12, 0), (12, 12), (0, 12), (0, 0)], *holes]
)
any_polygons = st.one_of(st.lists(rings, min_size=1, max_size=2), squares_with_holes)


def valid_only(polygons):
    return [polygon for polygon in polygons if exact.is_valid(exact.exactly(polygon))]


valid_polygons = st.lists(
    st.one_of(any_polygons, triangles.map(lambda ring: [ring])), min_size=4
).map(valid_only)


def make_shapes(polygons):
    return Shapes.from_arrow(pa.array(polygons, RINGS))


def in_cells(parts):
    return [
        [(Fraction(x - 2, 2), Fraction(8 - y, 2)) for x, y in part] for part in parts
    ]


def filter_to_grid(cells):
    return {(col, row) for col, row in cells if 0 <= col < 4 and 0 <= row < 4}


def runs_to_cells(runs, shape_idx):
    cells = [
        ((col, row), coverage)
        for k, row, start, end, coverage in zip(*runs)
        if k == shape_idx
        for col in range(start, end + 1)
    ]
    assert len(dict(cells)) == len(cells)
    return dict(cells)


def pieces_from_arrow(column):
    return [
        [[[(p["x"], p["y"]) for p in ring] for ring in part] for part in row]
        for row in column.to_pylist()
    ]


def assert_pieces_fill(parts, expected_area, should_contain):
    parts = [exact.exactly(part) for part in parts]
    assert all(exact.is_valid(part) for part in parts)
    assert float(sum(map(exact.area, parts))) == pytest.approx(
        float(expected_area), abs=1e-9
    )
    for a, b in combinations(parts, 2):
        assert all(
            len(exact.segment_intersections(e, f)) < 2
            for e in exact.segments(a)
            for f in exact.segments(b)
        )
    for k in range(40):
        point = (
            Fraction(k * 7919 % 1201, 100) + Fraction(1, 997),
            Fraction(k * 6101 % 1201, 100) + Fraction(1, 991),
        )
        assert sum(
            exact.contains_point(part, point) for part in parts
        ) == should_contain(point)


@property_test_settings
@given(st.lists(any_polygons))
def test_validity_follows_simple_features_rules(polygons):
    assert validity._compute_validity_mask(make_shapes(polygons)).tolist() == [
        exact.is_valid(exact.exactly(p)) for p in polygons
    ]


@property_test_settings
@given(valid_polygons)
def test_polygon_rasterisation_and_coverage_match_reference(polygons):
    frames = cover.Frames.of_grid(GRID, len(polygons))
    raster_runs = cover.rasterise_shapes(
        make_shapes(polygons), frames, np.full(len(polygons), cover.POLYGONS)
    )
    coverage_runs = cover.compute_coverage_runs(make_shapes(polygons), frames)
    for k, polygon in enumerate(polygons):
        expected = exact.polygon_cells(in_cells(polygon))
        expected = {cell: expected[cell] for cell in filter_to_grid(expected)}
        assert {
            cell: coverage == 1
            for cell, coverage in runs_to_cells(raster_runs, k).items()
        } == {cell: coverage == 1 for cell, coverage in expected.items()}
        assert runs_to_cells(coverage_runs, k) == pytest.approx(
            {cell: float(coverage) for cell, coverage in expected.items()}
        )


@property_test_settings
@given(
    st.lists(st.lists(st.lists(points, min_size=2, max_size=5), min_size=1, max_size=2))
)
def test_line_and_point_rasterisation_matches_reference(features):
    frames = cover.Frames.of_grid(GRID, len(features))
    line_runs = cover.rasterise_shapes(
        make_shapes(features), frames, np.full(len(features), cover.LINES)
    )
    point_runs = cover.rasterise_shapes(
        make_shapes(features), frames, np.full(len(features), cover.POINTS)
    )
    for k, lines in enumerate(map(in_cells, features)):
        assert set(runs_to_cells(line_runs, k)) == filter_to_grid(
            exact.line_cells(lines)
        )
        assert set(runs_to_cells(point_runs, k)) == filter_to_grid(
            (math.floor(x), math.floor(y)) for line in lines for x, y in line
        )


@property_test_settings
@given(valid_polygons)
def test_intersection_area_and_intersects_match_reference(polygons):
    left = polygons
    right = polygons[1:] + polygons[:1]
    pairs = [(exact.exactly(a), exact.exactly(b)) for a, b in zip(left, right)]
    areas = intersection._compute_intersection_areas(
        make_shapes(left), make_shapes(right)
    )
    assert areas.tolist() == pytest.approx(
        [float(exact.overlay_area(pair, all)) for pair in pairs], abs=1e-11
    )
    assert intersection._compute_intersects_mask(
        make_shapes(left), make_shapes(right)
    ).tolist() == [exact.intersects(*pair) for pair in pairs]


@property_test_settings
@given(st.lists(any_polygons, min_size=1, max_size=4))
def test_polygonise_builds_valid_polygons_from_arbitrary_rings(polygons):
    for polygon, parts in zip(
        map(exact.exactly, polygons),
        pieces_from_arrow(overlay._polygonise_even_odd(pa.array(polygons, RINGS))),
    ):
        assert_pieces_fill(
            parts,
            exact.overlay_area([polygon], any),
            lambda point: exact.contains_point(polygon, point),
        )


@property_test_settings
@given(valid_polygons)
def test_union_is_valid_and_covers_same_area_as_inputs(polygons):
    groups = [polygons[:3], [], polygons[2:6]]
    for group, parts in zip(
        groups,
        pieces_from_arrow(overlay._cascaded_union(pa.array(groups, pa.list_(RINGS)))),
    ):
        members = [exact.exactly(polygon) for polygon in group]
        assert_pieces_fill(
            parts,
            exact.overlay_area(members, any),
            lambda point: any(exact.contains_point(m, point) for m in members),
        )


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_components_are_labelled_by_min_node_id(edges):
    expected = list(range(30))
    for a, b in edges:
        merged_labels = {expected[a], expected[b]}
        expected = [
            min(merged_labels) if label in merged_labels else label
            for label in expected
        ]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    assert label_components(30, a, b).tolist() == expected


def test_slice_by_cost_covers_each_item_once_and_isolates_expensive_items():
    slices = list(slice_by_cost(np.array([4, 4, 4, 50, 1, 0, 1]), budget=10))
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 4), (4, 7)]
    assert list(slice_by_cost(np.array([], np.int64))) == []
