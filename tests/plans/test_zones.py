import math
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from groundsill.plans import zones as plans
from tests.support import exact
from tests.support.model import (
    RADIUS,
    envelopes,
    ground_area,
    map_tiles,
    find_intersecting_boxes,
    transform_points,
)
from tests.support.rows import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def memberships(model) -> list[tuple]:
    zones = {zone_id: exact.exactly(rings) for zone_id, rings in model.zones.items()}
    matches = []
    borders = {
        zone_id: np.array(exact.segments(rings))
        for zone_id, rings in model.zones.items()
    }
    for key, zone_id in find_intersecting_boxes(
        envelopes(model.footprints), envelopes(model.zones)
    ):
        rings, box, border = (
            model.footprints[key],
            exact.envelope(model.footprints[key]),
            borders[zone_id],
        )
        if (
            ((border.min(axis=1) <= box[2:]) & (border.max(axis=1) >= box[:2]))
            .all(axis=1)
            .any()
        ):
            rings = exact.exactly(rings)
            clipped_zone = exact.clip(zones[zone_id], *exact.envelope(rings))
            overlap_fraction = exact.overlay_area(
                [rings, clipped_zone], all
            ) / exact.area(rings)
        else:
            overlap_fraction = exact.contains_point(model.zones[zone_id], rings[0][0])
        matches += [(*key, zone_id, overlap_fraction == 1)] if overlap_fraction else []
    return matches


def test_footprint_zone_join(spark, tables, memberships):
    assert_rows_equal(plans.footprint_zone_join(spark, tables), memberships, 3)


def test_zone_flood_exposure(spark, tables, model, memberships):
    expected = []
    for zone_id, level in product(model.zones, (0, 2, 5, 10)):
        min_elevations = {
            row[:2]: model.summaries[row[:2]].low
            for row in memberships
            if row[2] == zone_id
        }
        areas = [
            ground_area(model.footprints[key])
            for key, low in min_elevations.items()
            if low is not None and low <= level
        ]
        expected.append(
            (
                zone_id,
                level,
                len(min_elevations),
                list(min_elevations.values()).count(None),
                len(areas),
                sum(areas),
            )
        )
    assert_rows_equal(
        plans.zone_flood_exposure(spark, tables), expected, 2, tolerance=1e-7
    )


def test_zone_elevation_summary(spark, tables, model):
    expected = []
    for zone_id, s in model.zone_summaries.items():
        n_inside = sum(
            pixel.share == 1 and pixel.value is not None for pixel in s.pixels
        )
        counts = len(s.values), len(s.pixels) - len(s.values), n_inside
        expected.append(
            (
                zone_id,
                *counts,
                s.low,
                s.high,
                fmean(s.values) if s.values else None,
                ", ".join(s.errors),
            )
        )
    assert_rows_equal(plans.zone_elevation_summary(spark, tables), expected, 1)


def test_approx_zone_histogram(spark, tables, model):
    rows = collect_rows(plans.approx_zone_histogram(spark, tables))
    summaries = model.zone_summaries
    expected = [
        (zone_id, len(s.values), s.low, s.high)
        for zone_id, s in summaries.items()
        if s.values
    ]
    assert_rows_equal([row[:4] for row in rows], expected, 1)
    for zone_id, _, low, high, bins in rows:
        elevations, counts = zip(*bins)
        assert len(bins) <= 80 and min(counts) > 0
        assert (
            low <= elevations[0]
            and elevations[-1] <= high
            and (np.diff(elevations) > 0).all()
        )
        errors = np.repeat(elevations, counts) - sorted(summaries[zone_id].values)
        assert np.abs(errors).mean() <= 0.02 * (high - low)


def test_tile_clipping(spark, tables, model):
    rows = collect_rows(plans.tile_clipping(spark, tables))
    coverages = {key: map_tiles(rings) for key, rings in model.zones.items()}
    expected = [
        (key, *tile, float(fraction))
        for key, coverage in coverages.items()
        for tile, fraction in coverage.items()
    ]
    assert_rows_equal([(*row[:3], row[4]) for row in rows], expected, 3)
    tile_size = 2 * math.pi * RADIUS / 2**15
    for _, col, row, parts, fraction in rows:
        assert 0 < fraction <= 1 and all(
            exact.is_valid(exact.exactly(part)) for part in parts
        )
        local_parts = [
            transform_points(
                part,
                lambda x, y: (x / tile_size + 2**14 - col, 2**14 - y / tile_size - row),
            )
            for part in parts
        ]
        assert sum(map(exact.area, local_parts)) == pytest.approx(fraction, abs=1e-9)
        assert all(
            -1e-9 <= bound <= 1 + 1e-9
            for part in local_parts
            for bound in exact.envelope(part)
        )
