import math
from collections import Counter
from fractions import Fraction
from itertools import product
from statistics import fmean, median, multimode, pstdev

from groundsill.plans import regions as plans
from tests.support.model import (
    envelopes,
    group_by_key,
    make_region_transform,
    find_intersecting_boxes,
    get_region_value,
    min_max,
)
from tests.support.rows import assert_rows_equal

OUT_OF_EXTENT_ERROR = "Envelope not in RasterSource extent"


def get_ground_values(bands_by_region: dict) -> list:
    return [value for bands in bands_by_region.values() for value in bands[0]]


def newest_first(region):
    return (
        -region.surveyed_at.timestamp() if region.surveyed_at else math.inf
    ), region.region_id


def test_envelope_raster_join(spark, tables, model):
    matches = group_by_key(
        find_intersecting_boxes(envelopes(model.footprints), model.extents)
    )
    expected = [(*key, len(ids), sorted(ids)) for key, ids in matches.items()]
    assert_rows_equal(plans.envelope_raster_join(spark, tables), expected, 2)


def test_region_zonal_minmax(spark, tables, model):
    expected = [
        (
            *key,
            len(get_ground_values(bands_by_region)),
            *min_max(get_ground_values(bands_by_region)),
            "" if bands_by_region else OUT_OF_EXTENT_ERROR,
        )
        for key, bands_by_region in model.region_values.items()
    ]
    assert_rows_equal(plans.region_zonal_minmax(spark, tables), expected, 2)


def iter_band_values(model):
    for key, bands_by_region in model.region_values.items():
        for region_id, bands in bands_by_region.items():
            yield from (
                ((*key, region_id, band), values)
                for band, values in enumerate(bands)
                if values
            )


def test_region_band_statistics(spark, tables, model):
    expected = [
        (
            *key,
            len(values),
            fmean(values),
            pstdev(values),
            median(values),
            min(multimode(values)),
            len(set(values)),
        )
        for key, values in iter_band_values(model)
    ]
    assert_rows_equal(plans.region_band_statistics(spark, tables), expected, 4)


def test_region_band_statistics_supports_band_filter_and_extra_aggregations(
    spark, tables, model
):
    result_df = plans.region_band_statistics(
        spark, tables, bands=[1], further=["max(value) - min(value) AS spread"]
    )
    expected = [
        (*key, max(values) - min(values))
        for key, values in iter_band_values(model)
        if key[-1] == 1
    ]
    assert_rows_equal(
        result_df.select("file", "idx", "region_id", "band", "spread"), expected, 4
    )


def test_best_source_elevation(spark, tables, model):
    expected = []
    for key, (west, south, east, north) in envelopes(model.footprints).items():
        candidates = [
            model.regions[region_id]
            for region_id, bands in model.region_values[key].items()
            if bands[0]
        ]
        candidates = [
            r
            for r in candidates
            if r.xmin <= west and r.ymin <= south and r.xmax >= east and r.ymax >= north
        ]
        if candidates:
            best_id = min(
                candidates,
                key=lambda r: ((r.xmax - r.xmin) / r.n_cols, newest_first(r)),
            ).region_id
            expected.append(
                (
                    *key,
                    "region",
                    best_id,
                    *min_max(model.region_values[key][best_id][0]),
                )
            )
        else:
            summary = model.summaries[key]
            expected.append(
                (
                    *key,
                    "terrain" if summary.values else "none",
                    None,
                    summary.low,
                    summary.high,
                )
            )
    assert_rows_equal(plans.best_source_elevation(spark, tables), expected, 2)


def test_zonal_summary_merge(spark, tables, model):
    expected = []
    for key, summary in model.summaries.items():
        bands_by_region = model.region_values[key]
        values = summary.values + get_ground_values(bands_by_region)
        errors = summary.errors + ([] if bands_by_region else [OUT_OF_EXTENT_ERROR])
        expected.append(
            (
                *key,
                sorted(Counter(values).items()),
                len(values),
                *min_max(values),
                sorted(errors),
            )
        )
    assert_rows_equal(plans.zonal_summary_merge(spark, tables), expected, 2)


def sample_region_on_world_grid(region):
    """Yield ((col, row), value) for each world grid cell where the region has data at the cell centre."""
    to_pixels = make_region_transform(region)
    cols = range(
        math.floor((region.xmin + 180) * 8192), math.ceil((region.xmax + 180) * 8192)
    )
    rows = range(
        math.floor((90 - region.ymax) * 8192), math.ceil((90 - region.ymin) * 8192)
    )
    cols = [
        (col, math.floor(to_pixels(Fraction(2 * col + 1, 16384) - 180, 0)[0]))
        for col in cols
    ]
    rows = [
        (row, math.floor(to_pixels(0, 90 - Fraction(2 * row + 1, 16384))[1]))
        for row in rows
    ]
    for (col, c), (row, r) in product(cols, rows):
        if (
            0 <= c < region.n_cols
            and 0 <= r < region.n_rows
            and (value := get_region_value(region, 0, c, r)) is not None
        ):
            yield (col, row), value


def test_region_mosaic(spark, tables, model):
    tiles = {}
    for region in sorted(model.regions.values(), key=newest_first, reverse=True):
        for (col, row), value in sample_region_on_world_grid(region):
            tiles.setdefault((col // 32, row // 32), {})[row % 32 * 32 + col % 32] = (
                value,
                region.region_id,
            )
    expected = [
        (
            *key,
            [cells.get(k, [None])[0] for k in range(1024)],
            len(cells),
            len({region_id for _, region_id in cells.values()}),
        )
        for key, cells in tiles.items()
    ]
    assert_rows_equal(plans.region_mosaic(spark, tables), expected, 2)


def test_region_terrain_difference(spark, tables, model):
    expected = []
    for region_id, region in model.regions.items():
        diffs = []
        for col, row in product(range(region.n_cols), range(region.n_rows)):
            x = region.xmin + (col + 0.5) * (region.xmax - region.xmin) / region.n_cols
            y = region.ymax - (row + 0.5) * (region.ymax - region.ymin) / region.n_rows
            terrain_value = model.terrain_at(x, y)
            region_value = get_region_value(region, 0, col, row)
            diffs += (
                []
                if None in (terrain_value, region_value)
                else [terrain_value - region_value]
            )
        error_stats = (
            (fmean(diffs), math.sqrt(fmean(d * d for d in diffs)), max(map(abs, diffs)))
            if diffs
            else [None] * 3
        )
        expected.append((region_id, len(diffs), *error_stats))
    assert_rows_equal(plans.region_terrain_difference(spark, tables), expected, 1)
