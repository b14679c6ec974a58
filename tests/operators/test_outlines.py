import math
from unittest.mock import Mock

import pytest

from groundsill.functions import overlay
from groundsill.operators import outlines
from groundsill.operators.dissolve import dissolve
from groundsill.operators.outlines import (
    repair_polygons,
    generalise_built_up_areas,
    simplify_polygons_by_zoom,
)
from tests.support import exact
from tests.support.odd_tables import make_box, close_ring
from tests.support.rows import make_input_df, collect_rows

# Size of one screen pixel at zoom 10 at the equator.
PIXEL_DEGREES, PIXEL_M = 360 / 2**18, 152.87


def make_circle_polygon(x, radius, first=0):
    angles = (math.tau * ((first + step) % 360) / 360 for step in range(360))
    return [
        close_ring(
            *(
                (x + radius * math.cos(angle), radius * math.sin(angle))
                for angle in angles
            )
        )
    ]


def test_simplify_removes_most_vertices_without_crossing_adjacent_or_nested_zones(
    spark,
):
    zones = {
        "alone": make_circle_polygon(0, 0.1),
        "copy": make_circle_polygon(0, 0.1, first=17),
        "around": [make_box(-0.5, -0.5, 1), make_circle_polygon(0, 0.1)[0]],
        "outer": make_circle_polygon(2, 0.1),
        "inner": make_circle_polygon(2, 0.1 - PIXEL_DEGREES / 5, first=11),
        "tiny": make_circle_polygon(4, 1e-6),
    }
    zones_df = make_input_df(
        spark,
        "land_zones",
        [(k, name, rings) for k, (name, rings) in enumerate(zones.items())],
    )
    rows = collect_rows(
        simplify_polygons_by_zoom(zones_df, 10, 14)
        .filter("zoom = 10")
        .select("name", "tolerance_m", "rings")
    )
    tolerance, simplified = ({row[0]: row[k] for row in rows} for k in (1, 2))
    assert len(simplified["alone"][0]) < 40 and tolerance["alone"] == pytest.approx(
        PIXEL_M, rel=1e-3
    )
    assert (
        exact.area(zones["alone"]) - exact.area(simplified["alone"])
        < math.tau * 0.1 * PIXEL_DEGREES
    )
    assert simplified["copy"] == simplified["alone"]
    assert exact.overlay_area([simplified["alone"], simplified["around"]], all) < 1e-15
    assert (
        exact.overlay_area(
            [simplified["inner"], simplified["outer"]],
            lambda inside: inside == [True, False],
        )
        < 1e-15
    )
    assert (
        0 < tolerance["outer"] < tolerance["inner"]
        and len(simplified["outer"][0]) < 180
    )
    assert (tolerance["tiny"], simplified["tiny"]) == (0, zones["tiny"])


def test_unresolved_intersections_return_null_without_affecting_other_rows(
    spark, monkeypatch
):
    # Allow only one pass, so every intersection simulates one that double precision can't resolve.
    monkeypatch.setattr(overlay, "_MAX_SPLIT_PASSES", 1)
    bow_tie = close_ring((0, 0), (1, 1), (1, 0), (0, 1))
    spiked = close_ring((0, 0), (1, 0), (2, 0), (1, 0), (1, 1))
    repaired_df = repair_polygons(
        make_input_df(spark, "footprints", [("", 1, [bow_tie]), ("", 2, [spiked])])
    )
    assert sorted(
        collect_rows(repaired_df.selectExpr("idx", "size(pieces)", "area_ratio"))
    ) == [(1, None, None), (2, 1, 0.25)]

    corners = [(0, 0), (2**-11, 2**-11), (1, 0), (1 + 2**-10, 0)]
    footprints_df = make_input_df(
        spark,
        "footprints",
        [("", idx, [make_box(*corner, 2**-10)]) for idx, corner in enumerate(corners)],
    )
    dissolved_df = dissolve(
        footprints_df.selectExpr("*", "0D AS elevation_min", "0D AS elevation_max")
    )
    result_df = dissolved_df.selectExpr(
        "leader.idx", "n_members", "size(pieces)", "union_share"
    )
    assert sorted(collect_rows(result_df)) == [(0, 2, None, None), (2, 2, 1, 1)]


def test_generalise_scales_partitions_with_footprint_count_without_changing_result(
    spark, monkeypatch
):
    footprints_df = make_input_df(
        spark,
        "footprints",
        [("", idx, [make_box(idx * 7e-4, 0.3, 5e-4)]) for idx in range(60)],
    )
    expected = sorted(collect_rows(generalise_built_up_areas(footprints_df, 10, 14)))
    monkeypatch.setattr(outlines, "_FOOTPRINTS_PER_TASK", 10)
    generalised_df = generalise_built_up_areas(footprints_df, 10, 14)
    assert (
        generalised_df.rdd.getNumPartitions() == 6
        and sorted(collect_rows(generalised_df)) == expected
    )


def test_nested_zone_join_does_not_replicate_rings_per_cell(spark, monkeypatch):
    join_spy = Mock(wraps=outlines.join_boxes)
    monkeypatch.setattr(outlines, "join_boxes", join_spy)
    simplify_polygons_by_zoom(
        make_input_df(
            spark,
            "land_zones",
            [
                (1, None, make_circle_polygon(0, 0.5)),
                (2, None, make_circle_polygon(0, 0.1)),
            ],
        ),
        14,
        14,
    )
    left_df, _, right_df, *_ = join_spy.call_args.args
    assert not [
        dtype for _, dtype in left_df.dtypes + right_df.dtypes if "array" in dtype
    ]
