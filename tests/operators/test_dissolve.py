import pytest

from groundsill.operators.dissolve import dissolve
from tests.support import exact
from tests.support.odd_tables import STEP_DEGREES, make_box
from tests.support.rows import make_input_df, collect_rows


def test_adjacent_footprints_exceeding_fan_in_dissolve_into_one_rectangle(spark):
    footprints_df = make_input_df(
        spark,
        "footprints",
        [("/row", k, [make_box(0.5 + k % 30 * STEP_DEGREES, 0.5)]) for k in range(60)],
    )
    dissolved_df = dissolve(
        footprints_df.selectExpr(
            "*", "double(idx) AS elevation_min", "double(idx) AS elevation_max"
        ),
        fan_in=6,
    )
    ((leader, n_members, polygons, union_share, elevation_min, elevation_max),) = (
        collect_rows(dissolved_df)
    )
    assert (leader, n_members, union_share, elevation_min, elevation_max) == (
        ("/row", 0),
        60,
        pytest.approx(0.5),
        0,
        59,
    )
    assert [[len(ring) for ring in polygon] for polygon in polygons] == [[5]]
    assert exact.envelope(polygons[0]) == (
        0.5,
        0.5,
        0.5 + 30 * STEP_DEGREES,
        0.5 + STEP_DEGREES,
    )
