from itertools import product

from groundsill.operators.zones import find_zone_memberships
from tests.support.odd_tables import make_box
from tests.support.rows import make_input_df, collect_rows


def test_footprints_with_edges_near_join_cell_boundary_are_inside_zone(spark):
    offsets = [
        sign * offset
        for sign in (-1, 1)
        for offset in (0, 1e-13, 1e-12, 5e-12, 1e-11, 1e-10)
    ]
    edge_coords = [
        10.5 + offset - width for offset, width in product(offsets, (0, 1e-4))
    ]
    corners = [
        corner
        for coord in edge_coords
        for corner in ((coord, 10.501), (10.501, coord), (coord, coord))
    ]
    footprints_df = make_input_df(
        spark,
        "footprints",
        [("", idx, [make_box(*corner, 1e-4)]) for idx, corner in enumerate(corners)],
    )
    zones_df = make_input_df(
        spark, "land_zones", [(1, None, [make_box(10.4, 10.4, 0.2)])]
    )
    assert collect_rows(
        find_zone_memberships(footprints_df, zones_df).select("inside")
    ) == [(True,)] * len(corners)
