"""Test that the peak memory of Arrow UDFs does not grow with the number of points in a batch."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from groundsill.functions import intersection
from groundsill.functions.shapes import Shapes

N_DISCS, N_POINTS = 400, 2_000
QUARTER_BBOX = pa.scalar(
    (0, 0, 2, 2),
    pa.struct(dict.fromkeys(("xmin", "ymin", "xmax", "ymax"), pa.float64())),
)


@pytest.fixture(autouse=True)
def plain_functions(monkeypatch):
    """Patch out ``arrow_udf`` so the column functions take and return Arrow arrays."""
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func_or_type, *_: (
            func_or_type if callable(func_or_type) else lambda func: func
        ),
    )


@pytest.fixture
def discs():
    angles = np.tile(np.append(np.linspace(0, 2 * np.pi, N_POINTS)[:-1], 0), N_DISCS)
    disc_ids = np.arange(N_DISCS)
    return Shapes(
        np.cos(angles), np.sin(angles), np.repeat(disc_ids, N_POINTS), disc_ids, N_DISCS
    ).to_arrow()


def run_with_peak_memory_mb(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_clipping_many_large_polygons_uses_bounded_memory(discs):
    clipped, peak_mb = run_with_peak_memory_mb(
        intersection.clip_to_box, discs, pa.array([QUARTER_BBOX] * N_DISCS)
    )
    assert (
        Shapes.from_arrow(clipped).areas()
        == pytest.approx([np.pi / 4] * N_DISCS, rel=1e-4)
        and peak_mb < 25
    )


def test_clipping_large_polygon_to_many_or_zero_boxes_uses_bounded_memory(discs):
    boxes = pa.array([[], [QUARTER_BBOX] * N_DISCS])
    clipped, peak_mb = run_with_peak_memory_mb(
        intersection.clip_to_boxes, discs[:2], boxes
    )
    assert (
        Shapes.from_arrow(clipped[1].values).areas()
        == pytest.approx([np.pi / 4] * N_DISCS, rel=1e-4)
        and peak_mb < 25
    )
    assert intersection.clip_to_boxes(discs[:1], boxes[:1]).to_pylist() == [[]]


def test_intersecting_footprints_with_many_large_zones_uses_bounded_memory(discs):
    footprint = [
        [{"x": x / 8, "y": y / 8} for x, y in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
    ]
    areas, peak_mb = run_with_peak_memory_mb(
        intersection.shared_areas, pa.array([footprint] * N_DISCS), discs
    )
    assert (
        areas.field("common").to_pylist() == pytest.approx([1 / 64] * N_DISCS)
        and peak_mb < 25
    )
