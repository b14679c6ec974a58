"""Spatially partitioned footprint storage, so that a bounding box query reads only a few files."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from groundsill.functions.geometry import box_within, envelope
from groundsill.functions.grids import Grid, spatial_sort_key
from groundsill.functions.sql import sql_double
from groundsill.operators.keying import with_cells
from groundsill.sinks.tables import BatchTable
from groundsill.sources.tables import FOOTPRINT_KEY, FOOTPRINT_KEY_IDX_FIRST

ROWS_PER_FILE = 500_000

# Footprints are partitioned by the sheet (one-degree cell) that contains their south-west corner.
# Those wider or taller than _MAX_OVERHANG degrees go to a separate partition that every query reads.
_MAX_OVERHANG = 1 / 16
_OVERSIZE_PARTITION = 999


class MapWindow(NamedTuple):
    """A bounding box in degrees."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


class SpatialStore:
    """A table partitioned by sheet, with files of bounded size that each cover a contiguous Z-order range."""

    def __init__(
        self, spark: SparkSession, uri: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self._table = BatchTable(
            spark, uri, ["sheet_x", "sheet_y"], maxRecordsPerFile=rows_per_file
        )

    def write(self, footprints: DataFrame) -> None:
        """Write each footprint once. Range partitioning handles skew by splitting dense areas across tasks."""
        is_oversize = f"greatest(box.xmax - box.xmin, box.ymax - box.ymin) > {sql_double(_MAX_OVERHANG)}"
        keyed = footprints.select(
            *FOOTPRINT_KEY, "rings", envelope().alias("box")
        ).select(
            "*",
            *(
                expr(
                    f"if({is_oversize}, {_OVERSIZE_PARTITION}, int(floor(box.{axis}min))) AS sheet_{axis}"
                )
                for axis in "xy"
            ),
            spatial_sort_key("box.xmin", "box.ymin").alias("place"),
        )
        sort_columns = ["sheet_x", "sheet_y", "place", *FOOTPRINT_KEY_IDX_FIRST]
        clustered = (
            keyed.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .drop("place")
        )
        self._table.replace(clustered)

    def fetch(self, window: MapWindow) -> DataFrame:
        """Return the footprints that overlap the window. ``inside`` flags those whose envelope is fully contained.

        Prunes partitions by sheet and row groups by envelope statistics, then tests the exact polygons.
        """
        xmin, ymin, xmax, ymax = map(sql_double, window)
        partition_filter = " AND ".join(
            f"sheet_{axis} BETWEEN {math.floor(low - _MAX_OVERHANG)} AND {math.floor(high)}"
            for axis, low, high in (
                ("x", window.xmin, window.xmax),
                ("y", window.ymin, window.ymax),
            )
        )
        candidates = (
            self._table.read()
            .filter(f"sheet_x = {_OVERSIZE_PARTITION} OR ({partition_filter})")
            .filter(
                f"box.xmin < {xmax} AND box.xmax > {xmin} AND box.ymin < {ymax} AND box.ymax > {ymin}"
            )
        )
        window_box = f"named_struct('xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax})"
        overlapping = with_cells(candidates, Grid(*window, n_cols=1, n_rows=1))
        return overlapping.select(
            *FOOTPRINT_KEY, "rings", box_within("box", window_box).alias("inside")
        )
