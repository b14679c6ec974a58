"""A tile export that can resume after being stopped or killed at any point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from groundsill.functions.grids import DETAIL_ZOOM, ZOOMED_TILE, tile_path, z_order
from groundsill.operators.tiles import (
    encode_building_features,
    encode_building_tiles,
    compute_tile_stats,
)
from groundsill.sinks.tables import BatchTable
from groundsill.sinks.tile_files import (
    COMPLETE,
    existing_tiles,
    mark_complete,
    write_tiles,
)
from groundsill.sources.terrain import TerrainSource
from groundsill.storage import Folder


class ResumableExport:
    """A tile export that infers its progress from the output folder, relying on atomic tile writes.

    Footprints and their elevations are first snapshotted under ``_tables``, so later runs neither
    re-read the terrain nor mix two data releases in one folder.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark, self.folder = spark, folder
        self._features = BatchTable(spark, folder.child("_tables/features"))
        self._found_at_start = BatchTable(spark, folder.child("_tables/found_at_start"))

    def is_started(self) -> bool:
        """Return whether :meth:`start` has completed, in this run or an earlier one."""
        return self._features.last_batch() >= 0

    def is_complete(self) -> bool:
        """Return whether every tile has been written."""
        return self.folder.has(COMPLETE)

    def start(
        self, footprints: DataFrame, terrain: TerrainSource, zoom: int = DETAIL_ZOOM
    ) -> None:
        """Snapshot the features to export. No-op if a snapshot already exists."""
        if not self.is_started():
            self._features.replace(encode_building_features(footprints, terrain, zoom))

    def run(
        self, gzipped: bool = True, public: bool = False, stop_at: float | None = None
    ) -> None:
        """Write the pending tiles, then mark the export complete. No-op if it is already complete.

        If ``stop_at`` is set, the run stops after that fraction of the pending tiles' Z-order range,
        so a large export can be split across several runs.
        """
        if self.is_complete():
            return
        self._found_at_start.add(existing_tiles(self.spark, self.folder))
        written_tiles = self._found_at_start.added_in(self._found_at_start.last_batch())
        pending = self._features.read().join(
            written_tiles, list(ZOOMED_TILE), "left_anti"
        )
        if stop_at is not None:
            min_z_order, max_z_order = (
                pending.agg(F.min(z_order()), F.max(z_order())).fillna(0).first()
            )
            pending = pending.filter(
                z_order() <= min_z_order + int(stop_at * (max_z_order - min_z_order))
            )
        write_tiles(
            encode_building_tiles(pending, totals={}), self.folder, gzipped, public
        )
        if stop_at is None:
            mark_complete(self.folder)

    def tiles(self) -> DataFrame:
        """Return each tile's ``path``, statistics and the 1-based ``run`` that wrote it. Requires a complete export."""
        if not self.is_complete():
            raise RuntimeError(f"the export to {self.folder.uri} isn't complete yet")
        n_runs = self._found_at_start.last_batch() + 1
        later_run_counts = self._found_at_start.read().groupBy(*ZOOMED_TILE).count()
        tile_stats = compute_tile_stats(self._features.read()).join(
            later_run_counts, list(ZOOMED_TILE), "left"
        )
        run = expr(f"int({n_runs} - coalesce(count, 0)) AS run")
        return tile_stats.select(tile_path("mvt").alias("path"), "*", run).drop(
            *ZOOMED_TILE, "count"
        )
