"""Batch jobs that turn footprints and terrain into tile files, tile bundles or a statistics table."""

from pyspark.sql import DataFrame

from groundsill.functions.grids import DETAIL_ZOOM
from groundsill.operators.tiles import (
    ELEVATION_TOTALS,
    encode_building_features,
    encode_building_tiles,
)
from groundsill.operators.zonal import compute_terrain_summaries
from groundsill.sinks.tables import write_table
from groundsill.sinks.tile_audit import audit_tiles
from groundsill.sinks.tile_files import mark_complete, write_bundles, write_tiles
from groundsill.sources.tables import FOOTPRINT_KEY_IDX_FIRST
from groundsill.sources.terrain import TerrainSource
from groundsill.storage import Folder
from groundsill.workspace import validate_output_folder


def export_tiles(
    footprints: DataFrame,
    terrain: TerrainSource,
    folder: Folder,
    zoom: int = DETAIL_ZOOM,
    gzipped: bool = True,
    public: bool = False,
) -> DataFrame:
    """Write a vector tile file with elevation ranges for every map tile that has footprints.

    Returns each file's ``path``, ``n_features``, ``n_failed`` and elevation range.
    The folder must not already contain tiles.
    """
    validate_output_folder(footprints.sparkSession, folder, fresh=True, public=public)
    written_tiles = write_tiles(
        encode_building_tiles(encode_building_features(footprints, terrain, zoom)),
        folder,
        gzipped,
        public,
    )
    mark_complete(folder)
    return written_tiles.select("path", "n_features", *ELEVATION_TOTALS)


def audit_export(
    footprints: DataFrame,
    terrain: TerrainSource,
    folder: Folder,
    zoom: int = DETAIL_ZOOM,
) -> DataFrame:
    """Compare a folder's gzipped tiles with a fresh export and report missing, corrupt, surplus or stale tiles."""
    return audit_tiles(
        folder,
        encode_building_tiles(
            encode_building_features(footprints, terrain, zoom), totals={}
        ),
    )


def export_bundles(
    footprints: DataFrame,
    terrain: TerrainSource,
    folder: Folder,
    zoom: int = DETAIL_ZOOM,
    public: bool = False,
) -> DataFrame:
    """Write the same tiles as :func:`export_tiles` in zip bundles, and return one row per entry."""
    validate_output_folder(footprints.sparkSession, folder, fresh=True, public=public)
    entries = write_bundles(
        encode_building_tiles(
            encode_building_features(footprints, terrain, zoom), totals={}
        ),
        folder,
        public,
    )
    mark_complete(folder)
    return entries


def write_statistics(
    footprints: DataFrame, terrain: TerrainSource, folder: Folder
) -> DataFrame:
    """Write the ``statistics`` table with each footprint's polygon, histogram, elevation range and errors."""
    summaries = compute_terrain_summaries(footprints, terrain)
    joined_df = footprints.join(summaries.hint("merge"), list(FOOTPRINT_KEY_IDX_FIRST))
    return write_table(
        joined_df.select(*summaries.columns, "rings"), folder, "statistics"
    )
