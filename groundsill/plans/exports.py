"""Jobs that publish footprints and map features as tiles, bundles, GeoJSON or a spatially clustered table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groundsill.functions.grids import DETAIL_ZOOM, ZOOMED_TILE
from groundsill.jobs import export_bundles, export_tiles
from groundsill.operators.tiles import (
    KIND_TOTALS,
    MEMBERS,
    encode_building_features,
    encode_building_tiles,
    feature_tiles,
    find_untiled_features,
    with_attributes,
)
from groundsill.plans.dataset import Dataset
from groundsill.sinks.geojson import read_geojson, write_geojson
from groundsill.sinks.ingest import ingest_listed
from groundsill.sinks.resumable import ResumableExport
from groundsill.sinks.spatial_store import MapWindow, SpatialStore
from groundsill.sinks.tables import resolve_output_folder, write_table
from groundsill.sinks.tile_files import mark_complete, publish, write_tiles
from groundsill.sources.map_features import select_undrawable_features

DEFAULT_LAYERS = ("Velundra", "Orbundra", "Quenundra")
DEFAULT_WINDOW = MapWindow(xmin=-95.5475, ymin=38.3, xmax=-95.3, ymax=38.4525)


def elevation_tiles_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layers: Sequence[str] = (),
    gzipped: bool = True,
) -> DataFrame:
    """Run the main job: build a folder of vector tiles with elevation ranges from the listed archives and the terrain.

    Returns one row per file written. Invalid entries, files and features never fail the job; they
    are stored with their rejection reasons under ``_tables``.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "tiles", fresh=True)
    ingested = ingest_listed(
        dataset.table("load_list"),
        folder.sub("_tables"),
        layers,
        dataset.table("source_files"),
    )
    return export_tiles(ingested.footprints, dataset.terrain(), folder, gzipped=gzipped)


def layer_tiles_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layers: Sequence[str] = DEFAULT_LAYERS,
) -> DataFrame:
    """Run the main job for the given layers only, writing uncompressed tiles. Other layers' files aren't opened."""
    return elevation_tiles_job(spark, data_dir, output, layers, gzipped=False)


def tile_payload_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the encoded tiles to a table for serving or export, one row per tile with its footprint keys."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "tile-table")
    tiles = encode_building_tiles(
        encode_building_features(dataset.footprints(), dataset.terrain()), MEMBERS
    )
    return write_table(
        tiles.select(*ZOOMED_TILE, "members", "n_features", "payload"), folder, "tiles"
    )


def tile_bundle_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tiles as Z-ordered zip bundles to avoid millions of small files, and return one row per entry."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "bundles", fresh=True)
    return export_bundles(dataset.footprints(), dataset.terrain(), folder)


def object_store_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish gzipped tiles and their bundles with public read access, and list the objects with their headers.

    ``output`` is a bucket and prefix such as ``s3://maps/buildings``, or a folder, where files have no headers.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "published", fresh=True, public=True)
    return publish(
        encode_building_tiles(
            encode_building_features(dataset.footprints(), dataset.terrain()), totals={}
        ),
        folder,
    )


def tile_export_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Interrupt a tile export halfway, resume it in a second run, and report which run wrote each tile."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "resumed-tiles")
    interrupted = ResumableExport(spark, folder)
    interrupted.start(dataset.footprints(), dataset.terrain())
    interrupted.run(stop_at=0.5)
    resumed = ResumableExport(spark, folder)
    resumed.run()
    return resumed.tiles()


def feature_pyramid_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_zoom: int = 10,
    max_zoom: int = DETAIL_ZOOM,
) -> DataFrame:
    """Write all six kinds of map feature as a pyramid of uncompressed vector tiles, and list the files.

    Features that can't be drawn or are entirely out of bounds are stored with their rejection reasons under ``_tables``.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "feature-tiles", fresh=True)
    rejected_features = select_undrawable_features(
        dataset.table("map_features")
    ).unionByName(find_untiled_features(dataset.features()))
    write_table(rejected_features, folder.sub("_tables"), "left_out")
    written_tiles = write_tiles(
        feature_tiles(dataset.features(), min_zoom, max_zoom), folder, gzipped=False
    )
    mark_complete(folder)
    return written_tiles.select("path", "zoom", *KIND_TOTALS)


def geojson_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the footprints and their elevations as line-delimited GeoJSON, then read them back and return them."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "geojson", fresh=True)
    write_geojson(
        with_attributes(dataset.footprints(), dataset.footprints(), dataset.terrain()),
        folder,
    )
    return read_geojson(spark, folder.uri)


def spatial_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: MapWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write all footprints to a spatially clustered table, then query one map window, skipping irrelevant files."""
    store = SpatialStore(
        spark, resolve_output_folder(spark, output, "by-place").child("footprints")
    )
    store.write(Dataset(spark, data_dir).footprints())
    return store.fetch(window)
