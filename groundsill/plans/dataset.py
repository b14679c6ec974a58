"""Readers that load a folder's tables in the formats the operators expect."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from groundsill.sources.geojson import validate_features, number_lines
from groundsill.sources.map_features import (
    select_drawable_features,
    clean_ground_points,
    select_zone_polygons,
)
from groundsill.sources.tables import read_table, stream_table
from groundsill.sources.terrain import TerrainFiles


@dataclass(frozen=True)
class Dataset:
    """A folder containing the tables in :data:`groundsill.sources.tables.SCHEMAS`. Only those read need to exist."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_table(self.spark, self.folder, name)

    def footprints(self, all_cores: bool = False) -> DataFrame:
        """Read ``file, idx, rings``. Compute-heavy queries set ``all_cores`` to repartition a small table across cores."""
        return read_table(self.spark, self.folder, "footprints", all_cores)

    def judged_lines(self) -> DataFrame:
        """Return the numbered features of ``feature_lines`` with their ``rings`` and any rejection ``reason``."""
        return validate_features(number_lines(self.table("feature_lines")).features)

    def terrain(self) -> TerrainFiles:
        """Return the terrain files without decoding them."""
        return TerrainFiles(self.table("terrain_files"))

    def regions(self) -> DataFrame:
        """Return the high-resolution rasters, including duplicate and invalid ones."""
        return self.table("raster_regions")

    def zones(self) -> DataFrame:
        """Return the land zones that have a polygon."""
        return select_zone_polygons(
            read_table(self.spark, self.folder, "land_zones", all_cores=True)
        )

    def features(self) -> DataFrame:
        """Return the deduplicated, drawable map features."""
        return select_drawable_features(self.table("map_features"))

    def points(self) -> DataFrame:
        """Return the deduplicated ground points that have valid coordinates."""
        return clean_ground_points(self.table("ground_points"))
