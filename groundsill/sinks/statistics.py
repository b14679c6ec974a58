"""Tables of per-footprint elevation ranges, updated incrementally as more terrain arrives."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat, expr, lit, sort_array

from groundsill.functions.geometry import envelope
from groundsill.functions.grids import DEGREE_TILES, TILE, degree_tile_name
from groundsill.operators.keying import with_cells
from groundsill.operators.zonal import TILE_MISSING, compute_elevation_ranges
from groundsill.sinks.sheets import BY_TILE, arranged, filed_by_tile, on_tiles
from groundsill.sinks.tables import BatchTable, KeyedTable
from groundsill.skew import deduplicate
from groundsill.sources.pruning import prune_by_keys
from groundsill.sources.tables import FOOTPRINT_KEY, FOOTPRINT_KEY_IDX_FIRST
from groundsill.sources.terrain import TerrainFiles, TerrainSource
from groundsill.storage import Folder
from groundsill.workspace import materialise

_COLUMNS = (*FOOTPRINT_KEY, "n_pixels", "elevation_min", "elevation_max", "errors")

# A footprint may span several degree tiles. Its statistics are stored under the "home" tile of its north-west corner.
_HOME_TILE_COLUMNS = ("home_sheet", "home_tile")

# Cluster tile boundary footprints within each sheet, so that Parquet's page index can skip the other rows.
_DEGREE_LINE_LAYOUT = ("sheet", "on_degree_line", "tile")
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


class StatisticsTable:
    """A table of each footprint's ``n_pixels``, elevation range, ``errors`` list and ``retried`` flag."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._rows = KeyedTable(spark, folder.child("statistics"), FOOTPRINT_KEY)

    def read(self) -> DataFrame:
        """Return the latest row for each footprint."""
        return self._rows.read()

    def compute(self, footprints: DataFrame, terrain: TerrainSource) -> None:
        """Recompute the whole table from the available terrain."""
        self._rows.replace(
            compute_elevation_ranges(footprints, terrain).selectExpr(
                *_COLUMNS, "false AS retried"
            )
        )

    def retry_failed(self, footprints: DataFrame, terrain: TerrainSource) -> None:
        """Recompute rows with errors from all of ``terrain`` and upsert them. Other rows are not rewritten."""
        failed_keys = self.read().filter("size(errors) > 0").select(*FOOTPRINT_KEY)
        failed_footprints = materialise(
            footprints.join(failed_keys, list(FOOTPRINT_KEY), "left_semi")
        )
        self._rows.add(
            compute_elevation_ranges(failed_footprints, terrain).selectExpr(
                *_COLUMNS, "true AS retried"
            )
        )


class IncrementalStatistics:
    """Elevation ranges for a fixed set of footprints, updated as terrain files arrive.

    Footprints and statistics are both clustered by degree tile, so a batch reads only the rows for its own tiles.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self._footprints = BatchTable(
            spark,
            folder.child("footprints_by_tile"),
            BY_TILE[:1],
            **_SMALL_PAGE_OPTIONS,
        )
        self._rows = KeyedTable(
            spark,
            folder.child("statistics"),
            (*FOOTPRINT_KEY_IDX_FIRST, *_HOME_TILE_COLUMNS),
            _HOME_TILE_COLUMNS[:1],
        )

    @cached_property
    def _filed(self) -> DataFrame:
        """The stored footprints. They are immutable, so their files are listed only once."""
        return self._footprints.read()

    def read(self) -> DataFrame:
        """Return each footprint's ``n_pixels``, elevation range and ``errors`` list."""
        return self._rows.read().select(*_COLUMNS)

    def await_terrain(self, footprints: DataFrame) -> None:
        """Initialise the tables with every terrain tile marked as missing. No-op if already initialised."""
        with_corner_tile = footprints.withColumn("box", envelope()).select(
            "*", *DEGREE_TILES.holding("box.xmin", "box.ymax")
        )
        with_home_tile = filed_by_tile(with_corner_tile).selectExpr(
            *FOOTPRINT_KEY,
            "rings",
            *(
                f"{column} AS {home_column}"
                for column, home_column in zip(BY_TILE, _HOME_TILE_COLUMNS)
            ),
            "floor(box.xmin) != floor(box.xmax) OR ceil(box.ymin) != ceil(box.ymax) AS on_degree_line",
        )
        # A sliver within tolerance of a tile boundary may be assigned to the adjacent tile.
        is_on_boundary = expr("on_degree_line OR tile != home_tile")
        keyed = filed_by_tile(with_cells(with_home_tile, DEGREE_TILES)).withColumn(
            "on_degree_line", is_on_boundary
        )
        self._footprints.add(arranged(keyed, _DEGREE_LINE_LAYOUT), batch=0)
        errors = sort_array(collect_list(concat(lit(TILE_MISSING), degree_tile_name())))
        pending = self._filed.groupBy(*self._rows.key).agg(errors.alias("errors"))
        empty_stats = (
            "0L AS n_pixels",
            "double(NULL) AS elevation_min",
            "double(NULL) AS elevation_max",
        )
        self._rows.add(
            arranged(pending.selectExpr("*", *empty_stats), _HOME_TILE_COLUMNS), batch=0
        )

    def add_terrain(self, files: TerrainFiles, batch: int) -> None:
        """Merge terrain files into the statistics, idempotently per ``batch``. Files must not repeat across batches.

        A missing-tile error remains only if both the stored row and the new result have it. Other errors accumulate.
        """
        tiles = materialise(files.named.select(*TILE))
        matched = on_tiles(self._filed, tiles)
        # Only the few footprints on a tile boundary can be duplicated or have a different home tile.
        boundary_footprints = materialise(
            deduplicate(matched.filter("on_degree_line"), FOOTPRINT_KEY)
        )
        home_tiles = boundary_footprints.select(*_HOME_TILE_COLUMNS).union(
            filed_by_tile(tiles).select(*BY_TILE)
        )
        affected = matched.filter("NOT on_degree_line").union(boundary_footprints)
        new_stats = compute_elevation_ranges(affected, files)
        old_stats = prune_by_keys(self._rows.read(), home_tiles, _HOME_TILE_COLUMNS)
        persistent_errors = f"filter(concat(old.errors, new.errors), error -> NOT startswith(error, '{TILE_MISSING}'))"
        merged = (
            new_stats.alias("new")
            .join(old_stats.alias("old"), list(FOOTPRINT_KEY_IDX_FIRST))
            .selectExpr(
                *self._rows.key,
                "old.n_pixels + new.n_pixels AS n_pixels",
                "least(old.elevation_min, new.elevation_min) AS elevation_min",
                "greatest(old.elevation_max, new.elevation_max) AS elevation_max",
                f"sort_array(array_union(array_intersect(old.errors, new.errors), {persistent_errors})) AS errors",
            )
        )
        self._rows.add(arranged(merged, _HOME_TILE_COLUMNS), batch)
