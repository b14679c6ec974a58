"""Schemas and readers for the input tables, each a Parquet file or folder at ``{data_dir}/{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from groundsill.functions.geometry import RINGS

# A footprint is identified by its source file and its index in that file, never by its geometry.
FOOTPRINT_KEY = ("file", "idx")

# The same key reordered for sorting, which is much faster when the leading column has high cardinality.
FOOTPRINT_KEY_IDX_FIRST = ("idx", "file")

SCHEMAS = {
    "load_list": "uri string, layer string",
    "source_files": "file string, modified_at timestamp, content binary",
    "feature_lines": "file string, line_no bigint, line string, sent_at timestamp, arrived_at timestamp",
    "footprints": f"file string, idx bigint, rings {RINGS}",
    "footprint_edits": (
        f"edit_id bigint, file string, idx bigint, op string, rings {RINGS}, edited_at timestamp, arrived_at timestamp"
    ),
    "footprint_reviews": "review_id bigint, file string, idx bigint, is_building boolean, reviewed_at timestamp",
    "terrain_files": "path string, modified_at timestamp, content binary",
    "raster_regions": (
        "region_id bigint, surveyed_at timestamp, xmin double, ymin double, xmax double, ymax double,"
        " n_cols int, n_rows int, nodata float, bands array<array<float>>"
    ),
    "map_features": (
        f"feature_id bigint, kind string, members array<{RINGS}>,"
        " attributes array<struct<name:string, text:string, number:double>>"
    ),
    "land_zones": f"zone_id bigint, name string, rings {RINGS}",
    "ground_points": "point_id bigint, x double, y double, measured_m double, measured_at timestamp",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, all_cores: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    With ``all_cores``, a table whose input splits would leave most cores idle is repartitioned across
    all of them. This helps when per-row computation is expensive, and never shuffles a large table.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if all_cores and 4 * df.rdd.getNumPartitions() <= n_cores:
        return df.repartition(n_cores, *df.columns[:2])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1 << 36
) -> DataFrame:
    """Read an input table as a Parquet file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
