"""Export footprints and their elevations as newline-delimited GeoJSON that can be re-ingested."""

from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, replace, shiftright, to_json

from groundsill.sources.geojson import LINE_BREAKS
from groundsill.storage import Folder
from groundsill.workspace import validate_output_folder

_FEATURE_SCHEMA = (
    "geometry struct<coordinates: array<array<array<double>>>>,"
    " properties struct<file: string, idx: bigint, errors: string, elevation_min: double, elevation_max: double>"
)
_PART_BITS = 15


def write_geojson(footprints: DataFrame, output: Folder) -> None:
    """Write one line per footprint, partitioned by source file. ``output`` must be an unused folder.

    ``footprints`` has columns ``file, idx, rings, errors, elevation_min, elevation_max``. Null fields are omitted.
    """
    validate_output_folder(footprints.sparkSession, output, fresh=True)
    line = to_json(
        expr(
            "named_struct('type', 'Feature', 'geometry', named_struct('type', 'Polygon',"
            " 'coordinates', transform(rings, ring -> transform(ring, p -> array(p.x, p.y)))),"
            " 'properties', struct(file, idx, errors, elevation_min, elevation_max))"
        ),
        {"ignoreNullFields": "true"},
    )
    # Escape non-ASCII line breaks: JSON allows them in strings, but ingest would not parse the line as a feature.
    for line_break in filterfalse(str.isascii, LINE_BREAKS):
        line = replace(line, lit(line_break), lit(f"\\u{ord(line_break):04x}"))
    # File names are arbitrary text, so sanitise and truncate them, then append a hash for uniqueness.
    partition_value = expr(
        "concat(right(regexp_replace(file, '[^A-Za-z0-9.]+', '_'), 80), '-', md5(file))"
    )
    # Rebalancing keeps a small source file in one output file, and splits a large one over many tasks.
    rebalanced = footprints.withColumn("part", shiftright("idx", _PART_BITS)).hint(
        "rebalance", "file", "part"
    )
    rebalanced.select(
        partition_value.alias("source"), line.alias("line")
    ).write.partitionBy("source").mode("append").text(output.uri)


def read_geojson(spark: SparkSession, uri: str) -> DataFrame:
    """Read the output of :func:`write_geojson` back into its original rows."""
    features = (
        spark.read.schema(_FEATURE_SCHEMA)
        .options(mode="FAILFAST", recursiveFileLookup=True)
        .json(uri)
    )
    return features.selectExpr(
        "properties.file",
        "properties.idx",
        "transform(geometry.coordinates, ring -> transform(ring, p -> named_struct('x', p[0], 'y', p[1]))) AS rings",
        "properties.errors",
        "properties.elevation_min",
        "properties.elevation_max",
    )
