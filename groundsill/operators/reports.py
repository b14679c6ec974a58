"""Reports per source file, built from the output of :func:`groundsill.operators.zonal.compute_elevation_ranges`.

Footprints may be heavily skewed towards one file. Totals and sketches use partial aggregation,
and rank limits are applied within each task before the shuffle, so no task processes a whole file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from groundsill.operators.tiles import footprint_status
from groundsill.workspace import materialise

# The quantile sketch's rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_elevation_report(ranges: DataFrame) -> DataFrame:
    """Report footprint counts by status, elevation range and mean relief, per file and overall (null file)."""
    # Grouping sets emit no grand total for empty input, so add a placeholder row that affects no aggregate.
    placeholder = ranges.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "string(NULL) AS file"
    )
    return (
        ranges.withColumn("status", footprint_status())
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("file")
        .agg(
            expr("count(status) AS n_footprints"),
            *(
                expr(f"count_if(status = '{status}') AS n_{status}")
                for status in ("ok", "blank", "failed")
            ),
            expr("min(elevation_min) AS elevation_min"),
            expr("max(elevation_max) AS elevation_max"),
            expr("avg(elevation_max - elevation_min) AS relief_mean"),
            expr("grouping(file) = 1 AS is_total"),
        )
        .filter("is_total OR n_footprints > 0")
        .drop("is_total")
    )


def select_top_by_relief(ranges: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` footprints per file by relief, excluding those with errors or zero relief."""
    relief_window = Window.partitionBy("file").orderBy(desc("relief"), "idx")
    return (
        ranges.withColumn("relief", expr("elevation_max - elevation_min"))
        .filter("relief > 0 AND size(errors) = 0")
        .withColumn("rank", row_number().over(relief_window))
        .select("file", "rank", "idx", "elevation_min", "elevation_max", "relief")
        .filter(f"rank <= {top_n}")
    )


def estimate_elevation_quantiles(
    ranges: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``elevation_min`` per file and overall (null file), without interpolation."""
    quantiles = percentile_approx(
        "elevation_min", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        ranges.filter("elevation_min IS NOT NULL")
        .rollup("file")
        .agg(expr("count(*) AS n_values"), quantiles.alias("all"))
        .selectExpr("*", "posexplode(all) AS (position, elevation)")
        .selectExpr(
            "file",
            f"array({', '.join(map(str, percentiles))})[position] AS percent",
            "n_values",
            "elevation",
        )
    )


def sample_by_status(ranges: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` footprints per file and status.

    Rows are selected by a seeded hash of their key, so the sample is deterministic.
    """
    statuses = materialise(
        ranges.select("file", "idx", footprint_status().alias("status"))
    )
    group_cols = ["file", "status"]
    hash_window = Window.partitionBy(*group_cols).orderBy(
        xxhash64(lit(seed), "file", "idx"), "idx"
    )
    sampled = statuses.withColumn("draw", row_number().over(hash_window)).filter(
        f"draw <= {sample_size}"
    )
    group_counts = statuses.groupBy(*group_cols).agg(expr("count(*) AS n_group"))
    return sampled.join(group_counts, group_cols).select(
        "file", "idx", "status", "n_group"
    )
