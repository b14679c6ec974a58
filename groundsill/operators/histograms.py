"""Histogram columns: ascending arrays of ``(elevation, n)`` that can be stored and merged later."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from groundsill.sources.tables import FOOTPRINT_KEY
from groundsill.workspace import spread

MAX_BINS = 80


def collect_histograms(
    counts: DataFrame, errors_agg: Column, keys: Sequence[str] = FOOTPRINT_KEY
) -> DataFrame:
    """Aggregate ``(elevation, n)`` rows, which must be unique by shape and elevation, into one summary per shape.

    Each summary has ``histogram``, ``n_pixels``, ``elevation_min``, ``elevation_max`` and the ``errors``
    list computed by ``errors_agg``. Rows with a null elevation contribute only to ``errors``.
    """
    # Reverse the keys: the last one is more selective, and sorting compares the leading column fastest.
    summaries = counts.groupBy(*reversed(keys)).agg(
        expr(
            "sort_array(collect_list(if(elevation IS NULL, NULL, struct(elevation, n)))) AS histogram"
        ),
        expr("sum(if(elevation IS NULL, 0, n)) AS n_pixels"),
        expr("min(elevation) AS elevation_min"),
        expr("max(elevation) AS elevation_max"),
        errors_agg.alias("errors"),
    )
    return summaries.selectExpr(*keys, f"* EXCEPT ({', '.join(keys)})")


def merge_summaries(
    *summaries: DataFrame, keys: Sequence[str] = FOOTPRINT_KEY
) -> DataFrame:
    """Sum the histograms and union the errors for each shape. The merge is commutative and associative."""
    combined = reduce(
        DataFrame.unionByName,
        (df.select(*keys, "histogram", "errors") for df in summaries),
    )
    # Encode errors as entries with a null elevation so the aggregation can use codegen.
    entries_sql = (
        "arrays_zip(histogram, concat(array_repeat(NULL, size(histogram)), errors))"
    )
    # Each input has one row per shape, so partitioning by shape has no skew and serves both aggregations.
    counts = (
        spread(combined, *keys)
        .selectExpr(*keys, f"inline_outer({entries_sql}) AS (bin, error)")
        .groupBy(*reversed(keys), "bin.elevation", "error")
        .agg(expr("sum(bin.n) AS n"))
    )
    return collect_histograms(counts, expr("sort_array(collect_list(error))"), keys)


def compact_histograms(
    counts: DataFrame, keys: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Aggregate ``(elevation, n)`` rows into at most ``max_bins`` ``bins`` per shape, with the exact count and range.

    Bins have a power-of-two width, are aligned to zero, and are represented by their mean value. With 80
    bins, the mean error is less than 1.3% of the range. A wider bin is a union of
    narrower ones, so :func:`merge_compact_histograms` preserves that bound.
    """
    return _rebin(
        counts.selectExpr("*", "elevation AS low", "elevation AS high"), keys, max_bins
    )


def merge_compact_histograms(
    histograms: DataFrame, keys: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Merge :func:`compact_histograms` rows by key, as if their pixels had been counted together."""
    bins = histograms.selectExpr(
        *keys, "elevation_min AS low", "elevation_max AS high", "inline(bins)"
    )
    return _rebin(bins, keys, max_bins)


def _rebin(counts: DataFrame, keys: Sequence[str], max_bins: int) -> DataFrame:
    if max_bins < 2:
        raise ValueError("a histogram needs at least two bins")
    # 16-bit elevations limit each window partition to 65,535 rows, regardless of the pixel count.
    shape_window = Window.partitionBy(*keys)
    with_range = counts.withColumns(
        {
            "low": F.min("low").over(shape_window),
            "high": F.max("high").over(shape_window),
        }
    )
    bin_width = f"pow(2, ceil(log2(greatest(high - low, 1e-9D) / {max_bins - 1})))"
    bins = with_range.groupBy(
        *keys, "low", "high", expr(f"floor(elevation / {bin_width})")
    ).agg(
        expr(
            "least(max(elevation), greatest(min(elevation), sum(elevation * n) / sum(n))) AS elevation"
        ),
        expr("sum(n) AS n"),
    )
    return bins.groupBy(*keys).agg(
        expr("sum(n) AS n_pixels"),
        expr("min(low) AS elevation_min"),
        expr("max(high) AS elevation_max"),
        expr("sort_array(collect_list(struct(elevation, n))) AS bins"),
    )
