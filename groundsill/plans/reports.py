"""Reports on the elevation results per source file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groundsill.operators import reports
from groundsill.operators.zonal import compute_elevation_ranges
from groundsill.plans.dataset import Dataset


def _load_elevation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return compute_elevation_ranges(data.footprints(), data.terrain())


def file_elevation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of footprints with an elevation and their elevation range, per source file and overall."""
    return reports.build_elevation_report(_load_elevation_ranges(spark, data_dir))


def steepest_footprints(
    spark: SparkSession, data_dir: str, keep: int = 20
) -> DataFrame:
    """Return each file's top footprints by elevation range, which indicate steep sites or terrain spikes."""
    return reports.select_top_by_relief(_load_elevation_ranges(spark, data_dir), keep)


def approx_elevation_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate footprint elevation percentiles per file and overall, for use in colour scales."""
    return reports.estimate_elevation_quantiles(
        _load_elevation_ranges(spark, data_dir), percents
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample for manual review, stratified by file and status (good, blank or failed)."""
    return reports.sample_by_status(_load_elevation_ranges(spark, data_dir), size, seed)
