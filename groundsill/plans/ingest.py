"""Jobs that ingest footprint files and audit the records that ingestion would drop."""

from pyspark.sql import DataFrame, SparkSession

from groundsill.operators.outlines import repair_polygons
from groundsill.plans.dataset import Dataset
from groundsill.sinks.ingest import ingest_features, ingest_lines, ingest_listed
from groundsill.sinks.tables import resolve_output_folder
from groundsill.sources.geojson import audit_lines
from groundsill.sources.hosted_files import (
    check_entries,
    group_uris_by_file,
    read_collection_features,
    check_file_statuses,
    select_stored_files,
)


def load_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the load list before a run, reporting each URI's file, its format and whether it is readable."""
    dataset = Dataset(spark, data_dir)
    load_list = dataset.table("load_list")
    return check_entries(
        load_list,
        check_file_statuses(
            select_stored_files(
                group_uris_by_file(load_list), dataset.table("source_files")
            )
        ),
    )


def archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the listed zip and GeoJSON files into a table of valid, numbered footprints.

    Rejected features, bad files and invalid list entries are stored alongside them, with reasons.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output, "archives")
    return ingest_listed(
        dataset.table("load_list"), folder, source_files=dataset.table("source_files")
    ).footprints


def line_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load extracted GeoJSON lines into a table of valid, numbered footprints.

    Rejected features and per-file counts of skipped lines are stored alongside them.
    """
    lines = Dataset(spark, data_dir).table("feature_lines")
    return ingest_lines(lines, resolve_output_folder(spark, output, "lines")).footprints


def document_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each hosted collection as a single JSON document, which recovers features regardless of line layout.

    Each element of a collection gets a ``verdict``. Files that aren't collections are stored with their status.
    """
    features = read_collection_features(Dataset(spark, data_dir).table("source_files"))
    ingested = ingest_features(
        features, resolve_output_folder(spark, output, "documents")
    ).rows
    return ingested.filter("outcome != 'file'").selectExpr(
        "file", "idx", "coalesce(reason, 'ok') AS verdict", "rings"
    )


def feature_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per file, the lines that the line-based reader accepts and the features it silently drops."""
    return audit_lines(Dataset(spark, data_dir).table("feature_lines"))


def feature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that fail validation, each with its index, line number and rejection reason."""
    validated = Dataset(spark, data_dir).judged_lines()
    return validated.filter("reason IS NOT NULL").select(
        "file", "idx", "line_no", "reason"
    )


def footprint_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the polygons that ingestion rejects as invalid, such as those with bow ties, spikes or misplaced holes."""
    validated = Dataset(spark, data_dir).judged_lines()
    return repair_polygons(
        validated.filter("reason = 'invalid'").select("file", "idx", "rings")
    )
