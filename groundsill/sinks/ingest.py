"""Write ingest results: accepted footprints, quarantined features and a per-file report.

All three are partitions of one table, so they are written in a single pass and are always consistent.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from groundsill.sinks.tables import write_table
from groundsill.sources.geojson import validate_features, number_lines
from groundsill.sources.hosted_files import (
    check_entries,
    group_uris_by_file,
    filter_by_layers,
    read_line_features,
    select_stored_files,
)
from groundsill.storage import Folder
from groundsill.workspace import spread


class IngestResult(NamedTuple):
    """A view over the rows returned by :func:`classify_outcomes`."""

    rows: DataFrame

    @property
    def footprints(self) -> DataFrame:
        """Accepted features: ``file, idx, rings``."""
        return self.rows.filter("outcome = 'accepted'").select("file", "idx", "rings")

    @property
    def rejects(self) -> DataFrame:
        """Quarantined features: ``file, idx, line_no, reason`` and the raw ``feature`` text."""
        return self.rows.filter("outcome = 'rejected'").select(
            "file", "idx", "line_no", "reason", "feature"
        )

    @property
    def files(self) -> DataFrame:
        """Per-file report: ``file``, ``status`` and ``n_skipped``, the number of lines without a feature."""
        return self.rows.filter("outcome = 'file'").select(
            "file", "status", "n_skipped"
        )

    def totals(self) -> Row:
        """Count features (``n_accepted``, ``n_rejected``), files read (``n_files``) and failed (``n_bad_files``)."""
        return self.rows.selectExpr(
            "count_if(outcome = 'accepted') AS n_accepted",
            "count_if(outcome = 'rejected') AS n_rejected",
            "count_if(status = 'ok') AS n_files",
            "count_if(status != 'ok') AS n_bad_files",
        ).first()


def classify_outcomes(features: DataFrame) -> DataFrame:
    """Validate rows from the hosted file readers and label each with an ``outcome``."""
    is_rejected = "idx IS NOT NULL AND reason IS NOT NULL"
    outcome = "CASE WHEN idx IS NULL THEN 'file' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END"
    return validate_features(features).withColumns(
        {
            "outcome": expr(outcome),
            "rings": expr("if(reason IS NULL, rings, NULL)"),
            "feature": expr(f"if({is_rejected}, feature, NULL)"),
            "reason": expr(f"if({is_rejected}, reason, NULL)"),
        }
    )


def ingest_features(features: DataFrame, folder: Folder) -> IngestResult:
    """Validate features from hosted files and write the ``ingest`` table."""
    return IngestResult(
        write_table(classify_outcomes(features), folder, "ingest", ["outcome"])
    )


def ingest_listed(
    manifest: DataFrame,
    folder: Folder,
    layers: Sequence[str] = (),
    source_files: DataFrame | None = None,
) -> IngestResult:
    """Ingest each distinct file that the manifest lists under ``layers``. Empty ``layers`` selects all layers.

    Files are read from ``source_files`` if given, otherwise fetched from their URIs. Besides ``ingest``,
    this writes ``unusable_entries``: the manifest entries that yielded no file, with their status.
    """
    entries = filter_by_layers(manifest, layers)
    uris_by_file = group_uris_by_file(entries)
    # Repartition: each row is tiny but can reference gigabytes, so Spark would otherwise put them all in one task.
    files = (
        spread(uris_by_file)
        if source_files is None
        else select_stored_files(uris_by_file, source_files)
    )
    ingested = ingest_features(read_line_features(files), folder)
    write_table(
        check_entries(entries, ingested.files).filter("status != 'ok'"),
        folder,
        "unusable_entries",
    )
    return ingested


def ingest_lines(lines: DataFrame, folder: Folder) -> IngestResult:
    """Index and validate the features in ``(file, line_no, line)`` rows and write the ``ingest`` table."""
    features, files = number_lines(lines)
    combined = features.unionByName(
        files.withColumn("status", lit("ok")), allowMissingColumns=True
    )
    return ingest_features(combined, folder)
