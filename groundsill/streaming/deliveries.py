"""Streaming jobs that process incoming files and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from groundsill.operators.zonal import with_error_string
from groundsill.sinks.ingest import classify_outcomes
from groundsill.sinks.statistics import IncrementalStatistics
from groundsill.sinks.tables import BatchTable, KeyedTable
from groundsill.sources.geojson import extract_feature_text, validate_features
from groundsill.sources.hosted_files import read_line_features
from groundsill.sources.terrain import TerrainFiles
from groundsill.storage import Folder
from groundsill.streaming.job import StreamJob

_MICROS_PER_HOUR = 3_600_000_000


class ArchiveLoader(StreamJob):
    """Appends the footprints, rejected features and status of each incoming file to the ``ingest`` table."""

    def __init__(self, spark: SparkSession, folder: Folder):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, folder.child("ingest"), partition_by=["outcome"])

    def write(self, batch_df: DataFrame, batch_number: int) -> None:
        self.table.add(classify_outcomes(read_line_features(batch_df)), batch_number)

    def result(self) -> DataFrame:
        """Return each file's ``status``, ``n_loaded``, ``n_rejected`` and highest loaded index (``max_idx``)."""
        grouped_by_file = self.table.read().groupBy("file")
        return grouped_by_file.agg(
            expr("max(status) AS status"),
            expr("count_if(outcome = 'accepted') AS n_loaded"),
            expr("count_if(outcome = 'rejected') AS n_rejected"),
            expr("max(idx) FILTER (WHERE outcome = 'accepted') AS max_idx"),
        )


class LineQualityMonitor(StreamJob):
    """Upserts accepted, rejected and skipped line counts into ``hourly``. Late lines count in their event-time hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: Folder):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, folder.child("hourly"), ["file", "hour_start"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Truncate to the hour in epoch time so the result is independent of the session time zone.
        event_micros = "unix_micros(coalesce(sent_at, arrived_at))"
        lines_df = stream_df.dropDuplicates(["file", "line_no"]).select(
            "file",
            expr(
                f"timestamp_micros({event_micros} - pmod({event_micros}, {_MICROS_PER_HOUR})) AS hour_start"
            ),
            coalesce(extract_feature_text(), lit("")).alias("feature"),
        )
        grouped_by_hour = validate_features(lines_df).groupBy("file", "hour_start")
        return grouped_by_hour.agg(
            expr("count(*) AS n_lines"),
            expr("count_if(feature != '' AND reason IS NULL) AS n_accepted"),
            expr("count_if(feature != '' AND reason IS NOT NULL) AS n_rejected"),
            expr("count_if(feature = '') AS n_skipped"),
        )

    def write(self, batch_df: DataFrame, batch_number: int) -> None:
        self.table.add(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class TerrainStatisticsUpdater(StreamJob):
    """Updates the zonal statistics of a static set of footprints with pixels from incoming terrain files."""

    def __init__(self, spark: SparkSession, folder: Folder, footprints: DataFrame):
        super().__init__(spark, folder)
        self.table = IncrementalStatistics(spark, folder)
        self._footprints = footprints

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.table.await_terrain(self._footprints)
        return stream_df

    def write(self, batch_df: DataFrame, batch_number: int) -> None:
        self.table.add_terrain(TerrainFiles(batch_df), batch_number)

    def result(self) -> DataFrame:
        return with_error_string(self.table.read())
