"""Jobs that merge the corrections feed into stored footprints and published tiles."""

from pyspark.sql import DataFrame, SparkSession

from groundsill.operators.edits import arrival_batches
from groundsill.plans.dataset import Dataset
from groundsill.sinks.editable import FootprintTable, TileSet
from groundsill.sinks.tables import resolve_output_folder


def footprint_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Store the footprints, merge the edits in batches by arrival order, and return the final table.

    Each footprint's latest valid edit takes precedence, regardless of when it arrived. Invalid edits are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    table = FootprintTable(spark, resolve_output_folder(spark, output, "edited"))
    table.load(dataset.footprints())
    for batch in arrival_batches(dataset.table("footprint_edits"), n_batches):
        table.merge(batch)
    return table.read()


def incremental_retile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tiles, apply the edits by rebuilding or deleting only the affected tiles, and return those tiles."""
    dataset = Dataset(spark, data_dir)
    tiles = TileSet(
        spark, resolve_output_folder(spark, output, "edited-tiles"), dataset.terrain()
    )
    tiles.export(dataset.footprints())
    return tiles.apply(dataset.table("footprint_edits")).selectExpr(
        "path",
        "n_before",
        "n_features AS n_after",
        "CASE WHEN n_before = 0 THEN 'created' WHEN n_features = 0 THEN 'deleted' ELSE 'rewritten' END AS action",
        "elevation_min",
        "elevation_max",
    )
