"""Distributed file listing for folders that are too large to list on one machine."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from groundsill.functions.batches import iter_rows
from groundsill.storage import Folder


def list_files(
    spark: SparkSession, folder: Folder, subfolders: Iterable[str]
) -> DataFrame:
    """List all entries in ``subfolders`` non-recursively, including empty files. ``path`` is relative to ``folder``."""

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subfolder in iter_rows(batches):
            paths = [
                f"{subfolder['path']}/{name}"
                for name in folder.names(subfolder["path"])
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    subfolder_paths = spark.createDataFrame(
        pa.table({"path": pa.array(subfolders, pa.string())})
    )
    return subfolder_paths.mapInArrow(list_subfolders, subfolder_paths.schema)
