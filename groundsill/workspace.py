"""Helpers for a job's working folders, checkpoints and parallelism."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from groundsill.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SUCCESS_MARKER = "_SUCCESS"

# Arrow batches default to 10,000 rows or 64 MB. The JVM and Python each hold several copies per core.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 22)
}

_SCOPED_DATAFRAMES: ContextVar[list[DataFrame] | None] = ContextVar(
    "short_lived", default=None
)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop file system and fully qualified path that Spark resolves ``uri`` to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def _require_shared_storage(spark: SparkSession, uri: str) -> None:
    """On a cluster, reject a ``file:`` folder unless tasks on all cores can see a marker written by the driver."""
    if _is_local(spark) or urlparse(uri).scheme != "file":
        return
    folder = Folder(uri)
    marker = f"_marker-{uuid.uuid4().hex}"
    folder.put(marker, [])
    n_cores = spark.sparkContext.defaultParallelism
    visibility_df = spark.range(n_cores, numPartitions=n_cores).mapInArrow(
        lambda batches: (
            pa.record_batch({"seen": [folder.has(marker)]}) for _ in batches
        ),
        "seen boolean",
    )
    is_shared = all(row.seen for row in visibility_df.collect())
    folder.withdraw(marker)
    if not is_shared:
        raise ValueError(
            f"{uri} is a folder of this machine that the executors can't see"
        )


def validate_output_folder(
    spark: SparkSession, folder: Folder, fresh: bool = False, public: bool = False
) -> Folder:
    """Validate and return the output folder, failing fast if tasks can't write to it.

    With ``fresh``, it must not contain existing output, because exports never delete earlier results.
    With ``public``, it must not be in a bucket where object headers and ACLs can't be set.
    """
    if public and folder.scheme == "gs":
        raise ValueError(
            f"objects under {folder.uri} can't be made public; only S3 takes headers and access rights"
        )
    folder.prepare_writing()
    if fresh and any(
        name == SUCCESS_MARKER or not name.startswith("_") for name in folder.names()
    ):
        raise FileExistsError(
            f"{folder.uri} has output already; give each export a folder of its own"
        )
    _require_shared_storage(spark, folder.uri)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, as a fully qualified URI.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
    ):
        _require_shared_storage(
            spark, _resolve_hadoop_path(spark, configured_dir)[1].toString()
        )
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="groundsill-"))
    return sc.getCheckpointDir()


def new_folder_uri(spark: SparkSession, label: str) -> str:
    """Return a unique folder URI under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    with default_settings(rows.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        checkpointed_df = rows.checkpoint()
    if (scoped_dfs := _SCOPED_DATAFRAMES.get()) is not None:
        scoped_dfs.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, delete only the checkpoints that :func:`materialise` created inside this context."""
    scoped_dfs: list[DataFrame] = []
    token = _SCOPED_DATAFRAMES.set(scoped_dfs)
    try:
        yield
    finally:
        _SCOPED_DATAFRAMES.reset(token)
        for df in scoped_dfs:
            checkpoint_uri = df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            filesystem, path = _resolve_hadoop_path(df.sparkSession, checkpoint_uri)
            filesystem.delete(path, True)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster in a CPU-bound stage."""
    n_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return n_cores
    return max(n_cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))


def spread(rows: DataFrame, *by) -> DataFrame:
    """Repartition ``rows`` across all tasks, by hash or round-robin. Unlike a plain shuffle, it is never coalesced."""
    return rows.repartition(get_target_parallelism(rows.sparkSession), *by)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
