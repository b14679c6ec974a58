import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from groundsill import workspace
from groundsill.storage import Folder


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert workspace.materialise(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert workspace.new_folder_uri(spark, "tiles").startswith(
        f"file:{checkpoint_dir}/"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_short_lived_results_removes_only_checkpoints_created_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    long_lived_df = workspace.materialise(spark.range(3))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    with workspace.short_lived_results():
        assert workspace.materialise(long_lived_df).count() == 3
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) == existing_checkpoints
        and long_lived_df.count() == 3
    )


@pytest.mark.skipif(
    sys.platform != "linux",
    reason="needs a path that means another folder in every process",
)
def test_cluster_rejects_output_folder_not_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "_is_local", lambda _: False)
    monkeypatch.chdir(tmp_path)
    workspace.validate_output_folder(spark, Folder(str(tmp_path / "shared")))
    with pytest.raises(ValueError, match="executors can't see"):
        workspace.validate_output_folder(spark, Folder("/proc/self/cwd/own"))


def test_rejects_s3_output_without_boto3_and_public_gcs_output(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "boto3", None)
    with pytest.raises(ImportError, match="needs boto3"):
        workspace.validate_output_folder(spark, Folder("s3://made-up-maps/v1"))
    with pytest.raises(ValueError, match="can't be made public"):
        workspace.validate_output_folder(
            spark, Folder("gs://made-up-maps/v1"), public=True
        )


def test_materialise_limits_arrow_batch_size_for_wide_rows(spark):
    wide_df = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 500000)"
    )
    batch_sizes_df = wide_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    batch_sizes = [row.n for row in workspace.materialise(batch_sizes_df).collect()]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 10
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
