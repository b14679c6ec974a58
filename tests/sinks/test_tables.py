import pytest
from pyspark.errors import PySparkException

from groundsill.sinks import tables as stored
from tests.support.rows import damaged, collect_rows


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = stored.BatchTable(spark, str(tmp_path))
    for batch in (1, 2, 2, 1):
        table.add(spark.range(batch, batch + 1), batch)
    assert sorted(collect_rows(table.read())) == [(1,), (2,)]
    assert collect_rows(table.read(as_of=1)) == [(1,)]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = stored.BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stopped'), id) AS id")
        )
    assert collect_rows(stored.BatchTable(spark, str(tmp_path)).read()) == [(0,)]


def test_upserts_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "FOLDED_TOGETHER", 2)
    table = stored.KeyedTable(spark, str(tmp_path), ["id"])
    for batch, keys in enumerate(([1, 2, 3], [2, 4], [2], [3], [3, 3, 5])):
        table.add(
            spark.sql(
                f"SELECT explode(array({str(keys)[1:-1]})) AS id, {batch} AS batch"
            )
        )
    assert sorted(collect_rows(table.read())) == [
        (1, 0),
        (2, 2),
        (3, 4),
        (3, 4),
        (4, 1),
        (5, 4),
    ]


def test_compaction_does_not_read_first_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "FOLDED_TOGETHER", 4)
    table = stored.BatchTable(spark, str(tmp_path))
    table.add(spark.range(1, numPartitions=1))
    with damaged(tmp_path.glob("*/*.parquet")):
        for batch in range(1, 41):
            table.add(spark.range(batch, batch + 1, numPartitions=1))
    assert sorted(collect_rows(table.read())) == [(batch,) for batch in range(41)]
    assert len(table.read().inputFiles()) == 1 + 2 + 2
    assert table.read(as_of=18).count() == 19 and collect_rows(table.added_in(16)) == [
        (16,)
    ]
