from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, lit, spark_partition_id

from groundsill import skew
from tests.support.rows import assert_rows_equal, get_executed_plan, collect_rows


def make_skewed_df(spark, id_column, n_rows):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"id AS {id_column}"
    )


def test_balanced_join_spreads_hot_key_across_partitions_without_duplicates(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(skew, "PAIRS_PER_PART", 100)
    left_df = make_skewed_df(spark, "a", 300)
    right_df = make_skewed_df(spark, "b", 240)
    pairs = collect_rows(
        skew.balanced_join(left_df, right_df, ["key"]).select(
            "a", "b", spark_partition_id()
        )
    )
    assert_rows_equal(
        [pair[:2] for pair in pairs],
        collect_rows(left_df.join(right_df, "key").select("a", "b")),
        2,
    )
    assert max(
        Counter(partition_id for *_, partition_id in pairs).values()
    ) < 0.4 * len(pairs)


@pytest.mark.parametrize(
    "limit, strategy",
    [(10**6, "BroadcastHashJoin [key"), (10**3, "SortMergeJoin [key")],
)
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    left_df = make_skewed_df(spark, "a", 30)
    right_df = make_skewed_df(spark, "b", 6).withColumn(
        "load", array_repeat(lit("text"), 50)
    )
    joined_df = skew.lookup_join(left_df, right_df, ["key"]).select("a", "b")
    assert strategy in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df, collect_rows(left_df.join(right_df, "key").select("a", "b")), 2
    )


def test_group_leader_is_minimum_key_in_group(spark):
    members_df = spark.range(900).selectExpr(
        "string(id % 2) AS file", "id AS idx", "if(id % 3 = 1, -1, id) AS team"
    )
    result_df = skew.with_group_leader(
        members_df, "team", ["file", "idx"], at_least=2
    ).select("idx", "leader", "n_members")
    assert_rows_equal(result_df, [(idx, ("0", 4), 300) for idx in range(1, 900, 3)], 1)
