"""Skew-resistant joins and group aggregations for data with hot keys.

Most skewed joins don't need these helpers, because adaptive query execution (AQE) splits oversized
partitions. AQE can only do so when both join inputs are plain shuffles, which is why callers
materialise an aggregate before joining it back to its source rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from groundsill.functions.sql import mark_non_nullable
from groundsill.workspace import materialise, spread, get_target_parallelism

# The join profile hashes keys into 2^16 buckets per stratum, one row each, which bounds its broadcast size.
_BUCKET_BITS = 16

# A hot key is salted until each part has about this many rows per side and this many output pairs.
ROWS_PER_PART = 50_000
PAIRS_PER_PART = 1_000_000
_MAX_SALTS = 4096

# Maximum broadcast size in bytes, including the per-row hash table overhead.
BROADCAST_BYTES = 1 << 26
_HASHED_ROW_BYTES = 48


def _size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-row size in bytes."""
    match data_type:
        case StructType():
            size = " + ".join(
                _size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType():
            size = f"aggregate({value_sql}, 16L, (total, element) -> total + {_size_sql('element', data_type.elementType)})"
        case StringType() | BinaryType():
            size = f"octet_length({value_sql}) + 8"
        case _:
            return "8"
    return f"16 + coalesce({size}, 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialised DataFrame is small enough to broadcast.

    The size is measured directly, because Spark's estimate doesn't account for decoded or exploded data.
    """
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.agg(expr(f"sum({_HASHED_ROW_BYTES} + {row_size_sql})")).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialised DataFrame is small enough, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], strata: Sequence[str] = ()
) -> DataFrame:
    """Run an inner equi-join, broadcasting ``right`` if it is small and using :func:`balanced_join` otherwise."""
    right = materialise(right)
    return (
        left.join(broadcast(right), list(on))
        if fits_broadcast(right)
        else balanced_join(left, right, on, strata)
    )


def deduplicate(
    df: DataFrame, key: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by ``first_by``. Each task drops its local duplicates before the shuffle.

    Unlike ``dropDuplicates``, this never unpacks the rows, which is several times faster for large arrays.
    """
    key_window = Window.partitionBy(*key).orderBy(*(first_by or key))
    return (
        df.withColumn("_copy", row_number().over(key_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], strata: Sequence[str] = ()
) -> DataFrame:
    """Run a salted inner equi-join, using key counts from both sides to detect skew.

    A key with too many input rows or output pairs is salted on both sides: each row gets one salt
    for its own side and is replicated across the other side's salts, so every pair matches exactly once.
    AQE can't do this, because it sees a join's input bytes and not its output cardinality.
    Most rows that the counts show to be unmatched are dropped before the shuffle.

    ``strata`` are low-cardinality columns of ``on`` (a few dozen values at most) that are profiled separately.
    Both sides are read twice, the first time for the join keys only, so they must be deterministic.
    """
    # A 64-bit mask separates a bucket's hot keys from nearly all of its other keys, which stay unsalted.
    key_hash_sql = f"hash({', '.join(on)})"
    bucket_sql = f"{key_hash_sql} & {2**_BUCKET_BITS - 1} AS _bucket"
    key_bit_sql = f"shiftleft(1L, ({key_hash_sql} >> {_BUCKET_BITS}) & 63)"

    def salt_count_sql(own_count_col: str, other_count_col: str) -> str:
        rows_per_part_sql = f"least({ROWS_PER_PART}, greatest(sqrt({PAIRS_PER_PART}), {PAIRS_PER_PART} / {other_count_col}))"
        return f"int(least({_MAX_SALTS}, ceil({own_count_col} / {rows_per_part_sql})))"

    key_profile = broadcast(
        left.selectExpr(*on, "1 AS _side")
        .unionByName(right.selectExpr(*on, "0 AS _side"))
        .groupBy(*on)
        .agg(expr("sum(_side) AS _n_left"), expr("sum(1 - _side) AS _n_right"))
        .filter("_n_left > 0 AND _n_right > 0")
        .selectExpr(
            "*",
            f"{salt_count_sql('_n_left', '_n_right')} AS _lefts",
            f"{salt_count_sql('_n_right', '_n_left')} AS _rights",
        )
        .groupBy(*strata, expr(bucket_sql))
        .agg(
            expr("max(_lefts) AS _lefts"),
            expr("max(_rights) AS _rights"),
            expr(
                f"bit_or(if(_lefts > 1 OR _rights > 1, {key_bit_sql}, 0)) AS _crowded"
            ),
        )
    )

    def add_salts(df: DataFrame, own_salt_col: str, other_salt_col: str) -> DataFrame:
        salt_sql = mark_non_nullable(
            f"pmod(hash({', '.join(f'`{name}`' for name in df.columns)}), {own_salt_col}s)"
        )
        is_hot_key = f"(_crowded & {key_bit_sql}) != 0"
        profiled = df.selectExpr("*", bucket_sql).join(
            key_profile, [*strata, "_bucket"]
        )
        return profiled.selectExpr(
            "* EXCEPT (_bucket, _lefts, _rights, _crowded)",
            f"if({is_hot_key}, {salt_sql}, 0) AS {own_salt_col}",
            f"explode(if({is_hot_key}, sequence(0, {other_salt_col}s - 1), array(0))) AS {other_salt_col}",
        )

    # The cost depends on the output pairs, so partitions mustn't be coalesced just because their input is small.
    salted_key = [*on, "_left", "_right"]
    left = spread(add_salts(left, "_left", "_right"), *salted_key)
    right = spread(add_salts(right, "_right", "_left"), *salted_key)
    return left.join(right.hint("merge"), salted_key).drop("_left", "_right")


def with_group_leader(
    members: DataFrame, group_col: str, member_key: Sequence[str], at_least: int = 1
) -> DataFrame:
    """Add each group's minimum ``member_key`` as ``leader`` and its size as ``n_members`` to every row.

    Groups smaller than ``at_least`` are dropped. Members are salted and aggregated in two stages,
    so only per-salt partial aggregates, not whole groups, are combined in one task.
    """
    key_sql = ", ".join(member_key)
    salted = members.withColumn(
        "_salt",
        expr(
            f"pmod(hash({key_sql}), {4 * get_target_parallelism(members.sparkSession)})"
        ),
    )
    group_window = Window.partitionBy(group_col)
    group_stats = (
        salted.groupBy(group_col, "_salt")
        .agg(expr(f"min(struct({key_sql})) AS leader"), expr("count(*) AS n_members"))
        .withColumns(
            {
                "leader": F.min("leader").over(group_window),
                "n_members": F.sum("n_members").over(group_window),
            }
        )
        .filter(col("n_members") >= at_least)
    )
    return salted.join(group_stats, [group_col, "_salt"]).drop("_salt")
