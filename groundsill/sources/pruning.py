"""Key filters built from literals, so that predicate pushdown can prune partitions and row groups."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Maximum number of keys in an IN list, which is enough for all degree tiles.
MAX_LISTED = 1 << 16


def is_in_values(name: str, values: Iterable[int | str | None]) -> Column:
    """Build an IN predicate for a column. Unlike ``isin``, this passes all ``values`` to the JVM in one call."""
    distinct_values = sorted(set(values) - {None})
    literals = (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in distinct_values
    )
    return expr(f"{name} IN ({', '.join(literals)})" if distinct_values else "false")


def prune_by_keys(
    df: DataFrame, required_keys: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to a superset of the rows matching ``required_keys`` on ``names``, ordered coarse to fine.

    If there are too many keys to list, columns are dropped from the filter, finest first. An exact
    result therefore still needs a join.
    """
    for prefix_len in range(len(names), 0, -1):
        keys = (
            required_keys.select(*names[:prefix_len])
            .distinct()
            .limit(MAX_LISTED + 1)
            .collect()
        )
        if len(keys) <= MAX_LISTED:
            for name in names[:prefix_len]:
                df = df.filter(is_in_values(name, (key[name] for key in keys)))
            break
    return df
