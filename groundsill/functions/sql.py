"""Small helpers for writing SQL expressions."""


def sql_double(value: float) -> str:
    """Format a value as an exact SQL double literal; a bare ``0.5`` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def mark_non_nullable(expr: str) -> str:
    """Wrap a numeric expression in ``coalesce`` so Spark treats it as non-nullable.

    Otherwise Spark infers a null check for any join or filter on it. That predicate is pushed down
    and re-evaluates the whole expression for every column that depends on it.
    """
    return f"coalesce({expr}, 0)"
