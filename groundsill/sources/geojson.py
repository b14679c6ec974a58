"""Extract GeoJSON features from text lines, number them, and validate their polygons."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    dense_rank,
    expr,
    lag,
    lit,
    regexp_extract,
    shiftright,
    when,
)

from groundsill.functions.validity import with_invalid_reason
from groundsill.skew import deduplicate
from groundsill.workspace import materialise, spread

FEATURE_PREFIX = '{"type":"Feature"'

# Line-delimited format: a line contains a feature if it fully matches this pattern, where "." excludes LINE_BREAKS.
FEATURE_LINE_PATTERN = r'.*(\{"type":"Feature".+\}).*'
LINE_BREAKS = "\n\r\x85\u2028\u2029"

# The lookahead rejects line breaks up front to avoid quadratic backtracking.
_FULL_LINE_PATTERN = rf"\A(?=.*+\z){FEATURE_LINE_PATTERN}"

# Also matches features with different whitespace or key order, which the line-delimited format misses.
_FEATURE_TYPE_PATTERN = r'"type"[ \t]*:[ \t]*"Feature"'

# Lines are numbered in chunks of 2^13 consecutive positions. A chunk with far more rows is mostly duplicates.
_CHUNK_BITS = 13
OVERSIZED_CHUNK_THRESHOLD = 4 << _CHUNK_BITS

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unfit')"
_FEATURE_SCHEMA_TEMPLATE = (
    "geometry struct<type: string, coordinates: array<array<array<{}>>>>, unfit string"
)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read uncompressed text files as ``(file, line_no, line)`` rows, splitting large files across tasks.

    ``line_no`` is not consecutive, but increases monotonically within a file, which is enough to number features.
    """
    # A task reads no more bytes, and therefore no more lines, than the distance between two split offsets.
    line_no_sql = (
        f"_metadata.file_block_start * 4 + monotonically_increasing_id() % {1 << 33}"
    )
    file_sql = "regexp_replace(_metadata.file_path, '^[^:/]+:(//[^/]*)?', '')"
    return spark.read.text(paths).selectExpr(
        f"{file_sql} AS file", f"{line_no_sql} AS line_no", "value AS line"
    )


def contains_feature(line_col: str = "line") -> Column:
    """Check whether a line matches the line-delimited format, using only substring searches. False for null."""
    start_sql = f"instr({line_col}, '{FEATURE_PREFIX}')"
    is_match = expr(
        f"{start_sql} > 0 AND locate('}}', {line_col}, {start_sql} + {len(FEATURE_PREFIX) + 1}) > 0"
    )
    for line_break in LINE_BREAKS:
        is_match &= ~contains(line_col, lit(line_break))
    return coalesce(is_match, lit(False))


def extract_feature_text(line_col: str = "line") -> Column:
    """Extract the last feature on a line, up to the last closing brace, or an empty string if there is none."""
    return regexp_extract(line_col, _FULL_LINE_PATTERN, 1)


class NumberedLines(NamedTuple):
    """``features`` has ``file, idx, line_no, feature``; ``files`` has ``file`` and ``n_skipped`` (non-feature lines)."""

    features: DataFrame
    files: DataFrame


def number_lines(lines: DataFrame) -> NumberedLines:
    """Assign a 1-based index to each file's feature lines, counting duplicate rows once.

    Lines are ranked within chunks, and only the chunk sizes go through a per-file running total,
    so a very large file is numbered in parallel.
    """
    chunk_key = ["chunk", "file"]
    chunked = lines.select(
        "file", "line_no", "line", shiftright("line_no", _CHUNK_BITS).alias("chunk")
    )
    grouped = chunked.groupBy(*chunk_key, contains_feature().alias("matched"))
    chunk_sizes = materialise(
        grouped.agg(
            expr("size(collect_set(line_no)) AS n_lines"), expr("count(*) AS n_rows")
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = chunk_sizes.filter("matched").select(
        *chunk_key, F.sum("n_lines").over(preceding_window).alias("n_earlier")
    )

    feature_lines = chunked.filter(contains_feature())
    if not chunk_sizes.filter(col("n_rows") > OVERSIZED_CHUNK_THRESHOLD).isEmpty():
        feature_lines = deduplicate(feature_lines, ["line_no", "file"])
    chunk_window = Window.partitionBy(*chunk_key).orderBy("line_no")
    features = (
        spread(feature_lines, *chunk_key)
        .withColumns(
            {
                "rank": dense_rank().over(chunk_window),
                "previous": lag("line_no").over(chunk_window),
            }
        )
        .filter("previous IS DISTINCT FROM line_no")
        .join(chunk_offsets, chunk_key)
        .select(
            "file",
            expr("coalesce(n_earlier, 0) + rank AS idx"),
            "line_no",
            extract_feature_text().alias("feature"),
        )
    )
    return NumberedLines(
        features,
        chunk_sizes.groupBy("file").agg(
            expr("sum(if(matched, 0, n_lines)) AS n_skipped")
        ),
    )


def _parse_sql(coordinate_type: str) -> str:
    return f"from_json(feature, '{_FEATURE_SCHEMA_TEMPLATE.format(coordinate_type)}', {_STRICT_JSON_OPTIONS})"


def _rings_sql(parsed_sql: str, cast_template: str = "{}") -> str:
    point_sql = f"named_struct('x', {cast_template.format('get(p, 0)')}, 'y', {cast_template.format('get(p, 1)')})"
    return f"transform({parsed_sql}.geometry.coordinates, ring -> transform(ring, p -> {point_sql}))"


def validate_features(features: DataFrame) -> DataFrame:
    """Parse the ``feature`` column and add ``rings`` and a rejection ``reason`` (null if valid).

    The reasons, in order of precedence, are bad_json, not_polygon, malformed and invalid.
    Text after the first JSON value, properties and Z coordinates are ignored.
    """
    # Records that don't match the expected schema are rare, so they are parsed again to classify the error.
    is_valid_json = (
        f"from_json(feature, 'unfit string', {_STRICT_JSON_OPTIONS}).unfit IS NULL"
    )
    fallback_rings_sql = _rings_sql(
        _parse_sql("variant"), "try_cast(to_json({}) AS double)"
    )
    parsed = features.selectExpr("*", f"{_parse_sql('double')} AS _parsed").selectExpr(
        "* EXCEPT (_parsed)",
        f"if(_parsed.unfit IS NULL, {_rings_sql('_parsed')}, {fallback_rings_sql}) AS rings",
        f"""CASE WHEN _parsed.unfit IS NULL THEN if(_parsed.geometry.type <=> 'Polygon', NULL, 'not_polygon')
                 WHEN NOT {is_valid_json} THEN 'bad_json'
                 WHEN NOT get_json_object(feature, '$.geometry.type') <=> 'Polygon' THEN 'not_polygon'
            END AS _fault""",
    )
    return with_invalid_reason(parsed, "_fault").drop("_fault")


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count, per file, the lines that the line-delimited format matches and skips, and the features it misses.

    ``n_suspect`` counts skipped lines that look like features; ``n_hidden`` counts features that
    are followed by another on the same line.
    """
    feature_count = expr(
        f"(octet_length(line) - octet_length(replace(line, '{FEATURE_PREFIX}'))) div {len(FEATURE_PREFIX)}"
    )
    line_checks = lines.select("*", contains_feature().alias("matched")).select(
        "file",
        "line_no",
        "matched",
        (~col("matched") & col("line").rlike(_FEATURE_TYPE_PATTERN)).alias("suspect"),
        when(col("matched"), feature_count - 1).otherwise(0).alias("hidden"),
    )
    return (
        line_checks.distinct()
        .groupBy("file")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(matched) AS n_matched"),
            expr("count_if(NOT matched) AS n_skipped"),
            expr("count_if(suspect) AS n_suspect"),
            expr("sum(hidden) AS n_hidden"),
        )
    )
