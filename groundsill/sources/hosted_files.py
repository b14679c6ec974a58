"""Read zipped and plain GeoJSON files selected by a load list.

A *hosted file* is a row with its name in ``file`` and either its ``content`` or the ``uris`` of
mirrors to stream it from. Zip archives aren't splittable, so one task decompresses each file, but only
splits it into features. These are then shuffled so that parsing and validation run across the cluster.
"""

import io
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO, NamedTuple, TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from groundsill.functions.batches import Columns, columns_to_batch, iter_rows
from groundsill.sources.geojson import (
    FEATURE_LINE_PATTERN,
    FEATURE_PREFIX,
    LINE_BREAKS,
    extract_feature_text,
)
from groundsill.sources.pruning import MAX_LISTED, is_in_values
from groundsill.sources.unpack import (
    CHUNK,
    InvalidFeatureCollectionError,
    CorruptFileError,
    open_text_stream,
    iter_collection_features,
)
from groundsill.storage import (
    NON_RETRYABLE_ERRORS,
    READ_ERRORS,
    open_uri,
    read_with_retry,
)
from groundsill.workspace import spread

_ROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "idx": pa.int64(),
        "line_no": pa.int64(),
        "feature": pa.string(),
        "status": pa.string(),
        "n_skipped": pa.int64(),
    }
)
_FEATURES_PER_BUCKET = 4096

# Features are buffered until their file has been fully read. A file that exceeds this limit is read twice.
MAX_BUFFERED_BYTES = 1 << 26
_ELEMENT_BATCH_SIZE = 2048

# Yields a file's records in batches. Each record is a feature's text, or null for a line without one.
SplitFn = Callable[[TextIO], Iterator[pa.StringArray]]


class _FileSplitter(NamedTuple):
    """File splitting settings. ``check`` is the cheapest split function that fails on the same files as ``cut``."""

    cut: SplitFn
    check: SplitFn
    held_back: int = MAX_BUFFERED_BYTES


def detect_file_format(file: str = "file") -> Column:
    """Return 'zip' or 'text' based on the case-sensitive file extension, or null if it is unsupported."""
    path_sql = f"substring_index({file}, '?', 1)"
    return expr(
        f"CASE WHEN endswith({path_sql}, '.zip') THEN 'zip'"
        f" WHEN endswith({path_sql}, '.json') OR endswith({path_sql}, '.geojson') THEN 'text' END"
    )


def file_from_uri(uri: str = "uri") -> Column:
    """Extract the path and query of ``scheme://host/rest``, so mirrors map to the same file. Null if invalid."""
    return expr(
        f"nullif(regexp_extract({uri}, '(?s)^(?:file://|[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)(/.*)', 1), '')"
    )


def filter_by_layers(load_list: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Keep entries whose layer exactly matches one of ``layers``, or all entries if ``layers`` is empty."""
    return load_list.where(col("layer").isin(list(layers))) if layers else load_list


def group_uris_by_file(load_list: DataFrame) -> DataFrame:
    """Return one row per ``file`` in the load list, with its distinct, sorted mirror ``uris``."""
    mirror_uris = sort_array(collect_set("uri")).alias("uris")
    return (
        load_list.groupBy(file_from_uri().alias("file"))
        .agg(mirror_uris)
        .where("file IS NOT NULL")
    )


def select_stored_files(
    requested_files: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Select the requested files from ``source_files``, pushing their names down to the scan if few enough."""
    contents = source_files.select("file", "content")
    file_names = requested_files.select("file")
    if len(name_rows := file_names.take(MAX_LISTED + 1)) > MAX_LISTED:
        return contents.join(file_names, "file", "left_semi")
    return contents.where(is_in_values("file", (row.file for row in name_rows)))


def _read_verified_chunks(
    origin: Callable[[], BinaryIO], form: str, cutter: _FileSplitter
) -> Iterable[pa.StringArray]:
    """Return a file's record batches after verifying that the whole file is readable."""

    def read_batches(split_fn: SplitFn) -> Iterator[pa.StringArray]:
        with origin() as stream:
            yield from split_fn(open_text_stream(stream, form))

    buffered, remaining_bytes = [], cutter.held_back
    for batch in read_batches(cutter.cut):
        buffered.append(batch)
        remaining_bytes -= batch.nbytes
        if remaining_bytes < 0:
            deque(read_batches(cutter.check), maxlen=0)
            return read_batches(cutter.cut)
    return buffered


def _read_with_fallback(
    file: dict, cutter: _FileSplitter
) -> tuple[str, Iterable[pa.StringArray]]:
    """Return the file's status and its record batches from the first fully readable source."""
    openers = [partial(open_uri, uri) for uri in file.get("uris", ())]
    if file.get("content") is not None:
        openers.append(partial(io.BytesIO, file["content"]))
    status = "missing" if openers else "unreadable"
    for opener in openers:
        try:
            return "ok", read_with_retry(
                partial(_read_verified_chunks, opener, file["format"], cutter)
            )
        except FileNotFoundError:
            continue
        except (CorruptFileError, *NON_RETRYABLE_ERRORS) as error:
            status = (
                "no_collection"
                if isinstance(error, InvalidFeatureCollectionError)
                else "unreadable"
            )
        except READ_ERRORS:
            status = "unreachable"
    return status, ()


def _iter_file_rows(file: dict, cutter: _FileSplitter) -> Iterator[Columns]:
    """Yield batches with one row per feature, followed by a status row for the file."""
    status, batches = (
        _read_with_fallback(file, cutter) if file["format"] else ("bad_format", ())
    )
    n_features = n_records = 0
    for batch in batches:
        positions = np.flatnonzero(batch.is_valid())
        idx = n_features + 1 + np.arange(len(positions))
        line_no = n_records + 1 + positions
        yield {
            "file": file["file"],
            "idx": idx,
            "line_no": line_no,
            "feature": batch.drop_null(),
        }
        n_features = n_features + len(positions)
        n_records = n_records + len(batch)
    yield {"file": file["file"], "status": status, "n_skipped": n_records - n_features}


def _split_files(files: DataFrame, cutter: _FileSplitter) -> DataFrame:
    def unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            columns_to_batch(columns, _ROW_SCHEMA)
            for file in iter_rows(batches)
            for columns in _iter_file_rows(file, cutter)
        )

    source_col = "content" if "content" in files.columns else "uris"
    files_with_format = files.select(
        "file", source_col, detect_file_format().alias("format")
    )
    return files_with_format.mapInArrow(unpack_files, from_arrow_schema(_ROW_SCHEMA))


def _repartition_features(df: DataFrame) -> DataFrame:
    return spread(df, "file", expr(f"idx div {_FEATURES_PER_BUCKET}"))


def _read_rest_of_line(line: str, text: TextIO) -> str:
    """Finish reading a partial line. Only its last feature is used, so earlier text is discarded while reading."""
    while (
        line
        and not line.endswith("\n")
        and (chunk := text.readline(max(CHUNK, len(line))))
    ):
        last_closed_start = line.rfind(FEATURE_PREFIX, 0, max(line.rfind("}") - 1, 0))
        first_start = line.find(FEATURE_PREFIX)
        keep_from = (
            max(last_closed_start, first_start)
            if first_start >= 0
            else max(len(line) - len(FEATURE_PREFIX), 0)
        )
        # Any other line break character invalidates the whole line, so preserve those from the discarded text.
        line_breaks = "".join(
            char for char in LINE_BREAKS if line.find(char, 0, keep_from) >= 0
        )
        line = line_breaks + line[keep_from:] + chunk
    return line


def _split_feature_lines(text: TextIO) -> Iterator[pa.StringArray]:
    while chunk := text.read(CHUNK):
        *complete_lines, partial_line = chunk.rpartition("\n")
        batch_text = "".join([*complete_lines, _read_rest_of_line(partial_line, text)])
        lines = pc.split_pattern(
            pa.array([batch_text.removesuffix("\n")]), "\n"
        ).flatten()
        is_match, has_line_break = (
            pc.match_substring_regex(lines, pattern)
            for pattern in (FEATURE_LINE_PATTERN, f"[{LINE_BREAKS}]")
        )
        yield pc.if_else(pc.and_not(is_match, has_line_break), lines, None)


def _split_collection_elements(text: TextIO) -> Iterator[pa.StringArray]:
    return map(pa.array, batched(iter_collection_features(text), _ELEMENT_BATCH_SIZE))


def _discard_content(text: TextIO) -> Iterator[pa.StringArray]:
    while text.buffer.read(CHUNK):
        pass
    return iter(())


def read_line_features(
    files: DataFrame, held_back: int = MAX_BUFFERED_BYTES
) -> DataFrame:
    """Read line-delimited features from hosted files.

    Feature rows have ``file, idx, line_no, feature``. Each file also gets a status row with a null
    ``idx``, its ``status`` and ``n_skipped``, the number of lines without a feature. The status is ok,
    bad_format, missing, unreadable (corrupt, access denied or a directory) or unreachable (its hosts
    keep failing). A file that isn't ok produces no features, even if it was partially readable.
    """
    lines = _split_files(
        files,
        _FileSplitter(
            _split_feature_lines, check=_discard_content, held_back=held_back
        ),
    )
    return _repartition_features(lines).withColumn(
        "feature", extract_feature_text("feature")
    )


def read_collection_features(
    files: DataFrame, held_back: int = MAX_BUFFERED_BYTES
) -> DataFrame:
    """Like :func:`read_line_features`, but read each file as one JSON document. Adds the no_collection status."""
    elements = _split_files(
        files,
        _FileSplitter(
            _split_collection_elements,
            check=_split_collection_elements,
            held_back=held_back,
        ),
    )
    return _repartition_features(elements.withColumn("line_no", expr("bigint(NULL)")))


def check_file_statuses(files: DataFrame) -> DataFrame:
    """Return ``file`` and ``status`` for each hosted file by reading it fully without parsing it."""
    return _split_files(
        files, _FileSplitter(_discard_content, check=_discard_content)
    ).select("file", "status")


def check_entries(load_list: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one row per distinct ``uri`` with its entry count ``n_listed``, ``file``, ``format`` and ``status``."""
    entries = (
        load_list.groupBy("uri")
        .agg(expr("count(*) AS n_listed"))
        .withColumn("file", file_from_uri())
        .withColumn("format", detect_file_format())
    )
    status_sql = """CASE WHEN file IS NULL THEN 'bad_uri' WHEN format IS NULL THEN 'bad_format'
                     ELSE coalesce(status, 'missing') END AS status"""
    entries_with_status = entries.join(
        statuses.select("file", "status"), "file", "left"
    )
    return entries_with_status.selectExpr(
        "uri", "n_listed", "file", "format", status_sql
    )
