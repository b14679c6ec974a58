"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_distinct,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from groundsill.functions.batches import (
    list_lengths,
    numbers,
    slice_by_cost,
    build_struct_array,
    release_memory,
)
from groundsill.skew import broadcast_if_small, deduplicate
from groundsill.workspace import (
    SMALL_ARROW_BATCH_SETTINGS,
    default_settings,
    materialise,
    new_folder_uri,
    get_target_parallelism,
)

# Each kernel call receives about this many bytes and at most 2,048 rows. Oversized values are never split.
_CHUNK_BYTES = 1 << 21
_ROW_BYTES = 1 << 10

# Sample in strata of about this many rows so that no task has to rank an entire class.
_STRATUM_ROWS = 100

# Maps an input array to named output arrays, each with one element per input value.
Kernel = Callable[[pa.Array], dict[str, object]]


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Split a batch of strings, binaries or id lists into slices that bound a kernel's memory usage."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        4 * list_lengths(values)
        if is_list
        else numbers(pc.binary_length(values).fill_null(0))
    )
    return slice_by_cost(sizes + _ROW_BYTES, _CHUNK_BYTES)


def with_kernel_columns(
    df: DataFrame, input_col: str, output_ddl: str, make_kernel: Callable[[], Kernel]
) -> DataFrame:
    """Apply a kernel to a text or array column and add the columns declared in ``output_ddl``, without a shuffle.

    Each Python worker calls ``make_kernel`` once for all its tasks. Only ``input_col`` is sent to Python, with
    invalid UTF-8 replaced by U+FFFD. Output columns replace existing columns of the same name.
    """
    is_list = isinstance(df.select(input_col).schema[0].dataType, ArrayType)
    values = col(input_col) if is_list else make_valid_utf8(input_col)
    schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(schema)
    # The broadcast acts as a per-worker cache: each worker keeps its own copy only while its tasks need it.
    kernel_cache = df.sparkSession.sparkContext.broadcast([])

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not kernel_cache.value:
            kernel_cache.value.append(make_kernel())
        [kernel] = kernel_cache.value
        for batch in batches:
            for chunk in iter_chunk_slices(batch):
                outputs = kernel(batch[chunk])
                yield build_struct_array(
                    **{field.name: outputs[field.name] for field in arrow_type}
                ).cast(arrow_type)
        batch = outputs = None
        release_memory()

    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in schema.names
    ]
    # Wrap the UDF in a generator so a downstream filter on the new columns can't make Spark evaluate it twice.
    return df.select(
        *passthrough_cols, inline(array(arrow_udf(apply_kernel, schema)(values)))
    )


def salt(df: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` into a few salt buckets per task, for splitting a skewed key."""
    return pmod(F.hash(*columns), lit(4 * get_target_parallelism(df.sparkSession)))


def stratified_sample(
    df: DataFrame, label_col: str, key_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows per non-null label, deduplicated and selected by a hash of ``key_col``.

    Adds ``population``, the number of input rows with the same label. Large classes are downsampled map-side
    based on their distinct key count, so only the key hashes and slightly more rows than the sample are shuffled.
    """
    count_exprs = count("*").alias("population"), count_distinct(
        xxhash64(key_col)
    ).alias("n_keys")
    counts_df = materialise(df.groupBy(label_col).agg(*count_exprs))
    candidates_df = (
        df.join(broadcast_if_small(counts_df), label_col)
        .withColumn("draw", xxhash64(key_col))
        .where(col("draw") / 2.0**64 + 0.5 <= 1.5 * limit / col("n_keys"))
    )
    n_strata = max(1, limit // _STRATUM_ROWS)
    row_number = F.row_number().over(
        Window.partitionBy(label_col, pmod("draw", lit(n_strata))).orderBy("draw")
    )
    ranked_df = deduplicate(candidates_df, ["draw", label_col]).withColumn(
        "place", row_number
    )
    return ranked_df.where(col("place") <= limit // n_strata).drop(
        "n_keys", "draw", "place"
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so downstream steps can prune columns."""
    folder = new_folder_uri(df.sparkSession, label)
    with default_settings(df.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
