"""Pack documents into training sequences in Hilbert curve order, so adjacent documents have similar vocabulary.

Each document is tokenised once. Its hashed token counts are projected into a low-dimensional space, and its
Hilbert index in that space is the sort key. Only keys and lengths go through the range-partitioned
sort. A cumulative sum of the lengths gives each document its offset in a global token stream,
which is split into sequences. As a result, only the final sequence is ever padded.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from groundsill.functions.batches import (
    numbers,
    offsets,
    repeat_group_indices,
    expand_ranges,
)
from groundsill.llm.frames import Kernel, iter_chunk_slices, stored, with_kernel_columns
from groundsill.llm.texts import EncodingCache, Words, slice_bytes, flatten_bytes
from groundsill.skew import broadcast_if_small
from groundsill.workspace import materialise, get_target_parallelism

SEQUENCE_LENGTH = 2048

_BUCKET_BITS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KEY_BITS = 60

# Trailing punctuation that is split from a word before the cache lookup.
_PUNCTUATION = b".,;:!?"
_WORDS_PER_CHUNK = 512

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
    " curve_key bigint, ids binary"
)


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2**bits`` (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_reflected = axis & level != 0
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & level - 1)
            axes[0] ^= np.where(is_reflected, level - 1, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def document_hilbert_keys(
    ids: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ``ids`` and per-document token ``counts``."""
    bucket = ids.astype(np.uint32) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
    bucket_counts = np.bincount(
        repeat_group_indices(counts) << _BUCKET_BITS | bucket,
        minlength=len(counts) << _BUCKET_BITS,
    )
    # Round to integers so sums are exact in any order and keys don't depend on how texts are batched.
    vectors = np.rint(16 * np.sqrt(bucket_counts.reshape(len(counts), -1)))
    projection = np.random.default_rng(0).choice(
        [-1.0, 1.0], (1 << _BUCKET_BITS, dimensions)
    )
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    bits = _KEY_BITS // dimensions
    unit_coords = 0.5 + 0.5 * np.tanh(vectors @ projection / norms[:, None])
    return hilbert_keys(
        np.minimum((unit_coords * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def _make_tokeniser_kernel(
    definition: str,
    id_type: np.dtype,
    end_id: int,
    dimensions: int,
    wordwise: bool,
    allow_special: bool,
) -> Kernel:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not allow_special

    def encode_words(words: list[str]) -> Iterator[bytes]:
        # Encoding many words as one string is much faster than encoding them individually.
        for chunk in batched(words, _WORDS_PER_CHUNK):
            encoding = tokenizer.encode(" ".join(chunk), add_special_tokens=False)
            starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            bounds = np.searchsorted(
                starts, offsets(np.fromiter(map(len, chunk), np.int64) + 1)
            )
            yield from numbers(
                slice_bytes(np.array(encoding.ids, id_type), bounds * id_type.itemsize)
            )

    cache = EncodingCache(encode_words)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if wordwise:
            words = Words(texts, marks=_PUNCTUATION)
            return cache.joined(words.strings(), words.bounds)
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return flatten_bytes(
            pa.array(
                [np.array(encoding.ids, id_type).tobytes() for encoding in encodings]
            )
        )

    def kernel(texts: pa.Array) -> dict[str, object]:
        data, bounds = encode(texts)
        bounds = bounds // id_type.itemsize
        ids = np.insert(data.view(id_type), bounds[1:], end_id)
        counts = np.diff(bounds) + 1
        return {
            "doc_tokens": counts,
            "curve_key": document_hilbert_keys(ids, counts, dimensions),
            "ids": slice_bytes(ids, offsets(counts) * id_type.itemsize),
        }

    return kernel


def _compute_token_offsets(encoded_df: DataFrame) -> DataFrame:
    """Compute each ``row``'s global token offset in Hilbert order. Rows with the same key may span partitions."""
    sort_cols = ["curve_key", "doc_id", "digest", "row"]
    partitioned_df = encoded_df.select(*sort_cols, "doc_tokens").repartitionByRange(
        get_target_parallelism(encoded_df.sparkSession), *sort_cols
    )
    lengths_df = materialise(partitioned_df.withColumn("range", spark_partition_id()))
    totals = dict(lengths_df.groupBy("range").sum("doc_tokens").collect())
    partition_offsets = offsets(
        [totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))]
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        get(lit(partition_offsets), "range")
        + F.sum("doc_tokens").over(window)
        - col("doc_tokens")
    )
    return materialise(lengths_df.select("row", position.alias("position")))


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, sequence_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in iter_chunk_slices(input_batch["ids"])
    ):
        doc_start = numbers(batch["position"])
        doc_length = numbers(batch["doc_tokens"])
        first_seq = doc_start // sequence_length
        last_seq = (doc_start + doc_length - 1) // sequence_length
        row, sequence_id = expand_ranges(first_seq, last_seq + 1 - first_seq)
        piece_start = np.maximum(doc_start[row], sequence_id * sequence_length)
        piece_length = (
            np.minimum(
                (doc_start + doc_length)[row], (sequence_id + 1) * sequence_length
            )
            - piece_start
        )
        ids = flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": piece_start - doc_start[row],
                "length": piece_length,
                "doc_tokens": doc_length[row],
                "sequence_id": sequence_id,
                "offset": piece_start % sequence_length,
                "curve_key": batch["curve_key"].take(row),
                "ids": slice_bytes(ids, 4 * offsets(piece_length)).cast(pa.binary()),
            }
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 4,
    wordwise: bool = False,
    allow_special: bool = False,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and split the documents into pieces at sequence boundaries.

    Each piece has a ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (both zero-based, without gaps), ``curve_key``, and ``ids`` as little-endian
    32-bit integers. Use :func:`assemble_sequences` to concatenate the pieces.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the machine that submits the job. Set ``wordwise``
    if the tokeniser drops whitespace and splits punctuation from letters: each distinct word is then
    encoded once per worker, which is several times faster. Special token strings are treated as
    ordinary text unless ``allow_special`` is set.

    Null text is treated as empty and produces only ``end_id``. Equal keys are ordered by ``doc_id``, nulls
    first. Rows are not deduplicated, and extra columns are ignored. The result doesn't depend
    on how the input is partitioned.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    tokenised_df = with_kernel_columns(
        documents.select(col("doc_id").cast("bigint"), "text"),
        "text",
        "doc_tokens bigint, curve_key bigint, ids binary",
        partial(
            _make_tokeniser_kernel,
            definition,
            id_type,
            end_id,
            dimensions,
            wordwise,
            allow_special,
        ),
    )
    indexed_df = tokenised_df.drop("text").withColumns(
        {"digest": xxhash64("ids"), "row": monotonically_increasing_id()}
    )
    encoded_df = stored(indexed_df, "tokens")
    joined_df = encoded_df.join(
        broadcast_if_small(_compute_token_offsets(encoded_df)), "row"
    ).drop("row", "digest")
    return joined_df.mapInArrow(
        partial(
            _split_at_sequence_boundaries,
            id_type=id_type,
            sequence_length=sequence_length,
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Combine pieces into one row per ``sequence_id``, with ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``sequence_length`` unless ``n_tokens`` is a power of two.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    grouped_df = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
        expr("sum(length) AS n_tokens"),
    )
    return grouped_df.selectExpr(
        "sequence_id",
        f"""rpad(aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)),
                 4 * int(if(bit_count(n_tokens) = 1, n_tokens, {sequence_length})), X'{pad_hex}') AS ids""",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
