"""Quality filters that reject repetitive texts, using a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form a longest-common-prefix (LCP)
interval. The deepest interval containing a suffix gives the longest repeated word sequence starting
at that position. If the sequence can't be extended to the left either, it is a maximal repeat.
Repetition coverage is the union of these maximal repeats.

A single suffix array is built per batch. Each text uses a disjoint symbol range, so no repeat spans two texts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundsill.functions.batches import (
    WORK_BUDGET,
    mark_run_starts,
    build_list_array,
    numbers,
    repeat_group_indices,
    build_struct_array,
)
from groundsill.llm.frames import with_kernel_columns
from groundsill.llm.texts import Words, bytes_isin

# The characters counted by n_symbols, and the n-gram size used by n_repeat_words.
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " covered_fraction double, longest_repeat bigint, repeat_spans array<struct<start:bigint, end:bigint>>"
)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    unresolved = np.arange(size)
    rank = np.empty(size, np.int64)
    key, step = symbols, 1
    while len(unresolved):
        sort_order = np.argsort(key)
        suffix_array[unresolved] = suffixes = suffix_array[unresolved[sort_order]]
        is_run_start = mark_run_starts(key[sort_order])
        rank[suffixes] = np.maximum.accumulate(unresolved * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        unresolved = unresolved[tied]
        suffixes = suffixes[tied]
        key = rank[suffixes] * size + rank[suffixes + step]
        step = 2 * step
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP array: the common prefix length of each suffix and its predecessor in ``suffix_array``.

    If both are preceded by the same symbol, their match ends where that of the longer suffixes does. Only the
    remaining pairs are compared, which takes O(n log n) in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    start = np.arange(len(symbols))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    matching = np.flatnonzero(
        (symbols == symbols[predecessor])
        & (np.roll(symbols, 1) != symbols[predecessor - 1])
    )
    end, width = start.copy(), 1
    end[matching] += 1
    while len(matching):
        positions = end[matching, None] + np.arange(width)
        predecessor_positions = positions + (predecessor[matching] - matching)[:, None]
        is_equal = symbols.take(positions, mode="clip") == symbols.take(
            predecessor_positions, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        end[matching] += np.where(all_equal, width, is_equal.argmin(axis=1))
        matching = matching[all_equal]
        width = min(2 * width, 1 + WORK_BUDGET // (1 + len(matching)))
    return (np.maximum.accumulate(end) - start)[suffix_array]


def compute_repeat_lengths(words: Words) -> np.ndarray:
    """For each word, return the length of the longest sequence that starts there and is repeated in the same text."""
    dict_encoded = words.strings().dictionary_encode()
    # Terminate each text with a sentinel, the smallest symbol in its range.
    word_positions = np.arange(len(dict_encoded)) + words.owner
    symbols = repeat_group_indices(words.counts + 1) * (
        len(dict_encoded.dictionary) + 1
    )
    symbols[word_positions] += numbers(dict_encoded.indices) + 1
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    interval_depth = np.empty_like(lcp)
    interval_depth[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return interval_depth[word_positions]


def find_repeated_spans(
    repeat_lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping maximal repeats of at least ``min_length`` words and return their (first, last) word indices."""
    first = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    last = first + repeat_lengths[first] - 1
    is_span_start = np.ones(len(first), bool)
    is_span_start[1:] = first[1:] > last[:-1]
    return first[is_span_start], last[np.roll(is_span_start, -1)]


def _count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    lines = Words(texts, b"\n")
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_codes = numbers(lines.strings().dictionary_encode().indices)
    keys = np.sort((lines.owner << 32 | line_codes)[has_words])
    return np.bincount(keys[~mark_run_starts(keys)] >> 32, minlength=len(texts))


def measure_repetition(texts: pa.Array, min_repeat_words: int) -> dict[str, object]:
    """Compute the metrics described in :func:`with_repetition_metrics` for a batch of texts."""
    words, n_texts = Words(texts), len(texts)
    repeat_lengths = compute_repeat_lengths(words)

    def count_per_text(byte_positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(byte_positions, words.text_bounds))

    def count_span_words(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner[first], last + 1 - first, n_texts)

    longest_repeat = np.zeros(n_texts, np.int64)
    np.maximum.at(longest_repeat, words.owner, repeat_lengths)
    first, last = find_repeated_spans(repeat_lengths, min_repeat_words)
    start, end = words.spans(first, last)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.owner, words.ends - words.starts, n_texts)
        - count_per_text(words.continuations()),
        "n_symbols": count_per_text(np.flatnonzero(bytes_isin(words.data, SYMBOLS))),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": count_span_words(
            *find_repeated_spans(repeat_lengths, WINDOW_WORDS)
        ),
        "covered_fraction": count_span_words(first, last) / np.maximum(words.counts, 1),
        "longest_repeat": longest_repeat,
        "repeat_spans": build_list_array(
            build_struct_array(start=start, end=end), words.owner[first], n_texts
        ),
    }


def with_repetition_metrics(
    documents: DataFrame,
    min_words: int = 50,
    max_window_percent: int = 50,
    min_repeat_words: int = 8,
    max_covered_fraction: float = 0.35,
    max_longest_repeat: int = 200,
) -> DataFrame:
    """Add repetition metrics over the full ``text`` and a ``kept`` flag, without a shuffle.

    Words are split on ASCII whitespace and are case-sensitive. All occurrences of a repeat are counted,
    including the first, and they may overlap.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by trigrams that occur more than once.
    - ``repeat_spans``: the union of maximal repeats of at least ``min_repeat_words`` words, as non-overlapping,
      zero-based code point ranges; ``covered_fraction`` is the fraction of words they cover.
    - ``longest_repeat``: length in words of the longest sequence that occurs more than once.
    - ``base_failed``: fewer than ``min_words`` words, or ``n_repeat_words`` above ``max_window_percent`` of the words.
    - ``kept``: not ``base_failed``, and within ``max_covered_fraction`` and ``max_longest_repeat``.

    Null text is treated as empty, so its metrics are 0 and ``kept`` is false. Rows are evaluated independently,
    including duplicates. Existing columns with these names are overwritten and all others are preserved.
    A task needs about 200 bytes of memory per word of its longest text.
    """
    kernel = partial(measure_repetition, min_repeat_words=min_repeat_words)
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_window_percent * n_words
    )
    within_limits = (col("covered_fraction") <= max_covered_fraction) & (
        col("longest_repeat") <= max_longest_repeat
    )
    with_metrics = with_kernel_columns(
        documents, "text", _METRICS_SCHEMA, lambda: kernel
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )
