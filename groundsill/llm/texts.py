"""NumPy utilities for text batches: byte views, word splitting and a per-word token id cache."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundsill.functions.batches import numbers, offsets, repeat_group_indices

WHITE_SPACE = b" \t\n\v\f\r"

# The overhead counted per cached word on top of its characters and token ids, and the cache size limit per worker.
# An entry needs only 16 bytes of offsets, but every lookup scans the cache, so the higher figure caps the entry count.
_ENTRY_BYTES = 140
_MAX_CACHE_BYTES = 128 << 20


def bytes_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes and its offsets, which end with the total length. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive byte offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive ``bounds``."""
    return np.diff(offsets(values)[bounds])


class Words:
    """The words in a batch of texts, split on ASCII ``separators`` and indexed across the whole batch.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text i contains the words from ``bounds[i]`` up to
    ``bounds[i + 1]``, and ``owner`` maps each word to its text index. A character in ``marks`` starts a new
    word when it follows an ASCII letter.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, marks: bytes = b""
    ):
        self.data, self.text_bounds = flatten_bytes(texts)
        self._inside = ~bytes_isin(self.data, separators)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_bounds] = False
        if marks:
            continues_word[1:-1] &= ~(
                bytes_isin(self.data[1:], marks)
                & bytes_isin(self.data[:-1], string.ascii_letters.encode())
            )
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = repeat_group_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        return slice_bytes(
            self.data[self._inside], offsets(self.ends - self.starts), pa.large_string()
        )

    def continuations(self) -> np.ndarray:
        """Return the positions of UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``first`` word and the end of each ``last`` word as code point offsets in their text."""
        byte_offsets = np.stack(
            [self.text_bounds[self.owner[first]], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            self.continuations(), byte_offsets
        )
        return start - text_start, end - text_start


class EncodingCache:
    """Per-word cache for an expensive ``encode`` function, since most words in a corpus recur frequently.

    ``encode`` maps a list of words to their encoded bytes. The cache is cleared when it exceeds ``capacity``.
    It uses two Arrow arrays because every Python worker holds a cache, even when idle, and a dict would
    take several times as much memory.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        capacity: int = _MAX_CACHE_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._forget()

    def _forget(self) -> None:
        self._words, self._encoded, self._size = (
            pa.array([], pa.large_string()),
            pa.array([], pa.large_binary()),
            0,
        )

    def joined(
        self, words: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of ``words`` and the byte offsets corresponding to the word ``bounds``."""
        if self._size > self._capacity:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.large_string())
        # Build the hash table from the batch's words rather than from the much larger cache.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[numbers(batch_indices.drop_null())] = np.flatnonzero(
            numbers(batch_indices.is_valid())
        )
        cache_misses = distinct_words.filter(cache_indices < 0)
        if new_words := numbers(cache_misses).tolist():
            encoded = list(self._encode(new_words))
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(encoded)
            )
            self._words = pa.concat_arrays([self._words, cache_misses])
            self._encoded = pa.concat_arrays(
                [self._encoded, pa.array(encoded, pa.large_binary())]
            )
            self._size += (
                _ENTRY_BYTES * len(new_words)
                + sum(map(len, new_words))
                + sum(map(len, encoded))
            )
        data, starts = flatten_bytes(
            self._encoded.take(cache_indices).take(dict_encoded.indices)
        )
        return data, starts[bounds]
