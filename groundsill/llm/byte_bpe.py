"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair whose merged piece scores highest, breaking ties from the left. With
each byte mapped to one character, each token scored by its negative rank and normalisation disabled, this is
equivalent to byte-level BPE. The model is serialised directly from the vocabulary, without training.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from groundsill.functions.batches import list_lengths, numbers, offsets
from groundsill.llm.frames import Kernel, with_kernel_columns
from groundsill.llm.texts import (
    WHITE_SPACE,
    EncodingCache,
    bytes_isin,
    slice_bytes,
    flatten_bytes,
    segment_sums,
)

# Each match is a pre-token, which is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The UTF-8 lead byte of every whitespace character.
_WHITESPACE_LEAD_BYTES = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"

# Map byte b to the character U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model with ``ranks`` as its token ids. The required unknown piece comes last."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("the ranks must count from 0 without gaps or repeats")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte must have a rank")
    pieces = [
        _encode_field(_PIECE, _token_to_piece(token).encode())
        + _encode_field(_SCORE, -float(ranks[token]))
        for token in tokens
    ]
    pieces.append(
        _encode_field(_PIECE, b"<unk>") + _encode_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normaliser = _encode_field(_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    specs = _encode_field(
        _TRAINER_SPEC, _encode_field(_MODEL_TYPE, _BPE)
    ) + _encode_field(_NORMALIZER_SPEC, normaliser)
    return b"".join(_encode_field(_PIECES, piece) for piece in pieces) + specs


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space, which is always a pre-token boundary.

    Return the chunks and the offset of each text's first chunk.
    """
    data, bounds = flatten_bytes(texts)
    can_start_word = np.append(~bytes_isin(data, _WHITESPACE_LEAD_BYTES), False)
    can_start_word[bounds] = False
    is_boundary = np.append((data == ord(" ")) & can_start_word[1:], True)
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return slice_bytes(data, chunk_bounds, pa.large_string()), np.searchsorted(
        chunk_bounds, bounds
    )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokeniser backed by a serialised SentencePiece ``model`` that is shipped with each task."""

    model: bytes

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line, from the machine that submits the job."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            serialise_model(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            )
        )

    def encoder(self) -> Kernel:
        """Build the kernel used by :meth:`encode`."""
        processor = SentencePieceProcessor(model_proto=self.model)
        ranks = {
            processor.id_to_piece(rank): [rank] for rank in range(processor.unk_id())
        }
        # This regex engine matches the same Unicode letters and digits as tiktoken; the regex package adds newer ones.
        splitter = Split(Regex(SPLIT_PATTERN), "isolated")

        def encode_chunks(chunks: list[str]) -> Iterator[bytes]:
            pre_tokens = [
                [
                    _token_to_piece(match.encode())
                    for match, _ in splitter.pre_tokenize_str(chunk)
                ]
                for chunk in chunks
            ]
            # A pre-token in the vocabulary is encoded as that single token, even if no merge sequence produces it.
            oov_pieces = list(
                {piece for pieces in pre_tokens for piece in pieces} - ranks.keys()
            )
            merged_ids = dict(
                zip(oov_pieces, processor.encode(oov_pieces, num_threads=1))
            )
            for pieces in pre_tokens:
                ids = [
                    rank
                    for piece in pieces
                    for rank in ranks.get(piece) or merged_ids[piece]
                ]
                yield struct.pack(f"<{len(ids)}i", *ids)

        cache = EncodingCache(encode_chunks)

        def kernel(texts: pa.Array) -> dict[str, object]:
            data, bounds = cache.joined(*_chunks(texts))
            return {"ids": pa.LargeListArray.from_arrays(bounds // 4, data.view("<i4"))}

        return kernel

    def decoder(self) -> Kernel:
        """Build the kernel used by :meth:`decode`."""
        processor = SentencePieceProcessor(model_proto=self.model)
        unk_id = processor.unk_id()
        tokens = pa.array(
            [
                *(
                    _piece_to_token(processor.id_to_piece(rank))
                    for rank in range(unk_id)
                ),
                b"",
            ],
            pa.large_binary(),
        )

        def kernel(id_lists: pa.Array) -> dict[str, object]:
            ids = numbers(id_lists.flatten().fill_null(unk_id))
            bounds = offsets(list_lengths(id_lists))
            invalid = (ids < 0) | (ids >= unk_id)
            data, starts = flatten_bytes(tokens.take(np.where(invalid, unk_id, ids)))
            return {
                "decoded": pc.if_else(
                    segment_sums(invalid, bounds) == 0,
                    slice_bytes(data, starts[bounds]),
                    None,
                )
            }

        return kernel

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode ``text`` into an ``ids`` column, without truncation, special tokens or a shuffle.

        Null text is treated as empty and produces no ids. Rows are encoded independently. An existing
        ``ids`` column is replaced, and all other columns are preserved.
        """
        return with_kernel_columns(documents, "text", "ids array<int>", self.encoder)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

        A null list is treated as empty. ``decoded`` is null if any id is null or out of vocabulary.
        """
        return with_kernel_columns(encoded_df, "ids", "decoded binary", self.decoder)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Run :meth:`encode` and then :meth:`decode`, using one Python worker per task instead of two."""

        def make_kernel() -> Kernel:
            encode, decode = self.encoder(), self.decoder()
            return lambda texts: (encoded := encode(texts)) | decode(encoded["ids"])

        return with_kernel_columns(
            documents, "text", "ids array<int>, decoded binary", make_kernel
        )
