"""Byte-level BPE encoding and decoding with the tokenizers library over Arrow batches.

The library merges characters, so each byte is mapped to one printable character, and decoding
inverts that mapping. A token may hold only part of a character, so bytes are concatenated before
UTF-8 decoding. Both directions are narrow transformations with no shuffle.
"""

import os
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from feedgate.llm.frames import (
    Arrays,
    split_batches,
    map_chunks,
    sanitise_text,
    with_struct_fields,
)
from feedgate.llm.ragged import bounds_from_sizes
from feedgate.llm.vocabulary import Vocabulary

_ENCODED_SCHEMA = (
    "token_ids array<int>, packed_ids binary, starts array<int>, ends array<int>"
)
_DECODED_SCHEMA = "decoded_bytes binary, decoded_text string"
_CHUNK_BYTES = 16_000_000
_RESULT_BYTES = 500_000
_PIECES_PER_STRING = 64


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the `text` column, treating special-token strings as ordinary text.

    Adds `token_ids` and `packed_ids`, which holds the same ids as little-endian 32-bit integers for
    training data loaders. Token i spans the characters `starts[i]:ends[i]`; a character split
    across tokens is included in each of their spans.

    All rows are preserved, including duplicates. Null and empty texts have no tokens, and long
    texts are never truncated. Empty input produces empty output.
    """
    encode_fn = partial(_encode_chunks, vocabulary)
    return with_struct_fields(
        docs,
        map_chunks(sanitise_text("text"), encode_fn, _ENCODED_SCHEMA, _CHUNK_BYTES),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded_bytes` and `decoded_text` columns.

    The bytes are exact. In the text, a partial character at either end of the list becomes U+FFFD.
    A null list is treated as empty, and a null or unknown id decodes to U+FFFD. All rows are
    preserved, and empty input produces empty output.
    """
    ids = F.coalesce(
        F.col("token_ids").cast("array<int>"), F.array().cast("array<int>")
    )
    decode_fn = partial(_decode_chunks, vocabulary)
    return with_struct_fields(
        df, map_chunks(ids, decode_fn, _DECODED_SCHEMA, _RESULT_BYTES)
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` then `decode`, using one Python worker per task instead of two."""
    round_trip_fn = partial(_encode_and_decode_chunks, vocabulary)
    schema = f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}"
    return with_struct_fields(
        docs, map_chunks(sanitise_text("text"), round_trip_fn, schema, _CHUNK_BYTES)
    )


def byte_level_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def build_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    """Build a BPE tokenizer that merges any adjacent pair forming a token, lowest rank first."""
    token_to_id = _build_byte_level_vocab(vocabulary)
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(token_to_id, key=token_to_id.get)
        for split_at in range(1, len(token))
        if token[:split_at] in token_to_id and token[split_at:] in token_to_id
    ]
    tokenizer = Tokenizer(
        models.BPE(token_to_id, merges, cache_capacity=0, ignore_merges=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _build_byte_level_vocab(vocabulary: Vocabulary) -> dict[str, int]:
    alphabet = byte_level_alphabet()
    ranks = vocabulary.ranks()
    return {
        token.decode("latin-1").translate(alphabet): rank
        for token, rank in ranks.items()
    }


def _encode_chunks(vocabulary: Vocabulary, chunks: Arrays) -> Arrays:
    """Split texts into pieces (mostly words) and encode each distinct piece once per chunk."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = build_tokenizer(vocabulary)
    token_lengths = _token_byte_lengths(tokenizer)
    for chunk in chunks:
        content, text_bounds = _flatten_bytes(chunk)
        is_boundary = _boundary_mask(content)
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = _build_binary_array(split_offsets, content).dictionary_encode()
        encoded = _encode_pieces(pieces.dictionary, tokenizer, token_lengths)
        piece_bounds = np.searchsorted(split_offsets, text_bounds)
        row_offset = 0
        for texts in split_batches([chunk], _RESULT_BYTES):
            piece_indices = pieces.indices[
                piece_bounds[row_offset] : piece_bounds[row_offset + len(texts)]
            ]
            yield _build_encoded_struct(
                texts, encoded.take(piece_indices).flatten().to_numpy(), token_lengths
            )
            row_offset += len(texts)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    token_to_id = tokenizer.get_vocab()
    lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
    lengths[list(token_to_id.values())] = list(map(len, token_to_id))
    return lengths


def _boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or line feed follows non-whitespace.

    No pre-token crosses such a boundary. Non-ASCII whitespace has the lead byte C2 or E1 to E3.
    """
    is_boundary = np.append((content == ord(" ")) | (content == ord("\n")), False)
    is_boundary[1:] &= content > ord(" ")
    is_boundary[2:] &= content[:-1] != 0xC2
    is_boundary[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
    return is_boundary


def _encode_pieces(
    pieces: pa.Array, tokenizer: Tokenizer, token_lengths: np.ndarray
) -> pa.ListArray:
    """Return each piece's token ids. For speed, pieces are concatenated at pre-token boundaries."""
    content, bounds = _flatten_bytes(pieces)
    needs_split = ~_boundary_mask(content)[bounds]
    needs_split[::_PIECES_PER_STRING] = True
    strings = _build_binary_array(bounds[needs_split], content).cast(pa.string())
    encodings = (
        encoding
        for batch in split_batches([strings], _RESULT_BYTES // 10)
        for encoding in tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    end_offsets = np.cumsum(token_lengths[ids], dtype=np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(end_offsets, bounds, side="right"), ids
    )


def _build_encoded_struct(
    texts: pa.Array, ids: np.ndarray, token_lengths: np.ndarray
) -> pa.Array:
    content, text_bounds = _flatten_bytes(texts)
    byte_bounds = bounds_from_sizes(token_lengths[ids])
    bounds = np.searchsorted(byte_bounds, text_bounds).astype(np.int32)
    char_offsets = bounds_from_sizes(content & 0xC0 != 0x80).astype(np.int32)
    text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
    columns = {
        "token_ids": pa.ListArray.from_arrays(bounds, ids),
        "packed_ids": _build_binary_array(4 * bounds, ids.astype("<u4")),
        "starts": pa.ListArray.from_arrays(
            bounds, char_offsets[byte_bounds[:-1] + 1] - 1 - text_starts
        ),
        "ends": pa.ListArray.from_arrays(
            bounds, char_offsets[byte_bounds[1:]] - text_starts
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.StructArray]:
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_level_alphabet())}
    token_to_id = _build_byte_level_vocab(vocabulary)
    unknown_id = max(token_to_id.values()) + 1
    token_bytes = ["�".encode()] * (unknown_id + 1)
    for token, rank in token_to_id.items():
        token_bytes[rank] = token.translate(char_to_byte).encode("latin-1")
    id_to_bytes = pa.array(token_bytes)

    def decode_batch(id_lists: pa.ListArray) -> pa.StructArray:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        content, byte_bounds = _flatten_bytes(
            id_to_bytes.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        decoded = _build_binary_array(
            byte_bounds[bounds_from_sizes(id_lists.value_lengths().to_numpy())], content
        )
        texts = [value.decode(errors="replace") for value in decoded.to_pylist()]
        return pa.StructArray.from_arrays(
            [decoded, texts], ["decoded_bytes", "decoded_text"]
        )

    return decode_batch


def _decode_chunks(vocabulary: Vocabulary, chunks: Arrays) -> Arrays:
    return map(_make_decoder(vocabulary), chunks)


def _encode_and_decode_chunks(vocabulary: Vocabulary, chunks: Arrays) -> Arrays:
    decode_batch = _make_decoder(vocabulary)
    for encoded in _encode_chunks(vocabulary, chunks):
        decoded = decode_batch(encoded.field("token_ids"))
        columns = [*encoded.flatten(), *decoded.flatten()]
        yield pa.StructArray.from_arrays(columns, fields=[*encoded.type, *decoded.type])


def _flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow array that has no nulls."""
    strings = strings.cast(pa.binary())
    _, offsets, content = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _build_binary_array(bounds: np.ndarray, content: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
