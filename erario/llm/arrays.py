"""Vectorized operations on Arrow string arrays that avoid creating a Python object per word."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array of values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and their row indices."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(words), 0)
    row_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
    return words.dictionary_encode().filter(is_nonempty), row_indices.to_numpy()


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, chunk_bytes: int = 2**18
) -> pa.Array:
    """Apply `func` to small chunks of whole texts so that its working set fits in the CPU cache."""
    chunk_ids = to_utf8_bytes(texts)[1][:-1] // chunk_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return pa.concat_arrays(
        [func(texts[start:stop]) for start, stop in pairwise(bounds)]
    )


def pack_uint32_le(token_ids: pa.Array) -> pa.Array:
    """Serialize each list of token IDs as little-endian unsigned 32-bit integers."""
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    buffers = (
        4 * lengths_to_offsets(lengths),
        token_ids.flatten().to_numpy().astype("<i4", copy=False),
    )
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(token_ids), [None, *map(pa.py_buffer, buffers)]
    )
    return packed.cast(pa.binary())
