"""Word n-gram (shingle) sets as 64-bit hashes. Hash order defines the global n-gram order."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from erario.llm.arrays import (
    apply_in_chunks,
    to_list_array,
    lengths_to_offsets,
    split_words,
)
from erario.llm.workers import make_arrow_udf

_HASH_RANGE_BITS = 3
NUM_HASH_RANGES = 2**_HASH_RANGE_BITS
_PARITY_WORDS = 8

# 2^64 divided by the golden ratio, a multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_range_index(shingle: Column) -> Column:
    """Return which of the `NUM_HASH_RANGES` equal-width hash ranges contains a shingle."""
    return F.shiftrightunsigned(shingle, 64 - _HASH_RANGE_BITS)


def symmetric_difference_lower_bound(parity_a: Column, parity_b: Column) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference (Sandes et al., 2020)."""
    return sum(
        F.bit_count(parity_a[i].bitwiseXOR(parity_b[i])) for i in range(_PARITY_WORDS)
    )


def shingle_set(
    spark: SparkSession,
    text: Column | str,
    width: int,
    num_ranges: int = NUM_HASH_RANGES,
) -> Column:
    """Return a text's shingle set as a struct of `size`, `parity` and `shingles`.

    `shingles` holds only the hashes in the first `num_ranges` hash ranges. Words are split on ASCII
    whitespace, with A-Z lowercased. A text with fewer than `width` words yields a single shingle of
    all its words, and one that is null or has no words yields none. Each shingle flips one bit of
    the parity bitmap.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: shingle_sets(chunk, width, num_ranges), texts
        )

    return_type = "struct<size: long, parity: array<long>, shingles: array<long>>"
    return make_arrow_udf(spark, shingle_batch, return_type)(text)


def shingle_sets(
    texts: pa.Array, width: int, num_ranges: int = NUM_HASH_RANGES
) -> pa.StructArray:
    """Compute the `shingle_set` struct for each text in an Arrow array."""
    hashes, row_indices = _hash_windows(texts, width)
    for start, stop in pairwise(lengths_to_offsets(np.bincount(row_indices))):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1])
    is_selected = is_first & (hashes >> np.uint64(64 - _HASH_RANGE_BITS) < num_ranges)
    sizes, selected_counts = (
        np.bincount(row_indices[mask], minlength=len(texts))
        for mask in (is_first, is_selected)
    )
    fields = {
        "size": sizes,
        "parity": _compute_parity_bitmaps(
            hashes[is_first], row_indices[is_first], len(texts)
        ),
        "shingles": to_list_array(hashes[is_selected].view(np.int64), selected_counts),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _compute_parity_bitmaps(
    hashes: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    n_bits = 64 * _PARITY_WORDS
    flip_counts = np.bincount(
        row_indices * n_bits + hashes.view(np.int64) % n_bits, minlength=n_rows * n_bits
    )
    return to_list_array(
        np.packbits(flip_counts & 1).view(np.int64), np.full(n_rows, _PARITY_WORDS)
    )


def _hash_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source row index of each sliding window of words."""
    words, row_indices = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    word_hashes = word_hashes[words.indices.to_numpy()]

    offsets = lengths_to_offsets(np.bincount(row_indices))
    positions = np.arange(len(row_indices))
    starts = np.flatnonzero(
        (positions + width <= offsets[row_indices + 1])
        | (positions == offsets[row_indices])
    )
    text_ends = offsets[row_indices[starts] + 1]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        mixed = (
            hashes + word_hashes.take(starts + step, mode="clip")
        ) * _HASH_MULTIPLIER
        hashes = np.where(
            starts + step < text_ends, mixed ^ (mixed >> np.uint64(29)), hashes
        )
    return hashes, row_indices[starts]
