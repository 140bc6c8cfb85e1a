"""Exact full-text statistics used for quality filtering."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from erario.llm.arrays import apply_in_chunks, to_utf8_bytes, split_words
from erario.llm.workers import make_arrow_udf

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_WHITE_SPACE = b" \t\n\v\f\r"
# Byte values counted by each statistic. Every UTF-8 character has exactly one byte outside 80-BF.
_COUNTED_BYTES = {
    "word_chars": [
        byte for byte in range(256) if byte not in _WHITE_SPACE and byte >> 6 != 2
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_punctuation": list(string.punctuation.encode()),
}
_REPEAT_WINDOW = 8


def text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct of the `STATISTICS` for a text. All are 0 for null or empty text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    `word_chars` counts characters in words, and `n_symbols` counts those in `#*$%&|<>`.
    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts words covered
    by an 8-gram that occurs more than once.
    """

    def measure_batch(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(measure_texts, texts)

    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return make_arrow_udf(spark, measure_batch, f"struct<{fields}>")(text)


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the `STATISTICS` for each text in an Arrow array."""

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    words, word_rows = split_words(texts)
    word_ids = _pair_ids(word_rows, words.indices.to_numpy())
    lines, line_rows = _split_lines(texts)
    line_ids = _pair_ids(line_rows, lines.indices.to_numpy())
    counts = _count_byte_classes(texts) | {
        "n_words": count_per_text(word_rows),
        "n_distinct_words": count_per_text(word_rows[_is_first_occurrence(word_ids)]),
        "n_repeat_words": count_per_text(word_rows[_in_repeated_window(word_ids)]),
        "n_lines": count_per_text(line_rows),
        "n_dup_lines": count_per_text(line_rows[~_is_first_occurrence(line_ids)]),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_bytes(texts)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _split_lines(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    row_indices = pc.list_parent_indices(lines).filter(has_word)
    return lines.flatten().dictionary_encode().filter(has_word), row_indices.to_numpy()


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct pair of 32-bit values, in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once.

    Window ids are assigned by prefix doubling, which avoids hash collisions. Word ids are never
    shared between texts, so every window that spans two texts is unique.
    """
    window_ids, width = word_ids, 1
    while width < _REPEAT_WINDOW:
        window_ids = _pair_ids(window_ids[:-width], window_ids[width:])
        width = 2 * width
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for step in range(width):
        is_covered[starts + step] = True
    return is_covered
