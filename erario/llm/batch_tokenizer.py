"""Run a pretrained tokenizer over Arrow arrays, in batches of roughly equal byte size.

Common tokenizers never emit a token that spans a word and the whitespace after it. A text can
therefore be split at the end of any word without changing its tokens. This allows a batch to end
in the middle of a long text, and each distinct word to be encoded only once.
"""

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from erario.llm.arrays import to_list_array, lengths_to_offsets, to_utf8_bytes
from erario.llm.workers import Vocabulary

BATCH_BYTES = 2**20

_MAX_CACHE_BYTES = 32 * 2**20
_BLOCK_BYTES = 2**20
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = (
    " It's one  of the\tbest,\n\nin the U.S. - 1 000 años\r\n é   中文。\nend; \n}\n "
)


@dataclass(frozen=True)
class _TokenizerBackend:
    """A tokenizer's batch encoder, maximum token id, and the whitespace it is safe to split before.

    `prefix` is the string that the tokenizer implicitly prepends to every text.
    """

    encode: Callable[[list[str]], list[list[int]]]
    largest_id: int
    cut_before: bytes
    prefix: str = ""


def _library(suffix: str, content: bytes) -> _TokenizerBackend:
    if suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return _TokenizerBackend(
            partial(model.encode, num_threads=1), len(model) - 1, b" ", prefix=" "
        )
    # Disable tokenizer parallelism because Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    consumes_whitespace = any(
        token.rstrip or any(map(str.isspace, token.content.lstrip()))
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return _TokenizerBackend(
        encode,
        max(tokenizer.get_vocab().values()),
        b"" if consumes_whitespace else b" \n",
    )


def _find_word_ends(
    data: np.ndarray, start: int, stop: int, delimiters: bytes
) -> np.ndarray:
    """Return the offsets in a UTF-8 byte range where a delimiter follows a visible character."""
    offsets = start + np.flatnonzero(
        np.isin(data[start:stop], list(delimiters), kind="sort")
    )
    prev_bytes = data.take(offsets - 1, mode="clip")
    is_safe = prev_bytes > 0x20
    # Non-ASCII whitespace starts with the byte C2, E1 or E2, or is U+3000.
    non_ascii = np.flatnonzero(prev_bytes >= 0x80)
    prev3, prev2, prev1 = (
        data.take(offsets[non_ascii] - lag, mode="clip") for lag in (3, 2, 1)
    )
    is_ideographic = (prev3 == 0xE3) & (prev2 == 0x80) & (prev1 == 0x80)
    is_safe[non_ascii] = (
        (prev2 != 0xC2) & (prev3 != 0xE1) & (prev3 != 0xE2) & ~is_ideographic
    )
    return offsets[is_safe]


class _WordCache:
    """A memory-bounded cache of token ids by word.

    Entries are stored in blocks, so inserts and evictions do not copy the whole cache.
    """

    def __init__(self, backend: _TokenizerBackend):
        self._library = backend
        self.id_type = pa.from_numpy_dtype(np.min_scalar_type(backend.largest_id))
        self._schema = pa.schema({"word": pa.string(), "ids": pa.list_(self.id_type)})
        self._blocks: list[pa.RecordBatch] = []

    @property
    def nbytes(self) -> int:
        """The size in bytes of the cached words and their token ids."""
        return sum(block.nbytes for block in self._blocks)

    def ids(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses. Words must be distinct."""
        cached = pa.Table.from_batches(self._blocks, self._schema)
        # Build the hash table on the input words rather than the cache to keep it small.
        positions = pc.index_in(cached["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        encoded = self._encode(words.take(misses))
        self._remember(encoded)
        ids = pa.concat_arrays(
            [*cached["ids"].filter(positions.is_valid()).chunks, encoded["ids"]]
        )
        indices = np.empty(len(words), np.int32)
        indices[np.concatenate([hits, misses])] = np.arange(len(words))
        return ids.take(indices)

    def _encode(self, words: pa.StringArray) -> pa.RecordBatch:
        inputs = pc.utf8_replace_slice(words, 0, len(self._library.prefix), "")
        chunks = (
            inputs.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(inputs), _WORDS_PER_CALL)
        )
        batches = (chunk.to_numpy(zero_copy_only=False).tolist() for chunk in chunks)
        list_type = self._schema.field("ids").type
        ids = pa.chunked_array(
            [pa.array(self._library.encode(batch), list_type) for batch in batches],
            list_type,
        )
        return pa.record_batch([words, ids.combine_chunks()], self._schema)

    def _remember(self, block: pa.RecordBatch) -> None:
        if self._blocks and self._blocks[-1].nbytes < _BLOCK_BYTES:
            block = pa.concat_batches([self._blocks.pop(), block])
        self._blocks.append(block)
        while self.nbytes > _MAX_CACHE_BYTES:
            # Keep both ends: the oldest words are the most frequent, and the newest may recur soon.
            del self._blocks[len(self._blocks) * 3 // 4]


class BatchTokenizer:
    """Encodes texts with a `tokenizers` (.json) or SentencePiece (.model) file.

    Adds no special tokens. Falls back to whole texts if splitting changes a probe text's tokens.
    """

    def __init__(self, suffix: str, content: bytes):
        self._use(backend := _library(suffix, content))
        if self.ids(pa.array([_PROBE_TEXT])).to_pylist() != backend.encode(
            [_PROBE_TEXT]
        ):
            self._use(replace(backend, cut_before=b""))

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> pa.Array:
        """Count the tokens in each text without materializing its token ids."""
        counts = (counts for _, counts in self._encoded_batches(texts, batch_bytes))
        return pa.array(sum(counts, np.zeros(len(texts), np.int64)))

    def ids(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks = [pa.array([], self._known.id_type)]
        lengths = np.zeros(len(texts), np.int64)
        for word_ids, counts in self._encoded_batches(texts, batch_bytes):
            chunks.append(word_ids.dictionary_decode().flatten())
            lengths += counts
        return to_list_array(pa.concat_arrays(chunks).cast(pa.int32()), lengths)

    def _use(self, backend: _TokenizerBackend) -> None:
        self._library, self._known = backend, _WordCache(backend)

    def _encoded_batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
        """Yield each batch's token ids per word and token count per text."""
        if prefix := self._library.prefix:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, text_offsets = to_utf8_bytes(texts)
        for word_offsets in self._batch_bounds(data, text_offsets, batch_bytes):
            buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
            words = pa.Array.from_buffers(
                pa.large_string(), len(word_offsets) - 1, buffers
            )
            dict_encoded = words.dictionary_encode()
            distinct_ids = self._known.ids(dict_encoded.dictionary.cast(pa.string()))
            ids = pa.DictionaryArray.from_arrays(dict_encoded.indices, distinct_ids)
            token_offsets = lengths_to_offsets(
                ids.dictionary.value_lengths().take(ids.indices).to_numpy()
            )
            yield ids, np.diff(
                token_offsets[np.searchsorted(word_offsets[:-1], text_offsets)]
            )

    def _batch_bounds(
        self, data: np.ndarray, text_offsets: np.ndarray, batch_bytes: int
    ) -> Iterator[np.ndarray]:
        """Yield the word offsets of each batch. Batch sizes are as even as split points allow."""
        target_offsets = np.linspace(
            0, len(data), math.ceil(len(data) / batch_bytes) + 1
        ).astype(np.int64)
        batch_start = 0
        for start, stop in pairwise(target_offsets + 1):
            is_split = np.zeros(stop - start, bool)
            is_split[
                _find_word_ends(data, start, stop, self._library.cut_before) - start
            ] = True
            # Keep a text's trailing space with its word, or it would be mistaken for the prefix.
            is_split[
                text_offsets[(text_offsets > start) & (text_offsets <= stop)]
                - 1
                - start
            ] = False
            is_split[
                text_offsets[(text_offsets >= start) & (text_offsets < stop)] - start
            ] = True
            if len(split_points := start + np.flatnonzero(is_split)):
                yield np.concatenate([[batch_start], split_points])
                batch_start = split_points[-1]


@lru_cache(maxsize=2)
def batch_tokenizer(vocabulary: Vocabulary) -> BatchTokenizer:
    """Return the tokenizer for a vocabulary, cached on the worker across tasks."""
    return BatchTokenizer(vocabulary.suffix, vocabulary.content.value)
