"""Byte-level BPE as a monoid: encode each half of a text independently, then combine the tokens.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund and van der Merwe, 2023): the first merge to cross a boundary between two tokens would
also cross it if the pair were encoded in isolation. To combine two encodings, a window around the
boundary is re-encoded and expanded until its first and last tokens are unchanged. Every adjacent
pair then comes from the left side, the window or the right side, so the result is correct.

Matches of the split pattern are delimited by a separator byte that never occurs in UTF-8 and never
merges. The input can therefore be split at any offset, even inside a character.
"""

import base64
import heapq
from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import cache, lru_cache
from itertools import groupby, islice, repeat
from operator import add

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame

from erario.llm.arrays import to_list_array, pack_uint32_le
from erario.llm.workers import Vocabulary, make_arrow_udf
from erario.operators.reuse import with_column_computed_once

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_SIZE = 2048

_SEPARATOR_BYTE = b"\xff"
_SEPARATOR_CHAR = _SEPARATOR_BYTE.decode(errors="surrogateescape")
_MAX_CACHED_PIECES = 1_000_000
_SHORT_PIECE_THRESHOLD = 48
_NO_RANK = 2**30 - 1

_DROP_UNASSIGNED = tokenizers.normalizers.Replace(tokenizers.Regex(r"\p{Cn}"), "")
_NONCHARACTER = "\uffff"


@cache
def _is_unassigned(character: str) -> bool:
    return not _DROP_UNASSIGNED.normalize_str(character)


def split_text(text: str, pattern: regex.Pattern) -> list[str]:
    """Return the pattern's matches, using the same Unicode tables as the tokenizer libraries.

    The `regex` module adopts new Unicode versions sooner and would match newly assigned characters
    as letters or digits, so those are masked with a noncharacter before matching.
    """
    unassigned = [] if text.isascii() else list(filter(_is_unassigned, set(text)))
    if not unassigned:
        # Releasing the GIL for each match would cost more than the match itself.
        return pattern.findall(text, concurrent=False)
    masked = text.translate(dict.fromkeys(map(ord, unassigned), _NONCHARACTER))
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


def tree_reduce[T](
    items: Sequence,
    map_leaf: Callable[[Sequence], T],
    combine: Callable[[T, T], T],
    leaf_size: int,
) -> T:
    """Recursively halve the items, apply `map_leaf` to each leaf, and combine the results."""
    if len(items) <= leaf_size:
        return map_leaf(items)
    middle = (len(items) + leaf_size - 1) // leaf_size // 2 * leaf_size
    left = tree_reduce(items[:middle], map_leaf, combine, leaf_size)
    return combine(left, tree_reduce(items[middle:], map_leaf, combine, leaf_size))


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> array:
    """Encode a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    merge = (
        _merge_by_scanning if len(piece) <= _SHORT_PIECE_THRESHOLD else _merge_by_heap
    )
    return array("i", [ranks[part] for part in merge(piece, ranks)])


def _merge_by_scanning(piece: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge pairs by repeated linear scans. Quadratic, but faster than a heap for short pieces."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pair_ranks = [
        *map(ranks.get, map(add, parts, parts[1:]), repeat(_NO_RANK)),
        _NO_RANK,
    ]
    while (min_rank := min(pair_ranks)) != _NO_RANK:
        i = pair_ranks.index(min_rank)
        parts[i] = merged = parts[i] + parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = ranks.get(parts[i - 1] + merged, _NO_RANK)
        if i + 1 < len(parts):
            pair_ranks[i] = ranks.get(merged + parts[i + 1], _NO_RANK)
    return parts


def _merge_by_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    size = len(piece)
    # Linked list indexed by start offset: each part's end and the previous part's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = (
        (ranks.get(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        for lo, hi in ((prev_starts[start], stop), (start, ends[stop])):
            if lo >= 0 and hi <= size and (rank := ranks.get(piece[lo:hi])) is not None:
                heapq.heappush(heap, (rank, lo, hi))
    return [piece[start:end] for start, end in enumerate(ends[:size]) if end]


class _PieceCache(dict):
    """A size-bounded cache of packed token ids by piece. Only short pieces are stored."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        tokens = merge_pairs(piece, self._ranks).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            # Evict the newest entries, since the most frequent pieces tend to be cached first.
            for key in list(islice(self, _MAX_CACHED_PIECES * 3 // 4, None)):
                del self[key]
        if len(piece) <= _SHORT_PIECE_THRESHOLD:
            self[piece] = tokens
        return tokens


class TreeCodec:
    """Encodes and decodes by tree reduction. `ranks` must contain all 256 single-byte tokens."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_size: int = LEAF_SIZE,
    ):
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._leaf_size = leaf_size
        self._merged = _PieceCache(ranks)
        self._wall = array("i", [ranks[_SEPARATOR_BYTE]])
        # A piece in the vocabulary encodes as a single token, even if no merges produce it.
        self._unmergeable = {
            token.decode(errors="surrogateescape"): rank
            for token, rank in ranks.items()
            if len(merge_pairs(token, ranks)) > 1
        }

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text."""
        pieces = split_text(text, self._pattern)
        tokens = array("i")
        unmergeable = self._unmergeable
        for is_unmergeable, group in (
            groupby(pieces, unmergeable.__contains__)
            if unmergeable
            else [(False, pieces)]
        ):
            if is_unmergeable:
                tokens.extend(self._unmergeable[piece] for piece in group)
            else:
                delimited = _SEPARATOR_CHAR.join(group).encode(errors="surrogateescape")
                tokens += tree_reduce(
                    delimited, self.encode_leaf, self.join, self._leaf_size
                )
        ids = np.frombuffer(tokens, np.int32)
        return ids[ids != self._wall[0]]

    def encode_leaf(self, delimited: bytes) -> array:
        """Encode a short byte string with BPE merges, keeping the separator tokens."""
        pieces = map(self._merged.__getitem__, delimited.split(_SEPARATOR_BYTE))
        return array("i", self._wall.tobytes().join(pieces))

    def join(self, left: array, right: array) -> array:
        """Combine two adjacent encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        lookback = lookahead = 2
        while True:
            window = left[-lookback:] + right[:lookahead]
            reencoded = self.encode_leaf(self._concatenate(window))
            left_is_stable = lookback >= len(left) or reencoded[0] == window[0]
            right_is_stable = lookahead >= len(right) or reencoded[-1] == window[-1]
            if left_is_stable and right_is_stable:
                return left[:-lookback] + reencoded + right[lookahead:]
            lookback *= 1 if left_is_stable else 2
            lookahead *= 1 if right_is_stable else 2

    def decode(self, ids: Sequence[int]) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is not in the vocabulary."""
        try:
            return tree_reduce(ids, self._concatenate, add, self._leaf_size)
        except KeyError:
            return None

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as an empty string."""
        encoded = [self.encode(text.as_py() or "") for text in texts]
        return to_list_array(
            np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        decoded = [
            (
                None
                if ids is None or ids.null_count
                else self.decode(ids.to_numpy().tolist())
            )
            for ids in (row.values for row in id_lists)
        ]
        return pa.array(decoded, pa.binary())

    def _concatenate(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._bytes_of.__getitem__, ids))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a .tiktoken file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=2)
def _load_codec(vocabulary: Vocabulary, pattern: str, leaf_size: int) -> TreeCodec:
    return TreeCodec(read_ranks(vocabulary.content.value), pattern, leaf_size)


def with_token_ids(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add `ids`: the full `text` encoded with a .tiktoken vocabulary, without special tokens.

    Requires no shuffle. Longer texts only deepen the reduction tree, even if they are a single word.
    Pairs of equal rank merge leftmost first. Null or empty text gives an empty array, duplicate rows
    are kept, and empty input gives empty output. Other columns are preserved; `ids` is overwritten.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.broadcast(spark, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        return _load_codec(vocabulary, pattern, leaf_size).encode_all(texts)

    return with_column_computed_once(
        docs, "ids", make_arrow_udf(spark, encode, "array<int>")("text")
    )


def with_decoded(
    df: DataFrame, ranks_path: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add `decoded`: the bytes decoded from `ids`, which may end in the middle of a character.

    The value is null if `ids` is null or contains a null or out-of-vocabulary id, and empty if
    `ids` is empty. All rows and other columns are preserved; `decoded` is overwritten.
    """
    spark = df.sparkSession
    vocabulary = Vocabulary.broadcast(spark, ranks_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _load_codec(vocabulary, SPLIT_PATTERN, leaf_size).decode_all(id_lists)

    return df.withColumn("decoded", make_arrow_udf(spark, decode, "binary")("ids"))


def with_round_trip(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add `round_trip`: a struct of `ids` and `decoded`, computed in a single Python worker.

    The ids are packed as little-endian unsigned 32-bit integers. Values and edge cases otherwise
    match `with_token_ids` and `with_decoded`.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.broadcast(spark, ranks_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _load_codec(vocabulary, pattern, leaf_size)
        ids = codec.encode_all(texts)
        fields = [pack_uint32_le(ids), codec.decode_all(ids)]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    round_trip_udf = make_arrow_udf(
        spark, encode_and_decode, "struct<ids: binary, decoded: binary>"
    )
    return with_column_computed_once(docs, "round_trip", round_trip_udf("text"))
