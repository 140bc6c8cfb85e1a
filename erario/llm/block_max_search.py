"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are sorted by id and split into small blocks. Each block stores a forward index and the
maximum weight of each term; weights are signed, so each dimension maps to two terms. The inner
product of a query with those maxima is an upper bound on every score in the block. A query scores
whole blocks in descending order of that bound and stops at the first that cannot improve its top k.

Blocks are partitioned into shards and queries into groups. Each task searches one shard for one
group, which bounds its memory and limits its output to k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.arrays import to_list_array
from erario.llm.workers import prepare_workers
from erario.operators.reuse import materialize, with_column_computed_once

_BLOCK_SCHEMA = "ids array<long>, maxima array<long>, forward array<long>"
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "ticket", "vec_id", "score")]
)
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_TILE_KEYS = ("shard", "group")
_QUERY_BATCH_SIZE = 128


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and integer `weights`, the element-wise floor of `embedding` times `scale`.

    Drops rows with a null id, a null vector, or any null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    weights = F.transform(vector, lambda x: F.floor(scale * x))
    return with_column_computed_once(valid_embeddings, "weights", weights).select(
        F.col("vec_id").cast("long"), "weights"
    )


def build_block_index(
    vectors: DataFrame, block_size: int = 32, vectors_per_shard: int = 65_536
) -> DataFrame:
    """Build a materialized index with one row per block: `ids`, `maxima`, `forward` and `shard`.

    The vectors are first materialized with a row number, so duplicate rows can span shards.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forward = _to_padded_matrix(batch["weights"])
            starts = np.arange(0, len(forward), block_size)
            sizes = np.diff(starts, append=len(forward))
            width = forward.shape[1]
            maxima = np.maximum.reduceat(_expand_signed_terms(forward), starts)
            columns = {
                "ids": to_list_array(batch["vec_id"], sizes),
                "maxima": to_list_array(
                    maxima.ravel(), np.full(len(starts), 2 * width)
                ),
                "forward": to_list_array(forward.ravel(), sizes * width),
            }
            yield pa.record_batch(columns)

    spark = vectors.sparkSession
    prepare_workers(spark)
    parallelism = spark.sparkContext.defaultParallelism
    row_no = F.monotonically_increasing_id().alias("row_no")
    numbered_vectors = materialize(
        vectors.select("vec_id", "weights", row_no), "vectors"
    )
    num_shards = max(
        parallelism, math.ceil(numbered_vectors.count() / vectors_per_shard)
    )
    blocks = (
        numbered_vectors.repartitionByRange(num_shards, "vec_id", "row_no")
        .sortWithinPartitions("vec_id")
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
    )
    return materialize(
        blocks.withColumn("shard", F.spark_partition_id()), "block-index"
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, queries_per_group: int = 16_384
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to k top-scoring vectors per query.

    `queries` must have `vec_id` and `weights`; other columns are ignored. Vectors with the query's
    own id are excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded, and
    scores are clamped to 64 bits. Duplicate queries are deduplicated, while duplicate vectors are
    returned as separate hits. The result is empty if either input is empty.
    """

    def search_shard(blocks: pa.Table, query_group: pa.Table) -> pa.Table:
        if not blocks.num_rows or not query_group.num_rows:
            return _HITS_SCHEMA.empty_table()
        shard, hits = Shard(blocks), []
        for batch in query_group.to_batches(_QUERY_BATCH_SIZE):
            ids, scores, _ = shard.search(
                batch["vec_id"].to_numpy(), batch["weights"], k
            )
            is_hit = scores > _LOWEST
            query_keys = batch.select(["vec_id", "ticket"]).take(is_hit.nonzero()[0])
            hits.append(
                pa.table(
                    [*query_keys.columns, ids[is_hit], scores[is_hit]],
                    schema=_HITS_SCHEMA,
                )
            )
        return pa.concat_tables(hits)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    spark = index.sparkSession
    prepare_workers(spark)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_groups = max(1, math.ceil(queries.count() / queries_per_group))
    query_hash = F.xxhash64("vec_id", "weights")
    query_groups = (
        queries.select("vec_id", "weights")
        .distinct()
        .withColumns(
            {
                "ticket": query_hash,
                "group": F.pmod(query_hash, F.lit(num_groups)).cast("int"),
            }
        )
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sides = (
        index.withColumn("group", explode_range(num_groups)),
        query_groups.withColumn("shard", explode_range(num_shards)),
    )
    blocks, query_groups = (
        side.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for side in sides
    )
    rank_window = Window.partitionBy("query_id", "ticket").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        blocks.cogroup(query_groups)
        .applyInArrow(
            search_shard, ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class Shard:
    """An in-memory index shard, with every block padded to the size of the largest."""

    def __init__(self, blocks: pa.Table):
        blocks = blocks.take(
            np.argsort(_to_padded_matrix(blocks["ids"].combine_chunks())[:, 0])
        )
        ids, maxima, forward = (
            column.combine_chunks() for column in blocks.columns[:3]
        )
        sizes = ids.value_lengths().to_numpy()
        self._ids = _to_padded_matrix(ids)
        self._maxima = _to_padded_matrix(maxima)
        self._is_vector = np.arange(self._ids.shape[1]) < sizes[:, None]
        self._width = self._maxima.shape[1] // 2
        widths = (forward.value_lengths().to_numpy() // sizes).repeat(sizes)
        self._forward = np.zeros((*self._ids.shape, self._width), np.int64)
        self._forward[self._is_vector] = _to_padded_matrix(
            to_list_array(forward.flatten(), widths), self._width
        )

    def search(
        self, query_ids: np.ndarray, weights: pa.ListArray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k ids, their scores, and the number of blocks scored for each query."""
        queries = _to_padded_matrix(weights, self._width)
        dtype = _select_exact_dtype(self._width, queries, self._maxima)
        terms = np.maximum(_expand_signed_terms(queries), 0).astype(dtype)
        bounds = _as_scores(terms @ self._maxima.T.astype(dtype))
        queries = queries.astype(dtype)
        forward = self._forward.astype(dtype)

        top_ids = np.full((len(queries), k), _HIGHEST)
        top_scores = np.full((len(queries), k), _LOWEST)
        active = np.arange(len(queries))
        blocks_scored = np.zeros(len(queries), np.int64)
        for next_blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            bound = bounds[active, next_blocks[active]]
            first_id = self._ids[next_blocks[active], 0]
            may_win_tie = (bound == top_scores[active, -1]) & (
                first_id < top_ids[active, -1]
            )
            active = active[(bound > top_scores[active, -1]) | may_win_tie]
            if not len(active):
                break
            blocks_scored[active] += 1
            blocks = next_blocks[active]
            scores = _as_scores((forward[blocks] @ queries[active, :, None])[..., 0])
            ids = self._ids[blocks]
            scores[~self._is_vector[blocks] | (ids == query_ids[active, None])] = (
                _LOWEST
            )

            may_improve = scores.max(axis=1) >= top_scores[active, -1]
            rows = active[may_improve]
            scores = np.hstack([top_scores[rows], scores[may_improve]])
            ids = np.hstack([top_ids[rows], ids[may_improve]])
            top_indices = np.lexsort((ids, ~scores))[:, :k]
            top_scores[rows], top_ids[rows] = (
                np.take_along_axis(arr, top_indices, 1) for arr in (scores, ids)
            )
        return top_ids, top_scores, blocks_scored


def _to_padded_matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix, padded or truncated to `width` if given."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _expand_signed_terms(matrix: np.ndarray) -> np.ndarray:
    """Expand each dimension into two adjacent terms: its value and its negation."""
    return np.stack([matrix, -np.maximum(matrix, -_HIGHEST)], axis=2).reshape(
        len(matrix), -1
    )


def _select_exact_dtype(width: int, *operands: np.ndarray) -> type:
    """Return the fastest dtype that computes inner products of the operands without rounding."""
    upper_bound = width * math.prod(
        np.abs(arr.astype(float)).max(initial=1) for arr in operands
    )
    return (
        np.float32
        if upper_bound < 2**24
        else np.float64 if upper_bound < 2**53 else object
    )


def _as_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = products.clip(-_HIGHEST, _HIGHEST)
    return products.astype(np.int64)
