"""Pack documents into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into pools of a few thousand. Each pool is evolved on several islands,
with one Spark group per island. Between epochs, a shuffle migrates each island's best packing to
the next island in the ring. Only lengths and bin indices are sent to Python for packing, and group
size does not grow with the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.arrays import to_list_array, pack_uint32_le, lengths_to_offsets
from erario.llm.batch_tokenizer import batch_tokenizer
from erario.llm.bin_evolution import Island
from erario.llm.workers import Vocabulary, make_arrow_udf, prepare_workers
from erario.operators.reuse import materialize
from erario.operators.skew import lookup_join

CAPACITY = 2048

_POPULATION_SCHEMA = "pool long, island long, rank long, cost array<long>, bins array<int>, lengths array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each pool leaves half a sequence unused on average."""

    pieces_per_pool: int = 4096
    islands: int = 3
    population: int = 3
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each full `text` into pieces with `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_token_id` is appended to every document, so null or empty text is one token long. Only
    documents longer than `capacity` are split; the first piece may be shorter and the rest are
    full. `ids` holds little-endian unsigned 32-bit integers. Duplicate rows each produce pieces, a
    null `doc_id` is kept, other columns are dropped, and empty input gives empty output.
    """
    vocabulary = Vocabulary.broadcast(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = batch_tokenizer(vocabulary).ids(texts)
        token_ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_token_id
        )
        doc_lengths = encoded.value_lengths().to_numpy() + 1
        piece_counts = -(-doc_lengths // capacity)
        lengths = np.full(piece_counts.sum(), capacity)
        lengths[lengths_to_offsets(piece_counts)[:-1]] = (
            doc_lengths - (piece_counts - 1) * capacity
        )
        starts = lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(doc_lengths)[
            :-1
        ].repeat(piece_counts)
        fields = [starts, lengths, pack_uint32_le(to_list_array(token_ids, lengths))]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "length", "ids"]), piece_counts
        )

    return_type = "array<struct<start: long, length: long, ids: binary>>"
    pieces = F.posexplode(
        make_arrow_udf(docs.sparkSession, tokenize_and_split, return_type)("text")
    )
    return docs.select("doc_id", pieces.alias("piece", "own")).select(
        "doc_id", "piece", "own.*"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack pieces by `length`, adding each one's `sequence_id` and `offset` in that sequence.

    No sequence exceeds `capacity` or has gaps, and no pool uses more sequences than best-fit
    decreasing would. Pieces whose length is null or outside 1 to `capacity` get nulls. Ties in
    length are broken by row hash, so the placement of distinct rows is independent of input order.
    Duplicate rows are placed separately, and empty input gives empty output. Existing `sequence_id`
    and `offset` columns are overwritten; other columns pass through.
    """
    pooled, num_pools = _assign_pools(pieces.drop("sequence_id", "offset"), config)
    length = F.col("row.length")
    partial_length = F.when(length.between(1, capacity - 1), length.cast("int"))

    lengths = F.sort_array(F.collect_list(partial_length), asc=False).alias("lengths")
    pool_lengths = (
        pooled.filter(partial_length.isNotNull()).groupBy("pool").agg(lengths)
    )
    best_packings = _evolve(pool_lengths, capacity, config)

    # Full pieces sort after partial ones, so their positions serve as bin ids without collisions.
    length_window = Window.partitionBy("pool").orderBy(
        partial_length.desc_nulls_last(), "ticket"
    )
    bin_id = F.coalesce(F.get("bins", "place"), "place")
    cumulative_length = F.sum(length).over(
        Window.partitionBy("pool", "bin").orderBy("place")
    )
    is_valid_length = length.between(1, capacity)
    return (
        pooled.withColumn("place", F.row_number().over(length_window) - 1)
        .join(best_packings.hint("merge"), "pool", "left")
        .select("row", "pool", "place", bin_id.alias("bin"))
        .select(
            "row.*",
            F.when(
                is_valid_length, F.col("bin").cast("long") * num_pools + F.col("pool")
            ).alias("sequence_id"),
            F.when(is_valid_length, cumulative_length - length).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's `ids`, with their `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def migrate(population: DataFrame, num_islands: int) -> DataFrame:
    """Copy each island's best packing to the next island in the ring, keeping all existing rows."""
    island_id = F.col("island")
    destinations = F.when(
        F.col("rank") == 0, F.array(island_id, (island_id + 1) % num_islands)
    ).otherwise(F.array(island_id))
    return population.withColumn("island", F.explode(destinations))


def _assign_pools(pieces: DataFrame, config: EvolutionConfig) -> tuple[DataFrame, int]:
    """Return each piece as a `row` struct with its hash (`ticket`) and `pool`, and the pool count.

    Duplicate rows would all hash to the same pool, so they are distributed by row number instead.
    Row numbers are materialized to keep them stable across task retries.
    """
    key_cols = {
        "ticket": F.xxhash64(F.to_json("row")),
        "row_no": F.monotonically_increasing_id(),
    }
    rows = materialize(
        pieces.select(F.struct("*").alias("row")).withColumns(key_cols), "pieces"
    )
    num_pools = max(1, math.ceil(rows.count() / config.pieces_per_pool))
    duplicate_counts = materialize(
        rows.groupBy("ticket").count().filter(F.col("count") > 1), "repeated"
    )
    partition_key = F.when(F.isnull("count"), F.col("ticket")).otherwise(
        F.xxhash64("row_no")
    )
    rows_with_counts = lookup_join(rows, duplicate_counts, ["ticket"], "left")
    return (
        rows_with_counts.select(
            "row", "ticket", F.pmod(partition_key, F.lit(num_pools)).alias("pool")
        ),
        num_pools,
    )


def _evolve(
    pool_lengths: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each `pool` of `lengths` and return the `bins` of its best packing across islands."""
    prepare_workers(pool_lengths.sparkSession)
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    population = _run_epoch(
        pool_lengths.withColumn("island", island_ids), 0, capacity, config
    )
    for epoch in range(1, config.epochs):
        population = _run_epoch(
            migrate(population, config.islands), epoch, capacity, config
        )
    best_bins = F.min_by("bins", F.struct("cost", "island"))
    return (
        population.filter(F.col("rank") == 0)
        .groupBy("pool")
        .agg(best_bins.alias("bins"))
    )


def _run_epoch(
    population: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve every island for one epoch. The RNG is seeded, so task retries are deterministic."""

    def evolve_island(key: tuple, table: pa.Table) -> pa.Table:
        pool_id, island_id = (value.as_py() for value in key)
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        island = Island(lengths, capacity, (config.seed, pool_id, island_id, epoch))
        if epoch:
            packings = [
                island.packing(bins.values.to_numpy()) for bins in table["bins"]
            ]
        else:
            packings = island.founders(config.population)
        packings = island.evolve(packings, config.population, config.children_per_epoch)
        num_packings = len(packings)
        int_list_type = pa.list_(pa.int32())
        return pa.table(
            {
                "pool": [pool_id] * num_packings,
                "island": [island_id] * num_packings,
                "rank": range(num_packings),
                "cost": [packing.cost for packing in packings],
                "bins": pa.array(
                    [packing.bins.astype(np.int32) for packing in packings],
                    int_list_type,
                ),
                "lengths": pa.array(
                    [lengths] + [None] * (num_packings - 1), int_list_type
                ),
            }
        )

    # These rows are small but CPU-intensive, so set the partition count to prevent AQE coalescing.
    num_partitions = int(
        population.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = population.repartition(num_partitions, "pool", "island")
    return repartitioned.groupBy("pool", "island").applyInArrow(
        evolve_island, _POPULATION_SCHEMA
    )
