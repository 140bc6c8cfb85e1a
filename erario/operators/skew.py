"""Skew-aware joins that distribute each hot key across many tasks."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.conditions import all_of

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SLICE = 100_000

# Caps the broadcast size. Hot keys beyond this limit are joined unsalted, with the same result.
_MAX_HOT_KEYS = 100_000
_STREAM_SLICES = 64


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
    how: str = "inner",
    left_counts: DataFrame | None = None,
) -> DataFrame:
    """Join by salting a hot key's left rows into slices and replicating its right rows to each.

    `how` is inner, left, semi or anti. Adaptive query execution (AQE) splits only partitions with
    large input. This also handles keys with large output and joins against an aggregate, which
    Spark cannot split. A stream cannot be counted in advance, so all its keys are salted.
    Pass `left_counts` to skip counting if the `count` of each frequent left key is already known.
    """
    if left.isStreaming:
        sides = (
            side.withColumn("slices", F.lit(_STREAM_SLICES)) for side in (left, right)
        )
    else:
        key_counts = left.groupBy(*keys).count() if left_counts is None else left_counts
        hot_keys = F.broadcast(
            key_counts.select(
                *keys, F.ceil(F.col("count") / rows_per_slice).alias("slices")
            )
            .filter(F.col("slices") > 1)
            .orderBy(F.desc("slices"), *keys)
            .limit(_MAX_HOT_KEYS)
        )
        sides = (side.join(hot_keys, list(keys), "left") for side in (left, right))
    num_slices = F.coalesce("slices", F.lit(1))
    hash_cols = (
        name for name, dtype in left.dtypes if not re.search(r"\b(map<|variant)", dtype)
    )
    row_hash = F.xxhash64(*(f"`{name}`" for name in hash_cols))
    # Rows with a null join key never match, so they can go to any partition.
    has_key = all_of(F.isnotnull(key) for key in keys)
    left_salt = F.when(has_key, F.pmod(row_hash, num_slices)).otherwise(row_hash)
    right_salt = F.explode(F.sequence(F.lit(0).cast("long"), num_slices - 1))
    salted, replicated = (
        side.withColumn("salt", salt).drop("slices")
        for side, salt in zip(sides, (left_salt, right_salt))
    )

    # An explicit partition count stops AQE from coalescing the small slices, and the merge hint
    # stops Spark from broadcasting the replicated side, whose size estimate omits the copies.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "salt"]
    return (
        salted.repartition(tasks, *join_keys)
        .join(replicated.hint("merge"), join_keys, how)
        .drop("salt")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_slice: int = ROWS_PER_SLICE,
    size: int | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow lookup table, counted unless `size` is given.

    Uses a broadcast join if the lookup table is small, and a salted join otherwise.
    """
    if (lookup.count() if size is None else size) <= max_broadcast_rows:
        return left.join(F.broadcast(lookup), list(keys), how)
    return salted_join(left, lookup, keys, rows_per_slice, how)
