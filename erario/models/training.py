"""Deterministically partitioned training sets for reproducible models."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from erario.operators.reuse import cached

_ROWS_PER_TASK = 100_000

# Task completion order affects the last bits of floating-point sums, so round that noise away.
STABLE_DIGITS = 6


@contextmanager
def training_set(
    rows: DataFrame, keys: Sequence[str], size: int
) -> Iterator[DataFrame]:
    """Yield `rows` deterministically partitioned, sorted by key and cached. `size` is their count.

    MLlib samples and sums per partition, so a seed alone does not make a model reproducible.
    """
    num_partitions = max(1, math.ceil(size / _ROWS_PER_TASK))
    with cached(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as train_df:
        yield train_df
