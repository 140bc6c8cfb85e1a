"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.conditions import any_of

_BINS_PER_LOG_UNIT = 1000


def _histogram_bin(value: Column) -> Column:
    """Map a value to a narrow log-scale histogram bin, preserving sort order."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def exact_quantiles(
    df: DataFrame, group: str, value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute each quantile q per group as a column holding the value at ascending rank ceil(q n).

    Spark's exact percentiles hold a whole group in memory. This uses a histogram to find the bin
    containing each target rank, then sorts only the distinct values in those bins. Neither column
    may be null; wrap composite or nullable keys in a struct.
    """
    value_counts = (
        df.groupBy(group, value)
        .count()
        .withColumn("band", _histogram_bin(F.col(value)))
    )
    group_window = Window.partitionBy(group)
    bin_size, offset = F.col("size"), F.col("below")
    histogram = (
        value_counts.groupBy(group, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "below", F.sum(bin_size).over(group_window.orderBy("band")) - bin_size
        )
        .withColumn("total", F.sum(bin_size).over(group_window))
    )
    ranks = {
        name: F.ceil(F.col("total") * q.numerator / q.denominator)
        for name, q in quantiles.items()
    }
    is_target_bin = any_of(
        rank.between(offset + 1, offset + bin_size) for rank in ranks.values()
    )

    running_count = offset + F.sum("count").over(
        Window.partitionBy(group, "band").orderBy(value)
    )
    quantile_exprs = (
        F.min(F.when(F.col("reached") >= rank, F.col(value))).alias(name)
        for name, rank in ranks.items()
    )
    candidates = value_counts.join(histogram.filter(is_target_bin), [group, "band"])
    return (
        candidates.withColumn("reached", running_count)
        .groupBy(group)
        .agg(*quantile_exprs)
    )
