"""Global numbering across files or partitions, without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_block_numbers(df: DataFrame, output_col: str, key: Column) -> DataFrame:
    """Add a block number that starts at 1 and increments when `key` differs from the previous row.

    Rows are ordered by `chunk` (e.g. their file) and `position` within it; both columns are
    dropped. Each chunk is numbered independently, then offset using one summary row per chunk.
    """
    chunk_window = Window.partitionBy("chunk").orderBy("position")
    changed = ~key.eqNullSafe(F.lag(key).over(chunk_window)) & (
        F.row_number().over(chunk_window) > 1
    )
    change_counts = df.withColumn("changes", changed).withColumn(
        "changes", F.count_if("changes").over(chunk_window)
    )
    chunk_stats = change_counts.groupBy("chunk").agg(
        F.min_by(key, "position").alias("first"),
        F.max_by(key, "position").alias("last"),
        F.max("changes").alias("changes"),
    )
    global_window = Window.orderBy("chunk")
    continues_block = F.col("first").eqNullSafe(F.lag("last").over(global_window))
    starts_block = (~continues_block | (F.row_number().over(global_window) == 1)).cast(
        "long"
    )
    offset = F.sum(F.col("opens") + F.col("changes")).over(global_window) - F.col(
        "changes"
    )
    offsets = chunk_stats.withColumn("opens", starts_block).select(
        "chunk", offset.alias("start")
    )
    return (
        change_counts.join(offsets, "chunk")
        .withColumn(output_col, F.col("start") + F.col("changes"))
        .drop("chunk", "position", "start", "changes")
    )
