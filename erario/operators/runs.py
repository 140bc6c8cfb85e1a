"""Run detection (gaps and islands): maximal sequences of consecutive rows with the same value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_run_number(
    df: DataFrame, keys: Sequence[str], order_by: str, value: str
) -> DataFrame:
    """Add `run_no`, starting at 1 for each key. Each key's series must fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    is_same_run = (F.row_number().over(window) > 1) & F.equal_null(
        value, F.lag(value).over(window)
    )
    flagged = df.withColumn("starts_run", ~is_same_run)
    return flagged.withColumn("run_no", F.count_if("starts_run").over(window)).drop(
        "starts_run"
    )


def summarize_runs(
    df: DataFrame, keys: Sequence[str], order_by: str, value: str, chunk: Column
) -> DataFrame:
    """Return one row per run: keys, `run_no`, value, `next_value`, `started`, `ended`, `points`.

    A run ends where the next one starts. Keys must be non-null, and `order_by` must be unique per
    key. A series may be of any length: `chunk`, which must be non-decreasing in `order_by`, splits
    it for parallel aggregation, so the per-key window sorts only one row per chunk.
    """
    chunk_keys = [*keys, "chunk"]
    # A struct is never null, so the join adds no null filter and both sides reuse their shuffles.
    segments = (
        with_run_number(
            df.withColumn("chunk", F.struct(chunk)), chunk_keys, order_by, value
        )
        .groupBy(*chunk_keys, "run_no", value)
        .agg(F.min(order_by).alias("started"), F.count("*").alias("points"))
    )
    numbered = segments.join(
        _compute_run_offsets(segments, keys, value), chunk_keys
    ).withColumn("run_no", F.col("run_no") + F.col("earlier_runs"))

    # Emit each segment twice: once for its own run, and once so its start ends the previous run.
    is_current_run = F.col("step") == 0
    return (
        numbered.withColumn("step", F.explode(F.lit([0, -1])))
        .groupBy(*keys, (F.col("run_no") + F.col("step")).alias("run_no"))
        .agg(
            F.max(F.when(is_current_run, F.col(value))).alias(value),
            F.max(F.when(~is_current_run, F.col(value))).alias("next_value"),
            F.min("started").alias("started"),
            F.min(F.when(~is_current_run, F.col("started"))).alias("ended"),
            F.sum(F.when(is_current_run, F.col("points"))).alias("points"),
        )
        .filter(F.col("run_no") > 0)
    )


def _compute_run_offsets(
    segments: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """For each chunk of a series, count the runs that end before its first segment."""
    chunks = segments.groupBy(*keys, "chunk").agg(
        F.min_by(value, "run_no").alias("opening"),
        F.max_by(value, "run_no").alias("closing"),
        F.count("*").alias("pieces"),
    )
    window = Window.partitionBy(*keys).orderBy("chunk")
    is_same_run = (F.row_number().over(window) > 1) & F.equal_null(
        "opening", F.lag("closing").over(window)
    )
    return chunks.withColumn(
        "new_runs", F.col("pieces") - is_same_run.cast("int")
    ).select(
        *keys,
        "chunk",
        (F.sum("new_runs").over(window) - F.col("pieces")).alias("earlier_runs")
    )
