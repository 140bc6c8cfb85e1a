"""Helpers that avoid recomputing intermediate results and tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.folders import new_temp_path


def with_column_computed_once(
    rows: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but does not
    inline the output of a generator.
    """
    return rows.withColumn(output_col, F.explode(F.array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, the result has size statistics and supports column pruning, as well as
    partition pruning on the `by` column.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    rows.write.parquet(path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(path)
