"""Maintain totals for each year's latest snapshot from a stream of republished years.

The target table is the only state. Spark's state store would retain superseded snapshots
indefinitely, because it cannot evict state without a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType

from erario.functions.money import cast_decimals_to_double, sum_measures
from erario.functions.periods import in_years, stamp
from erario.operators.reuse import cached
from erario.outputs import Outputs
from erario.schemas import build_schema
from erario.sinks.tables import PartitionedTable
from erario.sources.catalog import stream_table
from erario.sources.reissues import is_in_copies, newest_copies
from erario.streaming.running import run_available_now, foreach_batch_writer

_GOAL_KEYS = ("ano_eje", "sec_ejec", "sec_func")
_MEASURE_COLUMNS = ("row_count", "pim", "devengado")


def snapshot_totals_table(outputs: Outputs) -> PartitionedTable:
    """Return the target table of `snapshot_totals_writer`."""
    schema = build_schema(
        *_GOAL_KEYS, "last_modified", *_MEASURE_COLUMNS, "batch_id", batch_id=LongType()
    )
    return outputs.partitioned("newest_copy_totals", schema, by="ano_eje")


def merge_batch(table: PartitionedTable, reissues: DataFrame, batch_id: int) -> None:
    """Merge a batch of reissued rows into the stored totals and drop superseded snapshots.

    Each year's rows record the last merged batch ID, so a replayed batch is not double-counted.
    """
    batch_totals = (
        reissues.filter(F.isnotnull("ano_eje"))
        .groupBy(*_GOAL_KEYS, "last_modified")
        .agg(F.count("*").alias("row_count"), *sum_measures("pim", "devengado"))
    )
    with cached(batch_totals):
        stored_totals = table.read_for_rewrite(table.partitions_of(batch_totals))
        processed_years = table.partitions_of(
            stored_totals.filter(F.col("batch_id") >= batch_id)
        )
        combined = stored_totals.drop("batch_id").unionByName(
            batch_totals.filter(~in_years(processed_years))
        )
        table.rewrite(
            combined.filter(is_in_copies(newest_copies(combined)))
            .groupBy(*_GOAL_KEYS, "last_modified")
            .agg(
                *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
                F.lit(batch_id).alias("batch_id")
            )
        )


def snapshot_totals_writer(reissues: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Return a writer that maintains totals by unit and goal for each year's latest snapshot."""
    table = snapshot_totals_table(outputs)
    # Project up front, because Spark does not prune columns across the `foreachBatch` boundary.
    projected = reissues.select(
        *_GOAL_KEYS, "last_modified", "monto_pim", "monto_devengado"
    )
    return foreach_batch_writer(
        projected, table.path, lambda df, batch_id: merge_batch(table, df, batch_id)
    )


def stream_newest_copy_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the totals of each year's latest snapshot, with its version stamp."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        snapshot_totals_writer(
            stream_table(spark, data_dir, "ledger_reissues"), outputs
        )
    )
    totals = (
        snapshot_totals_table(outputs)
        .read()
        .withColumn("stamp", stamp(F.col("last_modified")))
    )
    return cast_decimals_to_double(
        totals.select(*_GOAL_KEYS, "stamp", *_MEASURE_COLUMNS)
    )
