"""Exactly-once ingestion of ledger CSV files as they land, with running control totals.

Each micro-batch overwrites its own directory, so replaying a batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType

from erario.functions.money import cast_decimals_to_double
from erario.outputs import Outputs
from erario.schemas import MEASURES, build_schema
from erario.sinks.tables import PartitionedTable
from erario.sources.catalog import stream_table
from erario.sources.csv_files import CsvTable, is_header
from erario.sources.ledger_files import PROBLEM
from erario.sources.staged import StagedLedger
from erario.streaming.running import run_available_now, foreach_batch_writer

_COUNT_COLUMNS = ("file_count", "good_records", "bad_records")
_MEASURE_COLUMNS = ("pim", "devengado", "girado")


def loaded_ledger(outputs: Outputs) -> StagedLedger:
    """Return the staged ledger holding the typed and quarantined records loaded so far."""
    return StagedLedger(outputs.spark, f"{outputs.folder}/loaded_ledger")


def _batch_totals_table(outputs: Outputs) -> PartitionedTable:
    long_columns = dict.fromkeys(("batch_id", *_COUNT_COLUMNS), LongType())
    schema = build_schema(
        "source_name", *long_columns, *_MEASURE_COLUMNS, **long_columns
    )
    return outputs.partitioned("loaded_ledger_totals", schema, by="batch_id")


def _aggregate_by_source(staged: DataFrame) -> DataFrame:
    is_valid = ~is_header() & F.isnull(PROBLEM)
    return staged.groupBy("source_name").agg(
        F.count_if(is_header()).alias("file_count"),
        F.count_if(is_valid).alias("good_records"),
        F.count(PROBLEM).alias("bad_records"),
        *(
            F.sum(F.when(is_valid, F.col(MEASURES[name]))).alias(name)
            for name in _MEASURE_COLUMNS
        ),
    )


def file_loads_writer(files: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Return a writer that loads files into `loaded_ledger` and totals each batch's stored rows."""
    path = loaded_ledger(outputs).path

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = StagedLedger(batch_df.sparkSession, f"{path}/batch_id={batch_id}")
        staged.overwrite(CsvTable(batch_df))
        totals = _aggregate_by_source(staged.rows()).withColumn(
            "batch_id", F.lit(batch_id)
        )
        _batch_totals_table(outputs).replace_partitions(totals)

    return foreach_batch_writer(files, path, load_batch)


def compute_control_totals(outputs: Outputs) -> DataFrame:
    """Return cumulative file counts, record counts and valid-record amounts per source."""
    by_source = _batch_totals_table(outputs).read().groupBy("source_name")
    return by_source.agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *_MEASURE_COLUMNS))
    )


def stream_ledger_file_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ledger CSV files that have landed since the last run; return the control totals."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        file_loads_writer(stream_table(spark, data_dir, "ledger_files"), outputs)
    )
    return cast_decimals_to_double(compute_control_totals(outputs))
