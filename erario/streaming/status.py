"""Track each project's current stage from a stream of late and out-of-order status reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, TimestampNTZType

from erario.outputs import Outputs
from erario.schemas import build_schema
from erario.sinks.change_table import ChangeTable
from erario.sources.catalog import stream_table
from erario.sources.usable import filter_valid_status_reports
from erario.streaming.running import run_available_now, foreach_batch_writer

_REPORT_COLUMNS = ("reported_at", "stage", "descripcion")


def latest_status_table(outputs: Outputs) -> ChangeTable:
    """Return the target table of `latest_status_writer`. Each batch writes only changed rows."""
    column_types = {"reported_at": TimestampNTZType(), "reports": LongType()}
    schema = build_schema("cui", *_REPORT_COLUMNS, "reports", **column_types)
    return ChangeTable(
        outputs.spark, f"{outputs.folder}/project_status", schema, ["cui"]
    )


def latest_status_writer(status: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Return a writer that upserts each project's latest report and report count.

    Reports are ordered by timestamp, stage and description, so arrival order has no effect.
    """
    table = latest_status_table(outputs)
    latest_reports = (
        filter_valid_status_reports(status)
        .groupBy("cui")
        .agg(
            F.max(F.struct(*_REPORT_COLUMNS)).alias("latest"),
            F.count("*").alias("reports"),
        )
        .select("cui", "latest.*", "reports")
    )
    return foreach_batch_writer(latest_reports, table.path, table.upsert)


def stream_project_latest_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the current stage of every project."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        latest_status_writer(stream_table(spark, data_dir, "registry_status"), outputs)
    )
    return latest_status_table(outputs).read()
