"""Incrementally maintain tables from a stream of ledger rows.

Corrections to past months can arrive years late and must be kept, so there are no watermarks.
State is a few totals per key, and Spark partially aggregates each task's rows before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, LongType

from erario.functions.conditions import explode_matching_conditions
from erario.functions.money import cast_decimals_to_double, sum_measures
from erario.functions.text import trimmed
from erario.operators.reuse import cached
from erario.outputs import Outputs
from erario.presets import (
    DONATIONS_AND_TRANSFERS,
    REGIONAL_ENERGY_GRANT,
    TransferAgreement,
)
from erario.reports.budget_lines import line_aggregates, line_id, line_total_aggregates
from erario.reports.focus import is_national
from erario.reports.transfers import (
    matches_budget_chain,
    has_agreed_funding,
    is_transfer,
)
from erario.reports.watchlist import is_funded_by, filter_to_watchlist
from erario.schemas import MEASURES, MONEY_TOTAL, build_schema
from erario.sinks.tables import PartitionedTable, Table
from erario.sources.catalog import read_table, stream_table
from erario.streaming.running import (
    run_available_now,
    checkpointed_writer,
    foreach_batch_writer,
)

_SECTOR_MONTH_KEYS = ("sector_nombre", "tipo_act_proy_nombre", "ano_eje", "mes_eje")
_PROJECT_KEYS = ("ano_eje", "producto_proyecto")
_LINE_KEYS = (*_PROJECT_KEYS, "line_id")
_ALERT_BUCKETS = 16
_MEASURE_TYPES = {"monto_pim": MONEY_TOTAL, "monto_devengado": MONEY_TOTAL}


def sector_totals_table(outputs: Outputs) -> PartitionedTable:
    """Return the target table of `sector_totals_writer`."""
    schema = build_schema(*_SECTOR_MONTH_KEYS, "row_count", *MEASURES)
    return outputs.partitioned("sector_month_totals", schema, by="ano_eje")


def sector_totals_writer(ledger: DataFrame, outputs: Outputs) -> DataStreamWriter:
    """Return a writer that upserts national totals by sector, spending type and month."""
    table = sector_totals_table(outputs)
    running_totals = (
        ledger.filter(is_national() & F.isnotnull("sector_nombre"))
        .groupBy(*_SECTOR_MONTH_KEYS)
        .agg(F.count("*").alias("row_count"), *sum_measures(*MEASURES))
    )
    return foreach_batch_writer(
        running_totals, table.path, lambda df, _: table.upsert(df, _SECTOR_MONTH_KEYS)
    )


def watchlist_table(outputs: Outputs) -> PartitionedTable:
    """Return the target table of `watchlist_writer`."""
    schema = build_schema(
        *_PROJECT_KEYS,
        "line_count",
        *_MEASURE_TYPES,
        line_count=LongType(),
        **_MEASURE_TYPES
    )
    return outputs.partitioned("watchlist_totals", schema, by="ano_eje")


def watchlist_writer(
    ledger: DataFrame,
    watchlist: DataFrame,
    outputs: Outputs,
    funding_item: str = DONATIONS_AND_TRANSFERS,
) -> DataStreamWriter:
    """Return a writer for watchlist projects' yearly budget and spending from one funding item.

    A budget line's maximum budget can arrive in any batch, so the stream aggregates by line. Line
    totals are also persisted, and project totals are recomputed for years with changed lines.
    """
    table = watchlist_table(outputs)
    line_schema = build_schema(
        *_LINE_KEYS, *_MEASURE_TYPES, line_id=BinaryType(), **_MEASURE_TYPES
    )
    lines_table = outputs.partitioned("watchlist_lines", line_schema, by="ano_eje")

    def process_batch(changed_lines: DataFrame, _: int) -> None:
        with cached(changed_lines):
            affected_years = lines_table.partitions_of(changed_lines)
            lines_table.upsert(changed_lines, _LINE_KEYS)
        by_project = lines_table.read_partitions(affected_years).groupBy(*_PROJECT_KEYS)
        table.replace_partitions(
            by_project.agg(F.count("*").alias("line_count"), *line_total_aggregates())
        )

    running_totals = (
        filter_to_watchlist(ledger.filter(is_funded_by(funding_item)), watchlist)
        .groupBy(*_PROJECT_KEYS, line_id(ledger).alias("line_id"))
        .agg(*line_aggregates())
    )
    return foreach_batch_writer(running_totals, table.path, process_batch)


def transfer_alerts_table(outputs: Outputs) -> Table:
    """Return the target table of `transfer_alerts_writer`."""
    return outputs.table(
        "transfer_alerts", build_schema("ano_eje", "sec_ejec", "sec_func", "alert")
    )


def transfer_alerts_writer(
    ledger: DataFrame,
    outputs: Outputs,
    agreement: TransferAgreement = REGIONAL_ENERGY_GRANT,
) -> DataStreamWriter:
    """Return a writer that alerts once per goal and violation of the agreed chain or funding."""
    table = transfer_alerts_table(outputs)
    violations = {
        "off_chain": ~matches_budget_chain(agreement),
        "other_funding": ~has_agreed_funding(agreement),
    }
    goal_keys = (trimmed(name).alias(name) for name in ("sec_ejec", "sec_func"))
    # Streaming deduplication has no map-side step, so deduplicate on a salted key first to limit skew.
    salt = F.pmod(F.xxhash64("mes_eje", "monto_devengado"), F.lit(_ALERT_BUCKETS))
    alerts = (
        ledger.filter(is_transfer(agreement))
        .select(
            "ano_eje",
            *goal_keys,
            explode_matching_conditions(violations).alias("alert"),
            salt.alias("slice")
        )
        .dropDuplicates()
        .drop("slice")
        .dropDuplicates()
    )
    return (
        checkpointed_writer(alerts, table.path)
        .format("parquet")
        .option("path", table.path)
    )


def stream_sector_month_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the national totals by sector and month."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        sector_totals_writer(stream_table(spark, data_dir, "ledger"), outputs)
    )
    return cast_decimals_to_double(sector_totals_table(outputs).read())


def stream_watchlist_execution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the budget and spending of the watchlist projects."""
    outputs = Outputs(spark, output_dir)
    ledger = stream_table(spark, data_dir, "ledger")
    run_available_now(
        watchlist_writer(ledger, read_table(spark, data_dir, "watchlist"), outputs)
    )
    return cast_decimals_to_double(watchlist_table(outputs).read())


def stream_transfer_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate alerts from new transfer rows and return all alerts to date."""
    outputs = Outputs(spark, output_dir)
    run_available_now(
        transfer_alerts_writer(stream_table(spark, data_dir, "ledger"), outputs)
    )
    return transfer_alerts_table(outputs).read()
