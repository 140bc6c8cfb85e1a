"""Find the transfer report years whose loaded version differs from the published version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.periods import in_years, stamp
from erario.operators.control import create_year_table
from erario.presets import REGIONAL_ENERGY_GRANT, REPORTED_YEARS
from erario.reports.transfers import is_transfer
from erario.sinks.load_log import TRANSFERS_JOB, get_latest_loads
from erario.sources.catalog import read_table
from erario.sources.manifest import select_preferred_sources


def plan_transfers(
    manifest: DataFrame, load_log: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return each year's published and loaded stamps, and the resulting reload `decision`.

    A year is skipped only if both stamps are known and equal; older or unknown versions reload too.
    """
    loaded_stamp = stamp(F.col("loaded_version"))
    decision = (
        F.when(F.isnull("source_name"), "no_source")
        .when(F.col("source_stamp") == loaded_stamp, "skip")
        .otherwise("reload")
    )
    return (
        create_year_table(manifest.sparkSession, years)
        .join(select_preferred_sources(manifest), "load_unit", "left")
        .join(get_latest_loads(load_log, TRANSFERS_JOB), "load_unit", "left")
        .withColumns({"loaded_stamp": loaded_stamp, "decision": decision})
        .select("ano_eje", "source_stamp", "loaded_stamp", "decision")
    )


def transfer_reload_plan(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Return the transfer report's reload plan, with the number of ledger rows to read per year."""
    manifest = read_table(spark, data_dir, "source_manifest")
    plan = plan_transfers(manifest, read_table(spark, data_dir, "load_log"), years)
    row_counts = (
        read_table(spark, data_dir, "ledger")
        .filter(in_years(years) & is_transfer(REGIONAL_ENERGY_GRANT))
        .groupBy("ano_eje")
        .agg(F.count("*").alias("transfer_rows"))
    )
    return plan.join(row_counts, "ano_eje", "left").fillna({"transfer_rows": 0})
