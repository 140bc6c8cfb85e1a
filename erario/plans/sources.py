"""Determine which source to read for each fiscal year."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.control import create_year_table
from erario.presets import CURRENT_YEAR, FIRST_YEAR, UNKNOWN_STAMP
from erario.sources.catalog import read_table
from erario.sources.csv_files import compute_source_sizes
from erario.sources.manifest import select_preferred_sources, get_sources_by_year

logger = logging.getLogger(__name__)


def plan_sources(
    manifest: DataFrame, files: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return each year's candidate count and its preferred source's name, stamp and landed size."""
    stamp = F.when(
        F.isnotnull("source_name"), F.coalesce("source_stamp", F.lit(UNKNOWN_STAMP))
    )
    return (
        create_year_table(manifest.sparkSession, years)
        .join(select_preferred_sources(manifest), "load_unit", "left")
        .join(compute_source_sizes(files), "source_name", "left")
        .select(
            F.col("ano_eje").alias("file_year"),
            "candidates",
            "source_name",
            stamp.alias("stamp"),
            "file_count",
            "byte_count",
        )
        .fillna(0)
    )


def preferred_ledger_sources(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = range(FIRST_YEAR, CURRENT_YEAR + 3),
) -> DataFrame:
    """Return each fiscal year's preferred source. Years without one are logged and still listed."""
    manifest = read_table(spark, data_dir, "source_manifest")
    for year in sorted(set(years) - get_sources_by_year(manifest, years).keys()):
        logger.error("no source is published for %d", year)
    return plan_sources(manifest, read_table(spark, data_dir, "ledger_files"), years)
