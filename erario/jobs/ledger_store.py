"""Keep the stored multi-year ledger current by overwriting the partitions of reissued years."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import cast_decimals_to_double, sum_measures
from erario.functions.periods import in_years
from erario.outputs import Outputs
from erario.sinks.load_log import LEDGER_JOB, LoadRecord, get_loaded_versions
from erario.sources.catalog import read_table
from erario.sources.manifest import Source, get_sources_by_year
from erario.sources.reissues import copy_rows, newest_copies

VersionsByYear = dict[int, datetime | None]


def _get_source_versions(sources: Mapping[int, Source]) -> VersionsByYear:
    return {year: source.version for year, source in sources.items()}


def _log_loads(outputs: Outputs, sources: Mapping[int, Source]) -> None:
    load_records = [
        LoadRecord(str(year), source.version) for year, source in sources.items()
    ]
    outputs.log.record(LEDGER_JOB, load_records)


def read_stored_versions(outputs: Outputs) -> VersionsByYear:
    """Read each year's stored version from the load log."""
    return get_loaded_versions(outputs.log.read(), LEDGER_JOB)


def store_ledger(
    ledger_df: DataFrame, sources: Mapping[int, Source], outputs: Outputs
) -> None:
    """Write the full ledger partitioned by year, then log its source versions."""
    outputs.ledger.overwrite(ledger_df)
    _log_loads(outputs, sources)


def apply_reissues(reissues_df: DataFrame, outputs: Outputs) -> VersionsByYear:
    """Apply each year's latest reissue, unless the stored version is known to be as recent.

    Only the affected partitions are overwritten. Returns the stored versions after the update.
    """
    stored_versions = read_stored_versions(outputs)
    newer_reissues = {
        year: reissue
        for year, reissue in newest_copies(reissues_df).items()
        if stored_versions.get(year) is None or reissue.version > stored_versions[year]
    }
    if newer_reissues:
        outputs.ledger.replace_partitions(copy_rows(reissues_df, newer_reissues))
        _log_loads(outputs, newer_reissues)
    return stored_versions | _get_source_versions(newer_reissues)


def ledger_year_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the reissued years to the stored ledger and aggregate it by year, month and unit.

    If the table does not exist yet, it is initialized from the ledger. `replaced` flags the years
    that came from a reissue.
    """
    outputs = Outputs(spark, output_dir)
    sources = get_sources_by_year(read_table(spark, data_dir, "source_manifest"))
    if not read_stored_versions(outputs):
        store_ledger(read_table(spark, data_dir, "ledger"), sources, outputs)
    stored_versions = apply_reissues(
        read_table(spark, data_dir, "ledger_reissues"), outputs
    )

    initial_versions = _get_source_versions(sources)
    is_reissued = in_years(
        year
        for year, version in stored_versions.items()
        if version != initial_versions.get(year)
    )
    return cast_decimals_to_double(
        outputs.ledger.read()
        .groupBy("ano_eje", "mes_eje", "sec_ejec")
        .agg(
            F.coalesce(is_reissued, F.lit(False)).alias("replaced"),
            F.count("*").alias("row_count"),
            *sum_measures("pim", "devengado"),
        )
    )
