"""Project registry extracts and coverage reports for a cohort."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import cast_decimals_to_double
from erario.functions.text import is_not_blank
from erario.functions.values import parse_date, parse_flag, parse_number, parse_period
from erario.operators.reuse import materialize
from erario.operators.skew import lookup_join
from erario.reports.cohort import build_ledger_cohort
from erario.schemas import STAMP
from erario.sources.catalog import read_table
from erario.sources.manifest import get_dataset_stamp
from erario.sources.usable import filter_valid_registry_rows

_CLOSURE_DATASET = "cierre"

_COVERAGE_TABLES = {
    "detail_rows": "registry_detail",
    "followup_rows": "registry_followup",
    "status_rows": "registry_status",
    "component_rows": "registry_components",
    "closure_rows": "registry_closure",
}

_CLOSURE_PARSERS = {
    "monto_viable": parse_number,
    "costo_actualizado": parse_number,
    "deven_acumulado": parse_number,
    "beneficiario": parse_number,
    "latitud": parse_number,
    "longitud": parse_number,
    "fec_cierre": parse_date,
    "inicio_ejec_fisica": parse_date,
    "culmina_ejec_fisica": parse_date,
    "primer_devengado": parse_period,
    "ultimo_devengado": parse_period,
    "culminada": parse_flag,
}


def filter_to_cohort(registry: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter a registry table to the cohort's projects, preserving raw values and duplicates."""
    cohort_codes = materialize(cohort.select("cui"), "cohort")
    return lookup_join(
        filter_valid_registry_rows(registry), cohort_codes, ["cui"], "semi"
    ).drop("cui")


def compute_coverage(
    cohort: DataFrame, registries: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each cohort project's rows in each named registry table.

    `key_spellings` counts the raw variants of its key, and `datasets_found` the tables it is in.
    """
    tagged_keys = (
        registry.select("codigo_unico", F.lit(name))
        for name, registry in registries.items()
    )
    all_keys = reduce(DataFrame.union, tagged_keys).toDF("codigo_unico", "table")
    counts_by_raw_key = all_keys.groupBy("codigo_unico").agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in registries)
    )
    counts_by_project = (
        filter_valid_registry_rows(counts_by_raw_key)
        .groupBy("cui")
        .agg(
            *(F.sum(name).alias(name) for name in registries),
            F.count("*").alias("key_spellings"),
        )
    )
    return (
        cohort.select("cui")
        .join(counts_by_project, "cui", "left")
        .fillna(0)
        .withColumn(
            "datasets_found", sum((F.col(name) > 0).cast("int") for name in registries)
        )
    )


def parse_closures(closures: DataFrame) -> DataFrame:
    """Parse the numeric, date, period and flag columns of closure records.

    `unreadable` counts the non-blank values that failed to parse. Coordinates of (0, 0) indicate
    an unknown location and are set to null.
    """
    parsed_columns = {name: parser(name) for name, parser in _CLOSURE_PARSERS.items()}
    non_blank_count = sum(is_not_blank(name).cast("int") for name in parsed_columns)
    parsed_count = sum(F.isnotnull(name).cast("int") for name in parsed_columns)
    is_unknown_location = (F.col("latitud") == 0) & (F.col("longitud") == 0)
    cleaned_coordinates = {
        name: F.when(is_unknown_location, None).otherwise(F.col(name))
        for name in ("latitud", "longitud")
    }
    return (
        filter_valid_registry_rows(closures)
        .withColumns({**parsed_columns, "filled_in": non_blank_count})
        .select(
            "cui",
            *parsed_columns,
            "ubigeo",
            F.datediff("culmina_ejec_fisica", "inicio_ejec_fisica").alias("works_days"),
            (F.col("filled_in") - parsed_count).alias("unreadable"),
        )
        .withColumns(cleaned_coordinates)
    )


def registry_closure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure records of active projects, with all values exactly as published."""
    cohort = build_ledger_cohort(read_table(spark, data_dir, "ledger"))
    stamp = get_dataset_stamp(
        read_table(spark, data_dir, "source_manifest"), _CLOSURE_DATASET
    )
    extract = filter_to_cohort(read_table(spark, data_dir, "registry_closure"), cohort)
    return extract.withColumn(STAMP, F.lit(stamp or ""))


def registry_cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registry datasets contain each active project and which do not."""
    tables = {
        name: read_table(spark, data_dir, table)
        for name, table in _COVERAGE_TABLES.items()
    }
    return compute_coverage(
        build_ledger_cohort(read_table(spark, data_dir, "ledger")), tables
    )


def registry_closure_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the all-string closure records into typed values, with a count of parse failures."""
    return cast_decimals_to_double(
        parse_closures(read_table(spark, data_dir, "registry_closure"))
    )
