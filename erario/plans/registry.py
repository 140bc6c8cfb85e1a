"""Determine which registry extracts are stale because their source or the cohort has changed."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sinks.load_log import REGISTRY_JOB, get_latest_loads
from erario.sources.catalog import read_table
from erario.sources.csv_files import compute_source_sizes
from erario.sources.manifest import is_year_unit, select_preferred_sources


def plan_registry(
    manifest: DataFrame,
    load_log: DataFrame,
    cohort_hash: str | None,
    has_output: Column,
    force: bool = False,
) -> DataFrame:
    """Return one row per `dataset` with its preferred source, a `reload` flag and the `reason`.

    Each dataset is compared with its own last load, so one that failed while the others loaded a
    new cohort is not treated as up to date. `has_output` is a predicate on the `dataset` column.
    """
    reason = (
        F.when(F.isnull("run_id"), "never_loaded")
        .when(F.isnull("source_version"), "unknown_version")
        .when(~F.equal_null("source_version", "loaded_version"), "version_changed")
        .when(
            F.coalesce(F.col("cohort_hash") != cohort_hash, F.lit(True)),
            "cohort_changed",
        )
        .when(~has_output, "output_missing")
        .otherwise("forced" if force else "unchanged")
    )
    return (
        select_preferred_sources(manifest.filter(~is_year_unit()))
        .join(get_latest_loads(load_log, REGISTRY_JOB), "load_unit", "left")
        .withColumnRenamed("load_unit", "dataset")
        .select(
            "dataset",
            "source_name",
            "source_version",
            "source_stamp",
            reason.alias("reason"),
        )
        .withColumn("reload", F.col("reason") != "unchanged")
    )


def get_last_cohort_hash(load_log: DataFrame) -> str | None:
    """Return the cohort hash of the most recent registry load, or None if there is none."""
    load = (
        get_latest_loads(load_log, REGISTRY_JOB)
        .orderBy(F.desc("run_id"), "load_unit")
        .first()
    )
    return load.cohort_hash if load else None


def registry_reload_plan(
    spark: SparkSession,
    data_dir: str,
    missing_outputs: Collection[str] = ("cierre",),
    force: bool = False,
) -> DataFrame:
    """Return the registry reload plan for the latest logged cohort, with each input's size."""
    load_log = read_table(spark, data_dir, "load_log")
    plan = plan_registry(
        read_table(spark, data_dir, "source_manifest"),
        load_log,
        get_last_cohort_hash(load_log),
        ~F.col("dataset").isin(list(missing_outputs)),
        force,
    )
    source_sizes = compute_source_sizes(read_table(spark, data_dir, "registry_files"))
    return (
        plan.join(source_sizes, "source_name", "left")
        .select("dataset", "reason", "reload", "file_count", "byte_count")
        .fillna(0)
    )
