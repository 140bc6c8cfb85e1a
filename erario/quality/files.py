"""Pre-load data quality checks for landed CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.sources.catalog import read_table
from erario.sources.csv_files import CsvFiles, CsvTable
from erario.sources.ledger_files import extra_names, missing_column_names
from erario.sources.registry_files import key_position


def detect_header_drift(files: CsvFiles) -> DataFrame:
    """Report the missing and unexpected ledger columns found in any file of each source."""

    def tag_drift(names: Column, drift: str) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                name.alias("column_name"), F.lit(drift).alias("drift")
            ),
        )

    # Each file also emits one null entry, so the same pass counts the files per source.
    drifts = F.concat(
        tag_drift(missing_column_names(), "missing"), tag_drift(extra_names(), "extra")
    )
    drift_counts = (
        files.headers(as_utf8=True)
        .select("source_name", F.inline(F.array_append(drifts, None)))
        .groupBy("source_name", "column_name", "drift")
        .agg(F.count("*").alias("affected_files"))
    )
    is_purpose_missing = (F.col("drift") == "missing") & (
        F.col("column_name") == "FINALIDAD"
    )
    source_file_count = F.max("affected_files").over(Window.partitionBy("source_name"))
    return (
        drift_counts.withColumn("source_files", source_file_count)
        .filter(F.isnotnull("drift"))
        .withColumn("blocks_transfers", is_purpose_missing)
    )


def scan_registry_files(files: CsvFiles) -> DataFrame:
    """Report each file's charset, key column and counts of records with missing or extra fields."""
    field_count_diff = F.size("fields") - F.col("header_fields")
    record_counts = (
        files.records(header_fields=F.size("header"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(field_count_diff < 0).alias("short_records"),
            F.count_if(field_count_diff > 0).alias("long_records"),
        )
    )
    headers = files.headers().select(
        "file_id",
        "source_name",
        "charset",
        F.size("header").alias("header_fields"),
        key_position().alias("key_position"),
    )
    return headers.join(record_counts, "file_id", "left").fillna(
        0, record_counts.columns[1:]
    )


def ledger_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unexpected columns of each ledger source."""
    return detect_header_drift(CsvTable(read_table(spark, data_dir, "ledger_files")))


def registry_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed registry file's charset, key column and malformed record counts."""
    return scan_registry_files(CsvTable(read_table(spark, data_dir, "registry_files")))
