"""Readers for the input tables, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from erario.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # A file stream accepts a single file only when the path is a glob, hence the braces.
    glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(glob)


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist exported from a spreadsheet as CSV with a header."""
    return spark.read.csv(path, header=True, escape='"', multiLine=True)
