"""Read raw downloaded CSV files from a landing folder and derive their manifest.

Each top-level entry is a source under its published name: a file or a directory of files.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.folders import list_entries, escape_glob, qualify_path
from erario.functions import csv_text
from erario.operators.reuse import with_column_computed_once
from erario.sources.csv_files import CsvFiles, CsvTable, is_header
from erario.sources.large_csv import reassemble_records
from erario.sources.manifest import LEDGER_SOURCE_NAMES, REGISTRY_SOURCE_NAMES

# Broadcasting this many large-file headers takes tens of megabytes. Above that, use a shuffle join.
_MAX_BROADCAST_HEADERS = 20_000

_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def _to_files_table(files: DataFrame) -> DataFrame:
    return files.select("file_id", "source_name", F.col("content").alias("csv_bytes"))


@dataclass(frozen=True)
class _MixedFiles(CsvFiles):
    """`CsvFiles` that unions small files, read whole, with large files, read as records."""

    small: CsvTable
    large: DataFrame
    large_count: int

    def of_sources(self, source_names: Collection[str]) -> CsvFiles:
        large_df = self.large.filter(F.col("source_name").isin(list(source_names)))
        return _MixedFiles(
            self.small.of_sources(source_names), large_df, self.large_count
        )

    def headers(self, as_utf8: bool = False) -> DataFrame:
        return self.small.headers(as_utf8).unionByName(self._large_headers(as_utf8))

    def rows(self, as_utf8: bool = False, **per_file: Column) -> DataFrame:
        headers = (
            self._large_headers(as_utf8)
            .withColumns(per_file)
            .drop("source_name", "charset")
        )
        if self.large_count <= _MAX_BROADCAST_HEADERS:
            headers = F.broadcast(headers)
        large_df = self._large_records(as_utf8).join(headers, "file_id")
        return self.small.rows(as_utf8, **per_file).unionByName(large_df)

    def _large_records(self, as_utf8: bool) -> DataFrame:
        text = csv_text.decoded(F.col("record"), F.col("charset"), as_utf8)
        return self.large.withColumn("record", text)

    def _large_headers(self, as_utf8: bool) -> DataFrame:
        raw_headers = self._large_records(as_utf8).filter(is_header())
        headers = with_column_computed_once(
            raw_headers, "header", csv_text.parse_header("record")
        )
        return headers.drop("record_no", "record")


@dataclass(frozen=True)
class LandingFolder(CsvFiles):
    """The `CsvFiles` under `path`. Files over `max_whole_bytes` are split across tasks.

    `file_id` is a hash of the file's relative path; use `listing` to look up the path for an ID.
    Spark skips empty files.
    """

    spark: SparkSession
    path: str
    max_whole_bytes: int = 64 * 2**20

    def listing(self) -> DataFrame:
        """List each file's `file_id`, `source_name`, `path`, `length` and `modificationTime`."""
        return self._files(self._paths()).drop("content")

    def manifest(self) -> DataFrame:
        """Build the manifest of ledger and registry sources, versioned by modification time."""
        name = F.col("source_name")
        year = F.regexp_substr(name, F.lit(r"\A[0-9]{4}"))
        template = F.regexp_replace(name, r"\A[0-9]{4}", "{year}")
        priorities = (
            F.when(template == src, rank) for rank, src in LEDGER_SOURCE_NAMES.items()
        )
        datasets = (
            F.when(name == src, key) for key, src in REGISTRY_SOURCE_NAMES.items()
        )
        dataset = F.coalesce(*datasets)
        seconds = F.unix_seconds(F.max("modificationTime"))
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        sources = self.listing().groupBy("source_name")
        return sources.agg(
            F.coalesce(dataset, year).alias("load_unit"),
            F.coalesce(*priorities, F.when(dataset.isNotNull(), 1)).alias("priority"),
            F.timestamp_add("SECOND", seconds, epoch).alias("last_modified"),
        ).dropna()

    def stream(self) -> DataFrame:
        """Stream each file once as it lands, as a whole-file row for `CsvTable` to read.

        Intended for multi-part deliveries. A file replaced under the same name is not reprocessed.
        """
        options = {"format": "binaryFile", "recursiveFileLookup": True}
        files = self.spark.readStream.load(
            escape_glob(self.path), schema=_BINARY_FILE, **options
        )
        return _to_files_table(self._identified(files, "_metadata.file_path"))

    def of_sources(self, source_names: Collection[str]) -> CsvFiles:
        """Filter to the files of the given sources without opening any others."""
        return self._open(self._paths(source_names))

    def headers(self, as_utf8: bool = False) -> DataFrame:
        """Return one row per file. See `CsvFiles.headers`."""
        return self._everything.headers(as_utf8)

    def rows(self, as_utf8: bool = False, **per_file: Column) -> DataFrame:
        """Return one row per header or record. See `CsvFiles.rows`."""
        return self._everything.rows(as_utf8, **per_file)

    @cached_property
    def _everything(self) -> CsvFiles:
        return self._open(self._paths())

    def _paths(self, source_names: Collection[str] | None = None) -> list[str]:
        entries = list_entries(self.spark, self.path)
        selected = (
            name for name in entries if source_names is None or name in source_names
        )
        return [escape_glob(f"{self.path}/{name}") for name in selected]

    def _identified(self, df: DataFrame, uri_column: str) -> DataFrame:
        """Add `file_id` and `source_name`, derived from the percent-encoded `uri_column`."""
        file_path = F.url_decode(F.replace(F.col(uri_column), F.lit("+"), F.lit("%2B")))
        relative_path = F.substr(
            file_path, F.lit(len(qualify_path(self.spark, self.path)) + 2)
        )
        source_name = F.substring_index(relative_path, "/", 1)
        return df.withColumns(
            {"file_id": F.xxhash64(relative_path), "source_name": source_name}
        )

    def _files(self, paths: list[str]) -> DataFrame:
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        return self._identified(files, "_metadata.file_path")

    def _open(self, paths: list[str]) -> CsvFiles:
        files = self._files(paths)
        is_large = F.col("length") > self.max_whole_bytes
        small_files = CsvTable(_to_files_table(files.filter(~is_large)))
        # File sizes come from the listing, so this count does not open any files.
        large_count = files.filter(is_large).count()
        if not large_count:
            return small_files
        text_df = self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        records = reassemble_records(
            text_df.filter(F.col("_metadata.file_size") > self.max_whole_bytes)
        )
        return _MixedFiles(
            small_files, self._identified(records, "path").drop("path"), large_count
        )
