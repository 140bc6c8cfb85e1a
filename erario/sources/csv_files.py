"""Readers for landed CSV files that detect the header and encoding of each file."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions import csv_text
from erario.operators.reuse import with_column_computed_once

_RECORDS_PER_BLOCK = 1000

# Co-locate a few files with adjacent IDs so that each task writes fewer sources. Larger groups
# would skew the partition sizes.
_NEIGHBOUR_BITS = 3


class CsvFiles(ABC):
    """A collection of CSV files, with one or more files per source."""

    @abstractmethod
    def of_sources(self, source_names: Collection[str]) -> "CsvFiles":
        """Filter to the files of the given sources."""

    @abstractmethod
    def headers(self, as_utf8: bool = False) -> DataFrame:
        """Return one row per file: `file_id`, `source_name`, `charset` and the parsed `header`.

        The charset falls back to Latin-1 if the file is not valid UTF-8. With `as_utf8`, such a
        file is still decoded as UTF-8 and only its invalid bytes are replaced.
        """

    @abstractmethod
    def rows(self, as_utf8: bool = False, **per_file: Column) -> DataFrame:
        """Read headers and records in one pass: the `headers` columns, `record_no` and `record`.

        Every file, even an empty one, has a header row with `record_no` 0. `per_file` adds columns
        derived from the header or from each other, evaluated up front rather than per record.
        """

    def records(self, **per_file: Column) -> DataFrame:
        """Return the non-header `rows` with their parsed `fields`."""
        return with_fields(self.rows(**per_file).filter(~is_header()))


def is_header() -> Column:
    """Return a predicate that matches the header rows in `CsvFiles.rows`."""
    return F.col("record_no") == 0


def with_fields(records: DataFrame) -> DataFrame:
    """Split each `record` into a `fields` array column."""
    return with_column_computed_once(records, "fields", csv_text.split_fields("record"))


def compute_source_sizes(files: DataFrame) -> DataFrame:
    """Compute the `file_count` and `byte_count` of each source in a table of files."""
    return files.groupBy("source_name").agg(
        F.count("*").alias("file_count"),
        F.sum(F.octet_length("csv_bytes")).alias("byte_count"),
    )


@dataclass(frozen=True)
class CsvTable(CsvFiles):
    """`CsvFiles` backed by a table with one row per file: `file_id`, `source_name`, `csv_bytes`.

    Parsing costs far more than reading, and file sizes are skewed. The table is therefore read
    once and repartitioned, with files over `max_task_bytes` split into blocks of records.
    """

    files: DataFrame
    max_task_bytes: int = 4 * 2**20

    def of_sources(self, source_names: Collection[str]) -> "CsvTable":
        """Filter to the files of the given sources."""
        return replace(
            self, files=self.files.filter(F.col("source_name").isin(list(source_names)))
        )

    def headers(self, as_utf8: bool = False) -> DataFrame:
        """Return one row per file. See `CsvFiles.headers`."""
        files = with_column_computed_once(
            self._texts(as_utf8), "header", csv_text.first_record(F.col("text"))
        )
        return with_column_computed_once(
            files.drop("text"), "header", csv_text.parse_header("header")
        )

    def rows(self, as_utf8: bool = False, **per_file: Column) -> DataFrame:
        """Return one row per header or record. See `CsvFiles.rows`."""
        records = csv_text.split_records(F.col("block"))
        blocks_df = with_column_computed_once(self._blocks(as_utf8), "records", records)
        header = csv_text.parse_header("coalesce(header, get(records, 0))")
        return (
            with_column_computed_once(blocks_df, "header", header)
            .withColumns(per_file)
            .select("*", F.posexplode_outer("records").alias("in_block", "record"))
            .withColumn(
                "record_no", F.col("first_record_no") + F.zeroifnull("in_block")
            )
            .drop("block", "records", "first_record_no", "in_block")
        )

    def _texts(self, as_utf8: bool) -> DataFrame:
        content = F.col("csv_bytes")
        charset = csv_text.charset_name(F.is_valid_utf8(content.cast("string")))
        data = csv_text.strip_byte_order_mark(content)
        text = csv_text.decoded(data, F.col("charset"), as_utf8)
        files = self.files.withColumn("charset", charset)
        return files.select("file_id", "source_name", "charset", text.alias("text"))

    def _blocks(self, as_utf8: bool) -> DataFrame:
        """Return each `block` with its `first_record_no` and, for split files, the raw `header`."""
        text = F.col("text")
        needs_split = F.octet_length(text) > self.max_task_bytes
        split_blocks = csv_text.split_blocks(text, _RECORDS_PER_BLOCK)
        blocks = F.posexplode_outer(
            F.when(needs_split, split_blocks).otherwise(F.array(text))
        )
        parallelism = self.files.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, self.files.rdd.getNumPartitions())
        header = F.when(needs_split, csv_text.first_record(text))
        return (
            with_column_computed_once(self._texts(as_utf8), "header", header)
            .select("*", blocks.alias("block_no", "block"))
            .withColumn(
                "first_record_no", F.zeroifnull("block_no") * _RECORDS_PER_BLOCK
            )
            .withColumn("file_id_range", F.shiftright("file_id", _NEIGHBOUR_BITS))
            .repartition(
                num_partitions, "file_id_range", "source_name", "first_record_no"
            )
            .drop("text", "block_no", "file_id_range")
        )
