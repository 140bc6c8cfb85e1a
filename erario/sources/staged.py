"""Stage ledger CSV files as typed Parquet, so that each source version is parsed only once.

A single write partitions rows into three areas: `typed` for valid records, `quarantine` for invalid
records and `files` for header metadata. Each area is further partitioned by year and source.
"""

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from erario.folders import read_text, write_text
from erario.functions.csv_text import UTF_8
from erario.operators.control import collect_small_table
from erario.schemas import LEDGER_COLUMNS, build_schema
from erario.sinks.tables import Table
from erario.sources.csv_files import CsvFiles, is_header
from erario.sources.ledger_files import (
    ABSENT_COLUMNS,
    EXTRA_VALUES,
    PROBLEM,
    conform_to_ledger_schema,
)
from erario.sources.manifest import Source

logger = logging.getLogger(__name__)

_AREA = "area"
_TYPED = "typed"
_QUARANTINE = "quarantine"
_FILES = "files"
_PARTITION_COLUMNS = (_AREA, "ano_eje", "source_name")
_LINEAGE_COLUMNS = ("file_id", "source_name")
_SCHEMA = build_schema(
    *(*_LINEAGE_COLUMNS, "charset", "record_no", PROBLEM, "record", *LEDGER_COLUMNS),
    *(ABSENT_COLUMNS, EXTRA_VALUES, "write_id", _AREA),
    record_no=LongType(),
    **{ABSENT_COLUMNS: ArrayType(StringType())},
    **{EXTRA_VALUES: ArrayType(build_schema("name", "value"))},
)


@dataclass(frozen=True)
class StagedLedger:
    """The staged ledger at `path`. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def overwrite(self, files: CsvFiles) -> None:
        """Overwrite the whole table with these unversioned files, so reruns are idempotent."""
        self._write(files, "static")

    def refresh(self, files: CsvFiles, sources: Collection[Source]) -> None:
        """Stage the sources whose version is new, changed or unknown, leaving the rest intact."""
        stale_sources = [source for source in sources if not self._is_current(source)]
        if not stale_sources:
            return
        for source in stale_sources:
            self._set_version(source, "")
        stale_names = [source.name for source in stale_sources]
        was_empty = not self._table.exists()
        write_id, written_names = self._write(files.of_sources(stale_names), "dynamic")
        if not was_empty:
            self._empty_leftovers(stale_names, write_id)
        for source in stale_sources:
            if source.version and source.name in written_names:
                self._set_version(source, str(source.version))

    def rows(self) -> DataFrame:
        """Return all staged rows. Headers have `record_no` 0; invalid records have a `PROBLEM`."""
        return self._table.read()

    def typed(self, *extra_columns: str) -> DataFrame:
        """Return valid records with their lineage and ledger columns, plus any `extra_columns`."""
        return self._area(_TYPED).select(
            *_LINEAGE_COLUMNS, *LEDGER_COLUMNS, *extra_columns
        )

    def quarantined(self) -> DataFrame:
        """Return invalid records with their location, rejection reason and raw text."""
        return self._area(_QUARANTINE).select(
            *_LINEAGE_COLUMNS, "record_no", PROBLEM, "record"
        )

    def conditions(self, source_names: Collection[str]) -> dict[str, Row]:
        """Summarize data quality per staged source: `absent` columns, `bad_records`, `first_bad`."""
        is_invalid = F.isnotnull(PROBLEM)
        quality_summary = (
            self._area(_FILES, _QUARANTINE)
            .filter(F.col("source_name").isin(list(source_names)))
            .withColumn(
                "absent", F.explode_outer(F.when(~is_invalid, F.col(ABSENT_COLUMNS)))
            )
            .groupBy("source_name")
            .agg(
                F.collect_set("absent").alias("absent"),
                F.count(PROBLEM).alias("bad_records"),
                F.min(
                    F.when(is_invalid, F.struct("file_id", "record_no", PROBLEM))
                ).alias("first_bad"),
            )
        )
        return {row.source_name: row for row in collect_small_table(quality_summary)}

    @property
    def _table(self) -> Table:
        return Table(self.spark, self.path, _SCHEMA)

    def _area(self, *areas: str) -> DataFrame:
        return self.rows().filter(F.col(_AREA).isin(*areas))

    def _write(self, files: CsvFiles, overwrite_mode: str) -> tuple[str, set[str]]:
        """Parse and write the files. Return the write ID and the names of the sources written."""
        write_id = uuid.uuid4().hex
        is_invalid = F.isnotnull(PROBLEM)
        staging_columns = {
            _AREA: F.when(is_header(), _FILES)
            .when(is_invalid, _QUARANTINE)
            .otherwise(_TYPED),
            "record": F.when(is_invalid, F.col("record")),
            "write_id": F.lit(write_id),
        }
        rows = conform_to_ledger_schema(files).withColumns(staging_columns).to(_SCHEMA)
        rows.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, "overwrite", _PARTITION_COLUMNS
        )

        non_utf8_count = F.count_if(F.col("charset") != UTF_8)
        headers = self._area(_FILES).filter(F.col("write_id") == write_id)
        non_utf8_by_source = dict(
            collect_small_table(headers.groupBy("source_name").agg(non_utf8_count))
        )
        for name, count in non_utf8_by_source.items():
            if count:
                logger.warning(
                    "%d files of %s are not valid UTF-8; bytes replaced", count, name
                )
        return write_id, set(non_utf8_by_source)

    def _empty_leftovers(self, source_names: Collection[str], write_id: str) -> None:
        """Truncate these sources' stale partitions, which hold only rows from an earlier write."""
        is_stale = F.col("source_name").isin(list(source_names)) & (
            F.col("write_id") != write_id
        )
        partition_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        empty_df = self.rows().drop(*_PARTITION_COLUMNS).limit(0)
        for (uri,) in collect_small_table(
            self.rows().filter(is_stale).select(partition_dir).distinct()
        ):
            empty_df.write.parquet(unquote(uri), "overwrite")

    def _version_file(self, source: Source) -> str:
        return f"{self.path}/_versions/{quote(source.name, safe='')}.txt"

    def _is_current(self, source: Source) -> bool:
        staged_version = read_text(self.spark, self._version_file(source))
        return source.version is not None and staged_version == str(source.version)

    def _set_version(self, source: Source, version: str) -> None:
        write_text(self.spark, self._version_file(source), version)
