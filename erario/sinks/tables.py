"""Plain Parquet tables that any tool can read. Concurrent writes to a table are not supported."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.errors import ColumnMismatchError
from erario.folders import list_entries, path_exists, read_text, write_text
from erario.operators.control import collect_small_table, create_small_table
from erario.operators.reuse import cached
from erario.session import with_session_config

_OVERWRITE_MODE = "partitionOverwriteMode"
_STAGED, _DELIVERED = "staged", "delivered"

# Each open file buffers a row group. At this limit, a task falls back to sorting remaining rows.
MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class Table:
    """A Parquet table that is fully overwritten on every write."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table directory has any entries."""
        return any(list_entries(self.spark, self.path))

    def is_complete(self) -> bool:
        """Return whether a full-table `overwrite` has completed."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the table in schema column order. The result is empty before the first write."""
        if not self.exists():
            return create_small_table(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(df).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.to(self.schema).write.mode("overwrite").option(_OVERWRITE_MODE, "static")
        )


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A Parquet table partitioned by one column, usually the year.

    Rows are not repartitioned before writing, so multiple tasks can write to a large partition.
    """

    partition_column: str

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).partitionBy(self.partition_column)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions. A value of None selects the null partition."""
        value = F.col(self.partition_column)
        predicate = value.isin(
            [partition for partition in partitions if partition is not None]
        )
        return self.read().filter(
            predicate | value.isNull() if None in partitions else predicate
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        return [
            row[0]
            for row in collect_small_table(df.select(self.partition_column).distinct())
        ]

    def files_of(self, partition: int) -> set[str]:
        """Return the file names in a partition. Every write generates new file names."""
        return set(list_entries(self.spark, self._folder_of(partition)))

    def require_stored_columns(self, df: DataFrame) -> None:
        """Raise `ColumnMismatchError` if column names or order differ from the existing files."""
        if not self.exists():
            return
        expected = (
            self.spark.read.parquet(self.path).drop(self.partition_column).columns
        )
        actual = df.drop(self.partition_column).columns
        if actual != expected:
            raise ColumnMismatchError(
                f"{self.path} has the columns {expected}, not {actual}"
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._writer(df).option(_OVERWRITE_MODE, "dynamic").parquet(self.path)

    def empty_partition(self, partition: int) -> None:
        """Truncate a partition, which `replace_partitions` cannot do."""
        empty_df = self.read().drop(self.partition_column).limit(0)
        empty_df.write.mode("overwrite").parquet(self._folder_of(partition))

    def read_for_rewrite(self, partitions: Collection) -> DataFrame:
        """Complete any interrupted `rewrite`, then read the given partitions."""
        if self._is_interrupted():
            self._deliver()
        return self.read_partitions(partitions)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from `read_for_rewrite`.

        The overwrite deletes its own input, so the rows could not be recomputed after a partial
        write. They are therefore written to a staging table next to this one first.
        """
        self._staging.overwrite(df)
        write_text(self.spark, self._state_file, _STAGED)
        self._deliver()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, matching on `keys` with null-safe equality.

        The keys must determine the partition. Only the affected partitions are rewritten.
        """
        if not self.exists() and not self._is_interrupted():
            self.replace_partitions(df)
            return
        with cached(df):
            existing_df = self.read_for_rewrite(self.partitions_of(df))
            join_condition = [existing_df[key].eqNullSafe(df[key]) for key in keys]
            self.rewrite(
                existing_df.join(df, join_condition, "left_anti").unionByName(df)
            )

    def _folder_of(self, partition: int) -> str:
        return f"{self.path}/{self.partition_column}={partition}"

    @property
    def _staging(self) -> Table:
        return Table(self.spark, f"{self.path}.staging", self.schema)

    @property
    def _state_file(self) -> str:
        return f"{self._staging.path}/_STATE"

    def _is_interrupted(self) -> bool:
        return read_text(self.spark, self._state_file) == _STAGED

    def _deliver(self) -> None:
        self.replace_partitions(self._staging.read())
        write_text(self.spark, self._state_file, _DELIVERED)


@dataclass(frozen=True)
class BulkTable(PartitionedTable):
    """A large, wide table with few partitions, such as the full ledger partitioned by year.

    Spark normally sorts a task's rows by partition before writing, which buffers them uncompressed
    and spills to disk. This table uses concurrent writers instead, one open file per partition.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        config = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        return super()._writer(with_session_config(df, config))
