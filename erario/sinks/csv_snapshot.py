"""CSV snapshots for reporting tools, which can be read back losslessly."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.folders import path_exists
from erario.operators.control import create_small_table

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LOSSLESS_READ_OPTIONS = {
    "multiLine": True,
    # Spark also reads `""` as null unless `nullValue` is a sentinel that never occurs in the data.
    "nullValue": uuid.uuid4().hex,
    # The default is the NUL character, which would be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

# Cap the file size because multiline CSV is not splittable: each file is read by a single task.
_RECORDS_PER_FILE = 500_000

# Extract the task number and the per-task file counter from a part file's name.
_FILE_NUMBER_PATTERNS = ("^part-([0-9]+)", r"c([0-9]+)\.csv$")


@dataclass(frozen=True)
class CsvSnapshot:
    """A directory of CSV files, each with a header, that is fully overwritten on every write.

    Nulls are written as empty fields and empty strings as `""`. File names sort in row order.
    Without a `schema`, columns are read back as strings and named from the header.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether a complete snapshot exists."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the snapshot. An empty DataFrame produces a header-only file."""
        conformed_df = df if self.schema is None else df.to(self.schema)
        writer = conformed_df.write.options(
            **_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE
        )
        writer.mode("overwrite").csv(self.path)

    def read(self) -> DataFrame:
        """Read the snapshot. With a schema set, a missing or incomplete snapshot reads as empty."""
        if self.schema is not None and not self.exists():
            return create_small_table(self.spark, [], self.schema)
        reader = self.spark.read.options(**_DIALECT, **_LOSSLESS_READ_OPTIONS)
        return reader.csv(self.path, schema=self.schema)

    def read_with_places(self) -> DataFrame:
        """Read an existing snapshot, adding `chunk` and `position` columns that give row order."""
        name = F.col("_metadata.file_name")
        indices = (
            F.regexp_extract(name, regex, 1).cast("int")
            for regex in _FILE_NUMBER_PATTERNS
        )
        # Each file is read sequentially by one task, so these IDs increase within a file.
        position = F.monotonically_increasing_id()
        return self.read().select(
            "*", F.array(*indices).alias("chunk"), position.alias("position")
        )
