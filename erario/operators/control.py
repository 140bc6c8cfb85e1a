"""Move small control tables (one row per year, dataset or column) between Python and Spark.

Jobs collect only these tables to the driver. Ledger and registry rows stay on the executors.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.errors import ControlTableTooLargeError
from erario.schemas import build_schema

MAX_SMALL_TABLE_ROWS = 100_000


def collect_small_table(df: DataFrame, limit: int = MAX_SMALL_TABLE_ROWS) -> list[Row]:
    """Collect a table to the driver, raising an error if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ControlTableTooLargeError(
            f"more than {limit} rows of {', '.join(df.columns)}"
        )
    return rows


def to_single_partition(df: DataFrame) -> DataFrame:
    """Coalesce a control table to one partition so it can be grouped without a shuffle."""
    return df.coalesce(1)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of local rows.

    Using Arrow embeds the rows in the query plan, so Spark knows their size and needs no Python
    worker to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def broadcast_small_table(
    df: DataFrame, limit: int = MAX_SMALL_TABLE_ROWS
) -> DataFrame:
    """Evaluate a control table once, check its row count and mark it for a broadcast join."""
    return F.broadcast(
        create_small_table(df.sparkSession, collect_small_table(df, limit), df.schema)
    )


def create_year_table(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Create one row per year: `ano_eje`, and `load_unit` in the manifest and load log format."""
    rows = [(year, str(year)) for year in years]
    return create_small_table(spark, rows, build_schema("ano_eje", "load_unit"))
