"""As-of join: look up the value in effect in each row's period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the key's latest change at or before each row's period, or null if none.

    The inputs are unioned and the value is forward-filled, so each row matches at most one change.
    Reduce both to one row per key and period first, so the number of periods bounds each window.
    """
    timeline = df.withColumn("is_row", F.lit(True)).unionByName(
        changes.select(*keys, period_col, value_col, F.lit(False).alias("is_row")),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*keys).orderBy(period_col, "is_row")
    latest_value = F.last(value_col, ignorenulls=True).over(window)
    return timeline.withColumn(value_col, latest_value).filter("is_row").drop("is_row")
