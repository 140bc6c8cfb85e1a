"""Capture the physical plans that Spark executes, including write plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_sql_executions(spark: SparkSession) -> list:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions))


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plan of every action in the block. The yielded list is populated on exit."""
    last_id = max(
        (execution.executionId() for execution in _get_sql_executions(spark)),
        default=-1,
    )
    plans = []
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in _get_sql_executions(spark)
        if execution.executionId() > last_id
    ]


def filter_write_plans(path: str, plans: list[str]) -> list[str]:
    """Return the plans that write to the table at `path`."""
    return [plan for plan in plans if f"Arguments: file:{path}," in plan]
