"""SparkSession helpers with defaults tuned for the library. Any other session works too."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The ledger compresses about 30x, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # The daily jobs generate several times the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, so split up stages over the wide ledger schema.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each application uses one session, and isolation slows the compilation of every new stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for each expression doubles the time it takes to build a wide report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying `config` on top of the library defaults."""
    merged_config = {**_DEFAULT_SPARK_CONFIG, **(config or {})}
    return (
        SparkSession.builder.appName("erario").config(map=merged_config).getOrCreate()
    )


def with_session_config(df: DataFrame, config: Mapping[str, str]) -> DataFrame:
    """Return `df` in a new session, with `config` applied on top of the caller's settings.

    Changing the caller's session, even temporarily, would affect concurrent queries.
    """
    spark = df.sparkSession
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **config,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    view = f"erario_{uuid.uuid4().hex}"
    # Add a no-op filter, since dropping a view of `df` itself would also uncache it for the caller.
    df.filter("true").createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
