"""The load log, which tracks the version of each year or dataset that each job has loaded.

Jobs write their data first and the log last. If a job is interrupted in between, the load still
appears pending and a rerun overwrites its output, so no data is lost or duplicated.
"""

from collections.abc import Collection, Iterator
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.control import (
    collect_small_table,
    create_small_table,
    to_single_partition,
)
from erario.schemas import INPUT_SCHEMAS
from erario.sinks.tables import Table
from erario.sources.manifest import is_year_unit

SUMMARY_JOB = "summary"
HISTORY_JOB = "history"
TRANSFERS_JOB = "transfers"
COHORT_JOB = "cohort"
REGISTRY_JOB = "registry"
LEDGER_JOB = "ledger"

OK = "ok"
ERROR = "error"


@dataclass(frozen=True)
class LoadRecord:
    """The result of loading one year or dataset in a run."""

    load_unit: str
    version: datetime | None
    cohort_hash: str | None = None
    cohort_size: int | None = None
    outcome: str = OK


def filter_successful_loads(log_df: DataFrame, *jobs: str) -> DataFrame:
    """Filter the log to successful loads by the given jobs."""
    return log_df.filter(F.col("job_name").isin(*jobs) & (F.col("outcome") == OK))


def get_latest_loads(log_df: DataFrame, job: str) -> DataFrame:
    """Return the job's latest successful load per `load_unit`, with its `loaded_version`."""
    load = F.struct(
        "run_id",
        F.col("last_modified").alias("loaded_version"),
        "cohort_hash",
        "cohort_size",
    )
    return (
        to_single_partition(filter_successful_loads(log_df, job))
        .groupBy("job_name", "load_unit")
        .agg(F.max(load).alias("load"))
        .select("job_name", "load_unit", "load.*")
    )


def get_loaded_versions(log_df: DataFrame, job: str) -> dict[int, datetime | None]:
    """Map each fiscal year the job has loaded to the version of its latest load."""
    loads = collect_small_table(get_latest_loads(log_df.filter(is_year_unit()), job))
    return {int(load.load_unit): load.loaded_version for load in loads}


class LoadLog:
    """An append-only log at `path`, seeded with `earlier_loads` if it is initially empty.

    Like the tables it tracks, it does not support concurrent writers.
    """

    def __init__(
        self, spark: SparkSession, path: str, earlier_loads: DataFrame | None = None
    ):
        self._table = Table(spark, path, INPUT_SCHEMAS["load_log"])
        self._earlier_loads = earlier_loads

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self._earlier_loads if self._inherits() else self._table.read()

    def next_run_id(self) -> int:
        """Return a run ID greater than any already logged or allocated."""
        return next(self._run_ids)

    def record(
        self, job: str, loads: Collection[LoadRecord], run_id: int | None = None
    ) -> None:
        """Append the loads atomically under `run_id`, or under a new run ID if none is given."""
        if not loads:
            return
        run_id = self.next_run_id() if run_id is None else run_id
        entries = [(run_id, job, *astuple(load)) for load in loads]
        entries_df = create_small_table(self._table.spark, entries, self._table.schema)
        if self._inherits():
            entries_df = entries_df.unionByName(self._earlier_loads)
        # A single file is committed atomically, so readers never see a partial run.
        to_single_partition(entries_df).write.mode("append").parquet(self._table.path)

    @cached_property
    def _run_ids(self) -> Iterator[int]:
        last_run = self.read().select("run_id").orderBy(F.desc("run_id")).first()
        return count(last_run.run_id + 1 if last_run else 1)

    def _inherits(self) -> bool:
        return self._earlier_loads is not None and not self._table.exists()
