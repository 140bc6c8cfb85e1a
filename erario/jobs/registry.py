"""Registry extracts: each dataset's landed files, filtered to the active projects.

Values are published as unmodified strings; casting is left to downstream consumers.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import iter_completed_batches, run_concurrently
from erario.operators.control import collect_small_table, create_small_table
from erario.operators.reuse import materialize
from erario.operators.skew import lookup_join
from erario.outputs import Outputs
from erario.plans.registry import plan_registry
from erario.presets import COHORT_ENTITIES, CURRENT_YEAR
from erario.reports.cohort import compute_fingerprint, build_ledger_cohort
from erario.schemas import STAMP
from erario.sinks.load_log import ERROR, OK, REGISTRY_JOB, LoadRecord
from erario.sources.catalog import read_table
from erario.sources.csv_files import CsvFiles, CsvTable, is_header, with_fields
from erario.sources.manifest import Source
from erario.sources.registry_files import (
    KEY_COLUMN,
    SourceLayout,
    column_keys,
    normalized_header,
    extract_keyed_rows,
    infer_source_layouts,
)

logger = logging.getLogger(__name__)

SKIPPED = "skipped"

_OUTCOME_SCHEMA = f"""
    dataset string, outcome string, kept_rows bigint, distinct_keys bigint, {STAMP} string,
    reason string
"""


@dataclass(frozen=True, order=True)
class DatasetOutcome:
    """The outcome for one dataset: `ok` with counts, `error` with a reason, or `skipped`."""

    dataset: str
    outcome: str
    kept_rows: int | None = None
    distinct_keys: int | None = None
    stamp: str = ""
    reason: str = ""

    def __str__(self) -> str:
        counts = f"{self.kept_rows} rows, {self.distinct_keys} keys"
        detail = counts if self.outcome == OK else self.reason
        return f"{self.dataset}: {self.outcome}" + (f" ({detail})" if detail else "")


def all_failed(outcomes: Collection[DatasetOutcome]) -> bool:
    """Return whether the whole run failed: it aborted with no outcomes, or every dataset failed."""
    return all(result.outcome == ERROR for result in outcomes)


def read_extract_records(outputs: Outputs, datasets: Collection[str]) -> DataFrame:
    """Read stored extracts and return each record's dataset, key, serialized fields and stamp.

    `cells` holds the populated fields as pipe-delimited `NAME=value` pairs in lexicographic order.
    For duplicate column names the first occurrence is used, and unnamed fields are dropped.
    """

    def format_cell(name: Column, index: Column) -> Column:
        is_first_occurrence = (name != "") & (
            F.array_position("names", name) == index + 1
        )
        return F.when(
            is_first_occurrence, F.concat(name, F.lit("="), F.get("fields", index))
        )

    source_columns = F.slice(
        normalized_header(), 1, F.greatest(F.size("header") - 1, F.lit(0))
    )
    keyed_df = extract_keyed_rows(
        outputs.registry_extract_files(datasets), names=source_columns
    )
    return with_fields(keyed_df.filter(~is_header())).select(
        F.url_decode(F.substring_index("source_name", "=", -1)).alias("dataset"),
        "cui",
        F.col("raw_key").alias("codigo_unico"),
        F.array_join(F.sort_array(F.transform("names", format_cell)), "|").alias(
            "cells"
        ),
        F.coalesce(F.element_at("fields", -1), F.lit("")).alias(STAMP),
    )
