"""Approximate distinct counts and quantiles, using sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.codes import executing_unit, ledger_cui
from erario.functions.periods import is_calendar_month
from erario.functions.text import non_blank, trimmed, zero_stripped
from erario.sources.catalog import read_table

# Hashes kept per sketch. Counts are exact below this size, with about 0.8% error beyond it.
_SKETCH_SIZE = 2**14
_NUM_SALT_BUCKETS = 256
_GROUP_KEYS = ["funcion", "ano_eje"]
_DISTINCT_METRICS = ["projects", "goals"]

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_yearly_sketches(ledger: DataFrame) -> DataFrame:
    """Build k-minimum-values (KMV) sketches of `projects` and `goals` per budget function and year.

    A KMV sketch holds the smallest distinct hashes of the values (Beyer et al., 2007). Unlike
    Spark's built-in sketches, it depends only on the set of values, regardless of duplicates, row
    order or partitioning.
    """
    unit, separator = executing_unit(), F.lit(":")
    # The length prefix prevents key collisions for any codes, e.g. unit 1, goal 23 vs. unit 12, goal 3.
    goal_key = F.concat(F.length(unit), separator, unit, non_blank("sec_func"))
    return _build_kmv_sketches(
        ledger.select(zero_stripped("funcion"), "ano_eje", ledger_cui(), goal_key)
        .toDF(*_GROUP_KEYS, *_DISTINCT_METRICS)
        .dropna(subset=_GROUP_KEYS)
        .unpivot(_GROUP_KEYS, _DISTINCT_METRICS, "counted", "value")
        .withColumn("hash", F.when(F.isnotnull("value"), F.xxhash64("value")))
    )


def _build_kmv_sketches(df: DataFrame) -> DataFrame:
    """Build a sketch of `hash` per group and `counted` metric, salting first to split large groups."""
    df = df.select(*_GROUP_KEYS, "counted", "hash").distinct()
    for num_buckets in (_NUM_SALT_BUCKETS, 1):
        bucket_window = Window.partitionBy(
            *_GROUP_KEYS, "counted", F.pmod("hash", F.lit(num_buckets))
        )
        rank = F.row_number().over(bucket_window.orderBy("hash"))
        df = df.withColumn("place", rank).filter(F.col("place") <= _SKETCH_SIZE)
    metric_hashes = {
        name: F.when(F.col("counted") == name, F.col("hash"))
        for name in _DISTINCT_METRICS
    }
    sketches = (
        F.sort_array(F.collect_list(hashes)).alias(name)
        for name, hashes in metric_hashes.items()
    )
    return df.groupBy(_GROUP_KEYS).agg(*sketches)


def _estimate_cardinality(sketch: str) -> Column:
    hash_space_fraction = F.array_max(sketch) / 2.0**64 + 0.5
    estimate = F.round((_SKETCH_SIZE - 1) / hash_space_fraction)
    return (
        F.when(F.size(sketch) < _SKETCH_SIZE, F.size(sketch))
        .otherwise(estimate)
        .cast("long")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct projects and goals per budget function, by year and overall (null year).

    To cover a different range of years, filter the output of `build_yearly_sketches` first.
    """
    unpivoted = sketches.unpivot(_GROUP_KEYS, _DISTINCT_METRICS, "counted", "sketch")
    all_years = unpivoted.withColumn("ano_eje", F.lit(None).cast("int"))
    merged = _build_kmv_sketches(
        all_years.withColumn("hash", F.explode_outer("sketch"))
    )
    estimates = (_estimate_cardinality(name).alias(name) for name in _DISTINCT_METRICS)
    return sketches.unionByName(merged).select(*_GROUP_KEYS, *estimates)


def compute_accrual_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of positive monthly accruals by year, government level and spending class."""
    accrued = F.col("monto_devengado")
    amount = accrued.cast("double")
    estimates = F.percentile_approx(
        amount, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        ledger.filter(
            F.isnotnull("ano_eje") & is_calendar_month(F.col("mes_eje")) & (accrued > 0)
        )
        .groupBy(
            "ano_eje",
            *(trimmed(name).alias(name) for name in ("nivel_gobierno", "generica")),
        )
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max(amount).alias("largest"),
        )
    )


def approx_accrual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper quantiles of monthly accruals."""
    return compute_accrual_quantiles(read_table(spark, data_dir, "ledger"))
