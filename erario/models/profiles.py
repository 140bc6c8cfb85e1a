"""Cluster executing units by monthly spending profile, such as even, early or year-end heavy."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.money import zero_if_null, ratio, sum_measures
from erario.functions.periods import MONTHS, all_months, is_calendar_month
from erario.models.training import STABLE_DIGITS, training_set
from erario.operators.control import broadcast_small_table
from erario.operators.reuse import materialize
from erario.outputs import Outputs
from erario.presets import CURRENT_YEAR
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_unit_rows

_KEYS = ("sec_ejec", "ano_eje")
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 50

# Training converges once no centroid moves by more than this share of annual spending.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments in `members`, and each cluster's size and centroid in `clusters`."""

    members: DataFrame
    clusters: DataFrame


def build_spending_profiles(
    ledger: DataFrame, last_year: int = CURRENT_YEAR
) -> DataFrame:
    """Build a `profile` of twelve monthly spending shares for each unit and year with spending."""
    month = F.col("mes_eje")
    by_month = F.map_from_entries(F.collect_list(F.struct(month, "devengado")))
    shares = F.transform(
        all_months(),
        lambda m: zero_if_null(ratio(F.try_element_at("by_month", m), F.col("total"))),
    )
    return (
        filter_valid_unit_rows(
            ledger.filter((F.col("ano_eje") <= last_year) & is_calendar_month(month))
        )
        .groupBy(*_KEYS, month)
        .agg(*sum_measures("devengado"))
        .filter(F.col("devengado") > 0)
        .groupBy(*_KEYS)
        .agg(by_month.alias("by_month"), F.sum("devengado").alias("total"))
        .select(*_KEYS, shares.alias("profile"))
    )


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        # Enough steps to initialize every centroid, even if each step finds only one.
        initSteps=clusters - 1,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    )
    return kmeans.fit(points)


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add each profile's `cluster_no`, using the lowest-cost of several k-means initializations."""
    num_profiles = profiles.count()
    if not num_profiles:
        return profiles.withColumn("cluster_no", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    with training_set(points, _KEYS, num_profiles) as train_df:
        fit_jobs = (
            partial(_fit_kmeans, train_df, clusters, seed)
            for seed in range(_NUM_INITIALIZATIONS)
        )
        models = run_concurrently(profiles.sparkSession, *fit_jobs)
    best_model = min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / num_profiles, STABLE_DIGITS
        ),
    )
    return (
        best_model.transform(points)
        .withColumnRenamed("prediction", "cluster_no")
        .drop("features")
    )


def cluster_profiles(profiles: DataFrame, clusters: int = 5) -> Clustering:
    """Cluster the profiles and compute each one's Euclidean `distance` to its centroid."""
    assigned = _assign_clusters(materialize(profiles, "profiles"), clusters)
    profile = F.col("profile")
    centroid = F.array(
        *(
            F.avg(profile[month - 1].cast("decimal(18, 17)")).cast("double")
            for month in MONTHS
        )
    )
    centroids = assigned.groupBy("cluster_no").agg(
        F.count("*").alias("size"), centroid.alias("mean_profile")
    )
    summary = broadcast_small_table(centroids, limit=clusters)

    squared_diffs = F.zip_with(
        profile, "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    members = assigned.join(summary, "cluster_no").select(
        *_KEYS,
        F.element_at(profile, 12).alias("december_share"),
        "cluster_no",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
    return Clustering(members, summary)


def spending_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each unit and year to one of five clusters, and publish their sizes and centroids."""
    clustering = cluster_profiles(
        build_spending_profiles(read_table(spark, data_dir, "ledger"))
    )
    Outputs(spark, output_dir).publish("spending_clusters", clustering.clusters)
    return clustering.members
