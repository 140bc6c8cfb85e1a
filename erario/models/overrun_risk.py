"""Score the risk that a project will exceed its approved cost by more than 20%.

Fits a logistic regression on features known at approval: log cost and categorical attributes such
as sector and location. Features are hashed, so a category unseen in training carries no weight.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.analytics.costs import has_comparable_costs, has_overrun, project_costs
from erario.functions.text import non_blank
from erario.functions.values import parse_time
from erario.models.training import STABLE_DIGITS, training_set
from erario.operators.reuse import materialize
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_registry_rows

_CATEGORICAL_FEATURES = (
    "nivel",
    "sector",
    "funcion",
    "tipo_inversion",
    "des_modalidad",
    "departamento",
)
_NUM_HASHED_FEATURES = 2**14


def _build_project_features(detail: DataFrame) -> DataFrame:
    categorical_cols = (
        F.min(F.upper(non_blank(name))).alias(name) for name in _CATEGORICAL_FEATURES
    )
    registration_year = F.year(F.min(parse_time("fecha_registro"))).alias("registered")
    return (
        filter_valid_registry_rows(detail)
        .groupBy("cui")
        .agg(registration_year, *project_costs(), *categorical_cols)
        .filter(has_comparable_costs() & F.isnotnull("registered"))
        .withColumns({"overran": has_overrun(), "magnitude": F.log10("approved")})
        .drop("approved", "current")
    )


def score_overrun_risk(detail: DataFrame, first_scored_year: int = 2024) -> DataFrame:
    """Score `risk` for projects registered from `first_scored_year` on, training on earlier ones.

    `overran` is the outcome to date. It is returned for evaluation and is not a model feature.
    """
    hasher = FeatureHasher(
        inputCols=["magnitude", *_CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    projects = hasher.transform(
        materialize(_build_project_features(detail), "project-costs")
    )
    is_recent = F.col("registered") >= first_scored_year
    historical = projects.filter(~is_recent)
    recent = projects.filter(is_recent)

    num_examples, num_overruns = historical.agg(
        F.count("*"), F.count_if("overran")
    ).first()
    if num_overruns in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return recent.select(
            "cui",
            "overran",
            F.lit((num_overruns + 1) / (num_examples + 2)).alias("risk"),
        )

    examples = historical.select(
        "cui", "features", F.col("overran").cast("double").alias("label")
    )
    with training_set(examples, ["cui"], num_examples) as train_df:
        # Put a standard normal prior on every weight to avoid overfitting rare categories.
        model = LogisticRegression(
            regParam=1 / num_examples, standardization=False, tol=1e-4
        ).fit(train_df)
    risk = F.round(vector_to_array(F.col("probability"))[1], STABLE_DIGITS)
    return model.transform(recent).select("cui", "overran", risk.alias("risk"))


def cost_overrun_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recently registered projects by their risk of a cost overrun."""
    return score_overrun_risk(read_table(spark, data_dir, "registry_detail"))
